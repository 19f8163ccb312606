"""Fuzzy line deduplication: keep one line of each group of nearly equal lines.

Lines are compared as sets of character shingles. MinHash signatures cut into bands
bring similar lines together, the exact Jaccard similarity decides, and connected
components of the links give the groups. Equal lines share an identity from the start,
which is all that lines shorter than a shingle need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks
from fundlens.llm.components import connected, forest
from fundlens.llm.text import mix, odd_numbers
from fundlens.session import checkpoint_dir, settled

SHINGLE = 8
ROWS = 5
BANDS = 12
#: Lines compared with each other at once; larger groups are compared tile by tile.
TILE = 8192
#: Bytes of text whose lines are held at once, and characters whose shingles are.
SLICE = 2_000_000
CHARACTERS = 250_000


class Lines:
    """The lines of a batch of texts that are not blank."""

    def __init__(self, texts: list[str | None]):
        self.lines, owner, place = [], [], []
        for i, text in enumerate(texts):
            if text:
                for k, line in enumerate(text.split("\n")):
                    if line := " ".join(line.lower().split()):
                        self.lines.append(line)
                        owner.append(i)
                        place.append(k)
        self.owner, self.place = np.array(owner, np.int64), np.array(place, np.int32)
        digest = xxhash.xxh3_64_intdigest
        self.ids = np.fromiter((digest(x) for x in self.lines), np.uint64, len(self.lines))


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of ``lines`` and the index of each one's line.

    Every line must have :data:`SHINGLE` characters or more.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    values = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    a, b, c = odd_numbers(3)
    values = values[:-1] * a + values[1:]
    values = values[:-2] * b + values[2:]
    values = mix(values[:-4] * c + values[4:])
    line = np.repeat(np.arange(len(lines)), sizes)
    ends = np.cumsum(sizes)
    inside = np.arange(len(values)) + SHINGLE <= ends[line[: len(values)]]
    return values[inside], line[: len(values)][inside]


def _cuts(sizes: np.ndarray) -> np.ndarray:
    """Where to cut a row of things so that each part has about :data:`CHARACTERS` in all."""
    part = np.cumsum(sizes) // CHARACTERS
    return np.flatnonzero(part[1:] != part[:-1]) + 1


def shingle_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, 40 bits each and sorted, one line after another, and where each begins.

    The last start is the end of all. Few lines are hashed at once, as that takes many times their size.
    """
    cuts = [0, *_cuts(np.fromiter(map(len, lines), np.int64, len(lines))).tolist(), len(lines)]
    sets = []
    for x, y in zip(cuts, cuts[1:], strict=False):
        hashes, line = shingles(lines[x:y])
        keys = np.sort((line + x).astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
        sets.append(keys[np.r_[True, keys[1:] != keys[:-1]]])
    keys = np.concatenate(sets)
    starts = np.searchsorted(keys, np.arange(len(lines) + 1).astype(np.uint64) << np.uint64(40))
    keys &= np.uint64(2**40 - 1)
    return keys, starts


def band_keys(lines: list[str]) -> np.ndarray:
    """MinHash band keys, one row of :data:`BANDS` per line.

    One hash per shingle: its high bits choose one of the signature's places, its low
    bits compete for the minimum there. An empty place copies that of another place,
    chosen by a fixed rule, so that two lines' places agree as often as their sets.
    """
    width = ROWS * BANDS
    hashes, line = shingles(lines)
    signature = np.full(len(lines) * width, 2**32 - 1, np.uint64)
    place = ((hashes >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
    np.minimum.at(signature, line * width + place.astype(np.int64), hashes & np.uint64(2**32 - 1))
    signature = signature.reshape(-1, width)
    empty = signature == 2**32 - 1
    filled, step = signature.copy(), 1
    row, to = np.nonzero(empty)
    while len(row):
        source = (mix(np.arange(width, dtype=np.uint64) + np.uint64(step * width)) % np.uint64(width)).astype(np.int64)[to]
        use = ~empty[row, source]
        filled[row[use], to[use]] = signature[row[use], source[use]] + np.uint64(step << 32)
        row, to, step = row[~use], to[~use], step + 1
    keys = (filled.reshape(-1, BANDS, ROWS) * odd_numbers(ROWS, 1)).sum(2, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _candidates(given: DataFrame) -> DataFrame:
    """Links ``a, b`` between identities of lines that share a band."""
    n = blocks.bucket_count(given, "text", 8_000_000)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches, most=SLICE):
            lines = Lines(batch.column(1).to_pylist())
            ids, at = np.unique(lines.ids, return_index=True)
            long = np.fromiter((len(lines.lines[k]) >= SHINGLE for k in at.tolist()), bool, len(at))
            ids, at = ids[long], at[long]
            keys, size = [np.empty((0, BANDS), np.uint64)], 0
            part: list[str] = []
            for k in at.tolist():
                part.append(lines.lines[k])
                size += len(part[-1])
                if size > CHARACTERS:
                    keys.append(band_keys(part))
                    part, size = [], 0
            if part:
                keys.append(band_keys(part))
            key = np.concatenate(keys).ravel()
            yield blocks.deal(key % np.uint64(n), key=(key >> np.uint64(32)).astype(np.uint32), id=np.repeat(ids, BANDS))

    def meet(table: pa.Table) -> pa.Table:
        key, ids = blocks.gather(table, "key", np.uint32), blocks.gather(table, "id", np.uint64)
        order = np.lexsort((ids, key))
        key, ids = key[order], ids[order]
        same = np.flatnonzero((key[1:] == key[:-1]) & (ids[1:] != ids[:-1]))
        a, b = forest(ids[same].view(np.int64), ids[same + 1].view(np.int64))
        return pa.table({"a": a, "b": b})

    return given.mapInArrow(bands, "bucket int, key binary, id binary").groupBy("bucket").applyInArrow(meet, "a long, b long")


def _sharing(values: np.ndarray, starts: np.ndarray, own: int, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each set, and the later ones (or those after the first ``own``) that may be similar to it.

    Two similar sets share one of the few rarest values that either has: all but the share
    ``similarity`` of its values, and one more. Sets that share none are not returned.
    """
    n = len(starts)
    sizes = np.diff(np.r_[starts, len(values)])
    line = np.repeat(np.arange(n), sizes)
    _, value, count = np.unique(values, return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    # Sorting by line first leaves every set in its place.
    rare = np.sort(line * len(count) + rarity[value]) - line * len(count)
    few = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    kept = np.arange(len(values)) - starts[line] < few[line]
    held = np.sort(rare[kept] * n + line[kept])
    line = held % n
    begin = np.searchsorted(held, held - line + own) if own < n else np.arange(1, len(held) + 1)
    end = np.searchsorted(held, held - line + n)
    use = np.flatnonzero((line < own) & (begin < end))
    use = use[np.argsort(line[use], kind="stable")]
    edges = np.flatnonzero(np.r_[True, line[use][1:] != line[use][:-1], True]) if len(use) else np.empty(0, np.int64)
    begin, end = begin[use].tolist(), end[use].tolist()
    for x, y in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        yield int(line[use[x]]), np.concatenate([line[a:b] for a, b in zip(begin[x:y], end[x:y], strict=True)])


def similar(values: np.ndarray, starts: np.ndarray, own: int, component: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all pairs of sets with a Jaccard similarity of ``similarity`` or more.

    ``values`` holds the sets one after another, each sorted, beginning at ``starts``.
    Pairs are formed within the sets, or between the first ``own`` and the others if
    there are others. Sets with equal numbers in ``component`` are known to be joined, and
    a set is compared with those not joined to it yet that share a rare value with it.
    """
    component = component.copy()
    sizes = np.diff(np.r_[starts, len(values)])
    for i, near in _sharing(values, starts, own, similarity):
        near = np.unique(near[component[near] != component[i]])
        mine = values[starts[i] : starts[i] + sizes[i]]
        for part in np.split(near, _cuts(sizes[near])):
            part = part[component[part] != component[i]]
            if not len(part):
                continue
            size = sizes[part]
            ends = np.cumsum(size)
            rest = values[np.repeat(starts[part] - ends + size, size) + np.arange(ends[-1])]
            hit = mine[np.minimum(np.searchsorted(mine, rest), len(mine) - 1)] == rest
            shared = np.add.reduceat(hit, ends - size, dtype=np.int64)
            for j in part[shared >= similarity * (size + sizes[i] - shared)].tolist():
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    yield i, j


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the lines of each tile pair in ``table``, from each line to its smallest."""
    table = table.sort_by([(c, "ascending") for c in ("component", "i", "j", "part", "id")])
    columns = [table[c].to_numpy() for c in ("component", "i", "j")]
    part, ids, root = (table[c].to_numpy() for c in ("part", "id", "root"))
    keys, starts = shingle_sets(table["text"].to_pylist())
    edges = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0), True]).tolist()
    a, b = [], []
    for x, y in zip(edges, edges[1:], strict=False):
        own = int((part[x:y] == part[x]).sum())
        if columns[1][x] != columns[2][x] and own == y - x:
            continue
        for i, j in similar(keys[starts[x] : starts[y]], starts[x:y] - starts[x], own, root[x:y], similarity):
            a.append(root[x + i])
            b.append(root[x + j])
    a, b = forest(np.array(a, np.int64), np.array(b, np.int64))
    return pa.table({"a": a, "b": b})


def _verified(given: DataFrame, lines: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Links between identities with similar lines, within the components of ``candidates``.

    A component of many lines is dealt to tiles. The lines of each tile are compared and
    joined first, then those of every pair of its tiles; so no comparison holds more than
    two tiles, and two tiles of lines that are all alike add one link.
    """
    wanted = (
        lines.join(candidates.withColumnRenamed("node", "id"), "id")
        .groupBy("id", "component")
        .agg(F.min(F.struct("doc_id", "line")).alias("at"))
        .groupBy("at.doc_id")
        .agg(F.collect_list(F.struct("at.line", "id", "component")).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches, most=SLICE):
            found = Lines(batch.column(1).to_pylist())
            asked = [{w["id"]: w["component"] for w in row} for row in batch.column(2).to_pylist()]
            rows = {}
            for owner, own, line in zip(found.owner.tolist(), found.ids.view(np.int64).tolist(), found.lines, strict=True):
                if own in asked[owner]:
                    rows[own] = (asked[owner][own], own, line)
            component, ids, texts = zip(*rows.values(), strict=True) if rows else ((), (), ())
            columns = [pa.array(component, pa.int64()), pa.array(ids, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["component", "id", "text"])

    texts = settled(given.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(fetch, "component long, id long, text string"))
    tiles = settled(candidates.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n")))
    compared = tiles.agg(F.sum(F.col("tiles") * F.col("n"))).first()[0] or 0
    partitions = int(given.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, compared // 5_000 + 1)
    part = F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("part")
    placed = texts.join(tiles, "component").select("component", "id", "text", "tiles", part)

    def compare(paired: DataFrame) -> DataFrame:
        dealt = paired.withColumn("bucket", F.pmod(F.xxhash64("component", "i", "j"), F.lit(buckets)))
        # A fixed number of partitions: these rows are few but take long, so Spark must not merge them by size.
        return dealt.repartition(partitions, "bucket").groupBy("bucket").applyInArrow(lambda t: _compare(t, similarity), "a long, b long")

    columns = ["component", "id", "text", "part"]
    within = settled(compare(placed.select(*columns, F.col("part").alias("i"), F.col("part").alias("j"), F.col("id").alias("root"))))
    many = placed.where("tiles > 1").join(within.toDF("id", "smallest"), "id", "left")
    others = F.explode(F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: k != F.col("part"))).alias("other")
    paired = many.select(*columns, F.coalesce("smallest", "id").alias("root"), others)
    across = compare(paired.select(*columns, "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    return within.unionAll(across)


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``removed``: the numbers of its lines that repeat another line.

    Of each group of lines the one with the smallest ``doc_id``, then line number stays.
    """
    checkpoint_dir(docs.sparkSession)
    blocks.small_batches(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches, most=SLICE):
            found = Lines(batch.column(1).to_pylist())
            columns = [pa.array(found.ids.view(np.int64)), pa.array(batch.column(0).to_numpy()[found.owner]), pa.array(found.place)]
            yield pa.record_batch(columns, names=["id", "doc_id", "line"])

    lines = given.mapInArrow(listed, "id long, doc_id long, line int").checkpoint()
    candidates = connected(_candidates(given))
    groups = connected(_verified(given, lines, candidates, similarity))
    grouped = lines.join(groups.withColumnRenamed("node", "id"), "id", "left").select(F.coalesce("component", "id").alias("key"), "doc_id", "line")
    first = settled(grouped.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    again = grouped.join(first, "key").where(F.struct("doc_id", "line") != F.col("first"))
    return again.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, counts: bool = True) -> DataFrame:
    """``docs`` with ``text`` without repeated lines, and with ``counts`` ``n_lines`` and ``n_removed``.

    Lines are the parts between line feeds, compared in lower case with white space runs
    as one space. Blank ones always stay. Lines group over links of a Jaccard similarity
    of ``similarity`` or more between their sets of 8-character shingles, and shorter
    lines if they are equal; one line of a group stays.

    A null text has no lines and stays null. Rows that repeat a ``doc_id`` count as one
    document, and rows without one are neither compared nor changed. All columns stay;
    ``counts`` replaces columns of the same names. An empty table gives no rows.
    """
    removed = repeated_lines(docs, similarity).toDF("_line_doc", "_line_gone")
    split = F.split("text", "\n")
    left = F.array_join(F.filter(split, lambda x, i: ~F.array_contains("_line_gone", i)), "\n")
    marked = docs.join(removed, F.col("doc_id").cast("long") == F.col("_line_doc"), "left")
    changed = {"text": F.when(F.col("_line_gone").isNull(), F.col("text")).otherwise(left)}
    if counts:
        changed["n_lines"] = F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long")
        changed["n_removed"] = F.coalesce(F.size("_line_gone"), F.lit(0)).cast("long")
    return marked.withColumns(changed).drop("_line_doc", "_line_gone")
