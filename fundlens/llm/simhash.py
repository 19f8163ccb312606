"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared exactly, with exclusive-or and bit counts on numpy tiles. A
tile holds the fingerprints with the same number of set bits in each of four 16-bit
parts. Two fingerprints that differ in r bits have counts that differ by r in total at
most, so tile pairs further apart are skipped without losing a link; about one pair in
forty is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks
from fundlens.llm.components import connected, forest
from fundlens.session import checkpoint_dir

PARTS = 4
_PLACES = 17 ** np.arange(PARTS)  # a part has 0 to 16 set bits


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the XXH64 (seed 42) of a text's word shingles; 0 without words.

    ASCII capitals are lowered; a text with fewer words than a shingle is one shingle.
    A bit is set if it is set in over half of the shingles, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist(), strict=False)] or [digest(joined, 42)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _counts(bits: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit part."""
    return np.bitwise_count(bits.view(np.uint16).reshape(-1, PARTS)).astype(np.int64)


def _close(home: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of at most ``radius`` bits between two arrays, compared in blocks."""
    for i in range(0, len(home), 512):
        for j in range(0, len(others), 4096):
            a, b = home[i : i + 512], others[j : j + 4096]
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            if len(x):
                yield a[x], b[y]


def near_links(bits: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``radius`` bits of each other.

    ``bits`` has one column of distinct fingerprints. Each goes to its own tile and to
    half of the tiles near it, so every near pair of tiles meets once. Of the links
    found, only enough to keep their components are returned. How many fingerprints can
    lie within a few bits of one is fixed, so near copies cannot fill a tile without end.
    """
    near = np.array([d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius])
    near = near[near @ _PLACES[::-1] >= 0]  # of each pair of opposite steps one, and the tile itself
    n = max(64, int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            counts = _counts(own)
            tiles, values = [], []
            for step in near:
                to = counts + step
                fits = ((to >= 0) & (to <= 16)).all(1)
                tiles.append((to[fits] @ _PLACES).astype(np.int32))
                values.append(own[fits])
            tile = np.concatenate(tiles)
            yield blocks.deal(tile.astype(np.int64) * 2_654_435_761 % 2**32 % n, tile=tile, bits=np.concatenate(values))

    def compare(table: pa.Table) -> pa.Table:
        tile, own = blocks.gather(table, "tile", np.int32), blocks.gather(table, "bits", np.uint64)
        home = _counts(own) @ _PLACES == tile
        order = np.lexsort((~home, tile))
        tile, own, home = tile[order], own[order], home[order]
        starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
        ends = np.r_[starts[1:], len(tile)]
        residents = np.add.reduceat(home.astype(np.int64), starts)
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for start, end, here in zip(starts.tolist(), ends.tolist(), residents.tolist(), strict=True):
            if here and end - start > 1:
                for x, y in _close(own[start : start + here], own[start:end], radius):
                    if (other := x != y).any():
                        x, y = forest(x[other].view(np.int64), y[other].view(np.int64))
                        a.append(x.view(np.uint64))
                        b.append(y.view(np.uint64))
        x, y = forest(np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64))
        return pa.table({"a": x, "b": y})

    dealt = bits.mapInArrow(spread, "bucket int, tile binary, bits binary")
    return dealt.groupBy("bucket").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Fingerprints with at most ``radius`` differing bits link their documents;
    ``component_id`` is the smallest ``doc_id`` that links reach. Null and empty texts
    have fingerprint 0 and link like any other. Repeated rows give repeated results. A
    row without ``doc_id`` has a fingerprint but neither links nor a component. Other
    columns are ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    blocks.small_batches(docs.sparkSession)
    own = fingerprints(docs, shingle).checkpoint()
    first = own.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected(near_links(first.select("bits"), radius))
    linked = first.join(groups, first["bits"] == groups["node"], "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(smallest, "component").select("bits", "component_id")
    return own.join(found, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest ``doc_id``.

    All columns stay. Of rows that repeat this ``doc_id`` one stays; rows without
    ``doc_id`` all stay.
    """
    groups = near_duplicates(docs, shingle, radius)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionAll(docs.where("doc_id is null"))
