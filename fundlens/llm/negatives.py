"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

A vector's two halves are each assigned to the nearest word of a codebook, and the pair
of words is its cell. For a query, each word bounds what a half can add to the inner
product: the query with the word, and the word's radius on top. A heap visits the cells
by the sum of their two bounds, largest first, and stops once no cell left can change the
answer. Vectors are dealt to indexes of bounded size; every block of queries meets every
index in a task of its own, and their few best rows are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import small_batches
from fundlens.session import settled

#: Code words per half, rows per index, queries per task and rows scored between two looks at the bounds.
WORDS = 16
INDEX_ROWS = 65_536
BLOCK = 256
STEP = 2_048
#: Components per index (16 MB); indexes of long vectors have fewer rows.
INDEX_SIZE = 2**22
#: A copy of every index goes to each block of queries. Once there are this many pairs of an
#: index and a block, blocks grow up to so many queries instead of becoming more.
PAIRS = 32
LARGEST_BLOCK = 4_096

_INDEX = "shard int, ids binary, labels binary, queried binary, codes binary, vectors binary"
_FOUND = "query long, positive long, positive_score long, other long, score long"


def codebook(x: np.ndarray, words: int = WORDS, rounds: int = 10) -> np.ndarray:
    """Centres of ``words`` clusters of the rows of ``x``, by k-means."""
    rng = np.random.default_rng(0)
    centres = x[rng.choice(len(x), words, replace=len(x) < words)] if len(x) else np.zeros((words, x.shape[1]))
    for _ in range(rounds if len(x) else 0):
        near = nearest(x, centres)
        counts = np.bincount(near, minlength=words)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], x[rng.choice(len(x), words)])
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The closest centre of each row."""
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Vectors sorted by cell, with the codebooks and each word's radius."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    books: tuple[np.ndarray, np.ndarray]

    def __post_init__(self) -> None:
        half = self.books[0].shape[1]
        self.halves = (slice(0, half), slice(half, None))
        order = np.lexsort((self.ids, self.codes))
        self.ids, self.labels, self.codes = self.ids[order], self.labels[order], self.codes[order]
        largest = float(np.abs(self.vectors).max(initial=0))
        exact = np.float32 if self.vectors.shape[1] * largest**2 < 2**24 else np.float64
        self.vectors = self.vectors[order].astype(exact)
        self.starts = np.searchsorted(self.codes, np.arange(WORDS**2 + 1))
        self.radius = []
        for book, part, word in zip(self.books, self.halves, divmod(self.codes, WORDS), strict=True):
            away = np.sqrt(((self.vectors[:, part] - book[word]) ** 2).sum(1))
            radius = np.full(WORDS, -np.inf)
            np.maximum.at(radius, word, away)
            self.radius.append(radius)

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """Ids, labels and scores of ever more rows, and the highest score that a row not seen yet may have."""
        bounds, orders = [], []
        for book, part, radius in zip(self.books, self.halves, self.radius, strict=True):
            bound = book @ query[part] + np.linalg.norm(query[part]) * radius
            bound += 1e-9 * np.abs(np.where(np.isfinite(bound), bound, 0)) + 1e-3  # more than rounding can take away
            order = np.argsort(-bound, kind="stable")[: int(np.isfinite(bound).sum())]
            bounds.append(bound[order].tolist())
            orders.append(order.tolist())
        if not orders[0]:
            return
        (first, second), query = bounds, query.astype(self.vectors.dtype)
        heap, cells, scores, rows = [(-first[0] - second[0], 0, 0)], [], [], 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = orders[0][i] * WORDS + orders[1][j]
            a, b = self.starts[cell], self.starts[cell + 1]
            if a < b:
                cells.append(slice(a, b))
                scores.append(self.vectors[a:b] @ query)
                rows += b - a
            if cells and (rows >= STEP or not heap):
                ids, labels = (np.concatenate([x[c] for c in cells]) for x in (self.ids, self.labels))
                yield ids, labels, np.concatenate(scores).astype(np.int64), -heap[0][0] if heap else -np.inf
                cells, scores, rows = [], [], 0


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores, ties by smaller id."""
    if len(ids) > 8 * n:
        enough = scores >= np.partition(scores, -n)[-n]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:n]
    return ids[order], scores[order]


def positives_of(index: MultiIndex, me: int, label: int, query: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` other rows of the query's label."""
    top = np.empty(0, np.int64), np.empty(0, np.int64)
    for ids, labels, scores, limit in index.visit(query):
        own = (labels == label) & (ids != me)
        top = best(np.r_[top[0], ids[own]], np.r_[top[1], scores[own]], n)
        if len(top[0]) == n and limit < top[1][-1]:
            break
    return top


def negatives_of(index: MultiIndex, label: int, query: np.ndarray, positives: np.ndarray, n: int, window: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per positive score, the first ``n`` rows of other labels that score within ``window`` percent of it."""
    low, high = (-(-window[0] * positives // 100), window[1] * positives // 100)
    tops = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(positives)
    open_ = [k for k in range(len(positives)) if low[k] <= high[k]]
    for ids, labels, scores, limit in index.visit(query):
        if not open_:
            break
        other = (labels != label) & (scores >= low[open_].min()) & (scores <= high[open_].max())
        ids, scores = ids[other], scores[other]
        for k in open_:
            inside = (scores >= low[k]) & (scores <= high[k])
            tops[k] = best(np.r_[tops[k][0], ids[inside]], np.r_[tops[k][1], scores[inside]], n)
        open_ = [k for k in open_ if limit >= (tops[k][1][-1] if len(tops[k][0]) == n else low[k])]
    return tops


def index_count(rows: int, width: int) -> int:
    """Indexes for ``rows`` vectors of ``width`` components."""
    return math.ceil(max(1, rows) / max(1, min(INDEX_ROWS, INDEX_SIZE // width)))


def block_count(queries: int, indexes: int) -> int:
    """Blocks for ``queries`` that each meet all ``indexes``."""
    return math.ceil(max(1, queries) / min(LARGEST_BLOCK, max(BLOCK, math.ceil(queries * indexes / PAIRS))))


def _pack(table: pa.Table, books: tuple[np.ndarray, np.ndarray], width: int, scale: float) -> pa.Table:
    """One row with the vectors of a shard, each id once."""
    lists = table["embedding"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    x = np.zeros((len(table), width))
    x[np.repeat(np.arange(len(x)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy().astype(float)
    x = np.floor(scale * x)
    if width * np.abs(x).max(initial=0) ** 2 >= 2**53:
        raise ValueError("vectors are too large for exact inner products")
    ids, labels, queried = (table[c].to_numpy() for c in ("vec_id", "label", "queried"))
    order = np.lexsort((*x.T[::-1], labels, ids))
    order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    x, half = x[order], width // 2
    codes = nearest(x[:, :half], books[0]) * WORDS + nearest(x[:, half:], books[1])
    arrays = [ids[order].astype(np.int64), labels[order].astype(np.int64), queried[order].astype(np.bool_), codes.astype(np.int64), x.astype(np.int32)]
    return pa.table([table["shard"][:1], *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=[c.split()[0] for c in _INDEX.split(", ")])


def _search(index: DataFrame, queries: DataFrame, shards: int, blocks: int, books: tuple[np.ndarray, np.ndarray], width: int, answer: Callable[[MultiIndex, dict, np.ndarray], list[tuple]]) -> DataFrame:
    """Rows of ``answer`` for every query and index; each pair of a block and an index is one task's group."""

    def run(asked: pa.Table, packed: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        for p in packed.to_pylist():
            ids, labels, codes = (np.frombuffer(p[c], np.int64) for c in ("ids", "labels", "codes"))
            found = MultiIndex(ids, labels, np.frombuffer(p["vectors"], np.int32).reshape(-1, width), codes, books)
            for q in asked.to_pylist():
                rows += answer(found, q, np.frombuffer(q["vector"], np.float64))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    held = index.withColumn("block", every(blocks))
    return asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(run, _FOUND)


def hard_negatives(
    vectors: DataFrame, queried: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256.0, sample: int = 10_000
) -> DataFrame:
    """For rows of ``vectors`` where ``queried`` holds: rows of other labels that score close below their positives.

    A component counts as ``floor(scale * component)``, and two rows score by the inner
    product of those. A query's positives are the ``positives`` highest rows of its label.
    For each, the ``negatives`` highest rows of other labels whose score is between the
    two ``window`` percentages of the positive's are returned, by ``rank``. Ties go by
    smaller ``vec_id``. The result is exact; the codebooks, learned from ``sample`` rows,
    only decide how soon a search can stop.

    Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part. Of rows that repeat a ``vec_id`` one counts, that with the smallest label,
    then vector. Shorter vectors are filled up with zeros. Other columns don't matter; an
    empty table gives no rows. Vectors whose inner products could pass 2**53 raise an error.
    """
    small_batches(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    given = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(queried, F.lit(False)).alias("queried"))
    given = given.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    size = given.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"), F.count(F.when(F.col("queried"), 1)).alias("queries")).first()
    width = max(2, size["width"] or 0)
    shards = index_count(size["n"], width)
    blocks = block_count(size["queries"], shards)
    learn = np.zeros((min(sample, size["n"]), width))
    for k, r in enumerate(given.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(sample).collect()):
        learn[k, : len(r["embedding"])] = r["embedding"]
    learn = np.floor(scale * learn)
    books = codebook(learn[:, : width // 2]), codebook(learn[:, width // 2 :])

    dealt = given.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = settled(dealt.groupBy("shard").applyInArrow(lambda t: _pack(t, books, width, scale), _INDEX))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                chosen = np.frombuffer(p["queried"], np.bool_)
                ids, labels = (np.frombuffer(p[c], np.int64)[chosen] for c in ("ids", "labels"))
                rows = [x.tobytes() for x in np.frombuffer(p["vectors"], np.int32).reshape(-1, width)[chosen].astype(np.float64)]
                yield pa.record_batch([pa.array(ids), pa.array(labels), pa.array(rows, pa.binary())], names=["query", "label", "vector"])

    queries = index.mapInArrow(pick, "query long, label long, vector binary")

    def near(found: MultiIndex, q: dict, vector: np.ndarray) -> list[tuple]:
        top = positives_of(found, q["query"], q["label"], vector, positives)
        return [(q["query"], None, None, i, s) for i, s in zip(*(x.tolist() for x in top), strict=True)]

    def below(found: MultiIndex, q: dict, vector: np.ndarray) -> list[tuple]:
        scores = np.array([-p["score"] for p in q["top"]], np.int64)
        tops = negatives_of(found, q["label"], vector, scores, negatives, window)
        return [(q["query"], p["other"], -p["score"], i, s) for p, top in zip(q["top"], tops, strict=True) for i, s in zip(*(x.tolist() for x in top), strict=True)]

    first = lambda n: F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("score"), "other"))), 1, n).alias("top")
    chosen = settled(_search(index, queries, shards, blocks, books, width, near).groupBy("query").agg(first(positives)).join(queries, "query"))
    found = _search(index, chosen, shards, blocks, books, width, below).groupBy("query", "positive", "positive_score").agg(first(negatives))
    return found.select("query", "positive", "positive_score", F.posexplode("top").alias("place", "found")).select(
        F.col("query").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("found.other").alias("negative_id"),
        "positive_score",
        (-F.col("found.score")).alias("negative_score"),
    )
