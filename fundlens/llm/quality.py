"""Quality scores by Bradley-Terry ranking.

Training compares documents in pairs, a preferred one with another: the chance that the
first wins is the logistic function of the difference of their scores, and scores are
linear in a text's statistics. The scores rank documents; a quantile of them, set by the
share of good documents, is the limit between keep and drop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks, labelled
from fundlens.session import settled

#: ASCII characters counted by kind, as shares of a text's characters without white space.
KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:'\"-()?",
    "shouts": "!",
    "bars": "|",
    "symbols": "#*$%&<>=+@^_~{}[]\\/",
}
LIMIT = 0.3
#: Statistics of a text with their square roots.
WIDTH = 2 * (len(KINDS) + 7)
#: Labelled documents per group, and documents of the other label that each is compared with.
GROUP = 4096
RIVALS = 8


def _kind_table() -> np.ndarray:
    table = np.zeros((256, len(KINDS)))
    for k, chars in enumerate(KINDS.values()):
        table[list(chars.encode()), k] = 1
    return table


_KIND = _kind_table()
_SPACE = [9, 10, 11, 12, 13, 32]


def statistics(text: str | None) -> list[float]:
    """Shares of character kinds, repeated words and lines, and sizes of a whole text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * (len(KINDS) + 7)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    solid = len(data) - counts[_SPACE].sum()
    lines = [x for x in data.split(b"\n") if x.strip()]
    again = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *(counts @ _KIND / solid).tolist(),
        again / len(words),
        1 - len(set(lines)) / len(lines),
        np.log(len(words)),
        solid / len(words) / 10,
        len(set(words)) / len(words),
        np.log(len(words) / len(lines)),
        1.0,
    ]


def features(texts: list[str | None]) -> np.ndarray:
    """Statistics and, as rare kinds matter from small shares on, their square roots."""
    x = np.array([statistics(t) for t in texts]).reshape(len(texts), len(KINDS) + 7)
    return np.c_[x, np.sqrt(x)]


@dataclass(frozen=True)
class Model:
    """A linear score, and the curve that puts its quantile at :data:`LIMIT`."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    quantile: float

    def rank(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) / self.scale @ self.weights

    def score(self, rank: np.ndarray) -> np.ndarray:
        """0 to 1; exactly :data:`LIMIT` at the quantile."""
        z = self.slope * (rank - self.quantile) + np.log(LIMIT / (1 - LIMIT))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _slopes(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the logistic loss, summed over the differences ``x``, side by side."""
    p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
    return np.c_[-x.T @ p, (x * (p * (1 - p))[:, None]).T @ x]


def _newton(slopes: Callable[[np.ndarray], np.ndarray], width: int, n: int, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss over ``n`` comparisons."""
    w = np.zeros(width)
    for _ in range(30):
        total = slopes(w) / n
        step = np.linalg.solve(total[:, 1:] + ridge * np.eye(width), total[:, 0] + ridge * w)
        w -= step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def bradley_terry(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights that minimise the logistic loss of ``better - worse``, by Newton's method."""
    x = better - worse
    return _newton(lambda w: _slopes(x, w), x.shape[1], len(x))


def _calibrated(centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, rank: np.ndarray, y: np.ndarray, n: np.ndarray, share: float) -> Model:
    """The model whose limit and curve follow from ``n`` documents of each ``rank`` and label ``y``."""
    order = np.argsort(rank, kind="stable")
    weight = (n * np.where(y == 1, share / n[y == 1].sum(), (1 - share) / n[y == 0].sum()))[order]
    quantile = np.interp(1 - share, np.cumsum(weight) - weight / 2, rank[order])
    slope, _ = labelled.platt(rank, y, share, n)
    return Model(centre, scale, weights, max(slope, 1e-3), float(quantile))


def _constant() -> Model:
    zero = np.zeros(WIDTH)
    return Model(zero, zero + 1, zero, 1.0, 0.0)


def train(pairs: list[tuple[str, int]], share: float, comparisons: int = 40_000) -> Model:
    """Fit on a few (text, label) pairs, label 1 preferred; ``share`` is its share in the corpus.

    Without texts of both labels every document scores :data:`LIMIT`.
    """
    x, y = features([t for t, _ in pairs]), np.array([label for _, label in pairs])
    if len(set(y.tolist())) < 2:
        return _constant()
    centre, scale = x.mean(0), x.std(0) + 1e-6
    z = (x - centre) / scale
    rng = np.random.default_rng(0)
    good, bad = (rng.choice(np.flatnonzero(y == label), comparisons) for label in (1, 0))
    weights = bradley_terry(z[good], z[bad])
    return _calibrated(centre, scale, weights, z @ weights, y, np.ones(len(y)), share)


def _matched(good: np.ndarray, bad: np.ndarray) -> Iterator[np.ndarray]:
    """Differences of every good row with :data:`RIVALS` bad ones, and of every bad row with as many good ones."""
    at = np.arange(max(len(good), len(bad)))
    for k in range(RIVALS if len(good) and len(bad) else 0):
        yield good[at % len(good)] - bad[(at + k) % len(bad)]


def _total(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``add`` over the good and bad rows of every group; each task sends one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for good, bad in zip(*(batch.column(c).to_pylist() for c in ("good", "bad")), strict=True):
                total = total + add(*(np.frombuffer(v).reshape(-1, WIDTH) for v in (good, bad)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return np.sum([np.frombuffer(r["total"]) for r in rows.mapInArrow(run, "total binary").collect()], axis=0)


def train_on(docs: DataFrame, labels: DataFrame, label: str) -> Model:
    """Fit on every document of ``docs`` that ``labels`` marks 0 or 1 in the column ``label``, 1 preferred.

    Documents are dealt to groups and compared within them. Weights, limit and curve come
    from sums and counts over all of them; ranks are counted to three decimals.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id is not null and y in (0, 1)").distinct()
    counts = {r["y"]: r["count"] for r in marked.groupBy("y").count().collect()}
    if len(counts) < 2:
        return _constant()
    share = counts[1] / sum(counts.values())
    groups = -(-sum(counts.values()) // GROUP)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches):
            x = features(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array([row.tobytes() for row in x], pa.binary())], names=["doc_id", "x"])

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("x", "ascending")])
        y, x = table["y"].to_numpy(), np.array(table["x"].to_pylist(), object)
        return pa.table({c: pa.array([b"".join(x[y == v])], pa.binary()) for c, v in (("good", 1), ("bad", 0))})

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    measured = texts.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x binary").join(marked, "doc_id")
    dealt = measured.select(F.xxhash64("doc_id").alias("id"), "y", "x").withColumn("group", F.pmod("id", F.lit(groups)))
    rows = settled(dealt.groupBy("group").applyInArrow(gather, "good binary, bad binary"))

    sizes = _total(rows, lambda good, bad: np.r_[len(good), len(bad), max(len(good), len(bad)) * RIVALS * (len(good) > 0) * (len(bad) > 0), good.sum(0) + bad.sum(0)].astype(float))
    if not np.ndim(sizes) or not sizes[2]:
        return _constant()
    n = sizes[0] + sizes[1]
    centre = sizes[3:] / n
    scale = np.sqrt(_total(rows, lambda good, bad: ((good - centre) ** 2).sum(0) + ((bad - centre) ** 2).sum(0)) / n) + 1e-6

    def slopes(w: np.ndarray) -> np.ndarray:
        add = lambda good, bad: sum((_slopes(x / scale, w) for x in _matched(good, bad)), np.zeros((WIDTH, WIDTH + 1)))
        return _total(rows, add).reshape(WIDTH, WIDTH + 1)

    weights = _newton(slopes, WIDTH, int(sizes[2]))

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for y, name in ((1, "good"), (0, "bad")):
                for data in batch.column(name).to_pylist():
                    x = (np.frombuffer(data).reshape(-1, WIDTH) - centre) / scale
                    rank, count = np.unique(np.round(x @ weights, 3), return_counts=True)
                    yield pa.record_batch([pa.array(rank), pa.array(np.full(len(rank), y)), pa.array(count)], names=["rank", "y", "n"])

    counted = rows.mapInArrow(ranks, "rank double, y long, n long").groupBy("rank", "y").agg(F.sum("n").alias("n")).orderBy("rank", "y").collect()
    rank, y, n = (np.array([r[c] for r in counted]) for c in ("rank", "y", "n"))
    return _calibrated(centre, scale, weights, rank, y, n, share)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from the quantile on) of every row's whole text.

    A null text counts as empty; repeated rows score alike, and a row without ``doc_id``
    is scored too. Other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches):
            scores = model.score(model.rank(features(batch.column(1).to_pylist())))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= LIMIT).cast("int"))
