"""Bounded samples of labelled documents for training, and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[tuple[str, int]], float]:
    """At most ``most`` (text, label) pairs of each label, and the share of label 1 among all.

    The pairs are those whose document id hashes lowest, so runs and scales agree.
    Rows without an id, text or label are left out.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where("doc_id is not null and _label in (0, 1)").distinct()
    counts = {r["_label"]: r["count"] for r in marked.groupBy("_label").count().collect()}
    texts = docs.select("doc_id", "text").where("text is not null")
    pairs: list[tuple[str, int]] = []
    for value in (0, 1):
        chosen = marked.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most)
        pairs += [(r["text"], value) for r in rows.collect()]
    return pairs, counts.get(1, 0) / max(1, sum(counts.values()))


def platt(margins: np.ndarray, labels: np.ndarray, share: float, counts: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the probability of label 1.

    ``share`` is the share of label 1 where the scores will be used. Each margin counts
    once, or as often as ``counts`` says.
    """
    ones = np.average(labels, weights=counts)
    weight = np.where(labels == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9))
    weight = weight / len(labels) if counts is None else weight * counts / counts.sum()
    x = np.stack([margins, np.ones(len(margins))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + 1e-3 * w * [1, 0]
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(hessian, gradient)
        w -= step / max(1, np.abs(step).max() / 5)
    return float(w[0]), float(w[1])
