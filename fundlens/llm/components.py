"""Connected components of links between integers, without gathering a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import settled


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that it reaches over links ``a - b``.

    The same components with fewer links than nodes; the smallest nodes have none.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while np.any((left := label[i]) != (right := label[j])):
        low = np.minimum(left, right)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        while np.any((up := label[label]) != label):
            label = up
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by its forest, and those of all batches so far when they double."""
    a = b = np.empty(0, np.int64)
    kept = 0
    for batch in batches:
        a = np.concatenate([a, batch.column(0).to_numpy()])
        b = np.concatenate([b, batch.column(1).to_numpy()])
        if len(a) > 2 * kept + 100_000:
            a, b = forest(a, b)
            kept = len(a)
        if kept > 2_000_000:
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
            a = b = np.empty(0, np.int64)
            kept = 0
    a, b = forest(a, b)
    yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two integer columns; rows with a null or with two equal ends are
    ignored. Each task first thins its own links. Then every node's neighbours are
    linked to the smallest among them, larger ones first and smaller ones next, until
    nothing changes; a chain of n links takes about log n steps. Every step is a
    grouped minimum and an equi-join, so no component gathers in one task, and each
    is written to the shared checkpoint folder.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    edges = links.select(a.alias("a"), b.alias("b")).where("a != b").mapInArrow(_thin, "a long, b long")
    edges = settled(edges)
    last = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
        if state == last or not state[0]:
            break
        last = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(smaller.unionAll(low.toDF("a", "b")).distinct())
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").unionAll(roots)
