"""Issuer groups: filers linked through shared tickers.

Filers and tickers form a bipartite graph (one edge per directory row). Groups
are its connected components, labelled with the smallest filer id. Every step
lowers each filer's label to the smallest one among the filers it shares a
ticker with, and then to that filer's own label, so labels travel twice as far
with each step and long chains need few. Steps are grouped minimums and
equi-joins, so no component gathers in one task, and each step's labels are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import settled


def issuer_groups(directory: DataFrame) -> DataFrame:
    """One row per filer: ``group_id`` (smallest filer id of its component) and ``group_size``.

    Runs until no label changes, however long the longest chain is.
    """
    edges = (
        directory.where(F.col("cik_str").isNotNull() & F.col("ticker").isNotNull())
        .select(F.col("cik_str").alias("cik"), "ticker")
        .distinct()
    )
    edges = settled(edges)
    labels = edges.select("cik").distinct().withColumn("label", F.col("cik"))
    changed = True
    while changed:
        shared = edges.join(labels, "cik").groupBy("ticker").agg(F.min("label").alias("near"))
        near = edges.join(shared, "ticker").groupBy("cik").agg(F.min("near").alias("near"))
        of_label = labels.toDF("near", "further")
        lowered = labels.join(near, "cik").join(of_label, "near").select("cik", F.col("label").alias("before"), F.least("near", "further").alias("label"))
        lowered = settled(lowered)
        changed = not lowered.where("label < before").isEmpty()
        labels = lowered.select("cik", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("cik", F.col("label").alias("group_id"), "group_size")
