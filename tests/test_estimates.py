"""Estimated counts against exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlens import jobs


def test_distinct_tags_are_close(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/fact_entries.parquet")
    exact = {r["cik"]: (r["n"], r["tags"]) for r in facts.groupBy("cik").agg(F.count("*").alias("n"), F.countDistinct("taxonomy", "tag").alias("tags")).collect()}
    found = {r["cik"]: (r["n_entries"], r["approx_tags"]) for r in jobs.approx_distinct_tags(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for cik, (n, tags) in exact.items():
        assert found[cik][0] == n
        assert abs(found[cik][1] - tags) <= max(1, 0.1 * tags)
