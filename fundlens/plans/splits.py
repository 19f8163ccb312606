"""Share splits over the stored prices.

The prices of days before a split are stored on the old share basis, and incremental loads
never touch them again. Applying a split rewrites the table once; the ``applied_splits``
table in the store keeps a record, so that no split is ever applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.exprs import nan_to_null, round_half_away
from fundlens.sources.tables import append_rows, complete_versions, new_version, replace_table, scan_table

NAME = "applied_splits"
_PRICES = ("open", "high", "low", "close")


def rebased_prices(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """``prices`` on the share basis after ``splits`` (``ticker``, ``split_date``, ``ratio`` new shares per old one).

    Prices are divided, and volumes multiplied, by the ratios of the ticker's splits dated
    after the day. Volumes are rounded to whole shares. Every row stays, NaN reads as NULL.
    """
    # A ticker splits a handful of times in its history.
    per_ticker = splits.groupBy("ticker").agg(F.collect_list(F.struct("split_date", "ratio")).alias("_splits"))
    product = lambda later: F.aggregate(later, F.lit(1.0), lambda acc, s: acc * s["ratio"])
    factor: Column = F.coalesce(product(F.filter("_splits", lambda s: s["split_date"] > F.col("trade_date"))), F.lit(1.0))
    known = prices.select("ticker", "trade_date", *map(nan_to_null, _PRICES), "volume")
    placed = known.join(per_ticker, "ticker", "left").withColumn("_factor", factor)
    volume = F.when(F.col("_factor") == 1, F.col("volume")).otherwise(round_half_away(F.col("volume") * F.col("_factor")).cast("long"))
    return placed.select("ticker", "trade_date", *[(F.col(c) / F.col("_factor")).alias(c) for c in _PRICES], volume.alias("volume"))


def apply_share_splits(spark: SparkSession, store: str, splits: DataFrame) -> DataFrame:
    """Bring the stored prices onto the share basis after ``splits`` and return them.

    Splits applied earlier are passed over, so running it again changes nothing, and a split
    that is added later changes only the rows before it. A ratio that is not above zero is an
    error. Readers see the old table or the new one in full.

    The record names the version of the price table that a split went into, and is written
    first. It counts once that version is complete: a run that stops in between leaves
    neither a split without its record nor a record without its split.
    """
    given = splits.where("ticker is not null and split_date is not null").select("ticker", "split_date", F.col("ratio").cast("double")).distinct()
    if not given.where("ratio is null or isnan(ratio) or ratio <= 0").isEmpty():
        raise ValueError("a split's ratio must be above zero")
    complete = [os.path.basename(v) for v in complete_versions(spark, store, "stored_prices")]
    applied = scan_table(spark, store, NAME, missing_ok=True).where(F.col("version").isin(complete))
    due = given.join(applied, ["ticker", "split_date"], "left_anti").checkpoint(eager=True)
    if not due.isEmpty():
        stored = scan_table(spark, store, "stored_prices")
        version = new_version(spark, store, "stored_prices")
        append_rows(due.withColumn("version", F.lit(os.path.basename(version))), store, NAME)
        replace_table(rebased_prices(stored, due), store, "stored_prices", read=stored, version=version)
    return scan_table(spark, store, "stored_prices")
