"""A small stored index of each ticker's latest stored trading day.

The index lists the files of stored prices that it covers. Bringing it up to date reads
only the files added since, whoever added them; so a run that stopped between its append
and the index, or a backfill that knows nothing of it, is caught up by the next reader.
If a covered file is gone, the stored prices were replaced, and all of them are read.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.sources.tables import data_files, replace_table, scan_table

NAME = "price_watermarks"


def price_watermark_index(spark: SparkSession, store: str) -> DataFrame:
    """``ticker`` and ``last_date`` of every ticker with stored prices, after bringing the index up to date."""
    index = scan_table(spark, store, NAME, missing_ok=True)
    files = {unquote(f) for f in scan_table(spark, store, "stored_prices", missing_ok=True).inputFiles()}
    covered = {r["covered_file"] for r in index.where("ticker is null").collect()}
    marks = index.where("ticker is not null").select("ticker", "last_date")
    if not covered <= files:
        marks, covered = marks.limit(0), set()
    new = sorted(files - covered)
    if not new and data_files(index):
        return marks
    if new:
        added = spark.read.schema(schemas.STORED_PRICES).parquet(*new).select("ticker", F.col("trade_date").alias("last_date"))
        marks = marks.unionByName(added).where("ticker is not null").groupBy("ticker").agg(F.max("last_date").alias("last_date"))
    listed = spark.createDataFrame([(None, None, f) for f in sorted(files)], schemas.PRICE_WATERMARKS)
    replace_table(marks.withColumn("covered_file", F.lit(None).cast("string")).unionByName(listed), store, NAME, read=index)
    return scan_table(spark, store, NAME).where("ticker is not null").select("ticker", "last_date")
