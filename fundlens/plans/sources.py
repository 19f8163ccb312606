"""The whole scheduled refresh: from requests to the remote sources to stored rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import DateLike
from fundlens.operators import normalize as norm
from fundlens.plans.refresh import Inputs, fact_batch, price_batch
from fundlens.plans.watermarks import price_watermark_index
from fundlens.session import checkpoint_dir
from fundlens.sources import responses as res
from fundlens.sources.fetch import fetch_requests
from fundlens.sources.tables import append_rows, data_files, replace_table, scan_table, table_path


@dataclass
class SourceRun:
    """Rows landed and appended per ticker and dataset, and the requests that brought none."""

    report: DataFrame
    unanswered: DataFrame


def _counts(universe: DataFrame, resolved: DataFrame, bars: DataFrame, facts: DataFrame, prices: DataFrame, financials: DataFrame) -> DataFrame:
    """``n_landed`` and ``n_new`` per requested ticker and dataset; tickers of one filer count its document each."""
    count = lambda df, key, name: df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias(name))
    tickers = norm.universe_tickers(universe).join(resolved.select("ticker", "cik"), "ticker", "left")
    parts = []
    for dataset, landed, key, new in (("prices", count(bars, "Ticker", "n_landed"), "ticker", prices), ("financials", count(facts, "cik", "n_landed"), "cik", financials)):
        appended = count(new, "ticker", "n_new").withColumnRenamed("key", "ticker")
        joined = tickers.join(landed, F.col(key) == F.col("key"), "left").join(appended, "ticker", "left")
        parts.append(joined.select("ticker", F.lit(dataset).alias("dataset"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_landed", "n_new")]))
    return parts[0].unionByName(parts[1])


def refresh_from_sources(spark: SparkSession, landing: str, store: str, respond: Callable[[DataFrame], DataFrame], as_of: DateLike) -> SourceRun:
    """Request what is missing, land the responses as rows and load both stored tables.

    ``landing`` holds ``universe`` and the first ``ticker_directory``. ``respond`` turns
    request rows into the rows that ``run_fetches`` returns; every filer's document is
    requested once. Responses are written before anything else, so nothing is asked for
    twice, and landed below ``<store>/source_runs``. A failed or unreadable response is
    reported and stops no other ticker. Only rows of this run's responses are loaded, and a
    second run appends nothing. A directory that arrives serves the next run.
    """
    checkpoint_dir(spark)
    run = f"{store.rstrip('/')}/source_runs/{uuid.uuid4().hex[:12]}"
    universe = scan_table(spark, landing, "universe")
    directory = scan_table(spark, store, "ticker_directory", missing_ok=True)
    if not data_files(directory):
        directory = scan_table(spark, landing, "ticker_directory")
    days = price_watermark_index(spark, store).withColumnRenamed("last_date", "trade_date")
    respond(fetch_requests(universe, days, directory, as_of, schemas.PRICE_FLOOR)).write.parquet(f"{run}/responses")
    responses = spark.read.parquet(f"{run}/responses")

    res.landed_bars(responses).write.parquet(table_path(run, "price_bars"))
    res.landed_facts(responses).write.parquet(table_path(run, "fact_entries"))
    bars, facts = (scan_table(spark, run, name) for name in ("price_bars", "fact_entries"))
    inputs = Inputs(universe, directory, facts, bars, days, scan_table(spark, store, "stored_financials", missing_ok=True))
    prices = price_batch(inputs, as_of)
    financials = norm.clean_financials(fact_batch(inputs, facts)).checkpoint()
    append_rows(prices, store, "stored_prices")
    append_rows(financials, store, "stored_financials")
    price_watermark_index(spark, store)
    found = res.landed_directory(responses).checkpoint()
    if not found.isEmpty():
        replace_table(found, store, "ticker_directory")

    _counts(universe, inputs.resolved(), bars, facts, prices, financials).write.parquet(f"{run}/report")
    res.unanswered(responses).write.parquet(f"{run}/unanswered")
    return SourceRun(spark.read.parquet(f"{run}/report"), spark.read.parquet(f"{run}/unanswered"))
