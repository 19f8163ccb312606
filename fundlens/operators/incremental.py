"""Incremental loading: high-water marks and the rows a refresh would add.

A watermark here is a stored maximum date per ticker, not a streaming
watermark. Every operator handles all requested tickers in one plan; the
per-ticker tables (universe, watermarks, ranges) are small and are joined to
the large landed tables by ticker, which adaptive execution broadcasts when
their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import DateLike, date_lit, nan_to_null
from fundlens.operators.normalize import extract_financials, universe_tickers
from fundlens.sources.tables import landed_to_rows

DEFAULT_AS_OF = "2025-01-06"
PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]


def price_watermarks(universe: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Latest stored trading day per requested ticker (exact spelling); NULL if never loaded."""
    marks = stored_prices.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))
    return universe_tickers(universe).join(marks, "ticker", "left")


def financial_watermarks(universe: DataFrame, stored_financials: DataFrame) -> DataFrame:
    """Latest stored period end per requested ticker over all metrics; NULL if none."""
    marks = stored_financials.groupBy("ticker").agg(F.max("period_end").alias("last_period_end"))
    return universe_tickers(universe).join(marks, "ticker", "left")


def price_fetch_ranges(
    universe: DataFrame,
    stored_prices: DataFrame,
    as_of: DateLike = DEFAULT_AS_OF,
    floor: DateLike = schemas.PRICE_FLOOR,
) -> DataFrame:
    """Half-open ``[range_start, range_end)`` each ticker still needs.

    From the day after the watermark, or ``floor`` for a ticker never loaded,
    to ``as_of``, exclusive. Empty ranges are still listed.
    """
    marks = price_watermarks(universe, stored_prices)
    return marks.select(
        "ticker",
        F.coalesce(F.date_add("last_date", 1), date_lit(floor)).alias("range_start"),
        date_lit(as_of).alias("range_end"),
    )


def latest_landing_per_day(rows: DataFrame) -> DataFrame:
    """One bar per ticker and day: the one fetched last (any of a tie).

    A grouped maximum over a struct led by ``fetched_at``, so repeated
    deliveries are reduced on the map side before the shuffle.
    """
    best = rows.groupBy("ticker", "trade_date").agg(
        F.max(F.struct("fetched_at", "open", "high", "low", "close", "volume")).alias("_b")
    )
    return best.select("ticker", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS[2:]])


def new_prices(
    universe: DataFrame,
    stored_prices: DataFrame,
    bars: DataFrame,
    as_of: DateLike = DEFAULT_AS_OF,
    floor: DateLike = schemas.PRICE_FLOOR,
) -> DataFrame:
    """Landed bars inside their ticker's fetch range, one per ticker and day.

    Only bars landed before the end of ``as_of`` count; the partial bar dated
    on ``as_of`` itself is outside the range. ``bars`` has the landed columns.
    """
    as_of_ts = date_lit(as_of).cast("timestamp_ntz")
    landed = bars.where(
        (F.col("fetched_at") < date_lit(as_of).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
        & (F.col("Date") < as_of_ts)
    )
    rows = landed_to_rows(landed)
    ranges = price_fetch_ranges(universe, stored_prices, as_of, floor)
    inside = rows.join(ranges, "ticker").where(
        (F.col("trade_date") >= F.col("range_start")) & (F.col("trade_date") < F.col("range_end"))
    )
    return latest_landing_per_day(inside.select(*PRICE_COLUMNS, "fetched_at"))


def backfill_prices(
    universe: DataFrame,
    stored_prices: DataFrame,
    bars: DataFrame,
    start: DateLike = schemas.BACKFILL_START,
    end: DateLike = schemas.BACKFILL_END,
) -> DataFrame:
    """Landed bars in ``[start, end)`` whose ticker and day are not stored yet.

    A typed anti-join on ``(ticker, trade_date)``, so it also repairs a price
    load that stopped half-way.
    """
    landed = bars.where(
        (F.col("Date") >= date_lit(start).cast("timestamp_ntz")) & (F.col("Date") < date_lit(end).cast("timestamp_ntz"))
    )
    rows = landed_to_rows(landed).join(universe_tickers(universe), "ticker", "left_semi")
    latest = latest_landing_per_day(rows)
    # Only stored days inside the range can collide; the range reaches the scan.
    stored_days = stored_prices.where(
        (F.col("trade_date") >= date_lit(start)) & (F.col("trade_date") < date_lit(end))
    ).select("ticker", "trade_date")
    return latest.join(stored_days, ["ticker", "trade_date"], "left_anti")


def rebuilt_prices(universe: DataFrame, stored_prices: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per ticker and day out of all stored rows and all landed bars of requested tickers.

    A row with a close goes before one without, then a landed bar before a stored row, then
    the one fetched last; it is taken whole. Bars dated on or after the day they were
    fetched are partial and don't count. Days and tickers that only the store has stay.
    """
    whole = bars.where(F.to_date("Date") < F.to_date("fetched_at"))
    landed = landed_to_rows(whole).join(universe_tickers(universe), "ticker", "left_semi").withColumn("_landed", F.lit(True))
    prices = [nan_to_null(c) for c in ("open", "high", "low", "close")]
    stored = stored_prices.select("ticker", "trade_date", *prices, "volume", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(False).alias("_landed"))
    candidates = landed.unionByName(stored)
    rank = F.struct(F.col("close").isNotNull().alias("known"), "_landed", "fetched_at", *PRICE_COLUMNS[2:])
    best = candidates.groupBy("ticker", "trade_date").agg(F.max(rank).alias("_b"))
    return best.select("ticker", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS[2:]])


def new_financials(extracted: DataFrame, marks: DataFrame) -> DataFrame:
    """Extracted annual entries ending strictly after the ticker's financial watermark.

    All entries of a ticker with no watermark are kept. The watermark is per
    ticker across metrics, so a late metric, a correction of an old period or
    the history of a newly mapped tag is not picked up; rebuild for those.
    """
    cut = extracted.join(marks.select("ticker", "last_period_end"), "ticker", "left")
    return cut.where(F.col("last_period_end").isNull() | (F.col("period_end") > F.col("last_period_end"))).drop(
        "last_period_end"
    )


def refresh_financial_entries(
    universe: DataFrame, resolved: DataFrame, facts: DataFrame, stored_financials: DataFrame
) -> DataFrame:
    """``new_financials`` over every resolved ticker: what a refresh would clean and append."""
    return new_financials(extract_financials(resolved, facts), financial_watermarks(universe, stored_financials))


def load_status(
    universe: DataFrame,
    resolved: DataFrame,
    facts: DataFrame,
    stored_prices: DataFrame,
    stored_financials: DataFrame,
    new_price_rows: DataFrame,
    new_fact_rows: DataFrame,
) -> DataFrame:
    """Per ticker and dataset, the outcome of a refresh run.

    Prices: ``fetched`` when rows would be added, ``empty_first_load`` when the
    ticker has no stored rows and none arrive, else ``up_to_date``.
    Financials (counted before deduplication): ``failed`` when the ticker has
    no filer or the filer has no us-gaap entries at all, ``fetched`` when rows
    arrive, else ``up_to_date``.
    """
    tickers = universe_tickers(universe)
    price_counts = new_price_rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    stored_tickers = stored_prices.select("ticker").distinct().withColumn("_stored", F.lit(True))
    prices = (
        tickers.join(price_counts, "ticker", "left")
        .join(stored_tickers, "ticker", "left")
        .select(
            "ticker",
            F.lit("prices").alias("dataset"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.when(F.coalesce("n_rows", F.lit(0)) > 0, "fetched")
            .when(F.col("_stored").isNull(), "empty_first_load")
            .otherwise("up_to_date")
            .alias("outcome"),
        )
    )
    filers_with_data = (
        facts.where(F.col("taxonomy") == schemas.TAXONOMY).select("cik").distinct().withColumn("_has_data", F.lit(True))
    )
    fact_counts = new_fact_rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    fin = (
        resolved.join(filers_with_data, "cik", "left")
        .join(fact_counts, "ticker", "left")
        .select(
            "ticker",
            F.lit("financials").alias("dataset"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.when(F.col("cik").isNull() | F.col("_has_data").isNull(), "failed")
            .when(F.coalesce("n_rows", F.lit(0)) > 0, "fetched")
            .otherwise("up_to_date")
            .alias("outcome"),
        )
    )
    return prices.unionByName(fin)

