"""Daily valuation: each trading day's price against the figures that were filed by then.

Filings and bars of a ticker stand on one time axis. A figure's best entry so far is a
running maximum along it, so an old period that is filed late does not replace a newer
one. The calendar bounds a ticker's bars and filings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import parse_date
from fundlens.operators.events import single_closes
from fundlens.operators.normalize import annual_condition, mapped_entries, normalize_metrics, resolve_cik

SHARES = ("dei", "EntityCommonStockSharesOutstanding", "shares")


def _filed_figures(facts: DataFrame) -> DataFrame:
    """Per filer and filing day, the best entry filed that day for each figure."""
    taxonomy, tag, unit = SHARES
    wanted = facts.where((F.col("taxonomy") == taxonomy) & (F.col("tag") == tag) & (F.col("unit") == unit)).withColumn("figure", F.lit("shares"))
    annual = normalize_metrics(mapped_entries(facts)).withColumn("figure", F.col("metric")).drop("metric")
    start, end = parse_date("period_start"), parse_date("period_end")

    def dated(entries: DataFrame) -> DataFrame:
        days = {"filed": parse_date("filed"), "period_start": start, "period_end": end, "duration_days": F.datediff(end, start)}
        return entries.withColumns(days).where("filed is not null and period_end is not null")

    shares = dated(wanted).select("cik", "filed", "figure", F.struct("period_end", F.unix_date("filed").alias("first"), F.col("seq").alias("second"), "val").alias("entry"))
    rest = dated(annual).where(annual_condition())
    rest = rest.select("cik", "filed", "figure", F.struct("period_end", (-F.col("priority")).alias("first"), (-F.col("seq")).alias("second"), "val").alias("entry"))
    best = lambda figure: F.max(F.when(F.col("figure") == figure, F.col("entry")))
    return shares.unionByName(rest).groupBy("cik", "filed").agg(
        best("shares").alias("shares"), best(schemas.REVENUE).alias("revenue"), best(schemas.NET_INCOME).alias("net_income")
    )


def _ratio(above: Column, below: Column) -> Column:
    return F.when(below > 0, above / below)


def daily_valuation(prices: DataFrame, directory: DataFrame, facts: DataFrame) -> DataFrame:
    """Market value, price-to-sales and price-to-earnings per ticker and trading day.

    An entry counts from the day after it was filed. Shares come from the entry with the
    latest period end, then filing date, then position; revenue and net income from the
    annual entry with the latest period end, then the lowest tag priority and position.
    Figures not filed yet are NULL, and so is a ratio whose divisor is not above zero.
    """
    closes = single_closes(prices)
    filers = resolve_cik(closes, directory).where("cik is not null").select("ticker", "cik")
    figures = ["shares", "revenue", "net_income"]
    filed = _filed_figures(facts).join(filers, "cik").select("ticker", F.col("filed").alias("day"), F.lit(1).alias("after"), F.lit(None).cast("double").alias("close"), *figures)
    bars = closes.select("ticker", F.col("trade_date").alias("day"), F.lit(0).alias("after"), "close", *[F.lit(None).cast(filed.schema[c].dataType).alias(c) for c in figures])
    # On its own day a filing stands after the bar.
    so_far = Window.partitionBy("ticker").orderBy("day", "after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = bars.unionByName(filed).select("ticker", "day", "after", "close", *[F.max(c).over(so_far)["val"].alias(c) for c in figures])
    value = F.col("close") * F.col("shares")
    return known.where("after = 0").select(
        "ticker",
        F.col("day").alias("trade_date"),
        "close",
        *figures,
        value.alias("market_cap"),
        _ratio(value, F.col("revenue")).alias("price_to_sales"),
        _ratio(value, F.col("net_income")).alias("price_to_earnings"),
    )
