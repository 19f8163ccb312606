"""Fundamentals and price questions over the stored tables.

``tickers=None`` means every ticker and an empty selection gives no rows.
Date ranges are inclusive. Growth looks back along a ticker's whole revenue
history before any date cut, so the first period inside a range may compare
with one before it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import DateLike, date_lit, in_date_range, pct, select_tickers
from fundlens.functions.series import previous_row


def list_companies(companies: DataFrame) -> DataFrame:
    """Ticker, name and sector of every profile, unchanged."""
    return companies.select("ticker", "name", "sector")


def price_date_bounds(prices: DataFrame) -> DataFrame:
    """One row: earliest and latest stored trading day over all tickers."""
    return prices.agg(F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"))


def price_history(
    prices: DataFrame, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Closing prices of the selection inside ``[start, end]``, by date; NULL closes kept."""
    rows = select_tickers(prices, tickers).where(in_date_range("trade_date", start, end))
    return rows.select("ticker", "trade_date", "close").orderBy("trade_date", "ticker")


def events_in_range(events: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Policy events dated inside ``[start, end]``."""
    return events.where(in_date_range("event_date", start, end)).select("event_date", "description")


def price_event_timeline(
    prices: DataFrame,
    events: DataFrame,
    tickers: Iterable[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Prices and events on one time axis, stacked rather than joined.

    Events on non-trading days therefore survive. When the price history is
    empty the events are left out too; that test is a semi-join against one
    price row, not a count.
    """
    hist = select_tickers(prices, tickers).where(in_date_range("trade_date", start, end))
    price_rows = hist.select(
        F.col("trade_date").alias("day"),
        F.lit("price").alias("kind"),
        "ticker",
        "close",
        F.lit(None).cast("string").alias("description"),
    )
    any_price = hist.select(F.lit(1).alias("_k")).limit(1)
    event_rows = (
        events_in_range(events, start, end)
        .withColumn("_k", F.lit(1))
        .join(any_price, "_k", "left_semi")
        .select(
            F.col("event_date").alias("day"),
            F.lit("event").alias("kind"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("double").alias("close"),
            "description",
        )
    )
    return price_rows.unionByName(event_rows)


def _metric_rows(fin: DataFrame, metric: str, tickers: Iterable[str] | None) -> DataFrame:
    return select_tickers(fin.where(F.col("metric") == metric), tickers)


def revenue_with_prior(fin: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Every revenue row with the previous revenue row's amount as ``prior``.

    Rows are ordered by period end, then start, within a ticker; exact repeats
    count as rows.
    """
    rev = _metric_rows(fin, schemas.REVENUE, tickers).select(
        "ticker", "period_start", "period_end", "amount"
    )
    lagged = previous_row(rev, ["ticker"], ["period_end", "period_start"], ["amount"])
    return lagged.select(
        "ticker",
        "period_start",
        "period_end",
        "amount",
        F.col("prev_amount").alias("prior"),
        pct(F.col("amount") - F.col("prev_amount"), F.col("prev_amount")).alias("growth_pct"),
    )


def _growth_rows(fin: DataFrame, tickers: Iterable[str] | None) -> DataFrame:
    return revenue_with_prior(fin, tickers).where(F.col("prior").isNotNull())


def revenue_growth(fin: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Percentage change of each revenue row from the previous one, newest first.

    Rows whose prior amount is NULL are dropped; a zero prior gives NULL growth
    and the row stays.
    """
    return (
        _growth_rows(fin, tickers)
        .select("ticker", "period_end", "growth_pct")
        .orderBy(F.col("period_end").desc(), "ticker")
    )


def _margin_rows(fin: DataFrame, tickers: Iterable[str] | None) -> DataFrame:
    rev = _metric_rows(fin, schemas.REVENUE, tickers).select("ticker", "period_end", F.col("amount").alias("_rev"))
    inc = _metric_rows(fin, schemas.NET_INCOME, tickers).select("ticker", "period_end", F.col("amount").alias("_inc"))
    return rev.join(inc, ["ticker", "period_end"]).select(
        "ticker", "period_end", pct(F.col("_inc"), F.col("_rev")).alias("margin_pct")
    )


def net_margin(fin: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Net income as a percentage of revenue per ticker and period end, newest first.

    Revenue and income pair on ticker and period end only; repeats multiply and
    unpaired rows drop.
    """
    return _margin_rows(fin, tickers).orderBy(F.col("period_end").desc(), "ticker")


def _top(df: DataFrame, value: str) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull())
        .select("ticker", value)
        .orderBy(F.col(value).desc(), F.col("ticker").asc())
        .limit(1)
    )


def top_growth(fin: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """The ticker with the highest growth in any period; ties go to the smallest ticker."""
    return _top(_growth_rows(fin, tickers), "growth_pct")


def top_margin(fin: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """The ticker with the highest margin in any period; ties go to the smallest ticker."""
    return _top(_margin_rows(fin, tickers), "margin_pct")


def _leader(value: str) -> Column:
    """Ticker with the largest ``value``, ties to the smallest ticker, as an aggregate."""
    return F.min_by(F.col("ticker"), F.struct((-F.col(value)).alias("v"), F.col("ticker").alias("t")))


def summary_cards(
    fin: DataFrame, tickers: Iterable[str] | None = None, as_of: DateLike = "2025-01-06"
) -> DataFrame:
    """One row: selected ticker count, both all-time leaders (or ``N/A``) and a date label.

    Computed as one global aggregation over the stacked inputs, so each part is
    reduced on the map side and no one-row frames are cross-joined.
    """
    chosen = None if tickers is None else sorted(set(tickers))
    sel = select_tickers(fin, chosen)
    growth = _growth_rows(fin, chosen).where(F.col("growth_pct").isNotNull())
    margin = _margin_rows(fin, chosen).where(F.col("margin_pct").isNotNull())
    stacked = (
        sel.select("ticker", F.lit("sel").alias("_k"), F.lit(None).cast("double").alias("_v"))
        .unionByName(growth.select("ticker", F.lit("growth").alias("_k"), F.col("growth_pct").alias("_v")))
        .unionByName(margin.select("ticker", F.lit("margin").alias("_k"), F.col("margin_pct").alias("_v")))
    )

    def lead(kind: str) -> Column:
        return F.min_by(
            F.col("ticker"),
            F.when(F.col("_k") == kind, F.struct((-F.col("_v")).alias("v"), F.col("ticker").alias("t"))),
        )

    count = (
        F.lit(len(chosen)).cast("long")
        if chosen is not None
        else F.count_distinct(F.when(F.col("_k") == "sel", F.col("ticker")))
    )
    return stacked.agg(
        count.alias("n_companies"),
        F.coalesce(lead("growth"), F.lit("N/A")).alias("top_growth"),
        F.coalesce(lead("margin"), F.lit("N/A")).alias("top_margin"),
        F.date_format(date_lit(as_of), "MMM dd").alias("refreshed_label"),
    )


def latest_period(
    fin: DataFrame, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Latest revenue period end per ticker inside ``[start, end]``."""
    rev = _metric_rows(fin, schemas.REVENUE, tickers).where(in_date_range("period_end", start, end))
    return rev.groupBy("ticker").agg(F.max("period_end").alias("latest_end"))


def company_comparison(
    fin: DataFrame,
    companies: DataFrame,
    tickers: Iterable[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Sector, revenue, margin and growth at each ticker's latest revenue period in range.

    Growth compares with the previous revenue row of the full history. The
    joins to income and profiles are inner, so a ticker without income at that
    period end, or without a profile, drops out. Highest growth first, NULL last.
    """
    rev = revenue_with_prior(fin, tickers)
    latest = latest_period(fin, tickers, start, end)
    at_latest = rev.join(
        latest.withColumnRenamed("latest_end", "period_end"), ["ticker", "period_end"], "left_semi"
    ).select("ticker", "period_end", F.col("amount").alias("revenue_amt"), F.col("growth_pct").alias("revenue_growth_pct"))
    inc = _metric_rows(fin, schemas.NET_INCOME, tickers).select("ticker", "period_end", F.col("amount").alias("_inc"))
    profiles = companies.select("ticker", "sector")
    joined = at_latest.join(inc, ["ticker", "period_end"]).join(profiles, "ticker")
    return joined.select(
        "ticker",
        "sector",
        "revenue_amt",
        pct(F.col("_inc"), F.col("revenue_amt")).alias("net_margin_pct"),
        "revenue_growth_pct",
    ).orderBy(F.col("revenue_growth_pct").desc_nulls_last(), "ticker", "sector", "net_margin_pct")


def growth_history(
    fin: DataFrame, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Revenue growth on the full history, then cut to ``[start, end]``, with the year."""
    g = _growth_rows(fin, tickers).where(in_date_range("period_end", start, end))
    return g.select("ticker", "period_end", F.year("period_end").alias("year"), "growth_pct").orderBy(
        "ticker", "period_end"
    )


def revenue_vs_income(
    fin: DataFrame, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Revenue and net income in long form for the range; income is labelled ``Net income``."""
    rows = select_tickers(fin, tickers).where(
        F.col("metric").isin(schemas.REVENUE, schemas.NET_INCOME) & in_date_range("period_end", start, end)
    )
    return rows.select(
        "ticker",
        "period_end",
        F.year("period_end").alias("year"),
        F.when(F.col("metric") == schemas.NET_INCOME, F.lit("Net income")).otherwise(F.col("metric")).alias("metric"),
        "amount",
    ).orderBy("ticker", "period_end", "metric")


def sector_revenue_totals(fin: DataFrame, companies: DataFrame) -> DataFrame:
    """Total stored revenue and net income per sector and period-end year.

    Rows join profiles on the exact ticker; a ticker with two profiles counts in
    both sectors, and a NULL sector is its own group.
    """
    joined = fin.join(companies.select("ticker", "sector"), "ticker")
    return joined.groupBy("sector", F.year("period_end").alias("year")).agg(
        F.sum(F.when(F.col("metric") == schemas.REVENUE, F.col("amount"))).cast("long").alias("revenue"),
        F.sum(F.when(F.col("metric") == schemas.NET_INCOME, F.col("amount"))).cast("long").alias("net_income"),
        F.count_distinct("ticker").alias("n_tickers"),
    )


def sector_margin_trend(fin: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Net margin across the tickers of each sector, per period-end year.

    Shows whether an industry's profitability moves together: ``n_tickers``
    and ``n_margins`` count what was measured, ``avg_margin`` and
    ``median_margin`` summarise it and ``pct_positive`` is the share of
    margins above zero. Margins pair revenue and income as
    :func:`net_margin` does; a ticker with profiles in two sectors counts in
    both, a repeated profile once, and NULL sector is a group. The median
    comes from ``percentile_approx``: a bounded sketch per group merged across
    partitions, so a sector holding most tickers is never gathered in one
    place; its rank error is at most ``1 / accuracy`` of the count.
    """
    margins = _margin_rows(fin, None).where(F.col("margin_pct").isNotNull())
    joined = margins.join(companies.select("ticker", "sector").distinct(), "ticker")
    return joined.groupBy("sector", F.year("period_end").alias("year")).agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.count(F.lit(1)).alias("n_margins"),
        F.avg("margin_pct").alias("avg_margin"),
        F.percentile_approx("margin_pct", 0.5, accuracy).alias("median_margin"),
        pct(F.count(F.when(F.col("margin_pct") > 0, True)), F.count(F.lit(1))).alias("pct_positive"),
    )


def resolve_range(prices: DataFrame, start: DateLike | None, end: DateLike | None) -> tuple[DateLike, DateLike]:
    """Fill an open range with the stored price date bounds (one small aggregate)."""
    if start is not None and end is not None:
        return start, end
    row = price_date_bounds(prices).first()
    lo = start if start is not None else row["min_date"]
    hi = end if end is not None else row["max_date"]
    return lo, hi
