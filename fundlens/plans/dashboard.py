"""All dashboard panels for one selection of tickers and dates.

The panels share their inputs: the revenue lag, the margin pairing and the
range filters are defined once and reused, and Spark reuses the exchanges they
share inside each panel's plan. :func:`dashboard_long` stacks every panel into
one long table (panel name plus the panel row as JSON) for callers that want a
single result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.exprs import DateLike
from fundlens.operators import analytics as an


def dashboard_panels(
    companies: DataFrame,
    prices: DataFrame,
    fin: DataFrame,
    events: DataFrame,
    tickers: Iterable[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    as_of: DateLike = "2025-01-06",
) -> dict[str, DataFrame]:
    """Each panel as its own DataFrame. An open range defaults to the stored price bounds."""
    chosen = None if tickers is None else sorted(set(tickers))
    lo, hi = an.resolve_range(prices, start, end)
    return {
        "companies": an.list_companies(companies),
        "bounds": an.price_date_bounds(prices),
        "summary": an.summary_cards(fin, chosen, as_of),
        "revenue_growth": an.revenue_growth(fin, chosen),
        "net_margin": an.net_margin(fin, chosen),
        "price_event_timeline": an.price_event_timeline(prices, events, chosen, lo, hi),
        "company_comparison": an.company_comparison(fin, companies, chosen, lo, hi),
        "growth_history": an.growth_history(fin, chosen, lo, hi),
        "revenue_vs_income": an.revenue_vs_income(fin, chosen, lo, hi),
    }


def dashboard_long(panels: dict[str, DataFrame]) -> DataFrame:
    """Stack the panels: ``panel``, ``row`` as JSON and ``row_order``, by which a panel's rows sort.

    Sorted rows lie in order over a panel's partitions, so ascending ids keep their order
    without gathering a panel in one task.
    """
    out = None
    for name, df in panels.items():
        part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"), F.monotonically_increasing_id().alias("row_order"))
        out = part if out is None else out.unionByName(part)
    return out
