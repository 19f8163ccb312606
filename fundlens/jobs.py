"""Read-only jobs over a root folder of landed and stored tables.

Each function takes a session and the root holding ``<table>.parquet``
datasets, reads what it needs with declared schemas and returns a lazy
DataFrame; nothing is collected except the two scalar date bounds an open
date range needs. Jobs that write live in :mod:`fundlens.plans` and
:mod:`fundlens.streaming`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlens import schemas
from fundlens.functions.exprs import DateLike
from fundlens.operators import analytics as an
from fundlens.operators import audit as au
from fundlens.operators import events as ev
from fundlens.operators import incremental as inc
from fundlens.operators import issuers, market
from fundlens.operators import normalize as norm
from fundlens.operators import series, valuation
from fundlens.plans import dashboard
from fundlens.sources import fetch
from fundlens.sources import tables as src

AS_OF = inc.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return src.scan_table(spark, root, name)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return norm.resolve_cik(_t(spark, root, "universe"), _t(spark, root, "ticker_directory"))


def _extracted(spark: SparkSession, root: str) -> DataFrame:
    return norm.extract_financials(_resolved(spark, root), _t(spark, root, "fact_entries"))


def _range(spark: SparkSession, root: str, start: DateLike | None, end: DateLike | None) -> tuple[DateLike, DateLike]:
    return an.resolve_range(_t(spark, root, "stored_prices"), start, end)


# Sources -------------------------------------------------------------------


def read_price_bars(
    spark: SparkSession, root: str, start: DateLike = schemas.BACKFILL_START, end: DateLike = schemas.BACKFILL_END
) -> DataFrame:
    """Landed bars dated in ``[start, end)``, flat, with every repeated landing."""
    return src.read_price_bars(spark, root, start, end)


def read_ticker_directory(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows with the filer id padded to 10 digits."""
    return src.read_ticker_directory(spark, root)


def read_company_facts(spark: SparkSession, root: str) -> DataFrame:
    """Filing entries with parsed dates; unreadable entries are quarantined."""
    return src.read_company_facts(spark, root)


# Normalisation -------------------------------------------------------------


def resolve_cik(spark: SparkSession, root: str) -> DataFrame:
    """Each requested ticker's filer id through the directory."""
    return _resolved(spark, root)


def derive_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every filing entry with parsed dates and its duration."""
    return norm.derive_periods(_t(spark, root, "fact_entries"))


def filter_annual_facts(spark: SparkSession, root: str) -> DataFrame:
    """Filing entries that cover a full fiscal year as first reported."""
    return norm.filter_annual_facts(norm.derive_periods(_t(spark, root, "fact_entries")))


def extract_financials(spark: SparkSession, root: str) -> DataFrame:
    """Annual entries of the mapped tags for every resolved ticker."""
    return _extracted(spark, root)


def missing_sources(spark: SparkSession, root: str) -> DataFrame:
    """Requested tickers without a filer and mapped tags without USD data."""
    return norm.missing_sources(_resolved(spark, root), _t(spark, root, "fact_entries"))


def normalize_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every filing entry with its metric and tag priority."""
    facts = _t(spark, root, "fact_entries").select("cik", "tag", "seq", "period_end")
    return norm.normalize_metrics(facts)


def dedupe_facts(spark: SparkSession, root: str) -> DataFrame:
    """One annual entry per ticker, metric and period, by priority then position."""
    return norm.dedupe_facts(norm.normalize_metrics(_extracted(spark, root)))


def clean_financials(spark: SparkSession, root: str) -> DataFrame:
    """Extracted annual entries as stored-financials rows."""
    return norm.clean_financials(_extracted(spark, root))


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars under the stored column names, every row kept."""
    return norm.clean_prices(_t(spark, root, "price_bars"))


def union_batches(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Stored prices, new prices and backfilled bars concatenated by name."""
    universe, stored, bars = _t(spark, root, "universe"), _t(spark, root, "stored_prices"), _t(spark, root, "price_bars")
    return norm.union_batches(
        stored,
        inc.new_prices(universe, stored, bars, as_of),
        inc.backfill_prices(universe, stored, bars),
    )


# Incremental ---------------------------------------------------------------


def price_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored trading day per requested ticker."""
    return inc.price_watermarks(_t(spark, root, "universe"), _t(spark, root, "stored_prices"))


def financial_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored period end per requested ticker."""
    return inc.financial_watermarks(_t(spark, root, "universe"), _t(spark, root, "stored_financials"))


def price_fetch_ranges(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """The half-open range each requested ticker still needs."""
    return inc.price_fetch_ranges(_t(spark, root, "universe"), _t(spark, root, "stored_prices"), as_of)


def price_source_fetch(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """The throttled request schedule of a refresh, one row per remote request.

    Prices from each ticker's watermark, company facts for every resolved
    filer and one directory request, each with its lane and send offset under
    the sources' request limits. Pass it to :func:`fundlens.sources.fetch.run_fetches`
    with a fetch function to download.
    """
    requests = fetch.fetch_requests(
        _t(spark, root, "universe"),
        _t(spark, root, "stored_prices"),
        _t(spark, root, "ticker_directory"),
        as_of,
        schemas.PRICE_FLOOR,
    )
    return fetch.schedule_requests(requests)


def new_prices(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Landed bars a price refresh would append, without writing them."""
    return inc.new_prices(_t(spark, root, "universe"), _t(spark, root, "stored_prices"), _t(spark, root, "price_bars"), as_of)


def new_financials(spark: SparkSession, root: str) -> DataFrame:
    """Annual entries after each ticker's financial watermark, before deduplication."""
    return inc.refresh_financial_entries(
        _t(spark, root, "universe"), _resolved(spark, root), _t(spark, root, "fact_entries"), _t(spark, root, "stored_financials")
    )


def backfill_candidates(
    spark: SparkSession, root: str, start: DateLike = schemas.BACKFILL_START, end: DateLike = schemas.BACKFILL_END
) -> DataFrame:
    """Landed historical bars the backfill would add, without writing them."""
    return inc.backfill_prices(_t(spark, root, "universe"), _t(spark, root, "stored_prices"), _t(spark, root, "price_bars"), start, end)


def load_status(spark: SparkSession, root: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Per ticker and dataset, the outcome a refresh run would report."""
    universe, facts = _t(spark, root, "universe"), _t(spark, root, "fact_entries")
    stored_p, stored_f = _t(spark, root, "stored_prices"), _t(spark, root, "stored_financials")
    resolved = _resolved(spark, root)
    return inc.load_status(
        universe,
        resolved,
        facts,
        stored_p,
        stored_f,
        inc.new_prices(universe, stored_p, _t(spark, root, "price_bars"), as_of),
        inc.refresh_financial_entries(universe, resolved, facts, stored_f),
    )


# Fundamentals and prices ---------------------------------------------------


def list_companies(spark: SparkSession, root: str) -> DataFrame:
    """Ticker, name and sector of every profile."""
    return an.list_companies(_t(spark, root, "companies"))


def price_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest stored trading day."""
    return an.price_date_bounds(_t(spark, root, "stored_prices"))


def price_history(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Closing prices of the selection in an inclusive range, by date."""
    return an.price_history(_t(spark, root, "stored_prices"), tickers, start, end)


def events_in_range(spark: SparkSession, root: str, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Policy events in an inclusive range (default: the stored price bounds)."""
    lo, hi = _range(spark, root, start, end)
    return an.events_in_range(_t(spark, root, "policy_events"), lo, hi)


def price_event_timeline(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Prices and events in range on one time axis."""
    lo, hi = _range(spark, root, start, end)
    return an.price_event_timeline(_t(spark, root, "stored_prices"), _t(spark, root, "policy_events"), tickers, lo, hi)


def revenue_growth(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Revenue growth per ticker and period, newest first."""
    return an.revenue_growth(_t(spark, root, "stored_financials"), tickers)


def net_margin(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Net margin per ticker and period end, newest first."""
    return an.net_margin(_t(spark, root, "stored_financials"), tickers)


def top_growth(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """The all-time top revenue-growth ticker."""
    return an.top_growth(_t(spark, root, "stored_financials"), tickers)


def top_margin(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """The all-time top net-margin ticker."""
    return an.top_margin(_t(spark, root, "stored_financials"), tickers)


def summary_cards(spark: SparkSession, root: str, tickers: Iterable[str] | None = None, as_of: DateLike = AS_OF) -> DataFrame:
    """The dashboard's summary row."""
    return an.summary_cards(_t(spark, root, "stored_financials"), tickers, as_of)


def latest_period(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Latest revenue period end per ticker in range (default: the stored price bounds)."""
    lo, hi = _range(spark, root, start, end)
    return an.latest_period(_t(spark, root, "stored_financials"), tickers, lo, hi)


def company_comparison(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Sector, revenue, margin and growth at each ticker's latest period in range."""
    lo, hi = _range(spark, root, start, end)
    return an.company_comparison(_t(spark, root, "stored_financials"), _t(spark, root, "companies"), tickers, lo, hi)


def growth_history(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Revenue growth cut to a range after the lag, with the year."""
    lo, hi = _range(spark, root, start, end)
    return an.growth_history(_t(spark, root, "stored_financials"), tickers, lo, hi)


def revenue_vs_income(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Revenue and net income in long form for a range."""
    lo, hi = _range(spark, root, start, end)
    return an.revenue_vs_income(_t(spark, root, "stored_financials"), tickers, lo, hi)


def sector_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total stored revenue and income per sector and year."""
    return an.sector_revenue_totals(_t(spark, root, "stored_financials"), _t(spark, root, "companies"))


def sector_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Average, median and positive share of net margins per sector and year."""
    return an.sector_margin_trend(_t(spark, root, "stored_financials"), _t(spark, root, "companies"))


def dashboard_render(
    spark: SparkSession,
    root: str,
    tickers: Iterable[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    as_of: DateLike = AS_OF,
) -> DataFrame:
    """Every dashboard panel for one selection, stacked as (panel, row JSON, row order)."""
    panels = dashboard.dashboard_panels(
        _t(spark, root, "companies"),
        _t(spark, root, "stored_prices"),
        _t(spark, root, "stored_financials"),
        _t(spark, root, "policy_events"),
        tickers,
        start,
        end,
        as_of,
    )
    return dashboard.dashboard_long(panels)


# Event study ---------------------------------------------------------------


def _prices_events(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "stored_prices"), _t(spark, root, "policy_events")


def trading_day_index(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's stored bars numbered from 1 in date order."""
    return ev.trading_day_index(_t(spark, root, "stored_prices"))


def event_anchor(spark: SparkSession, root: str) -> DataFrame:
    """First stored trading day on or after each event, per ticker."""
    return ev.event_anchor(*_prices_events(spark, root))


def event_window_return(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Return over ``window`` trading days either side of each event's anchor."""
    return ev.event_window_return(*_prices_events(spark, root), window)


def event_study(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Five-day event returns for every stored ticker and event."""
    return ev.event_study(*_prices_events(spark, root), window)


def event_returns_multi_window(spark: SparkSession, root: str, windows: Sequence[int] = (1, 5, 10, 20)) -> DataFrame:
    """Event returns for several windows at once."""
    return ev.event_returns_multi_window(*_prices_events(spark, root), windows)


def event_return_by_sector(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Average and count of event returns per event and sector."""
    prices, events = _prices_events(spark, root)
    return ev.event_return_by_sector(prices, events, _t(spark, root, "companies"), window)


def sector_event_returns_by_window(
    spark: SparkSession, root: str, windows: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Average event return per sector and window length, over every event."""
    prices, events = _prices_events(spark, root)
    return ev.sector_event_returns_by_window(prices, events, _t(spark, root, "companies"), windows)


def approx_event_return_quantiles(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Approximate quartiles of event returns per event."""
    return ev.approx_event_return_quantiles(*_prices_events(spark, root), window)


def price_event_window_panel(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Closes around each event's anchor, per ticker, for charting."""
    return ev.price_event_window_panel(*_prices_events(spark, root), window)


def event_volume_ratio(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    """Average volume after each event over the days before, per ticker."""
    return ev.event_volume_ratio(*_prices_events(spark, root), window)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each stored day."""
    return ev.daily_returns(_t(spark, root, "stored_prices"))


# Audit ---------------------------------------------------------------------


def audit_duplicate_periods(spark: SparkSession, root: str) -> DataFrame:
    """Rows in duplicated start-end pairs per ticker and metric."""
    return au.audit_duplicate_periods(_t(spark, root, "stored_financials"))


def audit_missing_years(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each financial series."""
    return au.audit_missing_years(_t(spark, root, "stored_financials"))


def audit_null_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Financial rows with a NULL or zero amount."""
    return au.audit_null_or_zero(_t(spark, root, "stored_financials"))


def audit_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Financial rows equal in every column, with their copy count."""
    return au.audit_exact_duplicates(_t(spark, root, "stored_financials"))


def audit_thin_years(spark: SparkSession, root: str, min_days: int = 200) -> DataFrame:
    """Ticker-years with too few stored price rows."""
    return au.audit_thin_years(_t(spark, root, "stored_prices"), min_days)


def audit_report(spark: SparkSession, root: str, min_days: int = 200) -> DataFrame:
    """The numbered data-quality report."""
    return au.audit_report(_t(spark, root, "stored_financials"), _t(spark, root, "stored_prices"), min_days)


def audit_price_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Stored ticker-days held by more than one row."""
    return au.audit_price_duplicates(_t(spark, root, "stored_prices"))


def audit_price_gaps(spark: SparkSession, root: str, max_gap_days: int = 5) -> DataFrame:
    """Gaps between consecutive stored days longer than a limit."""
    return au.audit_price_gaps(_t(spark, root, "stored_prices"), max_gap_days)


def discover_tags(spark: SparkSession, root: str, needle: str = "Revenue") -> DataFrame:
    """Per filer, us-gaap tags containing ``needle`` and whether they are mapped."""
    return au.discover_tags(_t(spark, root, "fact_entries"), needle=needle)


def tag_timeline(
    spark: SparkSession, root: str, tickers: Iterable[str] | None = None, tags: Sequence[str] = schemas.REVENUE_TAGS
) -> DataFrame:
    """Annual entries under their original revenue tags, by period end."""
    return au.tag_timeline(_extracted(spark, root), tickers, tags)


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per requested ticker, which sources and tables hold it."""
    return au.universe_coverage(
        _resolved(spark, root), _t(spark, root, "stored_prices"), _t(spark, root, "stored_financials"), _t(spark, root, "companies")
    )


def earliest_available_price(
    spark: SparkSession,
    root: str,
    tickers: Iterable[str] | None = None,
    start: DateLike = schemas.BACKFILL_START,
    end: DateLike = schemas.BACKFILL_END,
) -> DataFrame:
    """First landed trading day per ticker inside a range."""
    return au.earliest_available_price(_t(spark, root, "price_bars"), tickers, start, end)


def revenue_tag_changeovers(spark: SparkSession, root: str) -> DataFrame:
    """Annual periods reported under two or more mapped revenue tags."""
    return au.revenue_tag_changeovers(_extracted(spark, root))


def filer_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and fiscal year, the mapped tags with annual entries."""
    return au.filer_tag_coverage(_extracted(spark, root))


def unmapped_revenue_filers(spark: SparkSession, root: str) -> DataFrame:
    """Filers whose revenue sits only under unmapped tags."""
    return au.unmapped_revenue_filers(_t(spark, root, "fact_entries"))


def restated_comparatives(spark: SparkSession, root: str) -> DataFrame:
    """Annual values that a later annual report restated."""
    return au.restated_comparatives(_t(spark, root, "fact_entries"))


def approx_distinct_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per filer, entry count and approximate distinct tags."""
    return au.approx_distinct_tags(_t(spark, root, "fact_entries"))


def fiscal_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Annual 10-K entries dropped because their end year is after the fiscal year."""
    return au.fiscal_year_mismatch(_t(spark, root, "fact_entries"))


def landing_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landed ticker-days fetched more than once."""
    return au.landing_redeliveries(_t(spark, root, "price_bars"))


def stale_financials(spark: SparkSession, root: str) -> DataFrame:
    """Stored financial periods a full rebuild would add, change or drop."""
    return au.stale_financials(_t(spark, root, "stored_financials"), norm.clean_financials(_extracted(spark, root)))


def issuer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Directory filers grouped through shared tickers."""
    return issuers.issuer_groups(_t(spark, root, "ticker_directory"))


# Series and valuation ------------------------------------------------------


def daily_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Market value and price ratios of every ticker and trading day, from figures filed by then."""
    return valuation.daily_valuation(_t(spark, root, "stored_prices"), _t(spark, root, "ticker_directory"), _t(spark, root, "fact_entries"))


def abnormal_event_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of every ticker around every event beyond what the market's move explains."""
    return ev.abnormal_event_returns(_t(spark, root, "stored_prices"), _t(spark, root, "policy_events"))


def policy_event_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin of every company in the fiscal years before and after every event."""
    return series.policy_event_fundamentals(_t(spark, root, "stored_financials"), _t(spark, root, "policy_events"))


def quarterly_financials(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income per requested ticker and fiscal quarter."""
    return series.quarterly_financials(_resolved(spark, root), _t(spark, root, "fact_entries"))


def continuous_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """Every requested ticker's revenue year by year, with gaps and unknown tags marked."""
    return series.continuous_revenue_history(_resolved(spark, root), _t(spark, root, "fact_entries"))


def foreign_issuer_financials(spark: SparkSession, root: str) -> DataFrame:
    """Annual revenue and net income of foreign issuers, from their 20-F reports."""
    return series.foreign_issuer_financials(_t(spark, root, "fact_entries"))


def audit_overlapping_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stored fiscal periods that overlap without being equal."""
    return au.audit_overlapping_periods(_t(spark, root, "stored_financials"))


def filer_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Every requested ticker's growth and margin by year, placed among all filers."""
    return series.filer_percentiles(_resolved(spark, root), _t(spark, root, "fact_entries"))


def balance_sheet_strength(spark: SparkSession, root: str) -> DataFrame:
    """Every requested ticker's balances at its fiscal year ends, and how long its cash lasts."""
    return series.balance_sheet_strength(_resolved(spark, root), _t(spark, root, "fact_entries"))


# The whole market ----------------------------------------------------------


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """One daily price index per sector over the whole history."""
    return market.sector_index(_t(spark, root, "stored_prices"), _t(spark, root, "companies"))


def event_date_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every trading day by how strongly prices moved around it, with the policy events near it."""
    return market.event_date_ranking(_t(spark, root, "stored_prices"), _t(spark, root, "policy_events"))


def closest_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten tickers whose prices move most like each ticker's own."""
    return market.closest_peers(_t(spark, root, "stored_prices"))
