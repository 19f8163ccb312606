"""Small cases with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fundlens.operators import analytics as an
from fundlens.operators import audit as au
from fundlens.operators import events as ev
from fundlens.operators import normalize as norm
from fundlens.plans.dashboard import dashboard_long, dashboard_panels
from fundlens.sources.tables import read_price_bars, table_path
from tests.helpers import bag, d, fact, table

NAN = float("nan")


def _bar(ticker, day, close, fetched="2022-09-01 01:00"):
    return (dt.datetime.fromisoformat(day), 1.0, 1.0, 1.0, close, 10, ticker, dt.datetime.fromisoformat(fetched))


def _prices(spark, *rows):
    return table(spark, "stored_prices", [(t, d(day), 1.0, 1.0, 1.0, close, 10) for t, day, close in rows])


def _year(ticker, metric, year, amount):
    return (ticker, metric, d(f"{year}-01-01"), d(f"{year}-12-31"), amount, year, "10-K")


def _extracted(spark, *rows):
    rows = [(t, tag, d(f"{year}-01-01"), d(f"{year}-12-31"), float(val)) for t, tag, year, val in rows]
    return spark.createDataFrame(rows, "ticker string, tag string, period_start date, period_end date, val double")


@pytest.fixture()
def companies(spark):
    return table(spark, "companies", [("AAA", "Aaa Corp", "Tech"), ("BBB", "Bbb Co", "Tech"), ("CCC", "Ccc", None)])


def test_bars_in_a_half_open_range(spark, scratch):
    bars = [_bar("AAA", "2022-08-09", 9.0), _bar("AAA", "2022-08-10", 10.0), _bar("AAA", "2022-08-10", 10.0), _bar("aaa", "2022-08-11", NAN), _bar("AAA", "2022-08-12", 12.0)]
    table(spark, "price_bars", bars).write.parquet(table_path(scratch, "price_bars"))
    got = read_price_bars(spark, scratch, "2022-08-10", "2022-08-12").select("ticker", "trade_date", "close")
    assert bag(got.collect()) == bag([("AAA", d("2022-08-10"), 10.0)] * 2 + [("aaa", d("2022-08-11"), None)])


def test_batches_unite_by_column_name(spark):
    a = spark.createDataFrame([("AAA", 1), ("AAA", 1)], "ticker string, close int")
    b = spark.createDataFrame([(1, "AAA", "x"), (2, "BBB", None)], "close int, ticker string, note string")
    got = norm.union_batches(a, b)
    assert got.columns == ["ticker", "close", "note"]
    assert bag(got.collect()) == bag([("AAA", 1, None), ("AAA", 1, None), ("AAA", 1, "x"), ("BBB", 2, None)])


def test_companies_bounds_and_history(spark, companies):
    prices = _prices(spark, ("BBB", "2022-01-03", 5.0), ("AAA", "2022-01-05", None), ("AAA", "2022-01-04", 2.0), ("AAA", "2022-01-06", 3.0))
    assert bag(an.list_companies(companies).collect()) == bag([("AAA", "Aaa Corp", "Tech"), ("BBB", "Bbb Co", "Tech"), ("CCC", "Ccc", None)])
    assert [tuple(r) for r in an.price_date_bounds(prices).collect()] == [(d("2022-01-03"), d("2022-01-06"))]
    assert [tuple(r) for r in an.price_date_bounds(prices.limit(0)).collect()] == [(None, None)]
    got = an.price_history(prices, ["AAA"], "2022-01-04", "2022-01-05").collect()
    assert [tuple(r) for r in got] == [("AAA", d("2022-01-04"), 2.0), ("AAA", d("2022-01-05"), None)]


def test_price_audits(spark):
    prices = _prices(spark, ("AAA", "2021-12-31", 1.0), ("AAA", "2022-01-05", 2.0), ("AAA", "2022-01-05", 2.0), ("BBB", "2022-01-03", 1.0), ("BBB", "2022-01-03", None), ("BBB", "2022-01-09", 1.0))
    assert bag(au.audit_thin_years(prices, min_days=2).collect()) == bag([("AAA", 2021, 1)])  # rows count, not days
    assert bag(au.audit_price_duplicates(prices).collect()) == bag([("AAA", d("2022-01-05"), 2, True), ("BBB", d("2022-01-03"), 2, False)])
    assert bag(au.audit_price_gaps(prices, max_gap_days=5).collect()) == bag([("BBB", d("2022-01-03"), d("2022-01-09"), 6)])  # five days are no gap


def test_earliest_price_inside_the_range(spark):
    bars = table(spark, "price_bars", [_bar("AAA", "1989-12-29", 1.0), _bar("AAA", "1995-03-02", 1.0), _bar("AAA", "1995-03-01", NAN), _bar("BBB", "2020-01-01", 1.0)])
    assert bag(au.earliest_available_price(bars).collect()) == bag([("AAA", d("1995-03-01"))])


def test_repeated_landings(spark):
    bars = [_bar("AAA", "2022-01-03", NAN, "2022-01-04"), _bar("AAA", "2022-01-03", NAN, "2022-01-06"), _bar("BBB", "2022-01-03", 1.0, "2022-01-04"), _bar("BBB", "2022-01-03", 2.0, "2022-01-05"), _bar("CCC", "2022-01-03", 1.0)]
    first, second, third = (dt.datetime(2022, 1, x) for x in (4, 5, 6))
    got = au.landing_redeliveries(table(spark, "price_bars", bars)).collect()
    assert bag(got) == bag([("AAA", d("2022-01-03"), 2, first, third, True), ("BBB", d("2022-01-03"), 2, first, second, False)])


def test_revenue_tags_of_filers(spark):
    year = ("2021-01-01", "2021-12-31")
    facts = [
        fact(1, "Revenues", 0, *year, 5, 2021),
        fact(1, "Revenues", 1, *year, 5, 2021),
        fact(1, "InterestRevenue", 0, *year, 5, 2021, unit="EUR"),
        fact(1, "revenues", 0, *year, 5, 2021),
        fact(2, "RevenueMineralSales", 0, *year, 5, 2021),
        fact(2, "Revenues", 0, "2021-01-01", "2021-03-31", 5, 2021, form="10-Q"),
        fact(3, "Revenues", 0, *year, 5, 2021, taxonomy="dei"),
    ]
    facts = table(spark, "fact_entries", facts)
    assert bag(au.discover_tags(facts).collect()) == bag([(1, "Revenues", True), (1, "InterestRevenue", False), (2, "RevenueMineralSales", False), (2, "Revenues", True)])
    assert bag(au.unmapped_revenue_filers(facts).collect()) == bag([(2, 1)])  # its only mapped entry is a quarter


def test_tag_changes_of_a_series(spark):
    rows = _extracted(spark, ("AAA", "SalesRevenueNet", 2018, 7), ("AAA", "SalesRevenueNet", 2017, 6), ("AAA", "Revenues", 2018, 8), ("AAA", "NetIncomeLoss", 2018, 1), ("BBB", "Revenues", 2018, 9))
    got = [(r["period_end"].year, r["tag"], r["val"]) for r in au.tag_timeline(rows, ["AAA"]).collect()]
    assert got == [(2017, "SalesRevenueNet", 6), (2018, "Revenues", 8), (2018, "SalesRevenueNet", 7)]
    assert bag(au.revenue_tag_changeovers(rows).collect()) == bag([("AAA", d("2018-01-01"), d("2018-12-31"), 2, "Revenues", True)])


def test_annual_entries_that_the_filter_drops(spark):
    facts = [
        fact(1, "Revenues", 0, "2020-01-01", "2020-12-31", 10, 2020),
        fact(1, "Revenues", 1, "2020-01-01", "2020-12-31", 12, 2021),  # restated a year later
        fact(1, "Revenues", 2, "2020-01-01", "2020-12-31", 10, 2022),
        fact(2, "Revenues", 0, "2020-02-02", "2021-01-30", 9, 2020),  # a fiscal year that ends in January
        fact(2, "Revenues", 1, "2020-11-01", "2021-01-30", 3, 2020),
    ]
    facts = table(spark, "fact_entries", facts)
    assert bag(au.restated_comparatives(facts).collect()) == bag([(1, "Revenues", d("2020-12-31"), 2021, 10.0, 12.0)])
    assert bag(au.fiscal_year_mismatch(facts).collect()) == bag([(2, 2020, 1)])


def test_coverage_of_requested_tickers(spark, companies):
    resolved = spark.createDataFrame([("AAA", 1), ("ZZZ", None)], "ticker string, cik long")
    prices, fin = _prices(spark, ("AAA", "2022-01-03", 1.0)), table(spark, "stored_financials", [_year("ZZZ", "Revenue", 2021, 5)])
    got = au.universe_coverage(resolved, prices, fin, companies).collect()
    assert bag(got) == bag([("AAA", True, True, False, True), ("ZZZ", False, False, True, False)])


def test_stored_against_rebuilt_financials(spark):
    stored = [_year("AAA", "Revenue", 2019, 1), _year("AAA", "Revenue", 2019, 1), _year("AAA", "Revenue", 2020, 2), _year("AAA", "Revenue", 2021, 3)]
    rebuilt = [_year("AAA", "Revenue", 2019, 1), _year("AAA", "Revenue", 2020, 5), _year("AAA", "Revenue", 2022, 4)]
    got = au.stale_financials(*(table(spark, "stored_financials", x) for x in (stored, rebuilt)))
    got = [(r["period_end"].year, r["stored_amount"], r["rebuilt_amount"], r["status"]) for r in got.orderBy("period_end").collect()]
    assert got == [(2020, 2, 5, "changed"), (2021, 3, None, "not_in_filings"), (2022, None, 4, "missing")]


def test_sectors(spark, companies):
    fin = [_year("AAA", "Revenue", 2021, 5), _year("BBB", "Revenue", 2021, 7), _year("BBB", "NetIncomeLoss", 2021, -1), _year("CCC", "Revenue", 2021, 2), _year("ZZZ", "Revenue", 2021, 9)]
    got = an.sector_revenue_totals(table(spark, "stored_financials", fin), companies).collect()
    assert bag(got) == bag([("Tech", 2021, 12, -1, 2), (None, 2021, 2, None, 1)])
    closes = {"AAA": (10.0, 11.0, 12.0), "BBB": (10.0, 1.0, 15.0), "CCC": (20.0, 20.0, 10.0)}
    days = ("2022-08-08", "2022-08-09", "2022-08-10")
    prices = _prices(spark, *[(t, day, c) for t, own in closes.items() for day, c in zip(days, own, strict=True)])
    events = table(spark, "policy_events", [(d("2022-08-09"), "made-up act")])
    got = ev.event_return_by_sector(prices, events, companies, window=1).collect()
    assert bag(got) == bag([(d("2022-08-09"), "Tech", 2, 35.0), (d("2022-08-09"), None, 1, -50.0)])


def test_dashboard_panels_keep_their_order(spark, companies):
    fin = [_year("AAA", metric, y, 100 + y % 7) for y in range(2010, 2022) for metric in ("Revenue", "NetIncomeLoss")]
    prices = _prices(spark, ("AAA", "2010-01-04", 1.0), ("AAA", "2021-12-31", 2.0))
    events = table(spark, "policy_events", [(d("2015-08-09"), "made-up act")])
    panels = dashboard_panels(companies, prices, table(spark, "stored_financials", fin), events, ["AAA"])
    rows = dashboard_long(panels).orderBy("panel", "row_order").collect()
    assert {r["panel"] for r in rows} == set(panels)
    assert [json.loads(r["row"])["min_date"] for r in rows if r["panel"] == "bounds"] == ["2010-01-04"]
    ends = [json.loads(r["row"])["period_end"] for r in rows if r["panel"] == "revenue_growth"]
    assert ends == [str(r["period_end"]) for r in panels["revenue_growth"].collect()]
    assert len(ends) > 10
