"""Fundamentals questions on a hand-built financials table."""

from __future__ import annotations

import pytest

from fundlens.operators import analytics as an
from fundlens.operators import audit as au
from tests.helpers import bag, d, table


def _fin_rows():
    rows = []
    for ticker, year, rev, inc in [
        ("AAA", 2019, 100, 10),
        ("AAA", 2020, 150, -15),
        ("AAA", 2022, 120, 30),
        ("BBB", 2020, 0, -5),
        ("BBB", 2021, 50, 20),
        ("BBB", 2022, 100, None),
        ("CCC", 2022, 200, 20),
    ]:
        s, e = d(f"{year}-01-01"), d(f"{year}-12-31")
        rows.append((ticker, "Revenue", s, e, rev, year, "10-K"))
        if inc is not None:
            rows.append((ticker, "NetIncomeLoss", s, e, inc, year, "10-K"))
    return rows


@pytest.fixture()
def fin(spark):
    return table(spark, "stored_financials", _fin_rows())


@pytest.fixture()
def companies(spark):
    return table(spark, "companies", [("AAA", "Aaa Corp", "Tech"), ("BBB", "Bbb Co", "Energy"), ("CCC", "Ccc", "Tech")])


def test_revenue_growth(fin):
    got = an.revenue_growth(fin).collect()
    assert bag(got) == bag(
        [
            ("AAA", d("2020-12-31"), 50.0),
            ("AAA", d("2022-12-31"), -20.0),
            ("BBB", d("2021-12-31"), None),
            ("BBB", d("2022-12-31"), 100.0),
        ]
    )
    ends = [r["period_end"] for r in got]
    assert ends == sorted(ends, reverse=True)


def test_net_margin(fin):
    got = an.net_margin(fin).collect()
    assert bag(got) == bag(
        [
            ("AAA", d("2019-12-31"), 10.0),
            ("AAA", d("2020-12-31"), -10.0),
            ("AAA", d("2022-12-31"), 25.0),
            ("BBB", d("2020-12-31"), None),
            ("BBB", d("2021-12-31"), 40.0),
            ("CCC", d("2022-12-31"), 10.0),
        ]
    )


def test_leaders(fin):
    assert [tuple(r) for r in an.top_growth(fin).collect()] == [("BBB", 100.0)]
    assert [tuple(r) for r in an.top_margin(fin).collect()] == [("BBB", 40.0)]
    assert [tuple(r) for r in an.top_margin(fin, ["AAA", "CCC"]).collect()] == [("AAA", 25.0)]
    assert an.top_growth(fin, []).collect() == []


def test_summary_cards(fin):
    row = an.summary_cards(fin, as_of="2025-01-06").collect()
    assert [tuple(r) for r in row] == [(3, "BBB", "BBB", "Jan 06")]
    row = an.summary_cards(fin, ["CCC"], as_of="2024-11-30").collect()
    assert [tuple(r) for r in row] == [(1, "N/A", "CCC", "Nov 30")]
    row = an.summary_cards(fin, [], as_of="2024-11-30").collect()
    assert [tuple(r) for r in row] == [(0, "N/A", "N/A", "Nov 30")]


def test_company_comparison(fin, companies):
    got = [tuple(r) for r in an.company_comparison(fin, companies, None, "2019-01-01", "2022-12-31").collect()]
    assert got == [("AAA", "Tech", 120, 25.0, -20.0), ("CCC", "Tech", 200, 10.0, None)]
    got = [tuple(r) for r in an.company_comparison(fin, companies, None, "2020-01-01", "2021-12-31").collect()]
    assert got == [("AAA", "Tech", 150, -10.0, 50.0), ("BBB", "Energy", 50, 40.0, None)]


def test_growth_history_uses_prior_outside_range(fin):
    got = an.growth_history(fin, ["AAA"], "2021-01-01", "2022-12-31").collect()
    assert [tuple(r) for r in got] == [("AAA", d("2022-12-31"), 2022, -20.0)]


def test_revenue_vs_income_labels(fin):
    got = an.revenue_vs_income(fin, ["BBB"], "2022-01-01", "2022-12-31").collect()
    assert [tuple(r) for r in got] == [("BBB", d("2022-12-31"), 2022, "Revenue", 100)]
    got = an.revenue_vs_income(fin, ["AAA"], "2019-01-01", "2019-12-31").collect()
    assert bag(got) == bag([("AAA", d("2019-12-31"), 2019, "Revenue", 100), ("AAA", d("2019-12-31"), 2019, "Net income", 10)])


def test_audits_on_fixture(fin):
    assert bag(au.audit_missing_years(fin).collect()) == bag([("AAA", "Revenue", 2021), ("AAA", "NetIncomeLoss", 2021)])
    assert bag(au.audit_null_or_zero(fin).collect()) == bag([("BBB", "Revenue", d("2020-12-31"))])


def test_repeats_and_null_copies(spark):
    rows = _fin_rows() + [
        ("AAA", "Revenue", d("2020-01-01"), d("2020-12-31"), 150, 2020, "10-K"),  # exact repeat
        ("CCC", "Revenue", d("2022-01-01"), d("2022-12-31"), None, 2022, "10-K"),  # null-amount copy
    ]
    fin = table(spark, "stored_financials", rows)
    got = bag(an.revenue_growth(fin, ["AAA"]).collect())
    # The repeat is a row of its own: it compares with its twin (0 %), and 2022 with the repeat.
    assert got == bag([("AAA", d("2020-12-31"), 50.0), ("AAA", d("2020-12-31"), 0.0), ("AAA", d("2022-12-31"), -20.0)])
    assert bag(au.audit_exact_duplicates(fin).collect()) == bag(
        [("AAA", "Revenue", d("2020-01-01"), d("2020-12-31"), 150, 2020, "10-K", 2)]
    )
    assert bag(au.audit_duplicate_periods(fin).collect()) == bag([("AAA", "Revenue", 2), ("CCC", "Revenue", 2)])
    report = [tuple(r) for r in au.audit_report(fin, spark.createDataFrame([], "ticker string, trade_date date, open double, high double, low double, close double, volume bigint")).collect()]
    assert report == [
        (1, "duplicate_periods", "AAA", "Revenue", 2),
        (2, "duplicate_periods", "CCC", "Revenue", 2),
        (3, "missing_years", "AAA", "NetIncomeLoss", 1),
        (4, "missing_years", "AAA", "Revenue", 1),
        (5, "null_or_zero", None, None, 2),
        (6, "exact_duplicates", None, None, 2),
    ]


def test_price_event_timeline_keeps_weekend_events(spark):
    prices = table(
        spark,
        "stored_prices",
        [("AAA", d("2022-08-12"), 1.0, 1.0, 1.0, 10.0, 1), ("AAA", d("2022-08-15"), 1.0, 1.0, 1.0, 11.0, 1)],
    )
    events = table(spark, "policy_events", [(d("2022-08-13"), "a Saturday"), (d("2023-01-01"), "out of range")])
    got = an.price_event_timeline(prices, events, None, "2022-08-01", "2022-08-31").collect()
    assert bag(got) == bag(
        [
            (d("2022-08-12"), "price", "AAA", 10.0, None),
            (d("2022-08-15"), "price", "AAA", 11.0, None),
            (d("2022-08-13"), "event", None, None, "a Saturday"),
        ]
    )
    assert an.price_event_timeline(prices, events, ["ZZZ"], "2022-08-01", "2022-08-31").collect() == []


def test_sector_margin_trend(fin, companies):
    got = an.sector_margin_trend(fin, companies).collect()
    # BBB 2020 has zero revenue (no margin) and BBB 2022 no income (unpaired): neither counts.
    assert bag(got) == bag(
        [
            ("Tech", 2019, 1, 1, 10.0, 10.0, 100.0),
            ("Tech", 2020, 1, 1, -10.0, -10.0, 0.0),
            ("Tech", 2022, 2, 2, 17.5, 10.0, 100.0),
            ("Energy", 2021, 1, 1, 40.0, 40.0, 100.0),
        ]
    )


def test_sector_margin_trend_matches_exact_brute_force(spark):
    import math
    import random

    rnd = random.Random(7)
    sectors = ["Tech", "Energy", None]
    profiles = [(f"T{i:03d}", "x", sectors[i % 3]) for i in range(60)]
    profiles += [("T000", "x", "Energy"), ("T001", "x", "Energy")]  # second sector; first repeated
    rows = []
    for t, _, _ in profiles[:60]:
        for year in range(2018, 2022):
            if rnd.random() < 0.8:
                s, e = d(f"{year}-01-01"), d(f"{year}-12-31")
                rows.append((t, "Revenue", s, e, rnd.randint(1, 1000), year, "10-K"))
                rows.append((t, "NetIncomeLoss", s, e, rnd.randint(-300, 300), year, "10-K"))
    fin = table(spark, "stored_financials", rows)
    got = {(r["sector"], r["year"]): tuple(r)[2:] for r in an.sector_margin_trend(fin, table(spark, "companies", profiles)).collect()}

    amounts = {}
    for t, metric, _, e, amount, _, _ in rows:
        amounts.setdefault((t, e.year), {})[metric] = amount
    by_group = {}
    for t, sector in {(t, s) for t, _, s in profiles}:
        for (tt, year), m in amounts.items():
            if tt == t:
                margin = float(round(m["NetIncomeLoss"] * 100 / m["Revenue"] + 0.0, 2))
                by_group.setdefault((sector, year), []).append((t, margin))
    assert set(got) == set(by_group)
    for key, vals in by_group.items():
        margins = sorted(v for _, v in vals)
        n = len(margins)
        median = margins[max(math.ceil(0.5 * n), 1) - 1]
        positive = round(sum(v > 0 for v in margins) * 100 / n, 2)
        n_tickers, n_margins, avg, med, pos = got[key]
        assert (n_tickers, n_margins) == (len({t for t, _ in vals}), n)
        assert avg == pytest.approx(sum(margins) / n)
        assert med == median
        assert pos == pytest.approx(positive, abs=0.01)
