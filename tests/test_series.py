"""Financial series, valuation and event models on small cases worked out by hand or by a plain version."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fundlens import schemas
from fundlens.operators import audit, events, series, valuation
from tests.helpers import bag, d, fact, table


@pytest.fixture(scope="module")
def resolved(spark):
    return spark.createDataFrame([("AAA", 1, ""), ("aaa", 1, ""), ("ZZZ", None, None)], "ticker string, cik long, cik_padded string")


def entry(tag, start, end, val, fy, fp="FY", form="10-K", filed="2024-02-01", accn="a1", seq=0, taxonomy="us-gaap", unit="USD", cik=1):
    return (cik, taxonomy, tag, unit, seq, start, end, float(val), fy, fp, form, filed, accn, None)


def test_valuation_uses_what_was_filed_before_the_day(spark):
    """The report on 2020 comes after that on 2021 and changes nothing; a filing counts from the next day."""
    days = ["2021-01-04", "2022-02-01", "2022-02-02", "2022-06-02", "2022-06-03"]
    prices = [("AAA", d(x), 1.0, 1.0, 1.0, c, 1) for x, c in zip(days, [1.0, 2.0, 3.0, 4.0, 5.0], strict=True)]
    prices += [prices[0], ("AAA", d("2022-03-01"), 1.0, 1.0, 1.0, 7.0, 1), ("AAA", d("2022-03-01"), 1.0, 1.0, 1.0, 8.0, 1), ("AAA", d("2022-03-02"), 1.0, 1.0, 1.0, None, 1), ("BBB", d("2022-03-02"), 1.0, 1.0, 1.0, 9.0, 1)]
    shares = ("EntityCommonStockSharesOutstanding", None)
    facts = [
        entry("Revenues", "2021-01-01", "2021-12-31", 100, 2021, filed="2022-02-01"),
        entry("SalesRevenueNet", "2021-01-01", "2021-12-31", 999, 2021, filed="2022-06-01"),
        entry("Revenues", "2020-01-01", "2020-12-31", 50, 2020, filed="2022-06-02"),
        entry("NetIncomeLoss", "2021-01-01", "2021-12-31", -5, 2021, filed="2022-02-01"),
        entry(*shares, "2022-01-15", 10, 2021, filed="2022-02-01", taxonomy="dei", unit="shares"),
        entry(*shares, "2022-01-15", 20, 2022, filed="2022-06-02", taxonomy="dei", unit="shares", seq=1),
    ]
    found = valuation.daily_valuation(
        table(spark, "stored_prices", prices), table(spark, "ticker_directory", [(0, 1, "AAA", "A")]), table(spark, "fact_entries", facts)
    )
    nothing = (None,) * 6
    assert bag(found.collect()) == bag([
        ("AAA", d(days[0]), 1.0, *nothing),
        ("AAA", d(days[1]), 2.0, *nothing),
        ("AAA", d(days[2]), 3.0, 10.0, 100.0, -5.0, 30.0, 0.3, None),
        ("AAA", d(days[3]), 4.0, 10.0, 100.0, -5.0, 40.0, 0.4, None),
        ("AAA", d(days[4]), 5.0, 20.0, 100.0, -5.0, 100.0, 1.0, None),
        ("BBB", d("2022-03-02"), 9.0, *nothing),
    ])


def plain_model(closes, dates):
    """(ticker, event) -> (beta, abnormal return, t) with numpy."""
    r = {t: {b: y / x - 1 for (_, x), (b, y) in zip(s, s[1:], strict=False) if x} for t, s in closes.items()}
    out = {}
    for t in r:
        market = {day: [r[o][day] for o in r if o != t and day in r[o]] for day in r[t]}
        days = sorted(day for day in r[t] if market[day])
        y, m = np.array([r[t][x] for x in days]), np.array([np.mean(market[x]) for x in days])
        for event in dates:
            at = next((k for k, x in enumerate(days) if x >= event), None)
            if at is None or at < 125 or at + 5 >= len(days):
                continue
            fit, around = slice(at - 125, at - 5), slice(at - 5, at + 6)
            beta, alpha = np.polyfit(m[fit], y[fit], 1)
            s = np.sqrt(((y[fit] - alpha - beta * m[fit]) ** 2).sum() / 118)
            a = (y[around] - alpha - beta * m[around]).sum()
            out[t, event] = (beta, 100 * a, None if s < 1e-9 else a / s / np.sqrt(11))
    return out


def test_abnormal_returns_match_plain_model(spark):
    """Made-up prices; two tickers of one price give an exact fit and no statistic."""
    rng = random.Random(4)
    days = [d("2020-01-01") + dt.timedelta(days=k) for k in range(200)]
    closes = {}
    for t in ("AAA", "BBB", "CCC"):
        price, own = 10.0, []
        for day in days:
            price *= 1 + rng.gauss(0, 0.02)
            if rng.random() < 0.97:
                own.append((day, price))
        closes[t] = own
    closes["CCC"][20] = (closes["CCC"][20][0], 0.0)
    dates = [d("2020-03-01"), d("2020-05-20"), d("2020-06-15"), d("2020-06-15"), d("2021-01-01")]
    listed = table(spark, "policy_events", [(x, "") for x in dates])
    rows = lambda given: table(spark, "stored_prices", [(t, day, None, None, None, c, 1) for t, s in given.items() for day, c in s])
    found = events.abnormal_event_returns(rows(closes), listed).collect()
    expected = plain_model(closes, dates)
    assert {(r["ticker"], r["event_date"]) for r in found} == set(expected) and len(found) == len(expected) > 3
    for r in found:
        assert np.allclose([r["beta"], r["abnormal_return"], r["t_stat"]], expected[r["ticker"], r["event_date"]], rtol=1e-9)
    twins = events.abnormal_event_returns(rows({"AAA": closes["AAA"], "BBB": closes["AAA"]}), listed).collect()
    assert twins and all(r["t_stat"] is None and abs(r["beta"] - 1) < 1e-9 for r in twins)


def test_quarters(spark, resolved):
    """Comparatives and a second filing drop, and the fourth quarter is what the year leaves."""
    ends = [("2023-01-01", "2023-03-31"), ("2023-04-01", "2023-06-30"), ("2023-07-01", "2023-09-30")]
    q = [entry("Revenues", *p, 10 * (k + 1), 2023, f"Q{k + 1}", "10-Q", f"2023-{4 + 3 * k:02d}-20", f"q{k}") for k, p in enumerate(ends)]
    facts = [
        *q,
        q[0],
        entry("Revenues", "2022-01-01", "2022-03-31", 7, 2023, "Q1", "10-Q", "2023-04-20", "q0", 1),
        entry("SalesRevenueNet", *ends[0], 8, 2023, "Q1", "10-Q", "2023-04-20", "q0"),
        entry("Revenues", *ends[0], 9, 2023, "Q1", "10-Q", "2023-05-20", "late"),
        entry("Revenues", "2023-01-01", "2023-06-30", 30, 2023, "Q2", "10-Q", "2023-07-20", "q1", 1),
        entry("Revenues", "2023-01-01", "2023-12-31", 100, 2023),
        entry("NetIncomeLoss", *ends[1], 3, 2023, "Q2", "10-Q", "2023-07-20", "q1"),
        entry("NetIncomeLoss", "2023-01-01", "2023-12-31", 5, 2023),
    ]
    found = series.quarterly_financials(resolved, table(spark, "fact_entries", facts)).where("ticker = 'aaa'").drop("ticker")
    rows = [("Revenue", 2023, f"Q{k + 1}", d(a), d(b), 10.0 * (k + 1)) for k, (a, b) in enumerate(ends)]
    assert bag(found.collect()) == bag([*rows, ("Revenue", 2023, "Q4", d("2023-10-01"), d("2023-12-31"), 40.0), ("NetIncomeLoss", 2023, "Q2", d(ends[1][0]), d(ends[1][1]), 3.0)])


def test_revenue_history_with_gap_tag_change_and_repeats(spark, resolved):
    year = lambda tag, y, val, seq=0: fact(1, tag, seq, f"{y}-01-01", f"{y}-12-31", val, y)
    facts = [year("SalesRevenueNet", 2015, 5), year("SalesRevenueNet", 2016, 6), year("Revenues", 2016, 7), year("Revenues", 2016, 7), year("CostOfRevenue", 2016, 1)]
    facts += [year("RevenueFromGrants", 2019, 4), year("CostOfRevenue", 2019, 1), year("NetIncomeLoss", 2021, 1)]
    found = series.continuous_revenue_history(resolved, table(spark, "fact_entries", facts)).where("ticker = 'AAA'").drop("ticker")
    at = lambda y: (d(f"{y}-01-01"), d(f"{y}-12-31"))
    assert bag(found.collect()) == bag([
        (2015, "reported", "SalesRevenueNet", *at(2015), 5.0, None),
        (2016, "reported", "Revenues", *at(2016), 7.0, "CostOfRevenue"),
        (2017, "gap", *(None,) * 5),
        (2018, "gap", *(None,) * 5),
        (2019, "unmapped", *(None,) * 4, "CostOfRevenue,RevenueFromGrants"),
    ])


def test_foreign_issuers_keep_currencies_apart(spark):
    own = lambda tag, val, **more: entry(tag, "2022-01-01", "2022-12-31", val, 2022, form=more.pop("form", "20-F"), **more)
    facts = [own("Revenue", 5, taxonomy="ifrs-full", unit="EUR"), own("Revenue", 6, taxonomy="ifrs-full"), own("Revenues", 7), own("Revenues", 7), own("ProfitLoss", 1, taxonomy="ifrs-full", unit="EUR")]
    facts += [own("Revenues", 8, form="10-K"), own("Revenue", 9), own("ProfitLoss", 2)]
    found = series.foreign_issuer_financials(table(spark, "fact_entries", facts))
    at = (d("2022-01-01"), d("2022-12-31"))
    assert bag(found.collect()) == bag([(1, "Revenue", "EUR", *at, 5.0, 2022), (1, "Revenue", "USD", *at, 7.0, 2022), (1, "NetIncomeLoss", "EUR", *at, 1.0, 2022)])


def stored(*rows):
    return [(t, m, d(s), d(e), a, 2000, "10-K") for t, m, s, e, a in rows]


def test_years_around_an_event(spark):
    year = lambda y, metric, amount: ("AAA", metric, f"{y}-01-01", f"{y}-12-31", amount)
    rows = stored(*(year(y, schemas.REVENUE, a) for y, a in ((2018, 100), (2019, 0), (2021, 150), (2022, 300))), year(2018, schemas.NET_INCOME, 25), year(2021, schemas.NET_INCOME, -15))
    listed = table(spark, "policy_events", [(d(x), "") for x in ("2019-12-31", "2020-06-01", "2021-01-01", "2022-06-01", "2018-01-01")])
    found = series.policy_event_fundamentals(table(spark, "stored_financials", rows), listed).drop("ticker")
    end = lambda y: d(f"{y}-12-31")
    assert bag(found.collect()) == bag([
        (d("2019-12-31"), end(2018), end(2021), 100, 150, 50.0, 25.0, -10.0),
        (d("2020-06-01"), end(2019), end(2021), 0, 150, None, None, -10.0),
        (d("2021-01-01"), end(2019), end(2021), 0, 150, None, None, -10.0),
    ])


def test_overlapping_periods(spark):
    """A shared day links periods, a period inside a longer one counts too, and touching ones don't overlap."""
    rev = lambda s, e: ("AAA", schemas.REVENUE, s, e, 1)
    rows = stored(rev("2019-01-01", "2019-12-31"), rev("2019-01-02", "2019-12-31"), rev("2019-01-02", "2019-12-31"), rev("2020-01-01", "2020-12-31"))
    rows += stored(rev("2021-01-01", "2021-12-31"), rev("2021-02-01", "2021-03-01"), rev("2021-12-31", "2022-12-30"), rev("2023-01-01", "2022-01-01"), ("AAA", "NetIncomeLoss", "2021-01-01", "2021-12-31", 1))
    found = audit.audit_overlapping_periods(table(spark, "stored_financials", rows))
    assert bag(found.collect()) == bag([("AAA", "Revenue", d("2019-01-01"), d("2019-12-31"), 2, 3), ("AAA", "Revenue", d("2021-01-01"), d("2022-12-30"), 3, 3)])
