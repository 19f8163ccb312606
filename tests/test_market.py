"""Market-wide comparisons, balances and share splits on made-up rows, worked out by hand or by a plain version."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from fundlens.operators import market, series
from fundlens.plans import splits as plan
from fundlens.sources import tables
from tests.helpers import bag, d, fact, table

NAN = float("nan")


def closes(ticker, values, start="2024-01-01"):
    return [(ticker, d(start) + dt.timedelta(days=k), None, None, None, v, 10) for k, v in enumerate(values) if v is not False]


def test_sector_index(spark):
    """AAA counts in two sectors, its repeated profile once; the day with two closes moves nothing."""
    prices = closes("AAA", [10.0, 11.0, 5.5, 5.5]) + closes("BBB", [False, 10.0, 10.0, 20.0]) + closes("NOPROFILE", [1.0, 9.0])
    prices += [prices[0], *closes("CCC", [1.0, 2.0, 3.0]), *closes("CCC", [1.0, 2.5, 3.0])]
    profiles = [("AAA", "A", "Tech"), ("AAA", "A again", "Tech"), ("AAA", "A", "Energy"), ("BBB", "B", "Tech"), ("CCC", "C", None)]
    found = market.sector_index(table(spark, "stored_prices", prices), table(spark, "companies", profiles)).collect()
    day = lambda k: d(f"2024-01-0{k}")
    expected = [("Tech", day(2), 1, 0.1, 110.0, 0.0), ("Tech", day(3), 2, -0.25, 82.5, 25.0), ("Tech", day(4), 2, 0.5, 123.75, 0.0)]
    expected += [("Energy", day(2), 1, 0.1, 110.0, 0.0), ("Energy", day(3), 1, -0.5, 55.0, 50.0), ("Energy", day(4), 1, 0.0, 55.0, 50.0), (None, day(3), 1, 2.0, 300.0, 0.0)]
    assert bag(found, 9) == bag(expected, 9)


def test_event_date_ranking(spark):
    """With a window of one row: BBB has no bar on the 3rd, so its bar of the 4th stands for both days."""
    prices = closes("AAA", [10.0, 10.0, 20.0, 10.0, 10.0]) + closes("BBB", [10.0, 10.0, False, 40.0, 20.0]) + closes("ZERO", [0.0, 1.0, 1.0, None, NAN])
    events = [(d("2023-12-31"), "before all"), (d("2024-01-03"), "x"), (d("2024-02-01"), "after all")]
    found = market.event_date_ranking(table(spark, "stored_prices", prices), table(spark, "policy_events", events), window=1, near=1).collect()
    # The 2nd: AAA 10 to 20, BBB 10 to 40. The 3rd: AAA 10 to 10, BBB 10 to 20. The 4th: AAA 20 to 10, BBB 10 to 20.
    expected = [(d("2024-01-02"), 2, 200.0, 1 / 3, None, True), (d("2024-01-03"), 2, 50.0, 2 / 3, d("2024-01-03"), True), (d("2024-01-04"), 2, 25.0, 1.0, None, True)]
    assert bag(found, 9) == bag(expected, 9)


def test_closest_peers_like_a_plain_version(spark):
    """Small blocks, so that pairs within and across blocks occur; one ticker never moves, two are equal."""
    rng = random.Random(5)
    common = [rng.gauss(0, 0.02) for _ in range(60)]
    prices, paths = [], {}
    for k in range(14):
        level, path = 100.0, []
        for day in range(60):
            level *= 1 + (k % 5) * common[day] / 4 + rng.gauss(0, 0.01)
            path.append(False if rng.random() < 0.05 else level)
        paths[f"T{k:02d}"] = path
    paths["T13"], paths["FLAT"], paths["SHORT"] = paths["T12"], [7.0] * 60, paths["T01"][:20]
    for ticker, path in paths.items():
        prices += closes(ticker, path)
    prices += prices[:40]

    returns = {}
    for ticker, path in paths.items():
        known = [(k, v) for k, v in enumerate(path) if v is not False]
        returns[ticker] = {k: v / before - 1 for (_, before), (k, v) in zip(known, known[1:], strict=False)}
    expected = []
    for a in paths:
        pairs = []
        for b in paths.keys() - {a}:
            shared = sorted(returns[a].keys() & returns[b].keys())
            x, y = [returns[a][k] for k in shared], [returns[b][k] for k in shared]
            if len(shared) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                r = np.corrcoef(x, y)[0, 1]
                pairs.append((-round(r, 6), b, r, len(shared)))
        expected += [(a, k + 1, b, r, n) for k, (_, b, r, n) in enumerate(sorted(pairs)[:4])]
    found = market.closest_peers(table(spark, "stored_prices", prices), count=4, least_days=30, block=5)
    assert len(expected) == 14 * 4
    assert bag(found.collect(), 8) == bag(expected, 8)
    assert market.closest_peers(table(spark, "stored_prices", [])).collect() == []


@pytest.fixture(scope="module")
def resolved(spark):
    return spark.createDataFrame([("AAA", 1), ("aaa", 1), ("ZZZ", None)], "ticker string, cik long")


def test_filer_percentiles(spark, resolved):
    """Filer 1 skips 2022; filers 2 to 4 are not requested but compete; filer 4 has no growth in 2023."""
    year = lambda cik, y, revenue, income=None, seq=0: [fact(cik, "Revenues", seq, f"{y}-01-01", f"{y}-12-31", revenue, y)] + ([fact(cik, "NetIncomeLoss", seq, f"{y}-01-01", f"{y}-12-31", income, y)] if income is not None else [])
    rows = year(1, 2021, 100, 10) + year(1, 2023, 150, 15) + year(2, 2022, 100) + year(2, 2023, 120, 60) + year(3, 2022, 10) + year(3, 2023, 15, 0) + year(4, 2023, 0, 5)
    rows += [rows[0], fact(1, "SalesRevenueNet", 0, "2023-01-01", "2023-12-31", 999, 2023), fact(1, "Revenues", 1, "2022-07-01", "2023-06-30", 5, 2023)]
    found = series.filer_percentiles(resolved, table(spark, "fact_entries", rows)).collect()
    # Growth in 2023: 50, 20, 50. Margins: 10, 50, 0.
    expected = [(t, *r) for t in ("AAA", "aaa") for r in [(2021, None, None, 10.0, 0.0), (2023, 50.0, 1 / 3, 10.0, 1 / 3)]]
    assert bag(found, 6) == bag(expected, 6)


def test_balance_sheet_strength(spark, resolved):
    at = lambda tag, val, seq=0, end="2023-12-31", fy=2023, start=None, **more: fact(1, tag, seq, start, end, val, fy, **more)
    rows = [at("Assets", 200), at("Assets", 200), at("Assets", 999, seq=1), at("Liabilities", 50), at("CashAndCashEquivalentsAtCarryingValue", 30)]
    rows += [at("NetIncomeLoss", -20, start="2023-01-01"), at("NetIncomeLoss", -99, start="2023-10-01"), at("StockholdersEquity", 1, form="10-K/A"), at("StockholdersEquity", 1, start="unreadable")]
    rows += [at("StockholdersEquity", 7, end="2022-12-31", fy=2022), at("Assets", 0, end="2022-12-31", fy=2022), at("Liabilities", 5, end="2022-12-31", fy=2022), at("Assets", 5, end="2021-12-31", fy=None), at("NetIncomeLoss", 5, start="2020-01-01", end="2020-12-31", fy=2020)]
    found = series.balance_sheet_strength(resolved, table(spark, "fact_entries", rows)).collect()
    expected = [(t, *r) for t in ("AAA", "aaa") for r in [(d("2023-12-31"), 200.0, 50.0, None, 30.0, -20.0, 25.0, 1.5), (d("2022-12-31"), 0.0, 5.0, 7.0, None, None, None, None)]]
    assert bag(found) == bag(expected)


def split(spark, *rows):
    return spark.createDataFrame([(t, d(day), r) for t, day, r in rows], "ticker string, split_date date, ratio double")


def stored(df):
    return bag(df.select("ticker", "trade_date", "open", "close", "volume").collect(), 9)


def test_splits_are_applied_once(spark, scratch, monkeypatch):
    """Four for one on the 3rd; then the same again with one for two on the 2nd, which changes the 1st only."""
    rows = [("AAA", d(f"2024-01-0{k}"), 8.0, 8.0, NAN, 16.0, v) for k, v in ((1, 5), (1, 5), (2, 5), (3, None), (4, 7))]
    rows.append(("BBB", d("2024-01-01"), 1.0, 1.0, 1.0, None, 3))
    table(spark, "stored_prices", rows).write.parquet(tables.table_path(scratch, "stored_prices"))
    late = [("AAA", d("2024-01-03"), 8.0, 16.0, None), ("AAA", d("2024-01-04"), 8.0, 16.0, 7), ("BBB", d("2024-01-01"), 1.0, None, 3)]
    once = bag([("AAA", d("2024-01-01"), 2.0, 4.0, 20)] * 2 + [("AAA", d("2024-01-02"), 2.0, 4.0, 20), *late])
    first = split(spark, ("AAA", "2024-01-03", 4.0), ("NONE", "2024-01-03", 3.0))

    def stops(*args, **more):
        raise KeyboardInterrupt

    # A run that stops after its record, before the new table: the next run applies the split.
    monkeypatch.setattr(plan, "replace_table", stops)
    with pytest.raises(KeyboardInterrupt):
        plan.apply_share_splits(spark, scratch, first)
    monkeypatch.undo()
    assert stored(plan.apply_share_splits(spark, scratch, first)) == once
    assert stored(plan.apply_share_splits(spark, scratch, first)) == once
    twice = bag([("AAA", d("2024-01-01"), 4.0, 8.0, 10)] * 2 + [("AAA", d("2024-01-02"), 2.0, 4.0, 20), *late])
    assert stored(plan.apply_share_splits(spark, scratch, first.union(split(spark, ("AAA", "2024-01-02", 0.5))))) == twice
    with pytest.raises(ValueError):
        plan.apply_share_splits(spark, scratch, split(spark, ("AAA", "2024-01-02", 0.0)))


def test_peer_search_over_parts_of_the_calendar(monkeypatch):
    """Made-up returns with gaps; sums over parts of the calendar give the plain correlation."""
    monkeypatch.setattr(market, "DAYS", 7)
    rng = np.random.default_rng(5)
    days = [np.sort(rng.choice(90, 60, replace=False)) for _ in range(6)]
    returns = [rng.normal(size=60) for _ in days]
    found, n = market._correlations((days[:2], returns[:2]), (days[2:], returns[2:]), 10)
    for i in range(2):
        for j in range(4):
            _, a, b = np.intersect1d(days[i], days[j + 2], return_indices=True)
            assert n[i, j] == len(a)
            assert abs(found[i, j] - np.corrcoef(returns[i][a], returns[j + 2][b])[0, 1]) < 1e-9
