"""Event study on hand-built bars, and against a brute-force version."""

from __future__ import annotations

import datetime as dt
import random

from fundlens.functions.series import number_rows, previous_row
from fundlens.operators import events as ev
from tests.helpers import bag, d, table
from pyspark.sql import Window
from pyspark.sql import functions as F


def _bars(spark):
    days = ["2022-08-10", "2022-08-11", "2022-08-12", "2022-08-15", "2022-08-16", "2022-08-17", "2022-08-18"]
    rows = [("AAA", d(x), 1.0, 1.0, 1.0, float(10 + i), 100) for i, x in enumerate(days)]
    return table(spark, "stored_prices", rows)


def _events(spark, dates):
    return table(spark, "policy_events", [(d(x), f"event {i}") for i, x in enumerate(dates)])


def test_anchor_and_window_two(spark):
    events = _events(spark, ["2022-08-01", "2022-08-12", "2022-08-13", "2022-08-17", "2022-08-19", "2022-08-13"])
    anchors = ev.event_anchor(_bars(spark), events).collect()
    assert bag(anchors) == bag(
        [
            ("AAA", d("2022-08-01"), d("2022-08-10"), 1),
            ("AAA", d("2022-08-12"), d("2022-08-12"), 3),
            ("AAA", d("2022-08-13"), d("2022-08-15"), 4),
            ("AAA", d("2022-08-17"), d("2022-08-17"), 6),
        ]
    )
    got = ev.event_window_return(_bars(spark), events, window=2).collect()
    assert bag(got) == bag(
        [
            ("AAA", d("2022-08-12"), 10.0, 14.0, 40.0),
            ("AAA", d("2022-08-13"), 11.0, 15.0, 36.36),
        ]
    )


def test_zero_and_null_closes(spark):
    rows = [("AAA", d(f"2022-08-{10 + i:02d}"), 1.0, 1.0, 1.0, c, 1) for i, c in enumerate([0.0, 5.0, 7.0, None, 9.0])]
    prices = table(spark, "stored_prices", rows)
    events = _events(spark, ["2022-08-11", "2022-08-12"])
    got = ev.event_study(prices, events, window=1).collect()
    # 08-11: before 0.0 gives a NULL return; 08-12: the close after is NULL, so no row.
    assert bag(got) == bag([("AAA", d("2022-08-11"), d("2022-08-11"), 0.0, 7.0, None)])


def _random_prices(seed: int):
    rnd = random.Random(seed)
    rows = []
    for t in ["AAA", "BBB", "CCC"]:
        day = dt.date(1995 + rnd.randint(0, 3), 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        for _ in range(rnd.randint(50, 400)):
            # mostly daily steps, sometimes a gap of months or years
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 2, 3, 5, 40, 400]))
            close = None if rnd.random() < 0.03 else round(rnd.uniform(1, 100), 2)
            rows.append((t, day, 1.0, 1.0, 1.0, close, 1))
    events = sorted({dt.date(1994, 6, 1) + dt.timedelta(days=rnd.randint(0, 365 * 12)) for _ in range(25)})
    return rows, events


def _brute_force(rows, events, window):
    out = set()
    for t in sorted({r[0] for r in rows}):
        bars = sorted((r for r in rows if r[0] == t), key=lambda r: r[1])
        for e in events:
            idx = next((i for i, r in enumerate(bars) if r[1] >= e), None)
            if idx is None or idx - window < 0 or idx + window >= len(bars):
                continue
            b, a = bars[idx - window][5], bars[idx + window][5]
            if b is None or a is None:
                continue
            ret = None if b == 0 else round((a - b) * 100 / b, 2)
            out.add((t, e, bars[idx][1], b, a, ret))
    return out


def test_event_study_matches_brute_force(spark):
    for seed in (1, 2):
        rows, events = _random_prices(seed)
        prices = table(spark, "stored_prices", rows)
        evs = table(spark, "policy_events", [(e, "x") for e in events])
        for window in (1, 5):
            got = {tuple(r) for r in ev.event_study(prices, evs, window).collect()}
            assert got == _brute_force(rows, events, window)


def test_multi_window_equals_single_windows(spark):
    rows, events = _random_prices(3)
    prices = table(spark, "stored_prices", rows)
    evs = table(spark, "policy_events", [(e, "x") for e in events])
    multi = bag(ev.event_returns_multi_window(prices, evs, [1, 5, 10]).collect())
    single = bag(
        [(w, *r) for w in (1, 5, 10) for r in ev.event_window_return(prices, evs, w).collect()]
    )
    assert multi == single


def test_numbering(spark):
    rows, _ = _random_prices(4)
    prices = table(spark, "stored_prices", rows)
    got = bag(ev.trading_day_index(prices).collect())
    w = Window.partitionBy("ticker").orderBy("trade_date")
    plain = prices.select("ticker", "trade_date", "close", F.row_number().over(w).alias("day_num"))
    assert got == bag(plain.collect())


def test_previous_row(spark):
    rows, _ = _random_prices(5)
    prices = table(spark, "stored_prices", rows)
    got = previous_row(prices, ["ticker"], ["trade_date"], ["close"])
    w = Window.partitionBy("ticker").orderBy("trade_date")
    plain = prices.withColumn("pc", F.lag("close").over(w))
    assert bag(got.select("ticker", "trade_date", "prev_close").collect()) == bag(
        plain.select("ticker", "trade_date", "pc").collect()
    )


def test_number_rows_global(spark):
    df = spark.createDataFrame([(i % 3, f"k{i:03d}") for i in range(50)], "g int, k string")
    got = number_rows(df.withColumn("_c", F.col("g")), [], [F.col("k")], ["_c"], "n").collect()
    expected = sorted([(g, k) for g, k in [(i % 3, f"k{i:03d}") for i in range(50)]])
    assert sorted((r["n"], r["g"], r["k"]) for r in got) == [(i + 1, g, k) for i, (g, k) in enumerate(expected)]


def test_daily_returns_drops_conflicting_days(spark):
    rows = [
        ("AAA", d("2022-01-03"), 1.0, 1.0, 1.0, 10.0, 1),
        ("AAA", d("2022-01-04"), 1.0, 1.0, 1.0, 11.0, 1),
        ("AAA", d("2022-01-04"), 1.0, 1.0, 1.0, 11.0, 1),  # exact repeat collapses
        ("AAA", d("2022-01-05"), 1.0, 1.0, 1.0, 12.0, 1),
        ("AAA", d("2022-01-05"), 1.0, 1.0, 1.0, 13.0, 1),  # two closes: day dropped
        ("AAA", d("2023-01-02"), 1.0, 1.0, 1.0, 22.0, 1),
    ]
    got = ev.daily_returns(table(spark, "stored_prices", rows)).collect()
    assert bag(got) == bag([("AAA", d("2022-01-04"), 10.0), ("AAA", d("2023-01-02"), 100.0)])


def test_panel_offsets(spark):
    got = ev.price_event_window_panel(_bars(spark), _events(spark, ["2022-08-13"]), window=2).collect()
    assert sorted((r["offset"], r["close"]) for r in got) == [(-2, 11.0), (-1, 12.0), (0, 13.0), (1, 14.0), (2, 15.0)]


def test_quantiles_close_to_exact(spark):
    rows, events = _random_prices(6)
    prices = table(spark, "stored_prices", rows)
    evs = table(spark, "policy_events", [(e, "x") for e in events])
    q = {r["event_date"]: r for r in ev.approx_event_return_quantiles(prices, evs, window=1).collect()}
    exact = {}
    for r in ev.event_study(prices, evs, 1).where("pct_return is not null").collect():
        exact.setdefault(r["event_date"], []).append(r["pct_return"])
    assert set(q) == set(exact)
    for e, vals in exact.items():
        vals.sort()
        assert q[e]["n"] == len(vals)
        assert q[e]["p50"] in vals and q[e]["p25"] <= q[e]["p50"] <= q[e]["p75"]


def test_sector_returns_by_window(spark):
    days = ["2022-08-10", "2022-08-11", "2022-08-12", "2022-08-15", "2022-08-16", "2022-08-17", "2022-08-18"]
    rows = [("AAA", d(x), 1.0, 1.0, 1.0, float(10 + i), 100) for i, x in enumerate(days)]
    rows += [("BBB", d(x), 1.0, 1.0, 1.0, 5.0, 100) for x in days]
    prices = table(spark, "stored_prices", rows)
    events = _events(spark, ["2022-08-12", "2022-08-15", "2022-08-15"])
    companies = table(
        spark,
        "companies",
        [
            ("AAA", "AAA Inc", "Tech"),
            ("AAA", "AAA Inc", "Tech"),  # repeated profile counts once
            ("AAA", "AAA Inc", "Energy"),  # second sector counts too
            ("BBB", "BBB Inc", None),
            ("CCC", "CCC Inc", "Tech"),  # no prices
        ],
    )
    got = ev.sector_event_returns_by_window(prices, events, companies, windows=(1, 2)).collect()
    w1 = (18.18 + 16.67) / 2
    w2 = (40.0 + 36.36) / 2
    assert bag(got) == bag(
        [
            (1, "Tech", 1, 2, w1, 100.0),
            (1, "Energy", 1, 2, w1, 100.0),
            (1, None, 1, 2, 0.0, 0.0),
            (2, "Tech", 1, 2, w2, 100.0),
            (2, "Energy", 1, 2, w2, 100.0),
            (2, None, 1, 2, 0.0, 0.0),
        ]
    )


def test_event_volume_ratio(spark):
    days = ["2022-08-10", "2022-08-11", "2022-08-12", "2022-08-15", "2022-08-16", "2022-08-17", "2022-08-18"]
    rows = [("AAA", d(x), 1.0, 1.0, 1.0, 10.0, 100 * (i + 1)) for i, x in enumerate(days)]
    rows += [("BBB", d(x), 1.0, 1.0, 1.0, 5.0, 0 if i < 3 else 50) for i, x in enumerate(days)]
    prices = table(spark, "stored_prices", rows)
    events = _events(spark, ["2022-08-11", "2022-08-13", "2022-08-17", "2022-08-18"])
    got = ev.event_volume_ratio(prices, events, window=2).collect()
    # 08-11 lacks a second day before and 08-18 a second day after; BBB's zero volume before gives NULL.
    assert bag(got, 4) == bag(
        [
            ("AAA", d("2022-08-13"), d("2022-08-15"), 250.0, 450.0, 1.8),
            ("AAA", d("2022-08-17"), d("2022-08-17"), 450.0, 650.0, 1.4444),
            ("BBB", d("2022-08-13"), d("2022-08-15"), 0.0, 50.0, None),
            ("BBB", d("2022-08-17"), d("2022-08-17"), 50.0, 50.0, 1.0),
        ],
        4,
    )
