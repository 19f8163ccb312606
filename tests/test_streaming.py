"""Streaming jobs over a landing that fills in several deliveries, with restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fundlens.sources.tables import scan_table, table_path
from fundlens.streaming import landing as streams
from tests.helpers import bag, d, fact, table


def _bar(day, close, fetched, ticker="AAA"):
    return (dt.datetime.fromisoformat(day), 1.0, 1.0, 1.0, close, 10, ticker, dt.datetime.fromisoformat(fetched))


DELIVERIES = [
    [_bar("2022-08-10", 10.0, "2022-08-11 01:00"), _bar("2022-08-11", 11.0, "2022-08-11 01:00")],  # partial bar of run day
    [_bar("2022-08-11", 11.5, "2022-08-12 01:00"), _bar("2022-08-12", float("nan"), "2022-08-13 01:00")],
    [_bar("2022-08-09", 9.0, "2022-08-14 01:00"), _bar("2022-08-15", 15.0, "2022-08-16 01:00", "BBB")],
]


def _deliver(spark, landing, batch):
    table(spark, "price_bars", batch).coalesce(1).write.mode("append").parquet(table_path(landing, "price_bars"))


def test_price_landing_survives_restart(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    table(spark, "stored_prices", [("AAA", d("2022-08-09"), 1.0, 1.0, 1.0, 9.9, 1)]).write.parquet(
        table_path(store, "stored_prices")
    )
    ck = os.path.join(scratch, "ck")
    for batch in DELIVERIES[:2]:
        _deliver(spark, landing, batch)
    streams.stream_price_landing(spark, landing, store, ck, max_files=1).awaitTermination()
    _deliver(spark, landing, DELIVERIES[2])
    streams.stream_price_landing(spark, landing, store, ck, max_files=1).awaitTermination()
    # A rerun with nothing new appends nothing.
    streams.stream_price_landing(spark, landing, store, ck, max_files=1).awaitTermination()
    got = bag(scan_table(spark, store, "stored_prices").select("ticker", "trade_date", "close").collect())
    assert got == bag(
        [
            ("AAA", d("2022-08-09"), 9.9),  # stored day: the later landing changes nothing
            ("AAA", d("2022-08-10"), 10.0),
            ("AAA", d("2022-08-11"), 11.5),  # first complete landing of the day
            ("AAA", d("2022-08-12"), None),
            ("BBB", d("2022-08-15"), 15.0),
        ]
    )


def test_first_fetched_bar_wins_in_any_order_of_arrival(spark, scratch):
    landing, store, ck = (os.path.join(scratch, x) for x in ("landing", "store", "ck"))
    table(spark, "stored_prices", [("AAA", d("2022-08-09"), 1.0, 1.0, 1.0, 9.9, 1)]).write.parquet(table_path(store, "stored_prices"))
    arrivals = [
        [_bar("2022-08-10", 10.2, "2022-08-13 01:00"), _bar("2022-08-11", 11.0, "2022-08-12 01:00")],
        [_bar("2022-08-10", 10.1, "2022-08-12 01:00"), _bar("2022-08-11", 11.3, "2022-08-13 01:00"), _bar("2022-08-12", 12.0, "2022-08-13 01:00")],
        [_bar("2022-08-10", 10.0, "2022-08-11 01:00"), _bar("2022-08-09", 9.0, "2022-08-10 01:00")],
        [_bar("2022-08-10", 10.3, "2022-08-12 02:00")],
    ]
    for batch in arrivals:
        _deliver(spark, landing, batch)
        streams.stream_price_landing(spark, landing, store, ck).awaitTermination()
    got = bag(scan_table(spark, store, "stored_prices").select("trade_date", "close").collect())
    assert got == bag([(d("2022-08-09"), 9.9), (d("2022-08-10"), 10.0), (d("2022-08-11"), 11.0), (d("2022-08-12"), 12.0)])


def test_latest_close_state(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _deliver(spark, landing, DELIVERIES[0] + DELIVERIES[1])
    streams.stream_latest_close(spark, landing, out, ck, max_files=1).awaitTermination()
    _deliver(spark, landing, DELIVERIES[2])
    streams.stream_latest_close(spark, landing, out, ck, max_files=1).awaitTermination()
    got = bag(streams.read_latest_close(spark, out).collect())
    assert got == bag([("AAA", d("2022-08-11"), 11.5), ("BBB", d("2022-08-15"), 15.0)])


def test_fact_stream_order_does_not_matter(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    table(spark, "universe", [("AAA", d("2020-01-01"))]).write.parquet(table_path(landing, "universe"))
    table(spark, "ticker_directory", [(0, 1001, "AAA", "AAA INC")]).write.parquet(table_path(landing, "ticker_directory"))
    table(spark, "stored_financials", [("AAA", "Revenue", d("2020-01-01"), d("2020-12-31"), 1, 2020, "10-K")]).write.parquet(
        table_path(store, "stored_financials")
    )
    late_but_better = [fact(1001, "Revenues", 3, "2021-01-01", "2021-12-31", 100, 2021)]
    early_but_worse = [
        fact(1001, "SalesRevenueNet", 0, "2021-01-01", "2021-12-31", 99, 2021),
        fact(1001, "Revenues", 0, "2020-01-01", "2020-12-31", 50, 2020),  # before the watermark
    ]
    for batch in (early_but_worse, late_but_better):
        table(spark, "fact_entries", batch).coalesce(1).write.mode("append").parquet(table_path(landing, "fact_entries"))
    out, ck = os.path.join(store, "streamed"), os.path.join(scratch, "ck")
    streams.stream_fact_entries(spark, landing, store, out, ck, max_files=1).awaitTermination()
    got = [tuple(r) for r in streams.read_streamed_financials(spark, out).collect()]
    assert got == [("AAA", "Revenue", d("2021-01-01"), d("2021-12-31"), 100, 2021, "10-K")]
    assert [tuple(r) for r in streams.publish_streamed_financials(spark, out, store).collect()] == got
    assert streams.publish_streamed_financials(spark, out, store).collect() == []
    assert scan_table(spark, store, "stored_financials").count() == 2


def test_better_entry_replaces_a_published_period(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    table(spark, "universe", [("AAA", d("2020-01-01"))]).write.parquet(table_path(landing, "universe"))
    table(spark, "ticker_directory", [(0, 1001, "AAA", "AAA INC")]).write.parquet(table_path(landing, "ticker_directory"))
    out, ck = os.path.join(store, "streamed"), os.path.join(scratch, "ck")
    worse = [fact(1001, "SalesRevenueNet", 0, "2021-01-01", "2021-12-31", 99, 2021), fact(1001, "NetIncomeLoss", 0, "2021-01-01", "2021-12-31", 7, 2021)]
    better = [fact(1001, "Revenues", 3, "2021-01-01", "2021-12-31", 100, 2021)]
    for batch in (worse, better):
        table(spark, "fact_entries", batch).coalesce(1).write.mode("append").parquet(table_path(landing, "fact_entries"))
        streams.stream_fact_entries(spark, landing, store, out, ck).awaitTermination()
        streams.publish_streamed_financials(spark, out, store)
    got = bag(scan_table(spark, store, "stored_financials").select("metric", "amount").collect())
    assert got == bag([("Revenue", 100), ("NetIncomeLoss", 7)])


def test_compacted_financials_read_the_same(spark, scratch, monkeypatch):
    out, store = os.path.join(scratch, "out"), os.path.join(scratch, "store")
    row = lambda year, amount: ("AAA", "Revenue", d(f"{year}-01-01"), d(f"{year}-12-31"), amount, year, "10-K")
    batch = lambda number, *rows: streams.write_batch(table(spark, "stored_financials", list(rows)), out, number)
    current = lambda: sorted(r["amount"] for r in streams.read_streamed_financials(spark, out).collect())
    streams.compact_streamed_financials(spark, out)  # nothing to compact yet
    assert current() == []
    batch(0, row(2020, 1), row(2021, 2))
    batch(1, row(2021, 3))
    streams.compact_streamed_financials(spark, out)
    assert current() == [1, 3]
    assert all("_snapshots" in f for f in streams.read_streamed_financials(spark, out).inputFiles())
    batch(2, row(2020, 4))
    assert current() == [3, 4]
    monkeypatch.setattr(streams, "COMPACT_AFTER", 1)
    assert streams.publish_streamed_financials(spark, out, store).count() == 2
    assert [n for n, _ in streams.committed_batches(spark, f"{out}/_snapshots")] == [1, 2]
    assert current() == [3, 4]


def test_old_file_is_read(spark, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    _deliver(spark, landing, DELIVERIES[0])
    streams.stream_latest_close(spark, landing, out, ck).awaitTermination()
    folder = table_path(landing, "price_bars")
    before = set(os.listdir(folder))
    _deliver(spark, landing, DELIVERIES[2])
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (1e9, 1e9))
    streams.stream_latest_close(spark, landing, out, ck).awaitTermination()
    assert "BBB" in {r["ticker"] for r in streams.read_latest_close(spark, out).collect()}


def test_replaced_single_file_is_refused(spark, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    path = table_path(landing, "price_bars")
    table(spark, "price_bars", DELIVERIES[0]).toPandas().to_parquet(path, coerce_timestamps="us", index=False)
    for _ in range(2):
        streams.stream_latest_close(spark, landing, out, ck).awaitTermination()
    os.utime(path, (2e9, 2e9))
    with pytest.raises(ValueError, match="replaced"):
        streams.stream_latest_close(spark, landing, out, ck)
