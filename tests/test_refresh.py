"""Incremental loads into a scratch store: first load, reruns, backfill, rebuild."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fundlens.plans import refresh as plans
from fundlens.sources.tables import replace_table, scan_table, table_path
from tests.helpers import bag, d, fact, table

DAYS = ["2022-08-10", "2022-08-11", "2022-08-12", "2022-08-15", "2022-08-16", "2022-08-17", "2022-08-18"]


def _landing(spark, root):
    bars = [
        (dt.datetime.fromisoformat(x), 1.0, 1.0, 1.0, float(10 + i), 100, "AAA", dt.datetime(2022, 8, 18, 22))
        for i, x in enumerate(DAYS)
    ]
    # A repeated landing of one day, fetched later with a corrected close.
    bars.append((dt.datetime(2022, 8, 16), 1.0, 1.0, 1.0, 14.5, 100, "AAA", dt.datetime(2022, 8, 18, 23)))
    table(spark, "price_bars", bars).write.parquet(table_path(root, "price_bars"))
    table(spark, "universe", [("AAA", d("2020-01-01")), ("ZZZZ", d("2020-01-01"))]).write.parquet(
        table_path(root, "universe")
    )
    table(spark, "ticker_directory", [(0, 1001, "AAA", "AAA INC")]).write.parquet(table_path(root, "ticker_directory"))
    facts = [
        fact(1001, "Revenues", 0, "2021-01-01", "2021-12-31", 100, 2021),
        fact(1001, "NetIncomeLoss", 0, "2021-01-01", "2021-12-31", 10, 2021),
        fact(1001, "Revenues", 1, "2022-01-01", "2022-12-31", 120, 2022),
    ]
    table(spark, "fact_entries", facts).write.parquet(table_path(root, "fact_entries"))


def test_first_load_leaves_out_run_date_and_rerun_adds_nothing(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    first = plans.refresh_prices(spark, landing, store, as_of="2022-08-18").collect()
    assert sorted(r["trade_date"] for r in first) == [d(x) for x in DAYS[:-1]]
    assert [r["close"] for r in first if r["trade_date"] == d("2022-08-16")] == [14.5]
    assert plans.refresh_prices(spark, landing, store, as_of="2022-08-18").collect() == []
    assert scan_table(spark, store, "stored_prices").count() == 6


def test_refresh_after_watermark(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    stored = [("AAA", d(x), 1.0, 1.0, 1.0, 1.0, 1) for x in DAYS[:3]]
    table(spark, "stored_prices", stored).write.parquet(table_path(store, "stored_prices"))
    got = plans.refresh_prices(spark, landing, store, as_of="2022-08-18").collect()
    assert sorted(r["trade_date"] for r in got) == [d("2022-08-15"), d("2022-08-16"), d("2022-08-17")]


def test_backfill_fills_only_missing_days(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    stored = [("AAA", d(x), 1.0, 1.0, 1.0, 1.0, 1) for x in ("2022-08-12", "2022-08-15")]
    table(spark, "stored_prices", stored).write.parquet(table_path(store, "stored_prices"))
    got = plans.backfill_prices(spark, landing, store, "2022-08-01", "2022-08-16").collect()
    assert sorted(r["trade_date"] for r in got) == [d("2022-08-10"), d("2022-08-11")]
    assert plans.backfill_prices(spark, landing, store, "2022-08-01", "2022-08-16").collect() == []


def test_financial_watermark_is_per_ticker(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    stored = [("AAA", "Revenue", d("2021-01-01"), d("2021-12-31"), 100, 2021, "10-K")]
    table(spark, "stored_financials", stored).write.parquet(table_path(store, "stored_financials"))
    got = [tuple(r) for r in plans.refresh_financials(spark, landing, store).collect()]
    # The 2021 income is late for a ticker whose watermark is already 2021: not loaded.
    assert got == [("AAA", "Revenue", d("2022-01-01"), d("2022-12-31"), 120, 2022, "10-K")]
    assert plans.refresh_financials(spark, landing, store).collect() == []
    missing = spark.read.parquet(table_path(store, "missing_sources")).select("ticker", "reason").distinct().collect()
    assert ("ZZZZ", "no_cik") in {tuple(r) for r in missing}


def test_daily_refresh_into_empty_store(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    run = plans.daily_refresh(spark, landing, store, as_of="2022-08-18")
    assert [tuple(r) for r in plans.refresh_counts(run).collect()] == [(6, 3)]
    status = bag(run.status.collect())
    assert status == bag(
        [
            ("AAA", "prices", 6, "fetched"),
            ("ZZZZ", "prices", 0, "empty_first_load"),
            ("AAA", "financials", 3, "fetched"),
            ("ZZZZ", "financials", 0, "failed"),
        ]
    )
    again = plans.daily_refresh(spark, landing, store, as_of="2022-08-18")
    assert [tuple(r) for r in plans.refresh_counts(again).collect()] == [(0, 0)]


def test_refresh_reads_filing_entries_twice(spark, scratch, monkeypatch):
    """Once for the load, missing sources and quarantine together, once for filers with any data."""
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        reads.add(1)
        return value

    load = plans.Inputs.load

    def watched(*args):
        inputs = load(*args)
        inputs.facts = inputs.facts.withColumn("cik", (counted.asNondeterministic()(F.col("cik").cast("double"))).cast("long"))
        return inputs

    monkeypatch.setattr(plans.Inputs, "load", watched)
    run = plans.daily_refresh(spark, landing, store, as_of="2022-08-18")
    assert run.financials.count() == 3
    assert 3 <= reads.value <= 6  # three entries


def test_rebuild_replaces_table(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _landing(spark, landing)
    stale = [("AAA", "Revenue", d("2021-01-01"), d("2021-12-31"), 1, 2021, "10-K")]
    table(spark, "stored_financials", stale).write.parquet(table_path(store, "stored_financials"))
    got = bag(plans.rebuild_financials(spark, landing, store).collect())
    assert got == bag(
        [
            ("AAA", "Revenue", d("2021-01-01"), d("2021-12-31"), 100, 2021, "10-K"),
            ("AAA", "NetIncomeLoss", d("2021-01-01"), d("2021-12-31"), 10, 2021, "10-K"),
            ("AAA", "Revenue", d("2022-01-01"), d("2022-12-31"), 120, 2022, "10-K"),
        ]
    )
    assert bag(scan_table(spark, store, "stored_financials").collect()) == got


def test_one_bad_value_does_not_stop_other_tickers(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    table(spark, "universe", [("AAA", d("2020-01-01")), ("BBB", d("2020-01-01"))]).write.parquet(table_path(landing, "universe"))
    table(spark, "ticker_directory", [(0, 1, "AAA", "A"), (1, 2, "BBB", "B")]).write.parquet(table_path(landing, "ticker_directory"))
    table(spark, "price_bars", []).write.parquet(table_path(landing, "price_bars"))
    facts = [
        fact(1, "Revenues", 0, "2020-01-01", "2020-12-31", 1e19, 2020),
        fact(1, "Revenues", 1, "2021-01-01", "2021-12-31", float("nan"), 2021),
        fact(1, "Revenues", 2, "2022-01-01", "2022-13-31", 5, 2022),
        fact(2, "Revenues", 0, "2020-01-01", "2020-12-31", 8, 2020),
    ]
    table(spark, "fact_entries", facts).write.parquet(table_path(landing, "fact_entries"))
    assert [r["ticker"] for r in plans.refresh_financials(spark, landing, store).collect()] == ["BBB"]
    reported = spark.read.parquet(table_path(store, "quarantined_facts"))
    assert bag(reported.select("cik", "seq", "period_end", "reason").collect()) == bag(
        [(1, 0, "2020-12-31", "value"), (1, 1, "2021-12-31", "value"), (1, 2, "2022-13-31", "date")]
    )


def test_readers_see_the_old_table_until_the_new_one_is_complete(spark, scratch):
    row = lambda amount: ("AAA", "Revenue", d("2020-01-01"), d("2020-12-31"), amount, 2020, "10-K")
    amounts = lambda: [r["amount"] for r in scan_table(spark, scratch, "stored_financials").collect()]
    table(spark, "stored_financials", [row(1)]).write.parquet(table_path(scratch, "stored_financials"))
    path = replace_table(table(spark, "stored_financials", [row(2)]), scratch, "stored_financials")
    assert amounts() == [2]
    os.rename(f"{path}/_SUCCESS", f"{path}/_later")  # as while it is being written
    assert amounts() == [1]
    os.rename(f"{path}/_later", f"{path}/_SUCCESS")
    replace_table(scan_table(spark, scratch, "stored_financials").unionAll(table(spark, "stored_financials", [row(3)])), scratch, "stored_financials")
    assert sorted(amounts()) == [2, 3]
