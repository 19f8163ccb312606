"""The price rebuild, table switches beside other writers, and the watermark index."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fundlens.operators import incremental as inc
from fundlens.plans import refresh as plans
from fundlens.plans.watermarks import price_watermark_index
from fundlens.sources import tables
from tests.helpers import bag, d, table

NAN = float("nan")


def price(ticker, day, close, volume=1):
    return (ticker, d(day), 1.0, 1.0, 1.0, close, volume)


def bar(ticker, day, close, fetched):
    return (dt.datetime.fromisoformat(day), 1.0, 1.0, 1.0, close, 5, ticker, dt.datetime.fromisoformat(fetched))


def landed(spark, root, bars):
    table(spark, "price_bars", bars).write.parquet(tables.table_path(root, "price_bars"))
    table(spark, "universe", [("AAA", d("2020-01-01"))]).write.parquet(tables.table_path(root, "universe"))
    for name in ("ticker_directory", "fact_entries"):
        table(spark, name, []).write.parquet(tables.table_path(root, name))


def days(df):
    return bag(df.select("ticker", "trade_date", "close").collect())


def test_rebuilt_prices(spark):
    """Corrections win, a missing close never does, and what only the store has stays."""
    stored = [price("AAA", "2024-01-02", 1.0), price("AAA", "2024-01-02", 1.0), price("AAA", "2024-01-03", 2.0), price("AAA", "2024-01-04", 3.0), price("AAA", "2024-01-05", NAN), price("OLD", "2024-01-02", 9.0)]
    bars = [bar("AAA", "2024-01-03", 2.5, "2024-01-05"), bar("AAA", "2024-01-03", 2.6, "2024-01-06"), bar("AAA", "2024-01-03", NAN, "2024-01-07"), bar("AAA", "2024-01-04", NAN, "2024-01-06")]
    bars += [bar("AAA", "2024-01-08", 7.0, "2024-01-08T20:00:00"), bar("AAA", "2024-01-09", 8.0, "2024-01-10"), bar("OLD", "2024-01-03", 1.0, "2024-01-10")]
    found = inc.rebuilt_prices(table(spark, "universe", [("AAA", None)]), table(spark, "stored_prices", stored), table(spark, "price_bars", bars))
    expected = [("2024-01-02", 1.0), ("2024-01-03", 2.6), ("2024-01-04", 3.0), ("2024-01-05", None), ("2024-01-09", 8.0)]
    assert days(found) == bag([("AAA", d(x), c) for x, c in expected] + [("OLD", d("2024-01-02"), 9.0)])


def test_append_during_a_rebuild_stays(spark, scratch, monkeypatch):
    """One row is appended before the new version is complete, one by a job that still knew only the old place."""
    landed(spark, scratch, [bar("AAA", "2024-01-03", 2.0, "2024-01-05")])
    first = tables.table_path(scratch, "stored_prices")
    table(spark, "stored_prices", [price("AAA", "2024-01-02", 1.0)] * 2).write.parquet(first)
    late = lambda day: table(spark, "stored_prices", [price("AAA", day, 5.0)]).write.mode("append").parquet(first)
    real = tables.replace_table

    def beside(*args, **more):
        late("2024-02-01")
        return real(*args, **more)

    monkeypatch.setattr(plans, "replace_table", beside)
    plans.rebuild_prices(spark, scratch, scratch)
    late("2024-02-02")
    expected = bag([("AAA", d("2024-01-02"), 1.0), ("AAA", d("2024-01-03"), 2.0), ("AAA", d("2024-02-01"), 5.0), ("AAA", d("2024-02-02"), 5.0)])
    assert days(tables.scan_table(spark, scratch, "stored_prices")) == expected
    monkeypatch.undo()
    assert days(plans.rebuild_prices(spark, scratch, scratch)) == expected


def marks(spark, store):
    return {r["ticker"]: str(r["last_date"]) for r in price_watermark_index(spark, store).collect()}


def test_index_follows_every_change(spark, scratch):
    assert marks(spark, scratch) == {}
    add = lambda *rows: tables.append_rows(table(spark, "stored_prices", list(rows)), scratch, "stored_prices")
    add(price("AAA", "2024-01-02", 1.0), price("OLD", "2023-01-02", 1.0))
    assert marks(spark, scratch) == {"AAA": "2024-01-02", "OLD": "2023-01-02"}
    add(price("AAA", "2020-01-02", 1.0), price("NEW", "2024-01-09", 1.0))
    assert marks(spark, scratch) == {"AAA": "2024-01-02", "OLD": "2023-01-02", "NEW": "2024-01-09"}
    tables.replace_table(table(spark, "stored_prices", [price("AAA", "2021-01-04", 1.0)]), scratch, "stored_prices")
    assert marks(spark, scratch) == {"AAA": "2021-01-04"}


def test_refresh_after_a_stop_before_the_index(spark, scratch, monkeypatch):
    landed(spark, scratch, [bar("AAA", f"2024-01-0{k}", float(k), "2024-01-05") for k in range(2, 5)])
    real, calls = price_watermark_index, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(plans, "price_watermark_index", stopping)
    with pytest.raises(KeyboardInterrupt):
        plans.refresh_prices(spark, scratch, scratch, as_of="2024-01-06")
    assert plans.refresh_prices(spark, scratch, scratch, as_of="2024-01-06").collect() == []
    assert tables.scan_table(spark, scratch, "stored_prices").count() == 3
    assert marks(spark, scratch) == {"AAA": "2024-01-04"}


def test_refresh_reads_only_new_price_files(spark, scratch):
    """The second call has nothing to read: it writes no new index."""
    tables.append_rows(table(spark, "stored_prices", [price("AAA", "2024-01-02", 1.0)]), scratch, "stored_prices")
    marks(spark, scratch)
    before = os.listdir(f"{scratch}/price_watermarks.versions")
    assert marks(spark, scratch) == {"AAA": "2024-01-02"}
    assert os.listdir(f"{scratch}/price_watermarks.versions") == before
