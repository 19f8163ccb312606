"""Request planning and throttled sending for the remote sources."""

from __future__ import annotations

import collections

import pytest

from fundlens import jobs, schemas
from fundlens.operators.incremental import price_fetch_ranges
from fundlens.operators.normalize import resolve_cik
from fundlens.sources import fetch
from fundlens.sources.tables import scan_table
from tests.helpers import d, table

AS_OF = "2022-08-18"


def _inputs(spark):
    universe = table(
        spark,
        "universe",
        [
            ("AAA", d("2020-01-01")),
            ("bbb", d("2020-01-01")),  # lower case, resolves to BBB
            ("CCC", d("2020-01-01")),
            ("ZZZZ", d("2020-01-01")),  # no filer, no prices
            ("AAA", d("2021-01-01")),  # entered twice
            (None, d("2021-01-01")),
        ],
    )
    stored = table(
        spark,
        "stored_prices",
        [
            ("AAA", d("2022-08-15"), 1.0, 1.0, 1.0, 1.0, 1),
            ("AAA", d("2022-08-16"), 1.0, 1.0, 1.0, 1.0, 1),
            ("CCC", d("2022-08-17"), 1.0, 1.0, 1.0, 1.0, 1),  # up to date for the run
        ],
    )
    directory = table(
        spark,
        "ticker_directory",
        [(0, 11, "AAA", "A"), (1, 22, "BBB", "B"), (2, 33, "CCC", "C"), (3, 99, "BBB", "B again")],
    )
    return universe, stored, directory


def test_requests_cover_needed_ranges_resolved_filers_and_one_directory(spark):
    requests = fetch.fetch_requests(*_inputs(spark), AS_OF, schemas.PRICE_FLOOR)
    got = [tuple(r) for r in requests.collect()]
    assert len(got) == 7
    assert collections.Counter(r[:3] for r in got) == collections.Counter(
        [
            ("prices", "bars", "AAA"),
            ("prices", "bars", "bbb"),
            ("prices", "bars", "ZZZZ"),
            ("filings", "company_facts", "AAA"),
            ("filings", "company_facts", "CCC"),
            ("filings", "company_facts", "bbb"),
            ("filings", "directory", None),
        ]
    )
    by_key = {r[:3]: r for r in got}
    assert by_key[("prices", "bars", "AAA")][4:] == (d("2022-08-17"), d(AS_OF))
    assert by_key[("prices", "bars", "ZZZZ")][4:] == (d(schemas.PRICE_FLOOR), d(AS_OF))
    assert by_key[("filings", "company_facts", "bbb")][3] == "0000000022"


def _within_limit(offsets, rate):
    """No half-open one-second window holds more than ``rate`` send times."""
    times = sorted(offsets)
    n = int(rate)
    return all(times[i + n] - times[i] >= 1.0 - 1e-9 for i in range(len(times) - n))


def test_schedule_keeps_every_source_under_its_rate(spark):
    universe = spark.createDataFrame([(f"T{i:04d}", d("2020-01-01")) for i in range(500)], schemas.UNIVERSE)
    stored = table(spark, "stored_prices", [])
    directory = spark.createDataFrame([(i, 1000 + i, f"T{i:04d}", "x") for i in range(0, 500, 2)], schemas.TICKER_DIRECTORY)
    rates = {"filings": 10.0, "prices": 3.0}
    requests = fetch.fetch_requests(universe, stored, directory, AS_OF, schemas.PRICE_FLOOR)
    rows = fetch.schedule_requests(requests, rates, buckets=16).collect()
    assert len(rows) == 500 + 250 + 1
    again = fetch.schedule_requests(requests.repartition(7), rates, buckets=16).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)
    for source, rate in rates.items():
        mine = [r for r in rows if r["source"] == source]
        slots = [round(r["send_offset_s"] * rate, 6) for r in mine]
        # Every request has its own slot on the 1/rate grid.
        assert all(s == int(s) for s in slots)
        assert len(set(slots)) == len(slots)
        assert _within_limit([r["send_offset_s"] for r in mine], rate)
        lanes = collections.defaultdict(list)
        for r in mine:
            lanes[r["lane"]].append(r["lane_seq"])
        assert set(lanes) <= set(range(fetch.lane_count(rate)))
        assert all(sorted(v) == list(range(len(v))) for v in lanes.values())
        # Slots are used without gaps, so lanes differ by at most one request.
        assert sorted(slots) == list(range(len(slots)))
        assert max(map(len, lanes.values())) - min(map(len, lanes.values())) <= 1
    (listing,) = [r for r in rows if r["kind"] == "directory"]
    assert listing["send_offset_s"] == 0.0


def test_unknown_source_fails_instead_of_going_out_unthrottled(spark):
    requests = fetch.fetch_requests(*_inputs(spark), AS_OF, schemas.PRICE_FLOOR)
    with pytest.raises(Exception, match="no request rate for source prices"):
        fetch.schedule_requests(requests, {"filings": 10.0}).collect()
    with pytest.raises(ValueError):
        fetch.schedule_requests(requests, {"filings": 10.0, "prices": 0.0})


def _fake_fetch(request):
    # Made-up responses for the test; nothing is downloaded.
    if request["ticker"] == "ZZZZ":
        raise RuntimeError("not found")
    if request["ticker"] == "bbb" and request["source"] == "prices":
        return None
    return f"{request['source']}:{request['kind']}:{request['ticker']}"


def test_run_fetches_records_failures_and_keeps_spacing(spark):
    rates = {"filings": 20.0, "prices": 20.0}
    schedule = fetch.schedule_requests(fetch.fetch_requests(*_inputs(spark), AS_OF, schemas.PRICE_FLOOR), rates)
    rows = fetch.run_fetches(schedule, _fake_fetch).collect()
    assert len(rows) == 7
    status = {(r["source"], r["kind"], r["ticker"]): (r["status"], r["body"]) for r in rows}
    assert status[("prices", "bars", "ZZZZ")][0] == "failed"
    assert status[("prices", "bars", "bbb")] == ("empty", None)
    assert status[("filings", "company_facts", "CCC")] == ("fetched", "filings:company_facts:CCC")
    assert status[("filings", "directory", None)] == ("fetched", "filings:directory:None")
    assert [r["error"] for r in rows if r["status"] == "failed"] == ["RuntimeError: not found"]
    for source in rates:
        sent = sorted(r["sent_at"].timestamp() for r in rows if r["source"] == source)
        # Sends land on 1/20 s slots; allow a little wake-up delay.
        assert all(b - a >= 1 / 20 - 0.02 for a, b in zip(sent, sent[1:]))


def test_registered_schedule_matches_ranges_and_resolved_filers(spark, sf0001):
    got = jobs.price_source_fetch(spark, sf0001).collect()
    universe = scan_table(spark, sf0001, "universe")
    ranges = price_fetch_ranges(universe, scan_table(spark, sf0001, "stored_prices"), jobs.AS_OF, schemas.PRICE_FLOOR)
    want_prices = {(r["ticker"], r["range_start"]) for r in ranges.collect() if r["range_start"] < r["range_end"]}
    resolved = resolve_cik(universe, scan_table(spark, sf0001, "ticker_directory"))
    tickers = {}
    for r in resolved.where("cik_padded is not null").collect():
        tickers.setdefault(r["cik_padded"], []).append(r["ticker"])
    want_facts = sorted((min(own), cik) for cik, own in tickers.items())
    assert {(r["ticker"], r["range_start"]) for r in got if r["kind"] == "bars"} == want_prices
    assert sorted((r["ticker"], r["cik_padded"]) for r in got if r["kind"] == "company_facts") == want_facts
    assert sum(r["kind"] == "directory" for r in got) == 1


def test_late_start_keeps_spacing_instead_of_bursting(spark):
    import time

    universe = spark.createDataFrame([(f"T{i:02d}", d("2020-01-01")) for i in range(24)], schemas.UNIVERSE)
    stored, directory = table(spark, "stored_prices", []), table(spark, "ticker_directory", [])
    requests = fetch.fetch_requests(universe, stored, directory, AS_OF, schemas.PRICE_FLOOR)
    schedule = fetch.schedule_requests(requests, {"filings": 20.0, "prices": 20.0})
    # Every slot is already due, as after a long stall or a task retry.
    rows = fetch.run_fetches(schedule, _fake_fetch, start_at=time.time() - 60).collect()
    assert len(rows) == 25
    sent = sorted(r["sent_at"].timestamp() for r in rows if r["source"] == "prices")
    assert len(sent) == 24
    assert all(sent[i + 20] - sent[i] >= 1.0 - 0.05 for i in range(len(sent) - 20))
    assert all(b - a >= 1 / 20 - 0.02 for a, b in zip(sent, sent[1:]))
