"""The refresh from raw responses, with a made-up client for the remote sources."""

from __future__ import annotations

import json

from fundlens.__main__ import main
from fundlens.plans.sources import refresh_from_sources
from fundlens.sources.fetch import run_fetches, schedule_requests
from fundlens.sources.tables import scan_table, table_path
from tests.helpers import bag, d, table

AS_OF = "2024-01-06"


def made_up_client(request):
    """Answers for two good tickers; the others fail, are cut off or have nothing."""
    if request["kind"] == "directory":
        return json.dumps({"0": {"cik_str": 1, "ticker": "AAA", "title": "A"}, "1": {"cik_str": 5, "ticker": "NEW", "title": "N"}})
    if request["ticker"] == "BAD":
        raise ConnectionError("no answer")
    if request["ticker"] == "CUT":
        return '{"bars": [{"date": "2024-01-0'
    if request["kind"] == "company_facts":
        entry = {"start": "2023-01-01", "end": "2023-12-31", "val": 12.5, "fy": 2023, "fp": "FY", "form": "10-K", "filed": "2024-01-02", "accn": "x"}
        return json.dumps({"cik": int(request["cik_padded"]), "facts": {"us-gaap": {"Revenues": {"units": {"USD": [entry]}}, "Other": {"units": {"EUR": [entry] * 2}}}}})
    if request["ticker"] == "AAA":
        return json.dumps({"bars": [{"date": f"2024-01-0{k}", "open": 1, "close": float(k), "volume": 7} for k in (2, 3, 5)] + [{"date": AS_OF, "close": 9.0}]})
    return None


def folder(spark, root):
    universe = [(t, None) for t in ("AAA", "aaa", "BAD", "CUT", "NONE")]
    table(spark, "universe", universe).write.parquet(table_path(root, "universe"))
    table(spark, "ticker_directory", [(0, 1, "AAA", "A"), (1, 2, "BAD", "B"), (2, 3, "CUT", "C")]).write.parquet(table_path(root, "ticker_directory"))


def test_one_run_lands_and_loads_what_answers(spark, scratch):
    folder(spark, scratch)
    respond = lambda requests: run_fetches(schedule_requests(requests, {"prices": 50.0, "filings": 50.0}), made_up_client).selectExpr(
        "* except (sent_at)", f"timestamp'{AS_OF} 10:00:00' as sent_at"
    )
    run = refresh_from_sources(spark, scratch, scratch, respond, AS_OF)
    nothing = [(t, x, 0, 0) for t in ("BAD", "CUT", "NONE") for x in ("prices", "financials")]
    assert bag(run.report.collect()) == bag([("AAA", "prices", 4, 3), ("aaa", "prices", 0, 0), ("AAA", "financials", 3, 1), ("aaa", "financials", 3, 1), *nothing])
    assert bag(run.unanswered.select("kind", "ticker", "status").collect()) == bag([(k, t, s) for k in ("bars", "company_facts") for t, s in (("BAD", "failed"), ("CUT", "unreadable"))])
    sent = spark.read.parquet(f"{scratch}/source_runs/*/responses").where("kind = 'company_facts'")
    assert sorted(r["cik_padded"][-1] for r in sent.collect()) == ["1", "2", "3"]
    stored = scan_table(spark, scratch, "stored_prices").select("ticker", "trade_date", "open", "high", "close", "volume")
    assert bag(stored.collect()) == bag([("AAA", d(f"2024-01-0{k}"), 1.0, None, float(k), 7) for k in (2, 3, 5)])
    assert scan_table(spark, scratch, "stored_financials").count() == 2
    assert scan_table(spark, scratch, "ticker_directory").where("ticker = 'NEW'").count() == 1
    again = refresh_from_sources(spark, scratch, scratch, respond, AS_OF)
    assert again.report.where("n_new > 0").count() == 0
    assert scan_table(spark, scratch, "stored_prices").count() == 3


def test_command(spark, scratch, capsys):
    """The session is shared with the other tests; the source's own pace applies."""
    folder(spark, scratch)
    main([scratch, f"{scratch}/store", "--client", "tests.test_sources:made_up_client"])
    assert "|AAA   |financials|3       |1    |" in capsys.readouterr().out
    assert scan_table(spark, f"{scratch}/store", "stored_prices").count() == 4
