"""Nested filing documents and the directory document: exact round trips."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fundlens.operators import normalize as norm
from fundlens.sources.tables import read_company_facts_json, read_ticker_directory_json, scan_table
from tests.helpers import bag

COLUMNS = ["cik", "taxonomy", "tag", "unit", "seq", "period_start", "period_end", "val", "fy", "fp", "form", "filed", "accn", "frame"]


def _nest(facts):
    """Company-facts documents from flat entries, arrays in ``seq`` order."""
    entry = F.struct(
        F.col("period_start").alias("start"),
        F.col("period_end").alias("end"),
        "val",
        "accn",
        "fy",
        "fp",
        "form",
        "filed",
        "frame",
    )
    units = (
        facts.groupBy("cik", "taxonomy", "tag", "unit")
        .agg(F.sort_array(F.collect_list(F.struct("seq", entry.alias("e")))).alias("l"))
        .select("cik", "taxonomy", "tag", "unit", F.transform("l", lambda x: x["e"]).alias("entries"))
    )
    concepts = units.groupBy("cik", "taxonomy", "tag").agg(
        F.map_from_entries(F.collect_list(F.struct("unit", "entries"))).alias("units")
    )
    taxes = concepts.groupBy("cik", "taxonomy").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", F.struct("units").alias("c")))).alias("concepts")
    )
    return taxes.groupBy("cik").agg(F.map_from_entries(F.collect_list(F.struct("taxonomy", "concepts"))).alias("facts"))


def test_facts_round_trip(spark, sf0001, scratch):
    facts = scan_table(spark, sf0001, "fact_entries")
    # Entries equal in (cik, taxonomy, tag, unit, seq) are copies; a document holds each once.
    distinct = facts.dropDuplicates(["cik", "taxonomy", "tag", "unit", "seq"])
    docs_dir = os.path.join(scratch, "docs")
    _nest(distinct).write.partitionBy("cik").json(docs_dir)
    # One document per file, as the filing source delivers them: rewrite each part as a single object.
    paths = []
    for root, _, files in os.walk(docs_dir):
        for f in files:
            if f.endswith(".json"):
                cik = int(root.rsplit("cik=", 1)[1])
                with open(os.path.join(root, f)) as fh:
                    doc = json.loads(fh.readline())
                doc["cik"] = cik
                out = os.path.join(scratch, "one", f"CIK{cik:010d}.json")
                os.makedirs(os.path.dirname(out), exist_ok=True)
                with open(out, "w") as fh:
                    json.dump(doc, fh, indent=1)
                paths.append(out)
    # A made-up broken document: it is reported, not loaded.
    with open(os.path.join(scratch, "one", "CIK0000000001.json"), "w") as fh:
        fh.write('{"cik": 1, "facts": {"us-gaap": ')
    docs = read_company_facts_json(spark, os.path.join(scratch, "one"), multi_line=True)
    flat = norm.flatten_facts(docs).select(*COLUMNS)
    assert bag(flat.collect()) == bag(distinct.select(*COLUMNS).collect())
    bad = norm.corrupt_documents(docs).collect()
    assert len(bad) == 1 and bad[0]["source_file"].endswith("CIK0000000001.json")
    # The same documents one per line, as bulk files hold them.
    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "part-0.json"), "w") as out:
        for p in paths:
            with open(p) as fh:
                out.write(json.dumps(json.load(fh)) + "\n")
    flat = norm.flatten_facts(read_company_facts_json(spark, lines)).select(*COLUMNS)
    assert bag(flat.collect()) == bag(distinct.select(*COLUMNS).collect())


def test_directory_document(spark, sf0001, scratch):
    rows = scan_table(spark, sf0001, "ticker_directory").collect()
    doc = {str(r["ordinal"]): {"cik_str": r["cik_str"], "ticker": r["ticker"], "title": r["title"]} for r in rows}
    path = os.path.join(scratch, "company_tickers.json")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    got = read_ticker_directory_json(spark, path).collect()
    assert bag(got) == bag([tuple(r) for r in rows])
