"""Raw source responses as landed rows.

A response that cannot be read gives no rows and is listed by :func:`unanswered`; the
others land all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import parse_date
from fundlens.operators.normalize import flatten_facts

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _parsed(responses: DataFrame, kind: str) -> DataFrame:
    """Fetched responses of one kind with their body as ``doc``."""
    schema = {"bars": schemas.PRICE_BARS_JSON, "company_facts": schemas.COMPANY_FACTS_JSON}[kind]
    own = responses.where((F.col("kind") == kind) & (F.col("status") == "fetched"))
    return own.withColumn("doc", F.from_json("body", schema, _PERMISSIVE))


def landed_bars(responses: DataFrame) -> DataFrame:
    """``price_bars`` rows of the price responses, under the ticker that was asked for."""
    bars = _parsed(responses, "bars").select("ticker", "sent_at", F.explode("doc.bars").alias("b"))
    prices = [F.col(f"b.{c}").alias(c.capitalize()) for c in ("open", "high", "low", "close", "volume")]
    day, fetched = parse_date("b.date").cast("timestamp_ntz"), F.col("sent_at").cast("timestamp_ntz")
    return bars.select(day.alias("Date"), *prices, F.col("ticker").alias("Ticker"), fetched.alias("fetched_at")).where("Date is not null")


def landed_facts(responses: DataFrame) -> DataFrame:
    """``fact_entries`` rows of the company-facts responses."""
    return flatten_facts(_parsed(responses, "company_facts").select("doc.*"))


def landed_directory(responses: DataFrame) -> DataFrame:
    """``ticker_directory`` rows of the directory response."""
    own = responses.where("kind = 'directory' and status = 'fetched'")
    entries = own.select(F.explode(F.from_json("body", schemas.TICKER_DIRECTORY_JSON)).alias("k", "e"))
    return entries.select(F.col("k").cast("long").alias("ordinal"), "e.cik_str", "e.ticker", "e.title")


def unanswered(responses: DataFrame) -> DataFrame:
    """Requests that failed or whose response cannot be read, with the ``error``."""
    columns = ["source", "kind", "ticker", "cik_padded", "status", "error"]
    failed = responses.where("status = 'failed'").select(columns)
    for kind, content in (("bars", "doc.bars"), ("company_facts", "doc.facts")):
        bad = F.col("doc._corrupt_record").isNotNull() | F.col(content).isNull()
        unread = _parsed(responses, kind).where(bad).withColumns({"status": F.lit("unreadable"), "error": F.substring("body", 1, 200)})
        failed = failed.unionByName(unread.select(columns))
    return failed
