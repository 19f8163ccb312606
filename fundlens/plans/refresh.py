"""Incremental loads into the store.

A *landing* root holds what the sources delivered (``universe``,
``ticker_directory``, ``fact_entries``, ``price_bars``); a *store* root holds
``stored_prices`` and ``stored_financials``. Each job computes its batch from
the store as it was when the job started, cuts the batch's lineage with a
reliable checkpoint (so the append neither re-reads the table it writes nor
recomputes the batch after an executor loss), and appends it grouped by
ticker. Reruns with the same ``as_of`` append nothing: the watermarks have
moved past everything appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.exprs import DateLike, date_lit
from fundlens.operators import incremental as inc
from fundlens.operators import normalize as norm
from fundlens.plans.watermarks import price_watermark_index
from fundlens.session import checkpoint_dir
from fundlens.sources.tables import append_rows, company_facts_quarantine, quarantine_reason, replace_table, scan_table, table_path


@dataclass
class Inputs:
    """The landed and stored tables one refresh reads, as of its start.

    ``price_days`` has each ticker's latest stored day only, from the watermark index.
    """

    universe: DataFrame
    directory: DataFrame
    facts: DataFrame
    bars: DataFrame
    price_days: DataFrame
    stored_financials: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, landing: str, store: str) -> Inputs:
        return cls(
            universe=scan_table(spark, landing, "universe"),
            directory=scan_table(spark, landing, "ticker_directory"),
            facts=scan_table(spark, landing, "fact_entries"),
            bars=scan_table(spark, landing, "price_bars"),
            price_days=price_watermark_index(spark, store).withColumnRenamed("last_date", "trade_date"),
            stored_financials=scan_table(spark, store, "stored_financials", missing_ok=True),
        )

    def resolved(self) -> DataFrame:
        return norm.resolve_cik(self.universe, self.directory)


def price_batch(inp: Inputs, as_of: DateLike) -> DataFrame:
    """New price rows for every requested ticker, checkpointed."""
    return inc.new_prices(inp.universe, inp.price_days, inp.bars, as_of).checkpoint(eager=True)


def relevant_facts(facts: DataFrame) -> DataFrame:
    """Entries of mapped tags and those that cannot be loaded, checkpointed.

    All that a load, its missing sources and its quarantine need, so that they share one
    pass over the filing entries.
    """
    return facts.where(norm.mapped_condition() | quarantine_reason().isNotNull()).checkpoint(eager=True)


def fact_batch(inp: Inputs, facts: DataFrame) -> DataFrame:
    """Annual entries in ``facts`` after each ticker's watermark, before deduplication, checkpointed."""
    return inc.refresh_financial_entries(inp.universe, inp.resolved(), facts, inp.stored_financials).checkpoint(eager=True)


def refresh_prices(spark: SparkSession, landing: str, store: str, as_of: DateLike = inc.DEFAULT_AS_OF) -> DataFrame:
    """Append every landed bar newer than its ticker's watermark and before ``as_of``.

    Returns the appended rows.
    """
    checkpoint_dir(spark)
    batch = price_batch(Inputs.load(spark, landing, store), as_of)
    append_rows(batch, store, "stored_prices")
    price_watermark_index(spark, store)
    return batch


def refresh_financials(spark: SparkSession, landing: str, store: str, as_of: DateLike = inc.DEFAULT_AS_OF) -> DataFrame:
    """Resolve filers, take annual facts after each watermark, clean and append them.

    Tickers without a filer and tags without USD data are written to the
    ``missing_sources`` report in the store, and entries that cannot be loaded to
    ``quarantined_facts``; neither stops other tickers.
    Returns the appended rows.
    """
    checkpoint_dir(spark)
    inp = Inputs.load(spark, landing, store)
    relevant = relevant_facts(inp.facts)
    rows = norm.clean_financials(fact_batch(inp, relevant)).checkpoint(eager=True)
    append_rows(rows, store, "stored_financials")
    run_id = uuid.uuid4().hex[:12]
    _write_report(norm.missing_sources(inp.resolved(), relevant), store, "missing_sources", as_of, run_id)
    _write_report(company_facts_quarantine(relevant), store, "quarantined_facts", as_of, run_id)
    return rows


@dataclass
class RefreshRun:
    """What one daily refresh appended, and its per-ticker status."""

    prices: DataFrame
    financials: DataFrame
    status: DataFrame
    missing: DataFrame


def daily_refresh(spark: SparkSession, landing: str, store: str, as_of: DateLike = inc.DEFAULT_AS_OF) -> RefreshRun:
    """The scheduled entry point: prices, then financials, then the status report.

    Both batches are computed from the store as it was before the run and are
    written by two separate appends. The per-ticker status and the missing
    sources are written before the appends, since they describe the store the
    run started from. A stop between or during the appends is repaired by
    rerunning: the watermarks exclude whatever was committed, and each ticker's
    rows of a batch are written as one file.
    """
    checkpoint_dir(spark)
    inp = Inputs.load(spark, landing, store)
    run_id = uuid.uuid4().hex[:12]
    prices = price_batch(inp, as_of)
    relevant = relevant_facts(inp.facts)
    entries = fact_batch(inp, relevant)
    financials = norm.clean_financials(entries)
    resolved = inp.resolved()
    status = inc.load_status(inp.universe, resolved, inp.facts, inp.price_days, inp.stored_financials, prices, entries)
    status = _write_report(status, store, "load_status", as_of, run_id)
    missing = _write_report(norm.missing_sources(resolved, relevant), store, "missing_sources", as_of, run_id)
    _write_report(company_facts_quarantine(relevant), store, "quarantined_facts", as_of, run_id)
    append_rows(prices, store, "stored_prices")
    append_rows(financials, store, "stored_financials")
    price_watermark_index(spark, store)
    return RefreshRun(prices, financials, status, missing)


def refresh_counts(run: RefreshRun) -> DataFrame:
    """One row: how many price and financial rows a run appended."""
    spark = run.prices.sparkSession
    schema = T.StructType(
        [T.StructField("new_price_rows", T.LongType()), T.StructField("new_financial_rows", T.LongType())]
    )
    return spark.createDataFrame([(run.prices.count(), run.financials.count())], schema)


def backfill_prices(spark: SparkSession, landing: str, store: str, start: DateLike = "1990-01-01", end: DateLike = "2020-01-01") -> DataFrame:
    """Add landed bars in ``[start, end)`` whose ticker and day are not stored yet."""
    checkpoint_dir(spark)
    universe, bars = scan_table(spark, landing, "universe"), scan_table(spark, landing, "price_bars")
    stored = scan_table(spark, store, "stored_prices", missing_ok=True)
    batch = inc.backfill_prices(universe, stored, bars, start, end).checkpoint(eager=True)
    append_rows(batch, store, "stored_prices")
    return batch


def rebuild_prices(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Rebuild the stored prices from the store and the landing, one row per ticker and day.

    Removes repeated days, fills missing days and closes and takes later corrections. Rows
    that a refresh appends meanwhile stay, and running it again changes no ticker or day.
    """
    stored = scan_table(spark, store, "stored_prices", missing_ok=True)
    rows = inc.rebuilt_prices(scan_table(spark, landing, "universe"), stored, scan_table(spark, landing, "price_bars"))
    replace_table(rows, store, "stored_prices", read=stored)
    return scan_table(spark, store, "stored_prices")


def rebuild_financials(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Rebuild the financials table from every filing entry, ignoring watermarks.

    Picks up late metrics, corrections of old periods and newly mapped tags.
    The new table replaces the old one only after it is completely written.
    """
    checkpoint_dir(spark)
    stored = scan_table(spark, store, "stored_financials", missing_ok=True)
    resolved = norm.resolve_cik(scan_table(spark, landing, "universe"), scan_table(spark, landing, "ticker_directory"))
    rows = norm.clean_financials(norm.extract_financials(resolved, scan_table(spark, landing, "fact_entries")))
    replace_table(rows, store, "stored_financials", read=stored)
    return scan_table(spark, store, "stored_financials")


def _write_report(df: DataFrame, store: str, name: str, as_of: DateLike, run_id: str) -> DataFrame:
    """Write one run's report under ``<store>/<name>.parquet/run_id=<id>`` and read it back.

    The run folder is new to this run, so nothing existing is overwritten.
    """
    out = df.withColumn("as_of", date_lit(as_of))
    path = f"{table_path(store, name)}/run_id={run_id}"
    out.withColumn("written_at", F.current_timestamp()).write.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
