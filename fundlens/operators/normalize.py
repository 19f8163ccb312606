"""Filing normalisation: company-facts entries to one annual row per period.

The chain is ``resolve_cik`` -> ``derive_periods`` -> ``filter_annual_facts``
-> ``extract_financials`` -> ``normalize_metrics`` -> ``dedupe_facts`` ->
``clean_financials``. Joins against the universe and the directory are on
small, per-ticker tables and are left to adaptive execution, which broadcasts
them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import parse_date, round_half_away, whole_dollars
from fundlens.sources.tables import landed_to_rows


def tag_map_expr(column: str, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP) -> tuple[Column, Column]:
    """Metric and priority of a tag as literal-map lookups (exact, case-sensitive)."""
    metric_map = F.create_map(*[x for t, m, _ in tag_map for x in (F.lit(t), F.lit(m))])
    prio_map = F.create_map(*[x for t, _, p in tag_map for x in (F.lit(t), F.lit(p))])
    return metric_map[F.col(column)], prio_map[F.col(column)].cast("int")


def universe_tickers(universe: DataFrame) -> DataFrame:
    """Distinct requested tickers, spelled as entered."""
    return universe.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def resolve_cik(universe: DataFrame, directory: DataFrame) -> DataFrame:
    """Each requested ticker's filer id; the lowest directory ordinal wins.

    The upper-cased ticker is matched exactly (no trimming). Unmatched tickers
    keep a row with NULL ``cik`` and ``cik_padded``.
    """
    best = directory.groupBy("ticker").agg(F.min_by("cik_str", "ordinal").alias("cik"))
    wanted = universe_tickers(universe).withColumn("_match", F.upper("ticker"))
    joined = wanted.join(best.withColumnRenamed("ticker", "_match"), "_match", "left")
    return joined.select(
        "ticker",
        "cik",
        F.when(F.col("cik").isNotNull(), F.format_string("%010d", F.col("cik"))).alias("cik_padded"),
    )


def flatten_facts(docs: DataFrame) -> DataFrame:
    """Unnest company-facts documents into one row per entry (the ``fact_entries`` shape).

    Taxonomy, concept and unit come from the map keys; ``seq`` is the entry's
    position in its (filer, taxonomy, concept, unit) array, which the
    keep-first rule uses as its tie-break. Documents that failed to parse are
    skipped (see :func:`corrupt_documents`). Each document is exploded inside
    its own task; no step gathers documents.
    """
    ok = docs.where(F.col("_corrupt_record").isNull() & F.col("cik").isNotNull())
    by_tax = ok.select("cik", F.explode("facts").alias("taxonomy", "concepts"))
    by_tag = by_tax.select("cik", "taxonomy", F.explode("concepts").alias("tag", "concept"))
    by_unit = by_tag.select("cik", "taxonomy", "tag", F.explode("concept.units").alias("unit", "entries"))
    entries = by_unit.select("cik", "taxonomy", "tag", "unit", F.posexplode("entries").alias("seq", "e"))
    return entries.select(
        "cik",
        "taxonomy",
        "tag",
        "unit",
        F.col("seq").cast("int").alias("seq"),
        F.col("e.start").alias("period_start"),
        F.col("e.end").alias("period_end"),
        F.col("e.val").alias("val"),
        F.col("e.fy").alias("fy"),
        F.col("e.fp").alias("fp"),
        F.col("e.form").alias("form"),
        F.col("e.filed").alias("filed"),
        F.col("e.accn").alias("accn"),
        F.col("e.frame").alias("frame"),
    )


def corrupt_documents(docs: DataFrame) -> DataFrame:
    """Documents that did not parse, by file.

    ``cik`` is selected too: Spark refuses a query over raw JSON that reads
    only the corrupt-record column.
    """
    return docs.where(F.col("_corrupt_record").isNotNull()).select("source_file", "cik", "_corrupt_record")


def derive_periods(facts: DataFrame) -> DataFrame:
    """Parse period dates and add ``duration_days`` (NULL for instant facts)."""
    start = parse_date("period_start")
    end = parse_date("period_end")
    return facts.select(
        "cik",
        "taxonomy",
        "tag",
        "unit",
        "seq",
        "val",
        "fy",
        "form",
        start.alias("period_start"),
        end.alias("period_end"),
        F.datediff(end, start).alias("duration_days"),
    )


def annual_condition(form: str = schemas.ANNUAL_FORM, min_days: int = schemas.MIN_ANNUAL_DAYS) -> Column:
    """An entry that covers a full fiscal year as first reported in that year's report.

    Exact form (amendments, transition reports and foreign forms drop), both
    dates present, strictly more than ``min_days`` long, and the end year equal
    to the filing's fiscal year (prior-year comparatives and 52/53-week years
    ending in January drop).
    """
    return (
        (F.col("form") == F.lit(form))
        & F.col("period_start").isNotNull()
        & F.col("period_end").isNotNull()
        & (F.col("duration_days") > F.lit(min_days))
        & (F.year("period_end") == F.col("fy"))
    )


def filter_annual_facts(
    periods: DataFrame, form: str = schemas.ANNUAL_FORM, min_days: int = schemas.MIN_ANNUAL_DAYS
) -> DataFrame:
    """Keep annual entries of ``derive_periods`` output; repeated rows stay."""
    return periods.where(annual_condition(form, min_days)).select(
        "cik",
        "taxonomy",
        "tag",
        "unit",
        "seq",
        "period_start",
        "period_end",
        "val",
        "fy",
        "form",
        "duration_days",
    )


def mapped_condition(
    tags: Sequence[str] = schemas.MAPPED_TAGS, taxonomy: str = schemas.TAXONOMY, unit: str = schemas.UNIT
) -> F.Column:
    """Whether a raw entry is of a mapped tag in one taxonomy and unit."""
    return (F.col("taxonomy") == taxonomy) & (F.col("unit") == unit) & F.col("tag").isin(list(tags))


def mapped_entries(
    facts: DataFrame,
    tags: Sequence[str] = schemas.MAPPED_TAGS,
    taxonomy: str = schemas.TAXONOMY,
    unit: str = schemas.UNIT,
) -> DataFrame:
    """Raw entries of the mapped tags in one taxonomy and unit.

    The three predicates are plain column comparisons on the raw table, so they
    reach the Parquet scan as pushed filters.
    """
    return facts.where(mapped_condition(tags, taxonomy, unit))


def extract_financials(
    resolved: DataFrame,
    facts: DataFrame,
    tags: Sequence[str] = schemas.MAPPED_TAGS,
) -> DataFrame:
    """Annual entries of the mapped tags for every resolved ticker.

    ``resolved`` is :func:`resolve_cik` output; a filer requested under two
    spellings yields its entries once per spelling.
    """
    annual = filter_annual_facts(derive_periods(mapped_entries(facts, tags)))
    filers = resolved.where(F.col("cik").isNotNull()).select("ticker", "cik")
    return annual.join(filers, "cik").select(
        "ticker",
        "tag",
        "seq",
        "period_start",
        "period_end",
        "val",
        F.col("fy").alias("fy_filed_in"),
        "form",
        "duration_days",
    )


def normalize_metrics(df: DataFrame, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP) -> DataFrame:
    """Add ``metric`` (the tag's metric, else the tag itself) and ``priority``."""
    metric, priority = tag_map_expr("tag", tag_map)
    return df.withColumn("metric", F.coalesce(metric, F.col("tag"))).withColumn("priority", priority)


def dedupe_facts(normalized: DataFrame) -> DataFrame:
    """One entry per ticker, metric and period: lowest priority, then lowest seq.

    Written as a grouped minimum over a struct led by ``(priority, seq)`` rather
    than a window: the minimum is computed partially before the shuffle, so a
    period held by many copies, or a very large filer, never collects into one
    task, and the result does not depend on the input's partitioning.
    """
    best = normalized.groupBy("ticker", "metric", "period_start", "period_end").agg(
        F.min(
            F.struct(
                "priority",
                "seq",
                "tag",
                "val",
                "fy_filed_in",
                "form",
            )
        ).alias("_best")
    )
    return best.select(
        "ticker",
        "metric",
        F.col("_best.tag").alias("tag"),
        "period_start",
        "period_end",
        F.col("_best.val").alias("val"),
        F.col("_best.fy_filed_in").alias("fy_filed_in"),
        F.col("_best.form").alias("form"),
    )


def clean_financials(extracted: DataFrame, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP) -> DataFrame:
    """Stored-financials rows from extracted annual entries.

    Relabels tags, keeps the first entry per period, rounds the value half away
    from zero to whole dollars and renames the columns. Values that are no number of
    dollars are left out; the quarantine lists them.
    """
    kept = dedupe_facts(normalize_metrics(extracted.where(whole_dollars(F.col("val"))), tag_map))
    return kept.select(
        "ticker",
        "metric",
        "period_start",
        "period_end",
        round_half_away(F.col("val")).cast("long").alias("amount"),
        F.col("fy_filed_in").alias("fiscal_year_filed"),
        "form",
    )


def missing_sources(resolved: DataFrame, facts: DataFrame, tags: Sequence[str] = schemas.MAPPED_TAGS) -> DataFrame:
    """Requested tickers with no filer, and mapped tags a resolved filer has no USD data for.

    A tag with data but no annual entry is not reported. The per-filer tag list
    is expanded with ``explode`` over a literal array rather than a join.
    """
    no_cik = resolved.where(F.col("cik").isNull()).select(
        "ticker", F.lit(None).cast("string").alias("tag"), F.lit("no_cik").alias("reason")
    )
    present = mapped_entries(facts, tags).select("cik", "tag").distinct()
    wanted = resolved.where(F.col("cik").isNotNull()).select(
        "ticker", "cik", F.explode(F.array(*[F.lit(t) for t in tags])).alias("tag")
    )
    no_data = wanted.join(present, ["cik", "tag"], "left_anti").select(
        "ticker", "tag", F.lit("no_tag_data").alias("reason")
    )
    return no_cik.unionByName(no_data)


def clean_prices(bars: DataFrame) -> DataFrame:
    """Landed bars under the stored column names; no row is removed.

    Column names are lower-cased, ``Date`` becomes the date ``trade_date`` and
    NaN prices read as NULL; ``fetched_at`` is kept.
    """
    return landed_to_rows(bars)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping every row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
