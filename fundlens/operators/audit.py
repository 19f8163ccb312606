"""Data-quality checks over the stored financials, stored prices and landings.

Findings stay tables: every check is a grouped aggregate, never a loop over
tickers, and ``audit_report`` numbers them without failing the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import DateLike, date_lit, select_tickers
from fundlens.functions.series import number_rows, previous_row
from fundlens.operators.normalize import annual_condition, derive_periods

AUDIT_METRICS = (schemas.REVENUE, schemas.NET_INCOME)
FIN_COLUMNS = ["ticker", "metric", "period_start", "period_end", "amount", "fiscal_year_filed", "form"]


def audit_duplicate_periods(fin: DataFrame, metrics: Sequence[str] = AUDIT_METRICS) -> DataFrame:
    """Per ticker and metric, all rows in start-end pairs held more than once.

    Only exact equality counts: periods offset by a day do not match.
    """
    pairs = (
        fin.where(F.col("metric").isin(list(metrics)))
        .groupBy("ticker", "metric", "period_start", "period_end")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return pairs.groupBy("ticker", "metric").agg(F.sum("_n").cast("long").alias("n_rows"))


def audit_overlapping_periods(financials: DataFrame) -> DataFrame:
    """Groups of stored periods of one ticker and metric that share days without being equal.

    Periods are swept by start, with the latest end so far; one that starts after it opens
    a new group. ``n_rows`` counts every stored row of the group's periods. Periods that
    end before they start are left out, and equal periods alone form no group.
    """
    known = financials.where(F.col("metric").isin(schemas.REVENUE, schemas.NET_INCOME) & (F.col("period_end") >= F.col("period_start")))
    periods = known.groupBy("ticker", "metric", "period_start", "period_end").agg(F.count("*").alias("n"))
    sweep = Window.partitionBy("ticker", "metric").orderBy("period_start", "period_end")
    reached = F.max("period_end").over(sweep.rowsBetween(Window.unboundedPreceding, -1))
    opened = periods.withColumn("opens", (reached.isNull() | (F.col("period_start") > reached)).cast("int"))
    groups = opened.withColumn("group", F.sum("opens").over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return groups.groupBy("ticker", "metric", "group").agg(
        F.min("period_start").alias("first_start"), F.max("period_end").alias("last_end"), F.count("*").alias("n_periods"), F.sum("n").alias("n_rows")
    ).where("n_periods > 1").drop("group")


def audit_missing_years(fin: DataFrame, metrics: Sequence[str] = AUDIT_METRICS) -> DataFrame:
    """Years of period end absent strictly between a series' first and last year.

    The set of years per series is bounded by the calendar span, so collecting
    it per group is small however many rows the series has.
    """
    years = (
        fin.where(F.col("metric").isin(list(metrics)))
        .select("ticker", "metric", F.year("period_end").alias("y"))
        .groupBy("ticker", "metric")
        .agg(F.collect_set("y").alias("_ys"), F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    )
    gaps = years.select(
        "ticker", "metric", F.explode(F.array_except(F.sequence("_lo", "_hi"), F.col("_ys"))).alias("missing_year")
    )
    return gaps.select("ticker", "metric", F.col("missing_year").cast("int"))


def audit_null_or_zero(fin: DataFrame) -> DataFrame:
    """Rows whose amount is NULL or zero, all metrics, repeats kept."""
    return fin.where(F.col("amount").isNull() | (F.col("amount") == 0)).select("ticker", "metric", "period_end")


def audit_exact_duplicates(fin: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) with the number of copies."""
    return (
        fin.groupBy(*FIN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def audit_thin_years(prices: DataFrame, min_days: int = 200) -> DataFrame:
    """Ticker-years with fewer than ``min_days`` stored rows (rows, not distinct days)."""
    return (
        prices.groupBy("ticker", F.year("trade_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_days"))
        .where(F.col("n_days") < min_days)
    )


def audit_report(fin: DataFrame, prices: DataFrame, min_days: int = 200) -> DataFrame:
    """Numbered issue list: duplicate periods, missing years, null or zero amounts,
    exact duplicates and thin price years.

    Per-series checks give one issue per ticker and metric; whole-table checks
    give at most one issue with NULL ticker and metric. Issues are numbered
    from 1 in check order, then ticker, then metric.
    """
    dup = audit_duplicate_periods(fin).select(
        F.lit(1).alias("_check"), F.lit("duplicate_periods").alias("check_name"), "ticker", "metric", "n_rows"
    )
    miss = (
        audit_missing_years(fin)
        .groupBy("ticker", "metric")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(2).alias("_check"), F.lit("missing_years").alias("check_name"), "ticker", "metric", "n_rows")
    )

    def whole(check: int, name: str, counted: DataFrame, n: Column) -> DataFrame:
        agg = counted.agg(n.alias("n_rows"))
        return agg.where(F.col("n_rows") > 0).select(
            F.lit(check).alias("_check"),
            F.lit(name).alias("check_name"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("string").alias("metric"),
            F.col("n_rows").cast("long").alias("n_rows"),
        )

    nz = whole(3, "null_or_zero", audit_null_or_zero(fin), F.count(F.lit(1)))
    ex = whole(4, "exact_duplicates", audit_exact_duplicates(fin), F.coalesce(F.sum("n_rows"), F.lit(0)))
    thin = whole(5, "thin_years", audit_thin_years(prices, min_days), F.count(F.lit(1)))
    issues = dup.unionByName(miss).unionByName(nz).unionByName(ex).unionByName(thin)
    # Numbered in (check, ticker, metric) order; chunks are the check and the
    # ticker's first letter, so no single task numbers the whole list.
    issues = issues.withColumn("_initial", F.coalesce(F.substring("ticker", 1, 1), F.lit("")))
    numbered = number_rows(
        issues,
        [],
        [F.col("ticker").asc_nulls_first(), F.col("metric").asc_nulls_first()],
        ["_check", "_initial"],
        "issue_no",
    )
    return numbered.select("issue_no", "check_name", "ticker", "metric", "n_rows").orderBy("issue_no")


def discover_tags(facts: DataFrame, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP, needle: str = "Revenue") -> DataFrame:
    """Per filer, the us-gaap tags whose name contains ``needle`` (case-sensitive, any unit).

    ``is_mapped`` says whether the tag map turns the tag into revenue.
    """
    revenue_tags = [t for t, m, _ in tag_map if m == schemas.REVENUE]
    found = (
        facts.where((F.col("taxonomy") == schemas.TAXONOMY) & F.col("tag").contains(needle))
        .select("cik", "tag")
        .distinct()
    )
    return found.withColumn("is_mapped", F.col("tag").isin(revenue_tags))


def tag_timeline(
    extracted: DataFrame, tickers: Iterable[str] | None = None, tags: Sequence[str] = schemas.REVENUE_TAGS
) -> DataFrame:
    """Annual entries under their original tags for chosen tickers, by period end."""
    rows = select_tickers(extracted, tickers).where(F.col("tag").isin(list(tags)))
    return rows.select("ticker", "period_start", "period_end", "val", "tag").orderBy("ticker", "period_end", "tag")


def audit_price_duplicates(prices: DataFrame) -> DataFrame:
    """Stored ticker-days held by more than one row, and whether the copies are identical.

    ``same_values`` compares the smallest and largest full row null-safely, so
    it is computed by partial aggregation rather than by gathering the copies.
    """
    row = F.struct("open", "high", "low", "close", "volume")
    agg = prices.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return agg.where(F.col("n_rows") > 1).select(
        "ticker", "trade_date", "n_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values")
    )


def audit_price_gaps(prices: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Gaps longer than ``max_gap_days`` between consecutive stored days of a ticker."""
    days = prices.select("ticker", "trade_date").distinct()
    lagged = previous_row(days, ["ticker"], ["trade_date"], ["trade_date"])
    gaps = lagged.where(F.col("prev_trade_date").isNotNull()).select(
        "ticker",
        F.col("prev_trade_date").alias("gap_start"),
        F.col("trade_date").alias("gap_end"),
        F.datediff("trade_date", "prev_trade_date").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > max_gap_days)


def universe_coverage(
    resolved: DataFrame, prices: DataFrame, fin: DataFrame, companies: DataFrame
) -> DataFrame:
    """Per requested ticker: has a filer, stored prices, stored financials, a profile."""

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("ticker").distinct().withColumn(name, F.lit(True))

    out = (
        resolved.select("ticker", F.col("cik").isNotNull().alias("has_cik"))
        .join(flag(prices, "has_prices"), "ticker", "left")
        .join(flag(fin, "has_financials"), "ticker", "left")
        .join(flag(companies, "has_profile"), "ticker", "left")
    )
    return out.select(
        "ticker",
        "has_cik",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_prices", "has_financials", "has_profile")],
    )


def earliest_available_price(
    bars: DataFrame,
    tickers: Iterable[str] | None = None,
    start: DateLike = schemas.BACKFILL_START,
    end: DateLike = schemas.BACKFILL_END,
) -> DataFrame:
    """First day the price source offers for each ticker inside ``[start, end)``."""
    rows = bars.where(
        (F.col("Date") >= date_lit(start).cast("timestamp_ntz")) & (F.col("Date") < date_lit(end).cast("timestamp_ntz"))
    )
    rows = select_tickers(rows, tickers, "Ticker")
    return rows.groupBy(F.col("Ticker").alias("ticker")).agg(F.to_date(F.min("Date")).alias("first_date"))


def revenue_tag_changeovers(extracted: DataFrame, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP) -> DataFrame:
    """Annual periods reported under two or more mapped revenue tags.

    ``kept_tag`` is the one the keep-first rule retains and ``amounts_differ``
    says whether the reported values disagree.
    """
    prio = F.create_map(*[x for t, m, p in tag_map if m == schemas.REVENUE for x in (F.lit(t), F.lit(p))])
    rev = extracted.where(F.col("tag").isin([t for t, m, _ in tag_map if m == schemas.REVENUE]))
    per = rev.groupBy("ticker", "period_start", "period_end").agg(
        F.count_distinct("tag").alias("n_tags"),
        F.min(F.struct(prio[F.col("tag")].alias("p"), F.col("tag").alias("t"))).alias("_k"),
        (F.min("val") != F.max("val")).alias("amounts_differ"),
    )
    return per.where(F.col("n_tags") >= 2).select(
        "ticker", "period_start", "period_end", "n_tags", F.col("_k.t").alias("kept_tag"), "amounts_differ"
    )


def unmapped_revenue_filers(facts: DataFrame, needle: str = "Revenue") -> DataFrame:
    """Filers with revenue-like us-gaap tags but no annual USD entry of a mapped revenue tag.

    ``n_candidate_tags`` counts the distinct us-gaap tags containing ``needle``
    other than the mapped revenue tags: the ones a new mapping would need.
    """
    gaap = facts.where((F.col("taxonomy") == schemas.TAXONOMY) & F.col("tag").contains(needle))
    candidates = gaap.groupBy("cik").agg(
        F.count_distinct(F.when(~F.col("tag").isin(list(schemas.REVENUE_TAGS)), F.col("tag"))).alias(
            "n_candidate_tags"
        )
    )
    mapped = derive_periods(
        facts.where((F.col("unit") == schemas.UNIT) & F.col("tag").isin(list(schemas.REVENUE_TAGS)))
    ).where(annual_condition())
    covered = mapped.select("cik").distinct()
    return candidates.join(covered, "cik", "left_anti")


def restated_comparatives(facts: DataFrame) -> DataFrame:
    """Annual periods whose value in a later annual report differs from the first report.

    The original is the entry whose fiscal year equals the end year (lowest
    seq if several); every later entry (greater fiscal year) with another value
    is a row. Keyed by filer, tag and period, so the join spreads evenly even
    when one tag holds a large share of all entries.
    """
    annual = derive_periods(
        facts.where(
            (F.col("taxonomy") == schemas.TAXONOMY)
            & (F.col("unit") == schemas.UNIT)
            & (F.col("form") == schemas.ANNUAL_FORM)
        )
    ).where(
        F.col("period_start").isNotNull()
        & F.col("period_end").isNotNull()
        & (F.col("duration_days") > schemas.MIN_ANNUAL_DAYS)
    )
    key = ["cik", "tag", "period_start", "period_end"]
    original = (
        annual.where(F.col("fy") == F.year("period_end"))
        .groupBy(*key)
        .agg(F.min_by("val", "seq").alias("original_val"))
    )
    later = annual.where(F.col("fy") > F.year("period_end")).select(*key, "fy", F.col("val").alias("restated_val"))
    joined = later.join(original, key)
    return joined.where(F.col("restated_val") != F.col("original_val")).select(
        "cik", "tag", "period_end", "fy", "original_val", "restated_val"
    )


def approx_distinct_tags(facts: DataFrame, rsd: float = 0.025) -> DataFrame:
    """Per filer, the exact entry count and an estimate of distinct (taxonomy, tag) pairs.

    HyperLogLog++ sketches merge across partitions, so a filer with very many
    entries costs a fixed-size sketch, not a set of its tags.
    """
    return facts.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.approx_count_distinct(F.concat_ws("\u0001", "taxonomy", "tag"), rsd).cast("long").alias("approx_tags"),
    )


def fiscal_year_mismatch(facts: DataFrame) -> DataFrame:
    """Annual-length 10-K entries whose period end year is after the fiscal year.

    These are dropped by the annual filter; 52/53-week years ending in January
    are the usual cause.
    """
    annual = derive_periods(
        facts.where((F.col("taxonomy") == schemas.TAXONOMY) & (F.col("form") == schemas.ANNUAL_FORM))
    ).where(
        F.col("period_start").isNotNull()
        & F.col("period_end").isNotNull()
        & (F.col("duration_days") > schemas.MIN_ANNUAL_DAYS)
        & F.col("fy").isNotNull()
    )
    return (
        annual.where(F.year("period_end") > F.col("fy"))
        .groupBy("cik", "fy")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )


def landing_redeliveries(bars: DataFrame) -> DataFrame:
    """Landed ticker-days fetched more than once, and whether the copies agree.

    NaN equals NaN and NULL equals NULL in the comparison.
    """
    row = F.struct("Open", "High", "Low", "Close", "Volume")
    agg = bars.groupBy(F.col("Ticker").alias("ticker"), F.to_date("Date").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return agg.where(F.col("n_fetches") > 1).select(
        "ticker",
        "trade_date",
        "n_fetches",
        "first_fetched",
        "last_fetched",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("values_agree"),
    )


def stale_financials(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Periods where the stored financials differ from a full rebuild.

    The financial watermark is per ticker and strict, so a late metric, a
    correction of an old period or the history of a newly mapped tag never
    reaches the store by refresh. Comparing the store with a rebuild over all
    filing entries shows what a rebuild would change: ``missing`` (in the
    rebuild, not stored), ``changed`` (stored with another amount, fiscal year
    or form) and ``not_in_filings`` (stored, but no longer produced). Stored
    exact repeats are compared once.
    """
    key = ["ticker", "metric", "period_start", "period_end"]
    s = stored.groupBy(*key).agg(
        F.min(F.struct("amount", "fiscal_year_filed", "form")).alias("_lo"),
        F.max(F.struct("amount", "fiscal_year_filed", "form")).alias("_hi"),
    )
    r = rebuilt.select(*key, F.struct("amount", "fiscal_year_filed", "form").alias("_new"))
    both = s.join(r, key, "full_outer")
    status = (
        F.when(F.col("_lo").isNull(), F.lit("missing"))
        .when(F.col("_new").isNull(), F.lit("not_in_filings"))
        .when(~(F.col("_lo").eqNullSafe(F.col("_new")) & F.col("_hi").eqNullSafe(F.col("_new"))), F.lit("changed"))
    )
    return both.select(
        *key,
        F.col("_lo.amount").alias("stored_amount"),
        F.col("_new.amount").alias("rebuilt_amount"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def filer_tag_coverage(extracted: DataFrame, tag_map: Sequence[tuple[str, str, int]] = schemas.TAG_MAP) -> DataFrame:
    """Per ticker and fiscal year, which mapped tags carry annual entries.

    ``tags`` lists them sorted and comma-separated, ``revenue_tag`` is the
    revenue tag the keep-first rule would use that year (NULL when no revenue
    tag has an annual entry) and ``has_net_income`` says whether net income
    does. A year whose revenue tag differs from the year before marks a
    changeover; a year without revenue marks a gap in the revenue series.
    Every group holds at most the mapped tags, so the grouping is bounded
    whatever the filer's size.
    """
    revenue = [t for t, m, _ in tag_map if m == schemas.REVENUE]
    income = [t for t, m, _ in tag_map if m == schemas.NET_INCOME]
    prio = F.create_map(*[x for t, _, p in tag_map for x in (F.lit(t), F.lit(p))])
    is_rev = F.col("tag").isin(revenue)
    per = extracted.groupBy("ticker", F.col("fy_filed_in").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("annual_rows"),
        F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("tags"),
        F.min(F.when(is_rev, F.struct(prio[F.col("tag")].alias("p"), F.col("tag").alias("t")))).alias("_r"),
        F.max(F.col("tag").isin(income)).alias("has_net_income"),
    )
    return per.select("ticker", "fiscal_year", "annual_rows", "tags", F.col("_r.t").alias("revenue_tag"), "has_net_income")
