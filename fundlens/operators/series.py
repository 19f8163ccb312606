"""Financial series beyond the annual 10-K load: quarters, unbroken years, balances, standing among filers, and years around events.

Filers' entries are reduced by grouped minimums before they meet the tickers, so repeated
entries and large filers shrink on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import parse_date, pct
from fundlens.operators.normalize import annual_condition, mapped_entries, normalize_metrics, tag_map_expr

QUARTERS = ("Q1", "Q2", "Q3")
QUARTER_DAYS = (80, 100)
FOREIGN_FORM = "20-F"
#: Tags of foreign issuers: the mapped ones, and two of the international taxonomy.
FOREIGN_TAGS = {"us-gaap": schemas.TAG_MAP, "ifrs-full": (("Revenue", schemas.REVENUE, 6), ("ProfitLoss", schemas.NET_INCOME, 7))}

#: Columns of a balance sheet and the tags that report them.
BALANCES = {"assets": "Assets", "liabilities": "Liabilities", "equity": "StockholdersEquity", "cash": "CashAndCashEquivalentsAtCarryingValue"}


def _dates() -> dict[str, Column]:
    """Parsed period dates and the period's length, for :func:`annual_condition`."""
    start, end = parse_date("period_start"), parse_date("period_end")
    return {"period_start": start, "period_end": end, "duration_days": F.datediff(end, start)}


def _for_tickers(series: DataFrame, resolved: DataFrame) -> DataFrame:
    """``series`` once per requested ticker of its filer, with ``ticker`` in place of ``cik``."""
    return series.join(resolved.where("cik is not null").select("ticker", "cik"), "cik").drop("cik")


def quarterly_financials(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Revenue and net income per ticker and fiscal quarter.

    A 10-Q's own quarter is its latest one; the earlier ones are comparatives. Of several
    filings for one quarter the first filed stands. The fourth quarter is the year's annual
    amount less the other three, if all are known and the third ends a quarter earlier.
    """
    parsed = normalize_metrics(mapped_entries(facts)).withColumns(_dates())
    lasts = F.col("duration_days").between(*QUARTER_DAYS)
    newest = F.max(F.struct("period_end", (-F.col("priority")).alias("p"), (-F.col("seq")).alias("s"), "period_start", "val", "fy", "fp", "filed")).alias("e")
    own = parsed.where((F.col("form") == "10-Q") & lasts).groupBy("cik", "metric", "accn").agg(newest)
    known = own.where(F.col("e.fy").isNotNull() & F.col("e.fp").isin(*QUARTERS))
    first = lambda q: F.min(F.when(F.col("e.fp") == q, F.struct("e.filed", "accn", "e.period_start", "e.period_end", F.col("e.val").alias("amount")))).alias(q)
    quarters = known.groupBy("cik", "metric", F.col("e.fy").alias("fy")).agg(*map(first, QUARTERS))
    year = F.max(F.struct("period_end", (-F.col("priority")).alias("p"), (-F.col("seq")).alias("s"), F.col("val").alias("amount"))).alias("year")
    annual = parsed.where(annual_condition()).groupBy("cik", "metric", "fy").agg(year)

    joined = quarters.join(annual, ["cik", "metric", "fy"], "left")
    apart = F.datediff("year.period_end", "Q3.period_end")
    part = lambda fp, start, end, amount: F.struct(F.lit(fp).alias("fp"), start.alias("period_start"), end.alias("period_end"), amount.alias("amount"))
    rows = [F.when(F.col(q).isNotNull(), part(q, *(F.col(f"{q}.{c}") for c in ("period_start", "period_end", "amount")))) for q in QUARTERS]
    whole = F.col("Q1").isNotNull() & F.col("Q2").isNotNull() & apart.between(*QUARTER_DAYS)
    rest = F.col("year.amount") - F.col("Q1.amount") - F.col("Q2.amount") - F.col("Q3.amount")
    rows.append(F.when(whole, part("Q4", F.date_add("Q3.period_end", 1), F.col("year.period_end"), rest)))
    found = joined.select("cik", "metric", "fy", F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull())))
    return _for_tickers(found, resolved).select("ticker", "metric", "fy", "fp", "period_start", "period_end", "amount")


def continuous_revenue_history(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per ticker and year from its first to its last revenue entry under any tag.

    ``status`` is ``reported`` where a mapped revenue tag has an annual entry (the one with
    the lowest priority, then position, is given), ``unmapped`` where only other tags named
    like revenue have one, and ``gap`` where none has. ``unmapped_tags`` lists those others.
    """
    named = facts.where((F.col("taxonomy") == schemas.TAXONOMY) & (F.col("unit") == schemas.UNIT) & F.col("tag").contains("Revenue"))
    entries = named.withColumns(_dates()).where(annual_condition()).withColumn("priority", tag_map_expr("tag")[1])
    mapped = F.col("tag").isin(*schemas.REVENUE_TAGS)
    years = entries.groupBy("cik", F.year("period_end").alias("year")).agg(
        F.min(F.when(mapped, F.struct("priority", "seq", "tag", "period_start", "period_end", F.col("val").alias("amount")))).alias("e"),
        F.sort_array(F.collect_set(F.when(~mapped, F.col("tag")))).alias("others"),
    )
    following = F.lead("year").over(Window.partitionBy("cik").orderBy("year"))
    until = F.coalesce(following - 1, F.col("year"))
    filled = years.withColumn("until", until).select("*", F.explode(F.sequence("year", "until")).alias("at"))
    own = F.col("at") == F.col("year")
    status = F.when(~own, "gap").when(F.col("e").isNotNull(), "reported").otherwise("unmapped")
    found = filled.select(
        "cik",
        F.col("at").alias("year"),
        status.alias("status"),
        *[F.when(own, F.col(f"e.{c}")).alias(c) for c in ("tag", "period_start", "period_end", "amount")],
        F.when(own & (F.size("others") > 0), F.array_join("others", ",")).alias("unmapped_tags"),
    )
    return _for_tickers(found, resolved).select("ticker", "year", "status", "tag", "period_start", "period_end", "amount", "unmapped_tags")


def foreign_issuer_financials(facts: DataFrame) -> DataFrame:
    """Annual revenue and net income of every filer from its 20-F reports, in the currency reported."""
    found = None
    for taxonomy, tag_map in FOREIGN_TAGS.items():
        own = facts.where((F.col("taxonomy") == taxonomy) & (F.col("form") == FOREIGN_FORM) & F.col("tag").isin(*[t for t, *_ in tag_map]))
        own = normalize_metrics(own, tag_map)
        found = own if found is None else found.unionByName(own)
    annual = found.withColumns(_dates()).where(annual_condition(form=FOREIGN_FORM))
    best = F.min(F.struct("priority", "seq", "val", "fy")).alias("e")
    kept = annual.groupBy("cik", "metric", F.col("unit").alias("currency"), "period_start", "period_end").agg(best)
    return kept.select("cik", "metric", "currency", "period_start", "period_end", F.col("e.val").alias("amount"), F.col("e.fy").alias("fiscal_year_filed"))


def _share_below(filers: DataFrame, value: str, out: str) -> DataFrame:
    """Per year and ``value``, the share of that year's filers below it.

    Percentages have two places, so equal ones merge before the year's window.
    """
    counts = filers.where(F.col(value).isNotNull()).groupBy("year", value).agg(F.count("*").alias("_n"))
    year = Window.partitionBy("year")
    before = F.sum("_n").over(year.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("year", value, (F.coalesce(before, F.lit(0)) / F.sum("_n").over(year)).alias(out))


def filer_percentiles(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Each requested ticker's revenue growth and net margin by year, and the share of all filers below it.

    A year's figures are those of its latest fiscal year end with revenue. Growth is
    measured from the last earlier year that has revenue. Filers compete whether requested
    or not.
    """
    annual = normalize_metrics(mapped_entries(facts)).withColumns(_dates()).where(annual_condition())
    figure = lambda metric: F.min(F.when(F.col("metric") == metric, F.struct("priority", "seq", "val")))
    ends = annual.groupBy("cik", "period_end").agg(figure(schemas.REVENUE).alias("r"), figure(schemas.NET_INCOME).alias("n")).where("r is not null")
    latest = F.max(F.struct("period_end", F.col("r.val").alias("revenue"), F.col("n.val").alias("income"))).alias("e")
    years = ends.groupBy("cik", F.year("period_end").alias("year")).agg(latest)
    prior = F.lag("e.revenue").over(Window.partitionBy("cik").orderBy("year"))
    filers = years.withColumn("_prior", prior).select(
        "cik",
        "year",
        pct(F.col("e.revenue") - F.col("_prior"), F.col("_prior")).alias("growth_pct"),
        pct(F.col("e.income"), F.col("e.revenue")).alias("margin_pct"),
    )
    placed = _for_tickers(filers, resolved)
    for value, out in (("growth_pct", "growth_below"), ("margin_pct", "margin_below")):
        placed = placed.join(_share_below(filers, value, out), ["year", value], "left")
    return placed.select("ticker", "year", "growth_pct", "growth_below", "margin_pct", "margin_below")


def balance_sheet_strength(resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Balances of each requested ticker at its fiscal year ends, and how many years its cash covers its loss.

    Balances are entries without a start in the year's own annual report; the net income is
    that of the fiscal year with the same end. Of repeated entries the first position stands.
    A balance that was not reported is NULL and not derived from the others.
    """
    tags = [*BALANCES.values(), schemas.NET_INCOME]
    entries = mapped_entries(facts, tags).withColumn("instant", F.col("period_start").isNull()).withColumns(_dates())
    balance = F.col("instant") & (F.col("form") == schemas.ANNUAL_FORM) & (F.year("period_end") == F.col("fy"))
    first = lambda tag, kind: F.min(F.when((F.col("tag") == tag) & kind, F.struct("seq", "val")))["val"]
    found = entries.where("period_end is not null").groupBy("cik", "period_end").agg(
        *[first(tag, balance).alias(name) for name, tag in BALANCES.items()],
        first(schemas.NET_INCOME, annual_condition()).alias("net_income"),
    )
    known = _for_tickers(found.where(F.coalesce(*BALANCES).isNotNull()), resolved)
    runway = F.when(F.col("net_income") < 0, F.col("cash") / -F.col("net_income"))
    return known.select("ticker", "period_end", *BALANCES, "net_income", F.try_divide(F.col("liabilities") * 100, F.col("assets")).alias("liabilities_pct"), runway.alias("runway_years"))


def policy_event_fundamentals(financials: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue and net margin in the last fiscal year before and the first one after each event.

    The year before is the latest that ends earlier than the event, the year after the
    earliest that starts on or after it; the year the event falls in is neither. The events
    are a hand-kept list, which the driver holds. The calendar bounds a ticker's years.
    """
    stored = financials.where(F.col("metric").isin(schemas.REVENUE, schemas.NET_INCOME) & F.col("amount").isNotNull() & F.col("period_end").isNotNull())
    figure = lambda metric: F.min(F.when(F.col("metric") == metric, F.struct("period_start", (-F.col("amount")).alias("less"))))
    years = stored.groupBy("ticker", "period_end").agg(figure(schemas.REVENUE).alias("r"), figure(schemas.NET_INCOME).alias("n")).where("r is not null")
    year = F.struct(F.col("period_end").alias("end"), F.col("r.period_start").alias("start"), (-F.col("r.less")).alias("revenue"), (-F.col("n.less")).alias("income"))
    history = years.groupBy("ticker").agg(F.collect_list(year).alias("years"))
    dates = sorted({r["event_date"] for r in events.select("event_date").distinct().collect() if r["event_date"]})
    each = history.withColumn("event_date", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")))
    matched = each.select(
        "ticker",
        "event_date",
        F.array_max(F.filter("years", lambda y: y["end"] < F.col("event_date"))).alias("b"),
        F.array_min(F.filter("years", lambda y: y["start"] >= F.col("event_date"))).alias("a"),
    ).where("a is not null and b is not null")
    return matched.select(
        "ticker",
        "event_date",
        F.col("b.end").alias("end_before"),
        F.col("a.end").alias("end_after"),
        F.col("b.revenue").alias("revenue_before"),
        F.col("a.revenue").alias("revenue_after"),
        pct(F.col("a.revenue") - F.col("b.revenue"), F.col("b.revenue")).alias("revenue_change_pct"),
        pct(F.col("b.income"), F.col("b.revenue")).alias("margin_before_pct"),
        pct(F.col("a.income"), F.col("a.revenue")).alias("margin_after_pct"),
    )
