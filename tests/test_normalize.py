"""Filing normalisation on hand-built entries, and its properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlens.operators import normalize as norm
from tests.helpers import bag, d, fact, table


def _inputs(spark):
    entries = [
        fact(1001, "SalesRevenueNet", 0, "2019-01-01", "2019-12-31", 80, 2019),  # kept
        fact(1001, "SalesRevenueNet", 1, "2020-01-01", "2020-12-31", 99, 2020),  # loses on tag priority
        fact(1001, "Revenues", 0, "2020-01-01", "2020-12-31", 101, 2021),  # comparative
        fact(1001, "Revenues", 1, "2020-01-01", "2020-12-31", 102, 2020, form="10-K/A"),  # wrong form
        fact(1001, "Revenues", 2, "2020-01-01", "2020-12-31", 100, 2020),  # kept
        fact(1001, "Revenues", 3, "2020-01-01", "2020-12-31", 103, 2020),  # loses on position
        fact(1001, "Revenues", 4, "2021-03-06", "2021-12-31", 110, 2021),  # exactly 300 days
        fact(1001, "Revenues", 5, "2022-03-05", "2022-12-31", 120.5, 2022),  # kept, 301 days
        fact(1001, "Revenues", 6, None, "2023-12-31", 130, 2023),  # no start: dropped alone
        fact(1001, "NetIncomeLoss", 0, "2019-02-01", "2020-01-31", 7, 2019),  # end year differs from fy
        fact(1001, "Revenues", 7, "2020-01-01", "2020-12-31", 100, 2020, unit="EUR"),  # other unit
        fact(1002, "Revenues", 0, "2020-01-01", "2020-12-31", 5, 2020),  # filer nobody requested
    ]
    facts = table(spark, "fact_entries", entries)
    universe = table(spark, "universe", [("AAA", d("2020-01-01")), ("aaa", d("2020-01-02")), ("ZZZZ", d("2020-01-01"))])
    directory = table(
        spark,
        "ticker_directory",
        [(0, 1001, "AAA", "AAA INC"), (5, 1009, "AAA", "OLD AAA"), (1, 1002, "BBB", "BBB INC")],
    )
    return facts, universe, directory


def test_resolve_cik_lowest_ordinal_and_spellings(spark):
    _, universe, directory = _inputs(spark)
    got = norm.resolve_cik(universe, directory).collect()
    assert bag(got) == bag([("AAA", 1001, "0000001001"), ("aaa", 1001, "0000001001"), ("ZZZZ", None, None)])


def test_annual_filter_and_keep_first(spark):
    facts, universe, directory = _inputs(spark)
    resolved = norm.resolve_cik(universe.where(F.col("ticker") == "AAA"), directory)
    rows = norm.clean_financials(norm.extract_financials(resolved, facts)).collect()
    assert bag(rows) == bag(
        [
            ("AAA", "Revenue", d("2019-01-01"), d("2019-12-31"), 80, 2019, "10-K"),
            ("AAA", "Revenue", d("2020-01-01"), d("2020-12-31"), 100, 2020, "10-K"),
            # 120.5 rounds half away from zero
            ("AAA", "Revenue", d("2022-03-05"), d("2022-12-31"), 121, 2022, "10-K"),
        ]
    )


def test_two_spellings_each_get_rows(spark):
    facts, universe, directory = _inputs(spark)
    extracted = norm.extract_financials(norm.resolve_cik(universe, directory), facts)
    per = {r["ticker"]: r["n"] for r in extracted.groupBy("ticker").agg(F.count("*").alias("n")).collect()}
    assert per == {"AAA": 5, "aaa": 5}


def test_dedupe_ignores_partitioning(spark):
    facts, universe, directory = _inputs(spark)
    extracted = norm.extract_financials(norm.resolve_cik(universe, directory), facts)
    once = bag(norm.dedupe_facts(norm.normalize_metrics(extracted)).collect())
    for n in (1, 3, 7):
        shuffled = extracted.repartition(n).sortWithinPartitions(F.rand(n))
        assert bag(norm.dedupe_facts(norm.normalize_metrics(shuffled)).collect()) == once


def test_normalize_metrics_is_exact(spark):
    rows = [
        fact(1, "Revenues", 0, None, "2020-12-31", 1, 2020),
        fact(1, "revenues", 0, None, "2020-12-31", 1, 2020),
        fact(1, "NetIncomeLoss", 0, None, "2020-12-31", 1, 2020),
        fact(1, "CostOfRevenue", 0, None, "2020-12-31", 1, 2020),
    ]
    got = norm.normalize_metrics(table(spark, "fact_entries", rows)).select("tag", "metric", "priority").collect()
    assert bag(got) == bag(
        [
            ("Revenues", "Revenue", 0),
            ("revenues", "revenues", None),
            ("NetIncomeLoss", "NetIncomeLoss", 5),
            ("CostOfRevenue", "CostOfRevenue", None),
        ]
    )


def test_derive_periods_unreadable_dates(spark):
    rows = [
        fact(1, "Revenues", 0, "2020-01-01", "2020-12-31", 1, 2020),
        fact(1, "Revenues", 1, "2020-13-01", "2020-12-31", 1, 2020),  # made-up bad month
        fact(1, "Revenues", 2, None, "2020-12-31", 1, 2020),
    ]
    got = norm.derive_periods(table(spark, "fact_entries", rows)).select("seq", "period_start", "duration_days").collect()
    assert bag(got) == bag([(0, d("2020-01-01"), 365), (1, None, None), (2, None, None)])


def test_missing_sources(spark):
    facts, universe, directory = _inputs(spark)
    got = norm.missing_sources(norm.resolve_cik(universe, directory), facts).collect()
    missing_tags = [
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "RegulatedAndUnregulatedOperatingRevenue",
        "SalesRevenueGoodsNet",
    ]
    expected = [("ZZZZ", None, "no_cik")]
    for t in ("AAA", "aaa"):
        expected += [(t, tag, "no_tag_data") for tag in missing_tags]
    # NetIncomeLoss has USD data but no annual row: not reported.
    assert bag(got) == bag(expected)


def test_clean_prices_keeps_every_row(spark):
    import datetime as dt

    ts = dt.datetime(2024, 1, 2)
    bars = table(
        spark,
        "price_bars",
        [
            (ts, 1.0, 2.0, 0.5, float("nan"), 10, "AAA", dt.datetime(2024, 1, 3)),
            (ts, 1.0, 2.0, 0.5, 1.5, 10, "AAA", dt.datetime(2024, 1, 4)),
            (ts, None, None, None, None, None, "aaa", dt.datetime(2024, 1, 4)),
        ],
    )
    got = norm.clean_prices(bars).collect()
    assert [r["close"] for r in got] == [None, 1.5, None]
    assert {r["trade_date"] for r in got} == {d("2024-01-02")}
    assert got[0].__fields__ == ["ticker", "trade_date", "open", "high", "low", "close", "volume", "fetched_at"]


def test_filer_tag_coverage(spark):
    from fundlens.operators.audit import filer_tag_coverage

    entries = [
        fact(1001, "Revenues", 0, "2021-01-01", "2021-12-31", 100, 2021),
        fact(1001, "SalesRevenueNet", 1, "2021-01-01", "2021-12-31", 99, 2021),
        fact(1001, "NetIncomeLoss", 2, "2021-01-01", "2021-12-31", 9, 2021),
        fact(1001, "Revenues", 3, "2020-01-01", "2020-12-31", 90, 2021),  # comparative: dropped
        fact(1001, "SalesRevenueNet", 0, "2022-01-01", "2022-12-31", 120, 2022),
        fact(1001, "SalesRevenueNet", 0, "2022-01-01", "2022-12-31", 120, 2022),  # repeated row
        fact(1001, "Revenues", 1, "2022-01-01", "2022-03-31", 30, 2022, form="10-Q"),  # quarterly: dropped
        fact(1001, "NetIncomeLoss", 0, "2023-01-01", "2023-12-31", 5, 2023),
    ]
    resolved = spark.createDataFrame([("AAA", 1001), ("ZZZZ", None)], "ticker string, cik long")
    got = filer_tag_coverage(norm.extract_financials(resolved, table(spark, "fact_entries", entries))).collect()
    assert bag(got) == bag(
        [
            ("AAA", 2021, 3, "NetIncomeLoss,Revenues,SalesRevenueNet", "Revenues", True),
            ("AAA", 2022, 2, "SalesRevenueNet", "SalesRevenueNet", False),
            ("AAA", 2023, 1, "NetIncomeLoss", None, True),
        ]
    )
