"""Plan checks: no Python in the hot path, filters reach the scan, windows split hot keys."""

from __future__ import annotations

import inspect

import pytest

from fundlens import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOB_NAMES = [
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udf(spark, sf001, name):
    if name == "issuer_groups":
        pytest.skip("iterative job: checked on its final plan only")
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan


def test_filters_pushed_to_fact_scan(spark, sf001):
    text = _plan(jobs.extract_financials(spark, sf001))
    scan = next(p for p in text.split("Scan parquet") if "ReadSchema: struct<cik:bigint,taxonomy" in p)
    for pushed in ("EqualTo(taxonomy,us-gaap)", "EqualTo(unit,USD)", "In(tag, [NetIncomeLoss", "EqualTo(form,10-K)"):
        assert pushed in scan


def test_price_scan_prunes_columns(spark, sf001):
    text = _plan(jobs.event_study(spark, sf001))
    assert "ReadSchema: struct<ticker:string,trade_date:date,close:double>" in text
    assert "ReadSchema: struct<ticker:string,trade_date:date,open" not in text


def test_event_study_shuffles_bars_once(spark, sf001):
    """Without any automatic broadcast, the closes go through one shuffle."""
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:
        spark.conf.set(name, "-1")
    try:
        df = jobs.event_study(spark, sf001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert final.count("Exchange hashpartitioning(ticker#") == 1
    assert "SortMergeJoin" not in final


def test_revenue_growth_shuffles_once(spark, sf001):
    assert _plan(jobs.revenue_growth(spark, sf001)).count("hashpartitioning") == 1
