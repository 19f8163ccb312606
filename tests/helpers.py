"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from fundlens import schemas


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A stored or landed table built from rows in its declared column order."""
    return spark.createDataFrame(rows, schemas.TABLES[name])


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def bag(rows, places: int = 2) -> collections.Counter:
    """Rows as a multiset, floats rounded so that equal answers compare equal."""
    return collections.Counter(tuple(_norm(v, places) for v in r) for r in rows)


def fact(cik, tag, seq, start, end, val, fy, form="10-K", taxonomy="us-gaap", unit="USD"):
    """One fact_entries row with the columns the jobs read."""
    return (cik, taxonomy, tag, unit, seq, start, end, float(val), fy, "FY", form, "2024-02-01", "0000000000-24-000001", None)
