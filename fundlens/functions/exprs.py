"""Scalar column expressions used inside the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date


def date_lit(value: DateLike) -> Column:
    """A date literal from ``yyyy-mm-dd`` text or a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def parse_date(col: Column | str) -> Column:
    """Parse ``yyyy-mm-dd`` text; absent or unreadable text gives NULL.

    The text must have the ``yyyy-mm-dd`` shape (ten characters, dashes at
    positions 5 and 8); ``try_cast`` then checks the digits and the calendar.
    This is several times cheaper than pattern-based parsing on the largest
    table, and a bad entry gives NULL instead of failing the job under ANSI
    mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    shaped = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when(shaped, c.try_cast("date"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` rounded to 2 places, half away from zero.

    A zero or NULL denominator gives NULL instead of an error or infinity.
    """
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), 2)


def round_half_away(col: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the value)."""
    return F.round(col, scale)


def whole_dollars(value: Column) -> Column:
    """Whether an amount is missing or rounds to a long; NaN, infinite and huge ones do not."""
    return value.isNull() | round_half_away(value).try_cast("long").isNotNull()


def nan_to_null(col: str) -> Column:
    """Read a floating-point NaN as NULL, keeping the column name."""
    return F.nanvl(F.col(col), F.lit(None).cast("double")).alias(col)


def in_date_range(col: str, start: DateLike | None, end: DateLike | None) -> Column:
    """Inclusive ``start <= col <= end``; an absent bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= date_lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= date_lit(end))
    return cond


def select_tickers(df: DataFrame, tickers: Iterable[str] | None, col: str = "ticker") -> DataFrame:
    """Keep the selected tickers, matched exactly.

    ``None`` selects every ticker; an empty selection gives no rows.
    """
    if tickers is None:
        return df
    chosen = sorted(set(tickers))
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(chosen))
