"""Ordered-series helpers.

:func:`number_rows` numbers lists of any length. It partitions its window by the key
*and* a coarse ordered chunk, so that no task holds the whole list, and stitches the
chunks together through the sum of the sizes before each. The chunk columns must be
ordered consistently with the row order, so that every row of an earlier chunk sorts
before every row of a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` treating NULL as equal to NULL; keeps left's columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def chunk_offsets(local: DataFrame, keys: Sequence[str], chunks: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per key and chunk: ``_offset``, the number of rows in the key's earlier chunks.

    ``local`` carries ``_local_no`` numbered within key and chunk; ``extra``
    aggregates are kept alongside (for example the chunk's last date).
    """
    sizes = local.groupBy(*keys, *chunks).agg(F.max("_local_no").alias("_n"), *extra)
    before = Window.partitionBy(*keys).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunks: Sequence[str],
    out: str = "row_no",
) -> DataFrame:
    """Number rows from 1 within ``keys`` in ``order``.

    ``chunks`` are columns of ``df`` that split a key's rows into ordered
    pieces. Rows that tie in ``order`` take consecutive numbers in either order.
    """
    local_w = Window.partitionBy(*keys, *chunks).orderBy(*order)
    local = df.withColumn("_local_no", F.row_number().over(local_w))
    offsets = chunk_offsets(local, keys, chunks)
    joined = _null_safe_join(local, offsets, [*keys, *chunks])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local_no")).cast("int")).drop("_offset", "_local_no")


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``values`` within ``keys`` in ``order``.

    For series whose length the calendar bounds. The first row of a key gets NULLs and
    ``<prefix>exists = false``. Rows are ordered by ``order`` and then by ``values``, so
    that the result does not depend on how ties are broken.
    """
    total = [*order, *[v for v in values if v not in order]]
    series = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in total])
    exists = F.lag(F.lit(True), 1, False).over(series)
    return df.withColumns({f"{prefix}exists": exists, **{f"{prefix}{v}": F.lag(v).over(series) for v in values}})
