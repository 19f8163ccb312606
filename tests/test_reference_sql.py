"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from fundlens import jobs
from fundlens.operators import reference_sql, reference_sql_names
from fundlens.schemas import TABLES
from tests.helpers import bag

NAMES = reference_sql_names()


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES.keys() - {"price_watermarks", "applied_splits"}:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(root):
    return _duck(root)


def test_every_sql_names_a_job():
    assert NAMES and all(hasattr(jobs, n) for n in NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, root, con, name):
    expected = con.sql(reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    if _equal(got, expected):
        return
    assert bag(got, 1) == bag(expected, 1)
    assert bag(got) == bag(expected) or _close(got, expected)


def _equal(got, expected) -> bool:
    """Equal to nine digits in the order of the other columns; rounding would part values beside a half."""
    order = lambda rows: sorted(rows, key=lambda r: [repr(v) for v in r if not isinstance(v, float)])
    same = lambda a, b: math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
    return len(got) == len(expected) and all(all(map(same, g, e)) for g, e in zip(order(got), order(expected), strict=True))


def _close(got, expected) -> bool:
    """Equal up to one cent on rounded percentages (two engines round ties differently)."""
    def key(r):
        return tuple(round(v, 1) if isinstance(v, float) else v for v in r)

    g = sorted(got, key=lambda r: repr(key(r)))
    e = sorted(expected, key=lambda r: repr(key(r)))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 0.0100001:
                    return False
            elif x != y:
                return False
    return len(g) == len(e)
