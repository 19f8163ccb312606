"""DataFrame -> DataFrame operators, grouped by the job they serve.

- ``normalize``: filing entries to one annual series per ticker and metric.
- ``incremental``: watermarks, fetch ranges and the rows a refresh adds.
- ``analytics``: fundamentals and price questions behind the dashboard.
- ``events``: trading-day numbering and returns around policy events.
- ``audit``: data-quality checks over the stored and landed tables.
- ``market``: sector indexes, days ranked by their moves, and nearest peers.
- ``series``: quarters, unbroken years, balances and standing among filers.
- ``valuation``: market value per day from figures filed by then.
- ``issuers``: filers linked through shared tickers.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states what job ``name`` returns, over views named like the tables.

    It is written by another route than the Spark plan (plain windows over a
    ticker's whole history, ``ASOF JOIN``, recursive reachability) and serves
    as a test oracle. ``None`` when the result is not fixed exactly.
    """
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
