"""Run the scheduled refresh: ``python -m fundlens LANDING STORE --client package.module:fetch``.

The client takes a request (a dict of source, kind, ticker, cik_padded, range_start and
range_end) and returns the response text, or ``None`` if there is nothing.
"""

from __future__ import annotations

import argparse
import datetime as dt
from importlib import import_module

from pyspark.sql import SparkSession

from fundlens.plans.sources import refresh_from_sources
from fundlens.session import configure
from fundlens.sources.fetch import run_fetches, schedule_requests


def main(argv: list[str] | None = None) -> None:
    """Refresh the store and print what each ticker brought."""
    parser = argparse.ArgumentParser(prog="fundlens", description="Load new prices and filings from the remote sources.")
    parser.add_argument("landing", help="folder with the universe and ticker_directory tables")
    parser.add_argument("store", help="folder of the stored tables")
    parser.add_argument("--client", required=True, help="function that sends a request, as package.module:function")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="run date (default: today); prices before it are loaded")
    args = parser.parse_args(argv)
    module, _, name = args.client.partition(":")
    client = getattr(import_module(module), name)
    spark = configure(SparkSession.builder.appName("fundlens refresh").getOrCreate())
    run = refresh_from_sources(spark, args.landing, args.store, lambda requests: run_fetches(schedule_requests(requests), client), args.as_of)
    run.report.orderBy("ticker", "dataset").show(1000, truncate=False)
    run.unanswered.show(1000, truncate=False)


if __name__ == "__main__":
    main()
