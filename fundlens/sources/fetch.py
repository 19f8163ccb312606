"""Throttled downloads from the remote price and filing sources.

A refresh asks each remote source for data about every requested ticker: one
price request per ticker for the range it still needs, one company-facts
request per ticker with a known filer id, and one request for the ticker
directory itself (a single document that serves every ticker, so it is asked
for once per run, not once per ticker).

The sources cap how many requests a client may send per second. Instead of a
single loop that sleeps between calls, the requests are planned as a
DataFrame and spread over *lanes*: a source with a limit of ``r`` requests per
second gets ``ceil(r)`` lanes, requests are ranked and dealt to the lanes in
turn, and lane ``l`` sends its ``k``-th request at ``(l + k * lanes) / r``
seconds after the start. Those times are distinct multiples of ``1 / r``, so the
source never sees more than ``r`` requests in any second, whichever tasks run
the lanes and however many executors there are. Only the lane count, not the
number of tickers, bounds how many tasks send at once.

:func:`run_fetches` executes a schedule with a caller-supplied fetch function
in Arrow batches (``mapInPandas``): one failing request is recorded as failed
and does not stop the rest, and a retried task keeps each lane's spacing, so
a lost executor cannot cause a burst.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fundlens.operators.incremental import price_fetch_ranges
from fundlens.operators.normalize import resolve_cik

PRICE_SOURCE = "prices"
FILING_SOURCE = "filings"

# Requests per second each source allows. The filing source publishes a limit
# of 10 requests per second per client; the price source states none, so a
# conservative 2 per second is used.
SOURCE_RATES = {FILING_SOURCE: 10.0, PRICE_SOURCE: 2.0}

REQUEST_COLUMNS = ["source", "kind", "ticker", "cik_padded", "range_start", "range_end"]

FETCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("cik_padded", T.StringType()),
        T.StructField("range_start", T.DateType()),
        T.StructField("range_end", T.DateType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_requests(universe: DataFrame, stored_prices: DataFrame, directory: DataFrame, as_of, floor) -> DataFrame:
    """Every request a refresh sends, as ``REQUEST_COLUMNS`` rows.

    Price requests cover each ticker's still-needed range (from the day after
    its stored watermark, or ``floor``, to ``as_of``); tickers already up to
    date get none. Company-facts requests go out once per filer that the last
    landed directory gives a requested ticker, under the first of its tickers;
    tickers without one are reported by ``missing_sources``. One
    directory request refreshes the directory for the next run.
    """
    ranges = price_fetch_ranges(universe, stored_prices, as_of, floor).where(F.col("range_start") < F.col("range_end"))
    prices = ranges.select(
        F.lit(PRICE_SOURCE).alias("source"),
        F.lit("bars").alias("kind"),
        "ticker",
        F.lit(None).cast("string").alias("cik_padded"),
        "range_start",
        "range_end",
    )
    facts = (
        resolve_cik(universe, directory)
        .where(F.col("cik_padded").isNotNull())
        .groupBy("cik_padded")
        .agg(F.min("ticker").alias("ticker"))
        .select(
            F.lit(FILING_SOURCE).alias("source"),
            F.lit("company_facts").alias("kind"),
            "ticker",
            "cik_padded",
            F.lit(None).cast("date").alias("range_start"),
            F.lit(None).cast("date").alias("range_end"),
        )
    )
    listing = universe.sparkSession.range(1).select(
        F.lit(FILING_SOURCE).alias("source"),
        F.lit("directory").alias("kind"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("string").alias("cik_padded"),
        F.lit(None).cast("date").alias("range_start"),
        F.lit(None).cast("date").alias("range_end"),
    )
    return prices.unionByName(facts).unionByName(listing)


def lane_count(rate: float) -> int:
    """Lanes for a source allowing ``rate`` requests per second."""
    if rate <= 0:
        raise ValueError(f"request rate must be positive, got {rate}")
    return max(1, math.ceil(rate))


def schedule_requests(
    requests: DataFrame, rates: Mapping[str, float] = SOURCE_RATES, buckets: int = 256
) -> DataFrame:
    """Give each request a lane and a send offset in seconds from the start.

    Adds ``lane``, ``lane_seq`` (position within the lane, from 0),
    ``interval_s`` (the lane's spacing), ``send_offset_s`` and ``lanes`` (the
    source's lane count). Requests of a
    source are ranked (the directory request first, then by ticker) and dealt
    round-robin to the lanes, so lane lengths differ by at most one and the
    run takes ``requests / rate`` seconds. The rank is computed without a
    single ordered pass: requests are hashed into ``buckets``, each bucket is
    numbered on its own, and a per-bucket count (at most ``buckets`` rows per
    source, broadcast) gives each bucket's starting rank. Requests of a
    source not in ``rates`` fail the job rather than go out unthrottled.
    """
    for r in rates.values():
        lane_count(r)
    known = F.create_map(*[x for s, r in rates.items() for x in (F.lit(s), F.lit(float(r)))])[F.col("source")]
    rate = F.coalesce(known, F.raise_error(F.concat(F.lit("no request rate for source "), F.col("source"))).cast("double"))
    lanes = F.create_map(*[x for s, r in rates.items() for x in (F.lit(s), F.lit(lane_count(r)))])[F.col("source")]
    first = F.when(F.col("kind") == "directory", 0).otherwise(1)
    key = F.concat_ws("|", "kind", F.coalesce("ticker", F.lit("")), F.coalesce("cik_padded", F.lit("")))
    planned = requests.select(
        *REQUEST_COLUMNS,
        rate.alias("rate"),
        lanes.alias("lanes"),
        first.alias("_first"),
        # The directory request sits in bucket 0 so that it ranks first.
        (F.pmod(F.xxhash64(key), F.lit(buckets)) * first).alias("_b"),
    )
    sizes = planned.groupBy("source", "_b").count()
    starts = sizes.select(
        "source",
        "_b",
        (F.sum("count").over(Window.partitionBy("source").orderBy("_b")) - F.col("count")).alias("_start"),
    )
    within = Window.partitionBy("source", "_b").orderBy("_first", "ticker", "kind", "cik_padded", "range_start")
    ranked = planned.join(F.broadcast(starts), ["source", "_b"]).withColumn(
        "_rank", F.col("_start") + F.row_number().over(within) - 1
    )
    return ranked.select(
        *REQUEST_COLUMNS,
        F.pmod(F.col("_rank"), F.col("lanes")).cast("int").alias("lane"),
        F.floor(F.col("_rank") / F.col("lanes")).cast("long").alias("lane_seq"),
        (F.col("lanes") / F.col("rate")).alias("interval_s"),
        (F.col("_rank") / F.col("rate")).alias("send_offset_s"),
        F.col("lanes"),
    )


def run_fetches(
    schedule: DataFrame,
    fetch: Callable[[dict], str | None],
    start_at: float | None = None,
) -> DataFrame:
    """Send every scheduled request with ``fetch`` and return one row per request.

    ``fetch`` receives the request as a dict of ``REQUEST_COLUMNS`` and returns
    the response text, or ``None`` when the source has nothing. ``start_at`` is
    a Unix time the offsets count from (default: when the plan is built). The
    rows are hash-partitioned by lane into as many tasks as there are lanes
    (two lanes that share a task are interleaved by send time), and a lane
    sends only on its own slots: one that falls behind, or a retried task,
    takes the lane's next free slot, so delays never raise the rate. Status is
    ``fetched``, ``empty`` or ``failed`` (the exception text is kept). The
    result is lazy: write it once, for example to the landing folder, since
    every action sends the requests again.
    """
    t0 = time.time() if start_at is None else float(start_at)
    lanes = schedule.select("source", "lane").distinct().count()
    ordered = schedule.repartition(max(1, lanes), "source", "lane").sortWithinPartitions("send_offset_s")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used: dict[tuple[str, int], int] = {}
        for batch in batches:
            for req in batch.to_dict("records"):
                lane = (req["source"], req["lane"])
                step = req["interval_s"]
                phase = req["send_offset_s"] - req["lane_seq"] * step
                # The lane's slots are phase + k * step. A late or retried lane
                # takes its next free slot, never one between slots; a slot
                # missed by more than a quarter of the source's spacing (a
                # pause while waiting) is given up for the next one.
                slack = step / req["lanes"] / 4
                k = max(req["lane_seq"], used.get(lane, -1) + 1)
                while True:
                    late = math.ceil((time.time() - t0 - phase) / step - 1e-9)
                    k = max(k, late)
                    wait = t0 + phase + k * step - time.time()
                    if wait > 0:
                        time.sleep(wait)
                    sent = time.time()
                    if sent - (t0 + phase + k * step) <= slack:
                        break
                    k += 1
                used[lane] = k
                request = {c: req[c] for c in REQUEST_COLUMNS}
                status, body, error = "fetched", None, None
                try:
                    body = fetch(request)
                    if body is None:
                        status = "empty"
                except Exception as exc:
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                sent_at = pd.Timestamp(int(sent * 1_000_000), unit="us", tz="UTC")
                row = {**request, "sent_at": sent_at, "status": status, "body": body, "error": error}
                yield pd.DataFrame([row], columns=FETCH_RESULT_SCHEMA.fieldNames())

    return ordered.mapInPandas(send, FETCH_RESULT_SCHEMA)
