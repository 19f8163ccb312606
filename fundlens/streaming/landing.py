"""Streaming jobs that read the landing folders as they fill.

Each job reads with a declared schema, keeps its progress in a checkpoint
location, and writes through ``foreachBatch`` with writes that are safe to
repeat: if a micro-batch is replayed after a stop, it produces no second copy.
Run them with ``trigger(availableNow=True)`` from a scheduler, or with a
processing-time trigger as a long-running job.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens import schemas
from fundlens.operators import incremental as inc
from fundlens.operators import normalize as norm
from fundlens.sources.tables import append_rows, landed_to_rows, replace_table, scan_table, table_path

PRICE_COLUMNS = inc.PRICE_COLUMNS
FIN_COLUMNS = [f.name for f in schemas.STORED_FINANCIALS.fields]


#: Files count however late they arrive; the file source skips those over a week older than the newest by default.
MAX_FILE_AGE = "36500d"
#: Micro-batches of streamed financials that are read one by one before they are compacted.
COMPACT_AFTER = 50


def _refuse_replaced_file(spark: SparkSession, status, checkpoint: str) -> None:
    """Raise if a single landed file changed since the stream first read it.

    A file source knows files by name and would pass over the new content. The file's
    modification time is kept as the name of an empty file beside the checkpoint.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(f"{checkpoint.rstrip('/')}/_landed_file")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    modified = str(status.getModificationTime())
    if seen and modified not in seen:
        raise ValueError(f"{status.getPath()} was replaced after this stream read it; land new rows as new files in a folder")
    if not seen:
        fs.create(path(folder, modified)).close()


def _landing_stream(spark: SparkSession, landing: str, name: str, max_files: int | None, checkpoint: str) -> DataFrame:
    """Stream a landed table: the folder of its files, in arrival (modification) order.

    A table landed as one single file is streamed through its parent folder
    with a file-name filter, since a file source watches folders. Such a file must not
    be replaced while the stream's checkpoint is in use.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(landing, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        _refuse_replaced_file(spark, fs.getFileStatus(p), checkpoint)
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch under ``output/batch_id=N/run=<id>``, a folder new to this attempt.

    Nothing is overwritten: a replayed batch lands in a second ``run`` folder,
    and readers keep one committed run per batch.
    """
    df.write.parquet(f"{output.rstrip('/')}/batch_id={batch_id}/run={uuid.uuid4().hex}")


def committed_batches(spark: SparkSession, output: str, after: int = -1) -> list[tuple[int, str]]:
    """``(batch_id, folder)`` of each later batch's first committed run, in batch order.

    A run counts once its ``_SUCCESS`` marker exists. The listing covers the
    batch folders only, one entry per micro-batch.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found: list[tuple[int, str]] = []
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not (b.isDirectory() and name.startswith("batch_id=")) or int(name.split("=", 1)[1]) <= after:
            continue
        runs = sorted(
            r.getPath().toString()
            for r in fs.listStatus(b.getPath())
            if r.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(r.getPath(), "_SUCCESS"))
        )
        if runs:
            found.append((int(name.split("=", 1)[1]), runs[0]))
    return sorted(found)


def read_batches(spark: SparkSession, output: str, latest_only: bool = False, after: int = -1) -> DataFrame | None:
    """The committed micro-batches under ``output`` past number ``after``, with their ``batch_id``."""
    batches = committed_batches(spark, output, after)
    if not batches:
        return None
    if latest_only:
        batches = batches[-1:]
    # One scan over the chosen run folders; batch_id and run come from the paths.
    df = spark.read.option("basePath", output).parquet(*[folder for _, folder in batches])
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).drop("run")


def stream_latest_close(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the latest landed close per ticker up to date.

    Only bars with a real close count. The state per ticker is the maximum of
    ``(date, fetched_at, close)``, so a late row with an older date never
    replaces a newer day. The full per-ticker table is rewritten to ``output``
    after each micro-batch (as a new batch folder; read it with
    :func:`read_latest_close`); state survives restarts through ``checkpoint``.
    """
    bars = _landing_stream(spark, landing, "price_bars", max_files, checkpoint)
    valid = bars.where(F.col("Close").isNotNull() & ~F.isnan("Close"))
    latest = valid.groupBy(F.col("Ticker").alias("ticker")).agg(
        F.max(F.struct(F.to_date("Date").alias("d"), F.col("fetched_at").alias("f"), F.col("Close").alias("c"))).alias(
            "_m"
        )
    )
    snapshot = latest.select("ticker", F.col("_m.d").alias("last_date"), F.col("_m.c").alias("last_close"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = snapshot.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_price_landing(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append one stored bar per ticker and trading day as landings arrive.

    A bar counts once its day is over (dated before the day it was fetched).
    Days stored before the stream stay as they are. Of all landings of another day the
    one fetched first wins, also if its file arrives after others: when each day that the
    stream stored was fetched is kept beside the checkpoint, and an earlier bar replaces the
    stored row in a new version of the table. A replayed batch appends nothing twice.
    """
    bars = _landing_stream(spark, landing, "price_bars", max_files, checkpoint)
    taken_path = f"{checkpoint.rstrip('/')}/_taken_days"
    key = ["ticker", "trade_date"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = landed_to_rows(batch).where(F.col("trade_date") < F.to_date("fetched_at"))
        first = rows.groupBy(*key).agg(F.min(F.struct("fetched_at", *PRICE_COLUMNS[2:])).alias("_b"))
        first = first.select(*key, "_b.*").checkpoint(eager=True)
        span = first.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
        if span["lo"] is None:
            return
        # Only rows inside the batch's date span can collide; the range reaches the
        # Parquet scan, and the semi-join keeps the anti-join's right side as small as
        # the batch.
        within = F.col("trade_date").between(span["lo"], span["hi"])
        stored = scan_table(session, store, "stored_prices", missing_ok=True).where(within).select(*key)
        new = first.join(stored.join(first.select(*key), key, "left_semi"), key, "left_anti").checkpoint(eager=True)
        better = first.limit(0)
        taken = read_batches(session, taken_path)
        if taken is not None:
            before = taken.where(within & (F.col("batch_id") < batch_id)).groupBy(*key).agg(F.min("fetched_at").alias("_before"))
            better = first.join(before, key).where("fetched_at < _before").drop("_before").checkpoint(eager=True)
        if batch_id not in {n for n, _ in committed_batches(session, taken_path)}:
            write_batch(new.unionByName(better).select(*key, "fetched_at"), taken_path, batch_id)
        append_rows(new, store, "stored_prices")
        if not better.isEmpty():
            table = scan_table(session, store, "stored_prices")
            replace_table(table.join(better, key, "left_anti").unionByName(better.drop("fetched_at")), store, "stored_prices", read=table)

    writer = bars.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def frozen_watermarks(spark: SparkSession, landing: str, store: str, checkpoint: str) -> DataFrame:
    """Financial watermarks as of the first start of a stream, kept beside its checkpoint.

    A restart reads the saved copy, so appends made by the stream itself never
    move its own cut-off.
    """
    path = f"{checkpoint.rstrip('/')}/_watermarks"
    saved = read_batches(spark, path)
    if saved is None:
        universe = scan_table(spark, landing, "universe")
        stored = scan_table(spark, store, "stored_financials", missing_ok=True)
        write_batch(inc.financial_watermarks(universe, stored), path, 0)
        saved = read_batches(spark, path)
    return saved.where(F.col("batch_id") == 0).drop("batch_id")


def stream_fact_entries(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream filing entries into annual financials with a per-ticker watermark.

    Entries pass the annual filter, are matched to requested tickers and cut at
    the ticker's stored watermark (frozen at the stream's first start). The
    keep-first choice per ticker, metric and period is streaming state (the
    minimum of ``(priority, seq, ...)``), so arrival order does not matter: a
    better entry arriving later replaces the earlier choice. Each micro-batch
    writes its changed periods under ``output/batch_id=N``;
    :func:`read_streamed_financials` takes the newest version per period.
    """
    universe = scan_table(spark, landing, "universe")
    directory = scan_table(spark, landing, "ticker_directory")
    filers = norm.resolve_cik(universe, directory).where(F.col("cik").isNotNull()).select("ticker", "cik")
    marks = frozen_watermarks(spark, landing, store, checkpoint)

    facts = _landing_stream(spark, landing, "fact_entries", max_files, checkpoint)
    rows = norm.clean_financials(inc.new_financials(norm.extract_financials(filers, facts), marks))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_close(spark: SparkSession, output: str) -> DataFrame:
    """The latest close per ticker: the last committed snapshot of :func:`stream_latest_close`."""
    latest = read_batches(spark, output, latest_only=True)
    if latest is None:
        return spark.createDataFrame([], "ticker string, last_date date, last_close double")
    return latest.drop("batch_id")


def _snapshots_path(output: str) -> str:
    return f"{output.rstrip('/')}/_snapshots"


def _snapshot_batch(spark: SparkSession, output: str) -> int:
    """Number of the last batch that the newest snapshot holds; -1 without one."""
    return max((n for n, _ in committed_batches(spark, _snapshots_path(output))), default=-1)


def compact_streamed_financials(spark: SparkSession, output: str) -> None:
    """Write the newest version of every period as a snapshot, which readers take instead of the batches so far.

    The batches stay where they are; a snapshot that was not finished does not count.
    """
    batches = committed_batches(spark, output, _snapshot_batch(spark, output))
    if batches:
        write_batch(read_streamed_financials(spark, output, batches[-1][0]), _snapshots_path(output), batches[-1][0])


def read_streamed_financials(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """The streamed financials, by default as of now: the newest version of each period.

    ``upto`` leaves out batches past that number.
    """
    held = _snapshot_batch(spark, output)
    parts = [read_batches(spark, _snapshots_path(output), latest_only=True), read_batches(spark, output, after=held)]
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], schemas.STORED_FINANCIALS)
    versions = reduce(DataFrame.unionByName, parts)
    if upto is not None:
        versions = versions.where(F.col("batch_id") <= upto)
    key = ["ticker", "metric", "period_start", "period_end"]
    rest = [c for c in FIN_COLUMNS if c not in key]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest])


def publish_streamed_financials(spark: SparkSession, output: str, store: str) -> DataFrame:
    """Bring ``stored_financials`` up to date with the streamed periods; returns the rows written.

    Run it after a stream trigger (for example when an ``availableNow`` run
    ends); once in :data:`COMPACT_AFTER` batches it compacts them too. New periods are appended. Where a later arrival improved a published
    period, a new version of the table replaces it, so the store does not depend
    on how often this runs. A rerun writes nothing.
    """
    key = ["ticker", "metric", "period_start", "period_end"]
    if len(committed_batches(spark, output, _snapshot_batch(spark, output))) >= COMPACT_AFTER:
        compact_streamed_financials(spark, output)
    current = read_streamed_financials(spark, output)
    stored = scan_table(spark, store, "stored_financials", missing_ok=True)
    held = stored.select(*key, F.struct(*FIN_COLUMNS).alias("held")).distinct()
    same = F.struct(*FIN_COLUMNS).eqNullSafe(F.col("held"))
    new = current.join(held.withColumnsRenamed({c: f"_{c}" for c in key}), reduce(and_, [F.col(c) == F.col(f"_{c}") for c in key]) & same, "left_anti")
    new = new.select(*FIN_COLUMNS).checkpoint(eager=True)
    if stored.join(new, key, "left_semi").isEmpty():
        append_rows(new, store, "stored_financials")
    else:
        replace_table(stored.join(new, key, "left_anti").unionByName(new), store, "stored_financials", read=stored)
    return new
