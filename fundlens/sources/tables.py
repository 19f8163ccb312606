"""Scans and sinks over a folder of Parquet tables.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``; the landing (``fact_entries``, ``price_bars``,
``ticker_directory``, ``universe``, ...) and the store (``stored_prices``,
``stored_financials``) may live under the same root or under different ones.
Every read declares its schema, so no job depends on inference.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.exprs import DateLike, date_lit, nan_to_null, parse_date, whole_dollars


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _versions_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def _versions(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of the complete versions that :func:`replace_table` wrote, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(_versions_path(root, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [x.getPath() for x in fs.listStatus(folder)]
    return sorted((int(p.getName().split("-")[0]), p.toString()) for p in found if fs.exists(path(p, "_SUCCESS")))


def complete_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the versions that :func:`replace_table` finished, oldest first."""
    return [path for _, path in _versions(spark, root, name)]


def new_version(spark: SparkSession, root: str, name: str) -> str:
    """A folder for a table's next version, for jobs that note it before they write it."""
    number = 1 + max((n for n, _ in _versions(spark, root, name)), default=0)
    return f"{_versions_path(root, name)}/{number:06d}-{uuid.uuid4().hex[:12]}"


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where rows are appended: the table's newest complete version, or its first location."""
    versions = _versions(spark, root, name)
    return versions[-1][1] if versions else table_path(root, name)


def data_files(df: DataFrame) -> set[str]:
    """Paths of the files that a scan reads."""
    return {unquote(urlsplit(f).path) for f in df.inputFiles()}


def _replaced_path(version: str) -> str:
    """Where a version lists the files that it replaces."""
    return f"{version}.replaced"


def _late_files(spark: SparkSession, root: str, name: str, versions: list[str]) -> list[str]:
    """Files in the table's earlier locations that no version replaces.

    Another job appended them while a new version was being written.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    replaced: set[str] = set()
    for version in versions:
        listed = jvm.org.apache.hadoop.fs.Path(_replaced_path(version))
        stream = listed.getFileSystem(conf).open(listed)
        replaced.update(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines())
        stream.close()
    late = []
    for location in [table_path(root, name), *versions[:-1]]:
        folder = jvm.org.apache.hadoop.fs.Path(location)
        fs = folder.getFileSystem(conf)
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            path = status.getPath()
            if status.isFile() and path.getName()[0] not in "_." and path.toUri().getPath() not in replaced:
                late.append(path.toString())
    return late


def scan_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read a table with its declared schema.

    With ``missing_ok`` an absent table reads as empty, so that a first load
    into an empty store works.
    """
    schema = schemas.TABLES[name]
    versions = complete_versions(spark, root, name)
    try:
        if versions:
            return spark.read.schema(schema).parquet(versions[-1], *_late_files(spark, root, name, versions))
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_price_bars(
    spark: SparkSession, root: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Landed bars dated in ``[start, end)`` as flat rows with ticker and date.

    The ticker keeps its landed spelling, NaN prices read as NULL and repeated
    landings are all kept. The range is applied to the raw timestamp so that it
    reaches the Parquet scan as a pushed filter.
    """
    bars = scan_table(spark, root, "price_bars")
    if start is not None:
        bars = bars.where(F.col("Date") >= date_lit(start).cast("timestamp_ntz"))
    if end is not None:
        bars = bars.where(F.col("Date") < date_lit(end).cast("timestamp_ntz"))
    return landed_to_rows(bars)


def landed_to_rows(bars: DataFrame) -> DataFrame:
    """Landed bar columns under the stored names: lower case, Date as trade_date."""
    return bars.select(
        F.col("Ticker").alias("ticker"),
        F.to_date("Date").alias("trade_date"),
        nan_to_null("Open").alias("open"),
        nan_to_null("High").alias("high"),
        nan_to_null("Low").alias("low"),
        nan_to_null("Close").alias("close"),
        F.col("Volume").alias("volume"),
        F.col("fetched_at"),
    )


def read_ticker_directory(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows as ordinal, ticker, cik, 10-digit padded cik and title."""
    d = scan_table(spark, root, "ticker_directory")
    return d.select(
        "ordinal",
        "ticker",
        F.col("cik_str").alias("cik"),
        F.when(F.col("cik_str").isNotNull(), F.format_string("%010d", F.col("cik_str"))).alias("cik_padded"),
        "title",
    )


_FACT_COLUMNS = ["cik", "taxonomy", "tag", "unit", "seq", "period_start", "period_end", "val", "fy", "fp", "form", "filed", "accn"]


def _readable() -> F.Column:
    """Whether the period dates of a delivered filing entry parse."""
    start = F.col("period_start").isNull() | parse_date("period_start").isNotNull()
    return parse_date("period_end").isNotNull() & start


def read_company_facts(spark: SparkSession, root: str) -> DataFrame:
    """Filing entries with parsed dates; entries whose dates cannot be read are left out.

    Those entries are available from :func:`company_facts_quarantine`.
    """
    dates = ("period_start", "period_end", "filed")
    facts = scan_table(spark, root, "fact_entries").where(_readable())
    return facts.select(*[parse_date(c).alias(c) if c in dates else F.col(c) for c in _FACT_COLUMNS])


def quarantine_reason() -> F.Column:
    """Why a delivered filing entry cannot be loaded; NULL if it can.

    Either a period date does not parse, or the value is no number of whole dollars.
    """
    return F.when(~_readable(), "date").when(~whole_dollars(F.col("val")), "value")


def company_facts_quarantine(facts: DataFrame) -> DataFrame:
    """Entries of ``fact_entries`` that cannot be loaded, as they were delivered, and the ``reason``."""
    return facts.withColumn("reason", quarantine_reason()).where("reason is not null").select(*_FACT_COLUMNS, "frame", "reason")


def read_company_facts_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Company-facts documents with a declared schema.

    By default each line is one whole document, as the filing source delivers
    them (minified, one per file) and as bulk exports pack many per file; such
    files split across tasks. ``multi_line=True`` reads pretty-printed
    documents, one per file. A document that does not parse keeps a row with
    ``_corrupt_record`` set and its ``source_file``, so it can be reported
    instead of failing the load.
    """
    docs = (
        spark.read.schema(schemas.COMPANY_FACTS_JSON)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return docs.withColumn("source_file", F.col("_metadata.file_path"))


def read_ticker_directory_json(spark: SparkSession, path: str) -> DataFrame:
    """The ticker directory document (one object keyed by ordinal) as directory rows."""
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", schemas.TICKER_DIRECTORY_JSON)).alias("k", "e"))
    return entries.select(
        F.col("k").cast("long").alias("ordinal"),
        F.col("e.cik_str").alias("cik_str"),
        F.col("e.ticker").alias("ticker"),
        F.col("e.title").alias("title"),
    )


def append_rows(df: DataFrame, root: str, name: str, cluster_by: str | None = "ticker") -> None:
    """Append a batch to a stored table; an empty batch writes nothing.

    Rows are grouped by ``cluster_by`` before writing so that one key's rows of
    a batch land in one file: if a job stops during its commit, a key is either
    wholly appended or not at all, and the next run picks it up again.
    """
    out = df.select(*[f.name for f in schemas.TABLES[name].fields])
    if out.isEmpty():
        return
    if cluster_by is not None:
        out = out.repartition(cluster_by)
    out.write.mode("append").parquet(current_path(df.sparkSession, root, name))


def replace_table(df: DataFrame, root: str, name: str, read: DataFrame | None = None, version: str | None = None) -> str:
    """Replace a stored table by a complete new version and return that version's folder.

    ``version`` is that folder if :func:`new_version` gave it out before.

    Versions lie side by side and readers take the newest complete one, so they see
    the old table until the last file of the new one is committed. Nothing is moved or
    removed.

    ``read`` is the scan of the table that ``df`` was computed from (by default the table
    as it is now). The version replaces exactly its files: rows that another job appends
    meanwhile, however late it finishes, stay in the table. Only one job may replace a
    table at a time.
    """
    spark = df.sparkSession
    replaced = data_files(scan_table(spark, root, name, missing_ok=True) if read is None else read)
    path = version or new_version(spark, root, name)
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_replaced_path(path))
    stream = listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(listed)
    stream.write("\n".join(sorted(replaced)).encode())
    stream.close()
    df.select(*[f.name for f in schemas.TABLES[name].fields]).write.parquet(path)
    return path
