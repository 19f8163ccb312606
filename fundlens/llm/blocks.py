"""Shuffling numpy arrays: one row per bucket and batch instead of one per element.

Operators that compare hundreds of hashes per document deal the hashes out to
buckets, so that equal hashes meet. A row of :func:`deal` holds all elements that one
batch has for one bucket, as bytes; Spark shuffles the rows by bucket, and
:func:`gather` joins their arrays. The number of buckets follows the input's size
(:func:`bucket_count`), so a bucket's memory stays the same at any scale.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers in batches of about 4 MB.

    By default a batch may have 10,000 texts, which an executor and its worker then both hold.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Spark uses a Python worker for task after task and keeps idle ones. The C library and
    Arrow hold on to what is freed, so each worker would stay as large as its largest task.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones of about ``most`` bytes of text, so that their words fit in memory.

    Freed memory is given back to the system before the first and after the last.
    """
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()


def bucket_count(docs: DataFrame, text: str, bytes_each: int) -> int:
    """Buckets for all texts of ``docs`` at ``bytes_each`` bytes of text a bucket.

    At least one for each shuffle partition.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(total / bytes_each))


def deal(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows ``bucket`` and the columns' elements in it, as bytes and in their given order."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    out = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        out.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()))
    return pa.record_batch(out, names=["bucket", *columns])


def gather(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The elements of a column of :func:`deal`, over all rows of ``table``."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def by_owner(owner: np.ndarray, values: np.ndarray, names: tuple[str, str]) -> pa.Table:
    """One row per distinct ``owner`` with its ``values`` as bytes."""
    order = np.argsort(owner, kind="stable")
    found, starts = np.unique(owner[order], return_index=True)
    ends, values = np.append(starts[1:], len(order)), values[order]
    rows = [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    return pa.table([pa.array(found.astype(np.int64)), pa.array(rows, pa.binary())], names=list(names))
