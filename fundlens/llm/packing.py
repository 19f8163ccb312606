"""Mixture-controlled packing of documents into token sequences of one length.

Each source of documents is a queue of tokens. Deficit round-robin fills every sequence
from the queues: a source earns its target share of each sequence as credit, the source
with the most credit is served first, and what it is still owed carries on. Documents
are dealt over tasks by hash, so a task's queues are close to the mixture. When a task
can no longer fill sequences at the target, it hands its remaining tokens and credits
on; a second, smaller set of tasks goes on with them until everything is packed.
"""

from __future__ import annotations

import math
import uuid
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks
from fundlens.llm.tokens import encoder
from fundlens.session import checkpoint_dir

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: What a task hands on has no sequence, and in ``offset`` the task's number.
_REST = ", source string, tokens binary, credit double"
#: A task hands over once sources with more than this share of the target are empty.
MISSING = 0.1
MERGED = 16


def tokenize(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id``, ``source``, ``tokens`` (ids as bytes) and ``n`` (their number) per row."""
    with open(tokenizer) as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(spec)
        size = np.dtype(words.kind).itemsize
        for batch in blocks.slices(batches):
            ids = [words.encode(t, end) for t in batch.column(2).to_pylist()]
            counts = pa.array([len(x) // size for x in ids], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(ids, pa.binary()), counts], names=["doc_id", "source", "tokens", "n"])

    given = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return given.mapInArrow(run, "doc_id long, source string, tokens binary, n long")


class _Queue:
    """A source's documents in one task, read from front to back."""

    def __init__(self, docs: list[tuple[int | None, int, int, np.ndarray]]):
        """``docs``: id, tokens before this part, tokens of the whole document, ids."""
        self.docs = docs
        self.ends = np.cumsum([len(d[3]) for d in docs]).tolist()
        self.at, self.size = 0, self.ends[-1] if docs else 0
        self.ids = memoryview(np.concatenate([d[3] for d in docs]).astype("<u4").tobytes()) if docs else b""

    def left(self) -> int:
        return self.size - self.at

    def take(self, n: int) -> Iterator[tuple[int | None, int, int, int, int]]:
        """The next ``n`` tokens as (doc_id, start, length, checksum, doc_tokens)."""
        stop = self.at + n
        k = bisect_right(self.ends, self.at)
        while self.at < stop:
            doc, before, total, ids = self.docs[k]
            upto = min(stop, self.ends[k])
            start = before + self.at - (self.ends[k] - len(ids))
            yield doc, start, upto - self.at, zlib.crc32(self.ids[4 * self.at : 4 * upto]), total
            self.at, k = upto, k + 1

    def rest(self) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
        """What is left, in the form that ``docs`` had."""
        for k in range(bisect_right(self.ends, self.at), len(self.docs)):
            doc, before, total, ids = self.docs[k]
            gone = max(0, self.at - (self.ends[k] - len(ids)))
            yield doc, before + gone, total, ids[gone:]


def fill(queues: dict[str, _Queue], credit: dict[str, float], target: dict[str, float], size: int, least: int, finish: bool) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, checksum, doc_tokens, sequence, offset) of full sequences.

    Updates ``queues`` and ``credit``. A source gets at least ``least`` tokens at a time
    where it has them. With ``finish`` everything is packed, the last sequence perhaps
    not in full; else it ends when too many sources are empty or tokens run out.
    """
    sequence, total = 0, sum(q.left() for q in queues.values())
    while total and (finish or total >= size):
        live = [s for s, q in queues.items() if q.left()]
        if not finish and sum(target.get(s, 0) for s in live) < 1 - MISSING:
            return
        for s, share in target.items():
            credit[s] += share * size
        room, offset = min(size, total), 0
        total -= room
        while room:
            s = max(live, key=credit.__getitem__)
            queue = queues[s]
            n = min(max(least, int(credit[s])), queue.left(), room)
            if room - n < least:
                n = min(room, queue.left())
            for piece in queue.take(n):
                yield *piece, sequence, offset
                offset += piece[2]
            credit[s] -= n
            room -= n
            if not queue.left():
                live.remove(s)
        sequence += 1


def _pack_task(table: pa.Table, kind: type, target: dict[str, float], size: int, least: int, first: int, finish: bool) -> pa.Table:
    encoder.cache_clear()  # All texts are encoded by now, and the words remembered take much memory.
    blocks.release_memory()
    docs, credit = defaultdict(list), defaultdict(float)
    for row in table.to_pylist():
        if row["tokens"] is None:
            credit[row["source"]] += row["credit"]
        else:
            docs[row["source"]].append((row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["tokens"], kind)))
    order = lambda d: (d[0] is None, d[0] or 0, d[1], d[2], d[3].tobytes())
    queues = {s: _Queue(sorted(docs[s], key=order)) for s in sorted(docs)}
    shard = table["shard"][0].as_py()
    base = (first + shard) << 32
    pieces = [(*p[:5], base + p[5], p[6], None, None, None) for p in fill(queues, credit, target, size, least, finish)]
    if not finish:
        pieces += [(d, start, len(ids), None, total, None, shard, s, ids.tobytes(), None) for s, q in queues.items() for d, start, total, ids in q.rest()]
        pieces += [(None,) * 6 + (shard, s, None, c) for s, c in credit.items()]
    columns = list(zip(*pieces, strict=True)) or [()] * 10
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.float64()]
    names = [x.split()[0] for x in (PIECE + _REST).split(", ")]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = 2048,
    end: int = 1,
    mixture: dict[str, float] | None = None,
    least: int = 128,
    task_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of ``size`` tokens; one row per piece.

    A document is its token ids by the ``tokenizer`` file, then ``end``; it is cut where
    a sequence or a turn of its source ends, and every id is in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's;
    ``ids_crc32`` is a checksum of the ids as little-endian 32-bit integers.
    ``mixture`` gives target shares of tokens by source (by default those of ``docs``;
    either is one number per source, held by every task); a source without a target is packed once the others leave room. Only the last
    sequence of each final task may have fewer than ``size`` tokens.

    A null text is empty and a null source is the source ``''``. Repeated rows are
    packed repeatedly, rows without ``doc_id`` too. Other columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    blocks.small_batches(spark)
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenize(docs, tokenizer, end).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    with open(tokenizer) as f:
        kind = encoder(f.read()).kind
    totals = {r["source"]: r["n"] for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    total = sum(totals.values())
    wanted = mixture or totals
    target = {s: w / sum(wanted.values()) for s, w in wanted.items()}
    shards = max(1, math.ceil(total / task_tokens))

    given = tokens.select(
        F.pmod(F.xxhash64("doc_id", "n"), F.lit(shards)).cast("int").alias("shard"),
        "doc_id",
        F.lit(0).cast("long").alias("start"),
        F.col("n").alias("doc_tokens"),
        "source",
        "tokens",
        F.lit(None).cast("double").alias("credit"),
    )
    once = given.groupBy("shard").applyInArrow(lambda t: _pack_task(t, kind, target, size, least, 0, False), PIECE + _REST).checkpoint()
    merged = F.pmod("offset", F.lit(math.ceil(shards / MERGED))).cast("int").alias("shard")
    rest = once.where("sequence_id is null").select(merged, "doc_id", "start", "doc_tokens", "source", "tokens", "credit")
    last = rest.groupBy("shard").applyInArrow(lambda t: _pack_task(t, kind, target, size, least, shards, True), PIECE + _REST)
    names = [x.split()[0] for x in PIECE.split(", ")]
    return once.where("sequence_id is not null").select(names).unionAll(last.select(names))
