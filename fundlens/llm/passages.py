"""Exact substring deduplication: remove passages that an earlier document already has.

A window is ``size`` consecutive words. Comparing every window of a corpus is costly, so
documents first compare short anchors, and only at positions whose remainder modulo
seven is in a difference cover. Any two positions can be moved forward by the same
number of words, under seven, so that both remainders are in the cover; so two equal
windows always share an anchor at the same place in them. Windows around shared anchors
are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks
from fundlens.llm.text import WordBatch, WordIds, mix

PERIOD = 7
COVER = (0, 1, 3)  # every remainder modulo 7 is a difference of two of these


def _short(hashes: np.ndarray) -> np.ndarray:
    """The high half of each hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _anchors(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of a batch and their hashes."""
    length = size - PERIOD + 1
    at = words.windows(length)
    at = at[np.isin(words.place[at] % PERIOD, COVER)]
    return at, words.hashes(at, length)


def _digests(words: WordBatch, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """96 hash bits of each window, as 64 and 32."""
    return words.hashes(at, size, 1), _short(words.hashes(at, size, 2))


def _marks(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """All hashes in a column of binary arrays, sorted."""
    held = [x for x in batch.column(name).to_pylist() if x]
    return np.unique(np.frombuffer(b"".join(held), kind))


def _within(values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``marks``."""
    if not len(marks):
        return np.zeros(len(values), bool)
    return marks[np.minimum(np.searchsorted(marks, values), len(marks) - 1)] == values


def _removal_keys(first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One hash for a window and the document it is removed from."""
    return mix(first + mix(second + mix(doc.view(np.uint64))))


def _homeward(doc: np.ndarray, hashes: np.ndarray, n: int) -> pa.Table:
    """Documents' hashes, dealt to ``n`` buckets by document."""
    return pa.Table.from_batches([blocks.deal(mix(doc.view(np.uint64)) % np.uint64(n), doc=doc, hash=hashes)])


def _by_document(table: pa.Table, kind: type) -> pa.Table:
    """One row per document with all its hashes."""
    return blocks.by_owner(blocks.gather(table, "doc", np.int64), blocks.gather(table, "hash", kind), ("doc_id", "hashes"))


def _with_id(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").where("doc_id is not null")


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).cast(pa.int64()).fill_null(0).to_numpy()


def repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id`` and ``removed``: hashes of its windows that a smaller ``doc_id`` has too."""
    if size < PERIOD:
        raise ValueError(f"size must be {PERIOD} or more")
    given = _with_id(docs)
    n = blocks.bucket_count(given, "text", 24_000_000)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds()
        for batch in blocks.slices(batches):
            words = WordBatch(batch.column(1), known)
            at, hashes = _anchors(words, size)
            yield blocks.deal(hashes % np.uint64(n), hash=_short(hashes), doc=_ids(batch)[words.owner[at]])

    def shared(table: pa.Table) -> pa.Table:
        hashes, doc = blocks.gather(table, "hash", np.uint32), blocks.gather(table, "doc", np.int64)
        order = np.argsort(hashes)
        hashes, doc = hashes[order], doc[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, int)
        several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts) if len(starts) else np.empty(0, bool)
        hit = np.repeat(several, np.diff(np.r_[starts, len(hashes)]))
        return _homeward(doc[hit], hashes[hit], n)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds()
        for batch in blocks.slices(batches):
            words = WordBatch(batch.column(1), known)
            at, hashes = _anchors(words, size)
            hits = np.zeros(len(words.ids) + PERIOD + 1, np.int64)
            hits[at[_within(_short(hashes), _marks(batch, "anchors", np.uint32))] + 1] = 1
            hits = np.cumsum(hits)
            at = words.windows(size)
            at = at[hits[at + PERIOD] > hits[at]]
            first, second = _digests(words, at, size)
            doc = _ids(batch)[words.owner[at]]
            yield blocks.deal(first % np.uint64(n), first=first, second=second, doc=doc)

    def later(table: pa.Table) -> pa.Table:
        first, second = blocks.gather(table, "first", np.uint64), blocks.gather(table, "second", np.uint32)
        doc = blocks.gather(table, "doc", np.int64)
        order = np.lexsort((doc, second, first))
        first, second, doc = first[order], second[order], doc[order]
        new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])] if len(first) else np.empty(0, bool)
        lowest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        hit = doc > lowest
        return _homeward(doc[hit], _removal_keys(first[hit], second[hit], doc[hit]), n)

    marked = (
        given.mapInArrow(anchors, "bucket int, hash binary, doc binary")
        .groupBy("bucket")
        .applyInArrow(shared, "bucket int, doc binary, hash binary")
        .groupBy("bucket")
        .applyInArrow(lambda t: _by_document(t, np.uint32), "doc_id long, hashes binary")
        .withColumnRenamed("hashes", "anchors")
    )
    return (
        given.join(marked, "doc_id")
        .mapInArrow(windows, "bucket int, first binary, second binary, doc binary")
        .groupBy("bucket")
        .applyInArrow(later, "bucket int, doc binary, hash binary")
        .groupBy("bucket")
        .applyInArrow(lambda t: _by_document(t, np.uint64), "doc_id long, hashes binary")
        .withColumnRenamed("hashes", "removed")
    )


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Every row of ``docs`` without the words that an earlier document's window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left joined by
    one space. A word goes if a window of ``size`` words around it also starts in a
    document with a smaller ``doc_id``; windows are judged on the input.

    A null or empty text has no words. Rows that repeat a ``doc_id`` are judged alike
    and never against each other; a row without ``doc_id`` stays whole and removes
    nothing elsewhere. Other columns are ignored; an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds()
        for batch in blocks.slices(batches):
            words = WordBatch(batch.column(1), known)
            doc = _ids(batch)
            affected = pc.is_valid(batch.column("removed")).to_numpy(zero_copy_only=False)
            at = words.windows(size)
            at = at[affected[words.owner[at]]]
            keys = _removal_keys(*_digests(words, at, size), doc[words.owner[at]])
            edges = np.zeros(len(words.ids) + size + 1, np.int64)
            hit = at[_within(keys, _marks(batch, "removed", np.uint64))]
            edges[hit] += 1
            edges[hit + size] -= 1
            covered = np.cumsum(edges)[: len(words.ids)] > 0
            removed = np.bincount(words.owner[covered], minlength=len(words.words))
            texts = []
            for own, start, gone in zip(words.words, words.starts.tolist(), removed.tolist(), strict=True):
                texts.append(b" ".join(compress(own, ~covered[start : start + len(own)]) if gone else own).decode())
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(words.sizes), pa.array(removed), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    marked = _with_id(docs).join(repeated_windows(docs, size), "doc_id", "left")  # shuffles the texts as repeated_windows does: once
    without_id = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("binary"))
    marked = marked.unionAll(without_id)
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
