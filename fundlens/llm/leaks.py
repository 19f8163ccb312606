"""Benchmark decontamination: find benchmark items in documents, edited copies included.

Items and documents are compared as word sequences by edit distance. The CGK random walk
turns a sequence into another in which every word stands for a random number of steps;
after an edit, two walks soon step in line again, so few edits leave most steps equal.
Words at a few sampled steps make a hash key, and many walks make it nearly certain that
an edited copy shares a key with its item. Windows that share one are then verified by
exact edit distance.

The benchmark is indexed in blocks of bounded size, and every document is compared with
each block.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fundlens.llm import blocks
from fundlens.llm.text import WordBatch, WordIds, mix, odd_numbers

WALKS = 24
SAMPLED = 3
#: Items up to this much longer than the shortest of their size class share its windows.
GROWTH = 1.4
#: Bytes of text whose words are held at once.
SLICE = 2_000_000
_TABLE_BITS = 22


class PlainWords(WordIds):
    """Hashes of words without case and without punctuation at their ends."""

    MARKS = string.punctuation.encode()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        low = word.lower() if word.isascii() else word.decode().lower().encode()
        self[word] = value = xxhash.xxh3_64_intdigest(low.strip(self.MARKS) or word)
        return value


def walk_keys(ids: np.ndarray, at: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from positions ``at`` (a row each) and where each walk took its last sample.

    A walk stays on a word or moves to the next one by a coin that depends on the word
    and the step. ``ids`` must go on for ``steps`` words after every position.
    """
    coins = odd_numbers(steps * WALKS, 3).reshape(steps, WALKS)
    sampled = np.argsort(odd_numbers(steps * WALKS, 4).reshape(steps, WALKS), axis=0, kind="stable")[:SAMPLED]
    place = np.repeat(at[:, None], WALKS, 1)
    keys = np.zeros(place.shape, np.uint64)
    last = place.copy()
    for j in range(steps):
        word = ids[place]
        now = np.flatnonzero((sampled == j).any(0))
        keys[:, now] = mix(keys[:, now] + word[:, now])
        last[:, now] = place[:, now]
        place += ((word * coins[j]) >> np.uint64(63)).astype(np.int64)
    return keys + np.arange(WALKS, dtype=np.uint64), last


def fewest_edits(item: dict[int, int], size: int, words: list[int]) -> int:
    """Word edits between an item and the part of ``words`` nearest to it.

    ``item`` maps each word to the bits of its places. One column of the edit matrix is
    held as the bits of its steps up and down (Myers' bit-vector method).
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = full, 0, size
    best = edits
    for word in words:
        match = item.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        best = min(best, edits)
        right_up <<= 1
        right_down <<= 1
        up = full & (right_down | ~(diagonal | right_up))
        down = full & right_up & diagonal
    return best


def matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``wanted`` and in the sorted ``keys`` of all equal pairs."""
    low = np.searchsorted(keys, wanted)
    found = np.searchsorted(keys, wanted, "right") - low
    each = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(np.arange(len(wanted)), found), np.repeat(low, found) + each


def run_keys(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A key for the ``size`` words from each of the positions ``at``."""
    keys = np.full(len(at), size, np.uint64)
    for k in range(size):
        keys = mix(keys + ids[at + k])
    return keys


@dataclass(frozen=True)
class _SizeClass:
    """Items of similar length, and the keys of their walks in order."""

    steps: int
    window: int  # words that a copy of any of them fits in
    pairs: int  # word pairs of the benchmark that every copy holds at least
    keys: np.ndarray
    items: np.ndarray


class Index:
    """Benchmark items prepared for :meth:`find`."""

    def __init__(self, items: list[tuple[object, str]], least: int, similarity: float, short: bool = True):
        """``items`` holds ids and texts; with ``short``, those under ``least`` words are looked for unchanged."""
        words = WordBatch(pa.array([t for _, t in items], pa.string()), PlainWords())
        used = np.flatnonzero(words.sizes >= (1 if short else least))
        used = used[np.argsort(words.sizes[used], kind="stable")]
        self.names = [items[k][0] for k in used]
        self.words = [words.ids[words.starts[k] : words.starts[k] + words.sizes[k]].tolist() for k in used]
        self.sizes = words.sizes[used]
        self.edits = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._pairs(words.ids)] = True
        self.short = []
        first = int(np.searchsorted(self.sizes, least))
        for size in np.unique(self.sizes[:first]).tolist():
            own = np.flatnonzero(self.sizes == size)
            keys = run_keys(words.ids, words.starts[used[own]], size)
            order = np.argsort(keys, kind="stable")
            self.short.append((size, keys[order], own[order]))
        self.classes = []
        while first < len(used):
            end = int(np.searchsorted(self.sizes, GROWTH * self.sizes[first], "right"))
            self.classes.append(self._size_class(words, used, first, end))
            first = end

    @staticmethod
    def _pairs(ids: np.ndarray) -> np.ndarray:
        """Places in the table of each word with the next."""
        a, b = odd_numbers(2, 5)
        return (ids[:-1] * a + ids[1:] * b) >> np.uint64(64 - _TABLE_BITS)

    def _size_class(self, words: WordBatch, used: np.ndarray, first: int, end: int) -> _SizeClass:
        sizes, edits = self.sizes[first:end], self.edits[first:end]
        steps = max(SAMPLED, int(1.7 * sizes[0]))
        starts = words.starts[used[first:end]]
        keys, last = walk_keys(np.r_[words.ids, np.zeros(steps + 1, np.uint64)], starts, steps)
        inside = last < (starts + sizes)[:, None]
        items = np.repeat(np.arange(first, end)[:, None], WALKS, 1)[inside]
        order = np.argsort(keys[inside], kind="stable")
        return _SizeClass(steps, int((sizes + edits).max()), int((sizes - 1 - 2 * edits).min()), keys[inside][order], items[order])

    def find(self, texts: pa.Array, known: PlainWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts' positions in the batch, items and fewest edits, one entry for each item in a text."""
        words = WordBatch(texts, known)
        total = len(words.ids)
        unchanged = self._unchanged(words)
        if not total or not self.classes:
            return unchanged
        longest = max(max(c.window, c.steps) for c in self.classes)
        ids = np.r_[words.ids, np.zeros(longest + 1, np.uint64)]
        hits = np.r_[0, np.cumsum(self.table[self._pairs(ids)])]
        at, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for c in self.classes:
            likely = np.flatnonzero(hits[c.window : c.window + total] - hits[:total] >= c.pairs)
            for i in range(0, len(likely), 20_000):
                keys, _ = walk_keys(ids, part := likely[i : i + 20_000], c.steps)
                walk, key = matches(c.keys, keys.ravel())
                near = np.unique(np.stack([part[walk // WALKS], c.items[key]]), axis=1)
                at.append(near[0])
                items.append(near[1])
        edited = self._verified(words, np.concatenate(at), np.concatenate(items))
        return tuple(np.concatenate(both) for both in zip(unchanged, edited, strict=True))

    def _unchanged(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Short items, which a text must hold word for word."""
        found = [np.empty((2, 0), np.int64)]
        for size, keys, items in self.short:
            place = np.arange(len(words.ids))
            at = place[place + size <= (words.starts + words.sizes)[words.owner]]
            window, key = matches(keys, run_keys(words.ids, at, size))
            found.append(np.unique(np.stack([words.owner[at[window]], items[key]]), axis=1))
        texts, items = np.concatenate(found, axis=1)
        return texts, items, np.zeros(len(texts), np.int64)

    def _verified(self, words: WordBatch, at: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidates within the edits allowed; neighbouring windows are verified together."""
        owner = words.owner[at]
        order = np.lexsort((at, items, owner))
        at, items, owner = at[order], items[order], owner[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (items[1:] != items[:-1]) | (at[1:] - at[:-1] > self.sizes[items[1:]])][: len(at)]
        starts = np.flatnonzero(new)
        stops = np.r_[starts[1:], len(at)][: len(starts)] - 1
        best: dict[tuple[int, int], int] = {}
        places: dict[int, dict[int, int]] = {}
        for a, b in zip(starts.tolist(), stops.tolist(), strict=True):
            text, item = int(owner[a]), int(items[a])
            size, slack = int(self.sizes[item]), 2 * int(self.edits[item]) + 1
            begin, stop = words.starts[text], words.starts[text] + words.sizes[text]
            part = words.ids[max(begin, at[a] - slack) : min(stop, at[b] + size + slack)].tolist()
            if item not in places:
                places[item] = own = {}
                for k, word in enumerate(self.words[item]):
                    own[word] = own.get(word, 0) | 1 << k
            edits = fewest_edits(places[item], size, part)
            if edits <= self.edits[item]:
                best[text, item] = min(edits, best.get((text, item), edits))
        found = np.array([(*k, e) for k, e in best.items()], np.int64).reshape(-1, 3)
        return found[:, 0], found[:, 1], found[:, 2]


def indexes(benchmark: DataFrame, least: int, similarity: float, block_words: int, short: bool = True) -> Iterator[Index]:
    """Indexes that together hold ``benchmark`` (``item_id``, ``text``), each of about ``block_words`` words."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = math.ceil(total / block_words)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text")
        yield Index([(r["item_id"], r["text"]) for r in block.collect()], least, similarity, short)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, similarity: float = 0.8, block_words: int = 500_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``item_words`` for every item that a document contains.

    A document contains an item of n words if some part of it is at most
    ``(1 - similarity) * n`` word edits away. Case and punctuation around words do not
    count. Items with fewer than ``least`` words must stand in it unchanged. Null and empty
    items are left out.

    A null or empty text contains nothing. Repeated rows are reported repeatedly, rows
    without ``doc_id`` too. Other columns are ignored; an empty table gives no rows.
    """
    blocks.small_batches(docs.sparkSession)
    id_type, id_of_item = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {id_of_item}, edits long, item_words long"
    given = docs.select("doc_id", "text")
    out = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, least, similarity, block_words):
        out = out.unionAll(given.mapInArrow(_report(index, to_arrow_type(benchmark.schema["item_id"].dataType)), schema))
    return out


def _report(index: Index, item_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PlainWords()
        for batch in blocks.slices(batches, most=SLICE):
            texts, items, edits = index.find(batch.column(1), known)
            names = pa.array([index.names[k] for k in items.tolist()], item_type)
            columns = [batch.column(0).take(pa.array(texts)), names, pa.array(edits), pa.array(index.sizes[items])]
            if len(texts):
                yield pa.record_batch(columns, names=["doc_id", "item_id", "edits", "item_words"])

    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, similarity: float = 0.8, block_words: int = 500_000) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Items and their copies are as in :func:`benchmark_leaks`, but those with fewer than
    ``least`` words don't count: a phrase of a few words stands in many clean documents.
    """
    blocks.small_batches(docs.sparkSession)
    column = docs.columns.index("text")
    for index in indexes(benchmark, least, similarity, block_words, short=False):

        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            known = PlainWords()
            for batch in blocks.slices(batches, most=SLICE):
                clean = np.ones(batch.num_rows, bool)
                clean[index.find(batch.column(column), known)[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
