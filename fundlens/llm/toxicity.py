"""Toxicity: a support vector machine over a subsequence string kernel.

The kernel compares words by the letter triples that they share in order, gaps allowed
and counted less, so an insult keeps its score when characters are put between its
letters or its ending changes. Nystroem landmarks, words picked from the training
texts, turn the kernel into a feature vector. A sentence is as toxic as its most toxic
word and a text as its most toxic sentence, while labels are known for whole texts; so
training goes back and forth between choosing each toxic text's worst words and fitting
the machine. The fitted machine is one weight per triple, so a word costs a table look-up
per triple however many landmarks there are.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks, labelled

#: Steps between the three letters of a triple; the sum is its span.
STEPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
DECAY = 0.6
WIDTH = 24  # letters of a word compared at once, with the marks at its ends
LETTERS = 32
_EDGE = 31


def _letter_codes() -> np.ndarray:
    """Code of each of the first 65,536 characters: a-z 1 to 26, other letters 27 to 30, the rest 0."""
    codes = np.zeros(65_536, np.uint8)
    for i in range(65_536):
        c = chr(i).lower()[0]
        if "a" <= c <= "z":
            codes[i] = ord(c) - 96
        elif c.isalpha():
            codes[i] = 27 + ord(c) % 4
    return codes


_CODES = _letter_codes()


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of ``words``, one row of :data:`WIDTH` each, and every row's word.

    Characters that are no letters are left out. A long word takes several rows that
    overlap; a word without letters has none.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _CODES[np.minimum(codes, 65_535)]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))[codes > 0]
    codes = codes[codes > 0]
    sizes = np.bincount(word, minlength=len(words))
    starts = np.cumsum(sizes) - sizes
    inner, step = WIDTH - 2, (WIDTH - 2) // 2
    rows = np.where(sizes > inner, -(-(sizes - inner) // step) + 1, (sizes > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(words)), rows)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    at = starts[owner] + turn * step
    left = np.minimum(starts[owner] + sizes[owner] - at, inner)
    place = np.arange(inner)
    out = np.zeros((len(owner), WIDTH), np.uint8)
    if len(codes):
        out[:, 1:-1] = np.where(place < left[:, None], codes[np.minimum(at[:, None] + place, len(codes) - 1)], 0)
    out[turn == 0, 0] = _EDGE
    last = turn == rows[owner] - 1
    out[np.flatnonzero(last), left[last] + 1] = _EDGE
    return out, owner


def _triples(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per pair of steps: the triples' numbers, which of them are whole, and their weight."""
    codes = letters.astype(np.int32)
    for a, b in STEPS:
        x, y, z = codes[:, : WIDTH - a - b], codes[:, a : WIDTH - b], codes[:, a + b :]
        yield (x * LETTERS + y) * LETTERS + z, (x > 0) & (y > 0) & (z > 0), DECAY ** (a + b - 2)


def project(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row's normalised triple vector times ``weights`` (one weight or one row per triple)."""
    if weights.ndim > 1 and len(letters) > 500:
        return np.concatenate([project(letters[i : i + 500], weights) for i in range(0, len(letters), 500)])
    total = np.zeros((len(letters), *weights.shape[1:]), np.float32)
    norm = np.full(len(letters), 1e-9, np.float32)
    for number, whole, decay in _triples(letters):
        part = weights[np.where(whole, number, 0)]
        total += decay * part.sum(1)
        norm += decay**2 * whole.sum(1)
    return total / np.sqrt(norm).reshape(-1, *[1] * (weights.ndim - 1))


def embed(letters: np.ndarray) -> np.ndarray:
    """Normalised triple vectors, one column per row of ``letters``."""
    out = np.zeros((LETTERS**3, len(letters)), np.float32)
    norm = np.full(len(letters), 1e-9, np.float32)
    column = np.broadcast_to(np.arange(len(letters))[:, None], letters.shape)
    for number, whole, decay in _triples(letters):
        np.add.at(out, (number[whole], column[:, : number.shape[1]][whole]), decay)
        norm += decay**2 * whole.sum(1)
    out /= np.sqrt(norm)
    return out


def text_words(text: str | None) -> list[str]:
    """Words of a text; letters that stand alone in a row are one more word."""
    words = (text or "").split()
    alone = [k for k, w in enumerate(words) if len(w) == 1]
    run: list[str] = []
    for k, after in zip(alone, [*alone[1:], -1], strict=False):
        run.append(words[k])
        if after != k + 1:
            if len(run) > 3:
                words.append("".join(run))
            run = []
    return words


@dataclass(frozen=True)
class Model:
    """Weights per letter triple, and the curve from a text's margin to its score."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision value of each word; -2 for words without letters."""
        out = np.full(len(words), -2.0, np.float32)
        for i in range(0, len(words), 5_000):
            letters, owner = spelled(words[i : i + 5_000])
            np.maximum.at(out, owner + i, np.maximum(project(letters, self.weights), -2))
        return out

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        gap = 1 - y * (x @ w)
        on = gap > 0
        part = x[on] * weight[on, None]
        gradient = ridge * w - part.T @ (y[on] * gap[on])
        w -= np.linalg.solve(part.T @ x[on] + ridge * np.eye(len(w)), gradient)
    return w


def _landmarks(toxic: Counter, clean: Counter, n: int) -> list[str]:
    """Words typical of toxic texts, none much like another, and frequent words of clean ones."""
    lead = lambda w: toxic[w] * np.log((toxic[w] + 0.5) / (clean[w] + 0.5))
    ranked = [w for w in sorted(toxic, key=lambda w: (-lead(w), w)) if lead(w) > 0][: 20 * n]
    frequent = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))[: n // 2]]
    letters, owner = spelled(ranked)
    vectors, chosen = embed(letters[: 4 * n]), []
    like = vectors.T @ vectors
    for k in range(like.shape[0]):
        if len(chosen) < n and (not chosen or like[k, chosen].max() < 0.75):
            chosen.append(k)
    return [ranked[owner[k]] for k in chosen] + frequent


def train(pairs: list[tuple[str, int]], share: float, landmarks: int = 150, rounds: int = 4) -> Model:
    """Fit on (text, label) pairs; ``share`` is the share of label 1 in the corpus.

    A third of the pairs sets the score curve. Without texts of both labels every score is ``share``.
    """
    texts = [(sorted({sys.intern(w.lower()) for w in text_words(t)}), y) for t, y in sorted(pairs, key=lambda p: p[1])]
    fit = [x for k, x in enumerate(texts) if k % 3]
    if len({y for _, y in fit}) < 2 or len({y for _, y in texts[::3]}) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Model(np.zeros(LETTERS**3, np.float32), 0.0, float(np.log(share / (1 - share))))
    toxic, clean = (Counter(w for words, y in fit if y == label for w in words) for label in (1, 0))
    size = sum(y for _, y in fit)
    letters, _ = spelled(_landmarks(toxic, clean, landmarks))
    marks = embed(letters)
    value, vector = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    kept = value > 1e-4 * value.max()
    features = marks @ (vector[:, kept] / np.sqrt(value[kept])).astype(np.float32)  # Nystroem map, as weights of triples
    del marks

    words = sorted(set(toxic) | set(clean))
    number = {w: k for k, w in enumerate(words)}
    bags = [np.array([number[w] for w in own]) for own, y in fit if y == 1 and own]
    bad = np.array([toxic[w] for w in words]) / max(1, size)
    good = np.array([clean[w] for w in words]) / max(1, len(fit) - size)
    current = np.log((bad + 0.2 / size) / (good + 0.2 / size))
    typical = (current > 1.5) & (current * bad * size >= 12)  # only these can be what makes a text toxic
    bags = [own for bag in bags if len(own := bag[typical[bag]])]
    harmless = np.flatnonzero(good > 0)
    known: dict[int, np.ndarray] = {}
    for _ in range(rounds):
        tops = [bag[current[bag] >= 0.5 * max(0, current[bag].max())] for bag in bags]
        worst, times = np.unique(np.concatenate(tops), return_counts=True) if tops else (np.empty(0, int), np.empty(0, int))
        against = harmless[np.argsort(-current[harmless], kind="stable")[:5_000]]
        against = np.setdiff1d(np.union1d(against, harmless[:: max(1, len(harmless) // 3_000)]), worst)
        chosen = np.r_[worst, against]
        new = [k for k in chosen.tolist() if k not in known]
        rows, owner = spelled([words[k] for k in new])
        first = np.searchsorted(owner, np.arange(len(new)))
        known.update(zip(new, np.r_[project(rows, features), np.zeros((1, features.shape[1]))][first].astype(np.float64), strict=True))
        x = np.c_[np.array([known[k] for k in chosen.tolist()]), np.ones(len(chosen))]
        y = np.r_[np.ones(len(worst)), -np.ones(len(against))]
        w = _hinge(x, y, np.r_[np.minimum(times, 20), np.ones(len(against))].astype(float), ridge=0.5)
        model = Model((features @ w[:-1].astype(np.float32)).astype(np.float32), 1.0, 0.0)
        current = model.margins(words) + w[-1]
    held = texts[::3]
    margins = np.array([model.margins(own).max(initial=-2) for own, _ in held])
    slope, offset = labelled.platt(margins, np.array([y for _, y in held]), share)
    return Model(model.weights, slope, offset)


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to their scores that remembers the words it has seen."""
    known: dict[str, float] = {}

    def run(texts: pa.Array) -> np.ndarray:
        bags = [text_words(t) for t in texts.to_pylist()]
        new = list({w for words in bags for w in words if w not in known})
        if len(known) + len(new) > 50_000:
            known.clear()
            new = list({w for words in bags for w in words})
        known.update(zip(new, model.margins(new).tolist(), strict=True))
        return model.score(np.array([max(map(known.__getitem__, words), default=-2.0) for words in bags]))

    return run


def score(docs: DataFrame, model: Model, limit: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``limit`` on) of every row's whole text.

    A null text counts as empty and scores low; repeated rows score alike, and a row
    without ``doc_id`` is scored too. Other columns are ignored; an empty table gives no rows.
    """

    blocks.small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in blocks.slices(batches, most=1_000_000):
            yield pa.record_batch([batch.column(0), pa.array(scores(batch.column(1)), pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns.

    A model that was trained without texts of both labels knows no insults: all rows stay.
    """
    if not model.slope:
        return docs
    blocks.small_batches(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in blocks.slices(batches, most=1_000_000):
            yield batch.filter(pa.array(scores(batch.column(at)) < limit, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
