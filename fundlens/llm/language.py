"""Language of a text, by the pieces that its words can be made of.

Each language has a probability for every piece of a public vocabulary. A word's
probability is the sum over all ways of cutting it into pieces, which a forward pass over
its letters gives; so spellings that a language has never shown still count by their
parts. Training splits each word's count over its ways of being cut, in proportion to
their probabilities, and repeats that with what it learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks

UNDETERMINED = "und"
START = "▁"  # stands before a word's first letter, in the vocabulary too
WIDTH = 24  # letters scored at once; a longer word is cut there
#: Probability of a letter that is no piece, and the share of all pieces that is spread evenly.
UNKNOWN = 1e-8
EVEN = 0.01
_WORDS = regex.compile(r"\p{L}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORDS.findall((text or "").lower())


class Vocabulary:
    """Pieces of lower-case letters, found by hash and length. Piece 0 is any other letter."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1
        self.by_length: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(1, max(map(len, pieces), default=0) + 1):
            own = np.array([k + 1 for k, p in enumerate(pieces) if len(p) == length], np.int64)
            codes = np.array([[ord(c) for c in pieces[k - 1]] for k in own], np.uint64).reshape(-1, length)
            hashes = np.zeros(len(own), np.uint64)
            for column in codes.T:
                hashes = hashes * _FACTOR + column
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], own[order]))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The letter pieces of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        return cls(sorted(p for p in pieces if p == START or p.removeprefix(START).isalpha()))


class Lattice:
    """All places in ``given`` words where a piece fits.

    ``steps`` has, by the letter that they end at, arrays of the parts of words that they
    lie in, and the letter that each starts at and the piece. No part is twice in a step.
    """

    def __init__(self, given: list[str], vocabulary: Vocabulary):
        parts, owner = [], []
        for i, word in enumerate(given):
            word = START + word
            for k in range(0, len(word), WIDTH):
                parts.append(word[k : k + WIDTH])
                owner.append(i)
        self.owner = np.array(owner, np.int64)
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        part = np.repeat(np.arange(len(parts)), self.sizes)
        place = np.arange(len(codes)) - (np.cumsum(self.sizes) - self.sizes)[part]
        hashes, found = np.zeros(len(codes), np.uint64), []
        for length, (known, pieces) in enumerate(vocabulary.by_length, 1):
            if length > len(codes):
                break
            hashes = hashes[: len(codes) - length + 1] * _FACTOR + codes[length - 1 :]
            at = np.flatnonzero(place[: len(hashes)] + length <= self.sizes[part[: len(hashes)]])
            piece = np.zeros(len(at), np.int64)
            if len(known):
                near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                piece = np.where(known[near] == hashes[at], pieces[near], 0)
            if length > 1:
                at, piece = at[piece > 0], piece[piece > 0]
            found.append((place[at] + length, part[at], place[at], piece))
        end, self.part, self.start, self.piece = (np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found, strict=True) if found else [()] * 4))
        order = np.lexsort((self.start, end))
        end, self.part, self.start, self.piece = (x[order] for x in (end, self.part, self.start, self.piece))
        edges = np.flatnonzero(np.r_[True, (end[1:] != end[:-1]) | (self.start[1:] != self.start[:-1]), True]) if len(end) else np.zeros(1, int)
        self.steps = [(slice(a, b), int(self.start[a]), int(end[a])) for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False)]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Summed probability of all cuts up to each letter; ``chance`` has a row per piece, a column per language."""
        reached = np.zeros((WIDTH + 1, len(self.sizes), chance.shape[1]))
        reached[0] = 1
        for rows, start, end in self.steps:
            reached[end, self.part[rows]] += reached[start, self.part[rows]] * chance[self.piece[rows]]
        return reached

    def scores(self, chance: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        whole = np.log(self.forward(chance)[self.sizes, np.arange(len(self.sizes))])
        return np.add.reduceat(whole, np.flatnonzero(np.r_[True, self.owner[1:] != self.owner[:-1]]), axis=0)

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece stands in the words, over all their cuts; for one language."""
        reached = self.forward(chance[:, None])[:, :, 0]
        ahead = np.zeros_like(reached)
        ahead[self.sizes, np.arange(len(self.sizes))] = counts[self.owner] / reached[self.sizes, np.arange(len(self.sizes))]
        total = np.zeros(len(chance))
        for rows, start, end in reversed(self.steps):
            part, piece = self.part[rows], self.piece[rows]
            onward = chance[piece] * ahead[end, part]
            ahead[start, part] += onward
            total += np.bincount(piece, reached[start, part] * onward, len(chance))
        return total


@dataclass(frozen=True)
class Model:
    """Piece probabilities by language, and how common each language is."""

    vocabulary: Vocabulary
    languages: list[str]
    chance: np.ndarray
    prior: np.ndarray


def train(counts: dict[str, Counter], shares: dict[str, float], vocabulary: Vocabulary, rounds: int = 4) -> Model:
    """Fit on word counts by language; ``shares`` says how common each language is."""
    languages, columns = sorted(x for x in counts if counts[x]), []
    for language in languages:
        given = sorted(counts[language])
        times = np.array([counts[language][w] for w in given], float)
        lattice, chance = Lattice(given, vocabulary), np.full(vocabulary.size, 1 / vocabulary.size)
        for _ in range(rounds):
            found = lattice.expected(chance, times)
            found[0] = 0
            chance = (1 - EVEN) * found / max(found.sum(), 1e-9) + EVEN / vocabulary.size
            chance[0] = UNKNOWN
        columns.append(chance)
    prior = np.log([max(shares[x], 1e-9) for x in languages])
    return Model(vocabulary, languages, np.array(columns).reshape(len(languages), vocabulary.size).T, prior)


def train_on(docs: DataFrame, vocabulary: Vocabulary, most: int = 400) -> Model:
    """Fit on ``text`` and ``lang`` of ``docs``, on about ``most`` documents of each language.

    Those are the documents with the lowest hashes of ``doc_id``. Rows with a null are
    left out. The driver gets the distinct words of these documents.
    """
    given = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").where("doc_id is not null and lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in given.groupBy("lang").count().collect()}
    if not sizes:
        return train({}, {}, vocabulary)
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n) * 2**31)])
    chosen = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < limits[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.slices(batches):
            found = Counter((lang, w) for lang, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for w in words(t))
            lang, word = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for r in counted.collect():
        counts[r["lang"]][r["word"]] = r["n"]
    return train(counts, {lang: n / sum(sizes.values()) for lang, n in sizes.items()}, vocabulary)


class _Scores(dict):
    """Word to its row in ``rows``, the log-probabilities by language of the words seen."""

    LIMIT = 200_000

    def __init__(self, model: Model):
        self.model, self.rows = model, np.empty((0, len(model.languages)))

    def add(self, bags: list[list[str]]) -> None:
        """Know all words of ``bags``."""
        new = [w for w in {w for bag in bags for w in bag} if w not in self]
        if len(self) + len(new) > self.LIMIT:
            self.clear()
            self.rows = self.rows[:0]
            new = list({w for bag in bags for w in bag})
        self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
        parts = [Lattice(new[i : i + 10_000], self.model.vocabulary).scores(self.model.chance) for i in range(0, len(new), 10_000)]
        self.rows = np.concatenate([self.rows, *parts])

    def likeliest(self, bag: list[str]) -> tuple[str, float]:
        """The likeliest language of a text's words, and its probability."""
        if not bag or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.model.prior + self.rows[np.fromiter(map(self.__getitem__, bag), np.int64, len(bag))].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row's whole text.

    A null text, or one without letters, is ``und`` with score 0, and so is every text if
    the model knows no language. Equally likely languages go by name. Repeated rows and
    rows without ``doc_id`` are predicted too. Other columns don't matter; an empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model)
        for batch in blocks.slices(batches, most=2_000_000):
            bags = [words(t) for t in batch.column(1).to_pylist()]
            known.add(bags)
            found = [known.likeliest(bag) for bag in bags]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
