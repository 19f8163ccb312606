"""Quality rules: drop documents whose statistics are far from those of their kind.

A text first has to pass plain rules (enough words, not mostly repetition). The shares of
symbols, capitals and punctuation in the others, and their word length, form a vector,
and each language and source has its own centre and covariance of these vectors. Junk
would distort a plain mean, so both are minimum-covariance-determinant estimates: they
come from the three quarters of the documents that lie closest together, found by
estimating and choosing again in turn. A document too many covariance units from its
centre (Mahalanobis distance) is dropped.

Only sums per group move between tasks, and a group's documents are spread over many.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm import blocks
from fundlens.llm.text import WordBatch, WordIds, mix
from fundlens.session import checkpoint_dir

SYMBOLS = list(b"#*$%&|<>")
MARKS = [c for c in string.punctuation.encode() if c not in SYMBOLS]
SPACE = [9, 10, 11, 12, 13, 32]
REPEAT = 8  # words of a window that counts as repeated

FEATURES = ["symbols", "capitals", "marks", "word_length"]
CLOSEST = 0.75
STEPS = 5
#: Added to every feature's spread; several features do not vary at all in clean texts.
LEAST_SPREAD = 0.03
#: Documents of the whole language that count towards each of its sources.
PRIOR = 50
#: Parts that each group's documents are dealt to.
PARTS = 16
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_GROUP = ["lang", "source"]
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


def chi_square_limit(share: float, freedom: int) -> float:
    """The value that ``share`` of a chi-square distribution stays below (Wilson-Hilferty)."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(share) * a**0.5) ** 3


def _chi_square_share(limit: float, freedom: int) -> float:
    a = 2 / (9 * freedom)
    return NormalDist().cdf(((limit / freedom) ** (1 / 3) - 1 + a) / a**0.5)


def repeated_words(words: WordBatch) -> np.ndarray:
    """Per text, its words in windows of :data:`REPEAT` words that it has more than once."""
    at = words.windows(REPEAT)
    keys = mix(words.hashes(at, REPEAT) + words.owner[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
    edges = np.zeros(len(words.ids) + REPEAT + 1, np.int64)
    edges[again] += 1
    edges[again + REPEAT] -= 1
    covered = np.cumsum(edges)[: len(words.ids)] > 0
    return np.bincount(words.owner[covered], minlength=len(words.words))


def measure(texts: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The :data:`COUNTS` and the :data:`FEATURES` of each text, one row each."""
    words = WordBatch(texts, known)
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    features = np.zeros((len(texts), len(FEATURES)))
    counts[:, 0], counts[:, 4] = words.sizes, repeated_words(words)
    for k, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if text and words.sizes[k]:
            of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            chars = of.sum() - of[0x80:0xC0].sum() - of[SPACE].sum()  # bytes that begin a character
            lines = [x for x in text.split(b"\n") if x.strip()]
            counts[k, 1:4] = chars, of[SYMBOLS].sum(), len(lines) - len(set(lines))
            features[k, :3] = np.sqrt(np.array([of[SYMBOLS].sum(), of[65:91].sum(), of[MARKS].sum()]) / chars)
            features[k, 3] = np.log(chars / words.sizes[k])
    return counts, features


def _statistics(docs: DataFrame, fewest: int, most_repeated: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds()
        for batch in blocks.slices(batches):
            counts, features = measure(batch.column(3), known)
            columns = [*batch.columns[:3], pa.array(np.arange(len(counts), dtype=np.int32) % PARTS), *map(pa.array, [*counts.T.copy(), *features.T.copy()])]
            yield pa.record_batch(columns, names=["doc_id", *_GROUP, "part", *COUNTS, *FEATURES])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    given = docs.select(F.col("doc_id").cast("long"), text("lang"), text("source"), "text")
    names = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FEATURES])
    failed = (F.col("n_words") < fewest) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return given.mapInArrow(run, f"doc_id long, lang string, source string, part int, {names}").withColumn("base_failed", failed)


def _distance() -> Column:
    """Squared Mahalanobis distance from the row's ``centre`` under its ``inverse`` covariance."""
    off = [F.col(c) - F.col("centre")[k] for k, c in enumerate(FEATURES)]
    return reduce(add, [F.col("inverse")[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)])


def _placed(stats: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """``stats`` with each row's estimate and ``distance``; a copy of the estimate goes to each part."""
    copies = model.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return stats.join(copies, [*_GROUP, "part"], how).withColumn("distance", _distance())


def _estimates(chosen: DataFrame) -> DataFrame:
    """``centre`` and ``inverse`` covariance of the rows of each group, leaning on its language."""
    products = [F.col(FEATURES[i]) * F.col(FEATURES[j]) for i, j in _PAIRS]
    values = [F.lit(1.0), *map(F.col, FEATURES), *products]
    sums = [f"s{k}" for k in range(len(values))]
    groups = chosen.groupBy(*_GROUP).agg(*[F.sum(v).alias(s) for v, s in zip(values, sums, strict=True)])
    languages = groups.groupBy("lang").agg(*[F.sum(s).alias(f"all_{s}") for s in sums])
    leaning = groups.join(languages, "lang").select(*_GROUP, *[F.col(s) + PRIOR * F.col(f"all_{s}") / F.col("all_s0") for s in sums])
    # The closest part of a normal distribution varies less than the whole.
    whole = CLOSEST / _chi_square_share(chi_square_limit(CLOSEST, len(FEATURES)), len(FEATURES) + 2)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(FEATURES)
        rows, columns = map(list, zip(*_PAIRS, strict=True))
        for batch in batches:
            s = np.stack([c.to_numpy() for c in batch.columns[2:]], 1)
            centre = s[:, 1 : size + 1] / s[:, :1]
            spread = np.zeros((len(s), size, size))
            spread[:, rows, columns] = spread[:, columns, rows] = s[:, size + 1 :] / s[:, :1]
            spread = whole * (spread - centre[:, :, None] * centre[:, None, :]) + LEAST_SPREAD**2 * np.eye(size)
            inverse = np.linalg.inv(spread)[:, rows, columns]
            yield pa.record_batch([*batch.columns[:2], pa.array(centre.tolist(), pa.list_(pa.float64())), pa.array(inverse.tolist(), pa.list_(pa.float64()))], names=[*_GROUP, "centre", "inverse"])

    return leaning.mapInArrow(solve, "lang string, source string, centre array<double>, inverse array<double>")


def _first_estimates(stats: DataFrame) -> DataFrame:
    """Medians, and spreads from the quartiles."""
    groups = stats.groupBy(*_GROUP).agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in FEATURES])
    precision = lambda c: 1 / F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349 + LEAST_SPREAD, F.lit(2.0))
    inverse = [precision(FEATURES[i]) if i == j else F.lit(0.0) for i, j in _PAIRS]
    return groups.select(*_GROUP, F.array(*[F.col(c)[1] for c in FEATURES]).alias("centre"), F.array(*inverse).alias("inverse"))


def quality_rules(docs: DataFrame, fewest: int = 20, most_repeated: int = 30, typical: float = 0.9999) -> DataFrame:
    """Statistics of every row of ``docs`` and ``kept``, whether it passes the rules.

    Returns ``doc_id``, the :data:`COUNTS`, ``base_failed`` (fewer than ``fewest`` words, or
    over ``most_repeated`` percent of them in repeated windows), ``kept`` and ``distance``
    (squared). ``typical`` is the share of normally distributed documents that would be kept.

    A null or empty text has no words and fails. Null languages and sources are groups of
    their own. Repeated rows are judged alike, and rows without ``doc_id`` are judged too.
    Other columns are ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    stats = _statistics(docs, fewest, most_repeated).checkpoint()
    passed = stats.where("not base_failed")
    model = _first_estimates(passed).checkpoint()
    for _ in range(STEPS):
        limits = _placed(passed, model).groupBy(*_GROUP).agg(F.percentile_approx("distance", CLOSEST, 1000).alias("limit"))
        closest = _placed(passed, model.join(limits, _GROUP)).where("distance <= limit")
        model = _estimates(closest).checkpoint()
    near = F.coalesce(F.col("distance") <= chi_square_limit(typical, len(FEATURES)), F.lit(True))
    return _placed(stats, model, "left").select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")
