"""Mined negatives against a plain scan over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import negatives

SCHEMA = "label int, vec_id long, embedding array<float>, rank string, score int"


def plain(rows, queried):
    """The same question answered by scoring every pair."""
    kept = {}
    for label, vec_id, x, *_ in rows:
        if None not in (label, vec_id, x) and all(v is not None and math.isfinite(v) for v in x):
            row = (label, [math.floor(256 * float(np.float32(v))) for v in x])
            kept[vec_id] = min(kept.get(vec_id, row), row)
    out = []
    for me in filter(queried, kept):
        label, x = kept[me]
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), i, other) for i, (other, y) in kept.items() if i != me)
        for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(me, positive, k + 1, i, p, s) for k, (s, i) in enumerate(fit)]
    return sorted(out)


def made_up(n, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    label = rng.integers(0, 6, n)
    x = 0.1 * (centres[label] + rng.normal(size=(n, width)))
    x[rng.random(n) < 0.2] = x[0]  # one vector is very common
    moved = np.where(rng.random(n) < 0.15, (label + 1) % 6, label)
    return [(int(a), i, [float(v) for v in b], "x", 0) for i, (a, b) in enumerate(zip(moved, x, strict=True))]


@pytest.mark.parametrize("small", [False, True])
def test_same_as_scoring_all_pairs(spark, monkeypatch, small):
    """With small indexes and blocks, many tasks' answers are merged."""
    if small:
        for name, value in {"INDEX_ROWS": 150, "BLOCK": 9, "STEP": 20}.items():
            monkeypatch.setattr(negatives, name, value)
    rows = made_up(700, 12, 3)
    odd = [(None, 5000, [0.1] * 12), (1, None, [0.1] * 12), (1, 5001, None), (1, 5002, [math.nan] * 12), (2, 5003, [0.1, None]), (3, 5004, [math.inf])]
    rows += [(*r, "x", 0) for r in [*odd, (1, 5010, []), (1, 5020, [0.3, 0.2]), (2, 7, [0.1] * 12), (0, 20, [0.5] * 12)]] + [rows[10], rows[11]]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("width", [2, 64, 1024])
def test_indexes_stay_small_and_are_copied_rarely(width):
    """A task holds an index as one value, and every block of queries gets a copy of it."""
    for rows in (0, 50_000, 600_000):
        indexes = negatives.index_count(rows, width)
        assert rows / indexes * width * 4 <= 2**24
        assert 1 <= negatives.block_count(rows // 50, indexes) <= 5


def test_search_stops_early():
    x = np.floor(256 * np.array([r[2] for r in made_up(4000, 4, 5)]))
    books = negatives.codebook(x[:, :2]), negatives.codebook(x[:, 2:])
    codes = negatives.nearest(x[:, :2], books[0]) * negatives.WORDS + negatives.nearest(x[:, 2:], books[1])
    index = negatives.MultiIndex(np.arange(len(x)), np.zeros(len(x), int), x, codes, books)
    seen = [(len(ids), limit) for ids, _, _, limit in index.visit(x[1])]
    top = negatives.positives_of(index, 1, 0, x[1], 5)[1]
    assert sum(n for n, _ in seen) == len(x)
    assert [limit < top[-1] for _, limit in seen][-2:] == [True] * 2 or len(seen) == 1


def test_no_rows_and_too_large(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    with pytest.raises(Exception, match="too large"):
        negatives.hard_negatives(spark.createDataFrame([(1, 1, [1e9], "", 0)], SCHEMA), F.lit(True)).collect()
