"""Word probabilities against a sum over every cut, and languages of unseen invented texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fundlens.llm import language

PIECES = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab"]
SYLLABLES = {"x1": ["ka", "lo", "mi", "ten"], "x2": ["ra", "su", "vel", "pod"], "x3": ["ka", "su", "grö", "ßin"]}  # made-up languages


def cuts(word):
    for n in range(len(word)):
        for at in combinations(range(1, len(word)), n):
            yield [word[i:j] for i, j in zip((0, *at), (*at, len(word)), strict=True)]


def test_word_probability_sums_all_cuts():
    vocabulary = language.Vocabulary(PIECES)
    chance = np.random.default_rng(1).uniform(0.01, 0.3, (len(PIECES) + 1, 2))
    number = {p: k + 1 for k, p in enumerate(PIECES)}
    given = ["abcab", "a", "cabzb", "ccc"]
    lattice = language.Lattice(given, vocabulary)
    found, pieces = lattice.scores(chance), lattice.expected(chance[:, 0], np.array([3.0, 1, 2, 1]))
    wanted = np.zeros(len(chance))
    for k, (word, times) in enumerate(zip(given, [3, 1, 2, 1], strict=True)):
        ways = [[number.get(p, 0) for p in cut] for cut in cuts("▁" + word) if all(p in number or len(p) == 1 for p in cut)]
        weights = np.array([chance[way].prod(0) for way in ways])
        assert np.allclose(found[k], np.log(weights.sum(0)))
        for way, weight in zip(ways, weights[:, 0] / weights[:, 0].sum(), strict=True):
            np.add.at(wanted, way, times * weight)
    assert np.allclose(pieces, wanted)


def text(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 30)))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    counts = {lang: Counter(w for _ in range(100) for w in text(rng, lang).split()) for lang in SYLLABLES}
    letters = sorted({c for parts in SYLLABLES.values() for p in parts for c in p})
    pieces = [language.START, *letters, *(a + b for a in letters for b in letters)]
    return language.train(counts, dict.fromkeys(SYLLABLES, 1 / 3), language.Vocabulary(pieces))


def test_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [(i, text(rng, lang).title(), lang, 0.5) for i, lang in enumerate(list(SYLLABLES) * 60)]
    found = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(rows, "doc_id int, text string, lang string, score double"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows) >= 0.98 * len(rows)
    assert all(0 < r["score"] <= 1 for r in found.values())


def test_odd_rows(spark, model):
    given = [(1, None), (2, ""), (3, " 12 ²,\n"), (None, "kalo"), (4, "kalo" * 40_000), (5, "漢字"), (5, "漢字"), (6, "kalo " * 50_000)]
    found = language.predict(spark.createDataFrame(given, "doc_id long, text string"), model).collect()
    assert len(found) == len(given)
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und" and r["score"] == 0} == {1, 2, 3}
    assert {r["lang_pred"] for r in found if r["doc_id"] in (None, 4, 6)} == {"x1"}
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert language.predict(empty, model).collect() == []


def test_training_skips_incomplete_rows(spark):
    rows = [(1, "x1", "kalo mi"), (2, "x2", "rasu"), (2, "x2", "rasu"), (None, "x9", "a"), (3, None, "b"), (4, "x8", None), (5, "x7", "1")]
    learned = language.train_on(spark.createDataFrame(rows, "doc_id long, lang string, text string"), language.Vocabulary(PIECES))
    assert learned.languages == ["x1", "x2"]
    nothing = language.train_on(spark.createDataFrame([], "doc_id long, lang string, text string"), language.Vocabulary(PIECES))
    found = language.predict(spark.createDataFrame([(1, "kalo")], "doc_id long, text string"), nothing).first()
    assert (found["lang_pred"], found["score"]) == ("und", 0)
