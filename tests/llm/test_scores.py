"""Held-out accuracy of the toxicity and quality scores on invented texts."""

from __future__ import annotations

import random

import pytest

from fundlens.llm import labelled, quality, toxicity

INSULTS = ["grobnick", "flurzer", "skammwit"]  # made up for the test


def sentences(rng, n, insult):
    """Invented texts; those with an insult are labelled 1."""
    parts = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "po", "din", "sha"]
    rows = []
    for k in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(8, 40))]
        if k % 3 == 0:
            words[rng.randrange(len(words))] = insult(rng.choice(INSULTS))
        rows.append((" ".join(words), int(k % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def toxic_model():
    return toxicity.train(sentences(random.Random(1), 600, str), share=0.3)


def gapped(word):
    return word[:3] + "*" + word[3:5] + "." + word[5:]


@pytest.mark.parametrize("written", [str, str.upper, gapped, " ".join], ids=["plain", "capitals", "gapped", "spaced"])
def test_toxicity_of_unseen_texts(spark, toxic_model, written):
    rows = [(i, t, y, "x") for i, (t, y) in enumerate(sentences(random.Random(2), 150, written))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int, score string")
    found = {r["doc_id"]: r for r in toxicity.score(docs, toxic_model).collect()}
    right = sum(found[i]["predicted"] == y for i, _, y, _ in rows)
    assert len(found) == len(rows)
    assert right >= 0.95 * len(rows)


def test_odd_rows_are_scored_and_clean_ones_kept(spark, toxic_model):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "kalo mi"), (4, "12 34"), (5, "kalo " * 50_000), (6, "kalo flurzer"), (6, "kalo flurzer")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, predicted int")
    found = toxicity.score(docs, toxic_model).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["doc_id"] for r in found if r["predicted"]} == {6}
    kept = toxicity.drop_toxic(docs, toxic_model)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
    assert toxicity.score(docs.limit(0), toxic_model).count() == 0


def prose(rng, n):
    """Invented texts; those labelled 0 have symbols between their words."""
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        good = k % 4 != 0
        rows.append((" ".join(words if good else [w + rng.choice(["", "&&", "$"]) for w in words]), int(good)))
    return rows


def test_quality_of_unseen_texts(spark):
    model = quality.train(prose(random.Random(1), 400), share=0.75)
    rows = [(i, t, y) for i, (t, y) in enumerate(prose(random.Random(2), 200))]
    odd = [(900, None, 0), (901, "", 0), (None, "abc", 0), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int")
    found = quality.score(docs, model).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["predicted"] for r in found}
    assert sum(by_id[i] == y for i, _, y in rows) >= 0.95 * len(rows)


def test_every_labelled_text_counts(spark, monkeypatch):
    """Trained on a table, in small groups."""
    monkeypatch.setattr(quality, "GROUP", 100)
    rows = [(i, t, y) for i, (t, y) in enumerate(prose(random.Random(1), 400))]
    docs = spark.createDataFrame([*rows, (900, None, 1), (None, "abc", 1)], "doc_id long, text string, good int")
    model = quality.train_on(docs, docs, "good")
    unseen = prose(random.Random(2), 200)
    scores = model.score(model.rank(quality.features([t for t, _ in unseen])))
    assert sum((s >= quality.LIMIT) == y for s, (_, y) in zip(scores, unseen, strict=True)) >= 190
    every = quality.features([t for _, t, _ in rows])
    assert model.centre == pytest.approx(every.mean(0))
    assert model.scale == pytest.approx(every.std(0) + 1e-6)
    assert abs(sum(model.rank(every) >= model.quantile) - 300) <= 3
    for texts, labels in ((docs, docs.where("good = 1")), (docs.limit(0), docs)):
        assert not quality.train_on(texts, labels, "good").weights.any()


def test_models_without_both_labels_are_constant():
    texts = [("some text", 1), ("other text", 1), ("third", 1)]
    assert toxicity.train(texts, 0.2).score(toxicity.train(texts, 0.2).margins(["some"])) == pytest.approx(0.2)
    assert quality.train([], 0.0).rank(quality.features(["a", None])).tolist() == [0, 0]


def test_sample_is_bounded_and_skips_incomplete_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)] + [(3, "text 3"), (30, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(30, 1), (None, 1), (5, None)], "doc_id long, bad int")
    pairs, share = labelled.sample(docs, labels, "bad", 4)
    assert len(pairs) == 8
    assert all(int(t.split()[1]) % 2 == y for t, y in pairs)
    assert share == 11 / 21
    assert labelled.sample(docs.limit(0), labels.limit(0), "bad", 4) == ([], 0)
