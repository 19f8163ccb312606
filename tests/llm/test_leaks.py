"""Benchmark items in documents against a plain search by edit distance."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from fundlens.llm import leaks


def plain_edits(item, words):
    """Word edits between ``item`` and the nearest part of ``words``, by the full table."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(words):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind != 0)] = [] if kind == 1 else [rng.choice(vocabulary)]
    return words


@pytest.fixture(scope="module")
def case():
    """Made-up items of 5 to 60 words, and texts that hold copies with up to a third of the words edited."""
    rng = random.Random(11)
    vocabulary = [f"wörd{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(60)]
    texts = []
    for k in range(300):
        item = items[k % 60]
        copy = edited(rng, item, rng.randint(0, len(item) // 3), vocabulary)
        around = rng.choices(vocabulary, k=rng.randint(0, 60))
        texts.append(around[:30] + copy + around[30:])
    return items, texts


def test_fewest_edits():
    rng = random.Random(1)
    for _ in range(300):
        item, words = rng.choices(range(5), k=rng.randint(1, 9)), rng.choices(range(5), k=rng.randint(0, 12))
        places = {w: sum(1 << k for k, x in enumerate(item) if x == w) for w in item}
        assert leaks.fewest_edits(places, len(item), words) == plain_edits(item, words)


def test_finds_nearly_all_copies_and_nothing_else(case):
    items, texts = case
    index = leaks.Index([(k, " ".join(x)) for k, x in enumerate(items)], 5, 0.8)
    found = index.find(pa.array([" ".join(x) for x in texts]), leaks.PlainWords())
    got = {(t, index.names[i]): e for t, i, e in zip(*map(list, found), strict=True)}
    allowed = {k: int(0.2 * len(x) + 1e-9) for k, x in enumerate(items)}
    right = {(t, k): e for t, words in enumerate(texts) for k in [t % 60] if (e := plain_edits(items[k], words)) <= allowed[k]}
    assert len(right) > 100
    assert {k: e for k, e in got.items() if k in right}.items() <= right.items()
    assert all(plain_edits(items[k], texts[t]) == e for (t, k), e in got.items())
    assert len(got.keys() & right.keys()) >= 0.95 * len(right)


def test_odd_rows_and_blocks(spark, case):
    items, _ = case
    long = " ".join(items[0])
    rows = [(1, None), (2, ""), (3, long.upper().replace(" ", ", ")), (None, long), (4, long), (4, long), (5, "kein " * 50_000 + long), (6, "other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(k, " ".join(x), 0) for k, x in enumerate(items)] + [(0, long, 0), (70, None, 0), (71, "other text", 0), (None, "", 0)], "item_id long, text string, doc_id int"
    )
    for block_words in (500_000, 300):
        found = leaks.benchmark_leaks(docs, benchmark, block_words=block_words).collect()
        assert sorted((r["doc_id"] or 0, r["item_id"], r["edits"]) for r in found) == [(d, 0, 0) for d in (0, 3, 4, 4, 5)] + [(6, 71, 0)]
        kept = leaks.drop_leaks(docs, benchmark, block_words=block_words)
        assert kept.schema == docs.schema
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6]
    assert leaks.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_short_items_must_stand_unchanged(spark):
    """The items 1 and 2 are equal; no item may reach from one text into the next."""
    benchmark = spark.createDataFrame([(1, "Drei kurze Wörter"), (2, "drei kurze wörter."), (3, "kurze"), (4, "a b c d"), (5, " ")], "item_id long, text string")
    rows = [(1, "so: drei, kurze WÖRTER und drei kurze Wörter"), (2, "drei kurze andere Wörter"), (3, "x drei"), (4, "kurze wörter"), (5, "a b c"), (6, "d"), (7, "a b c d"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted(tuple(r) for r in leaks.benchmark_leaks(docs, benchmark).collect())
    assert found == [(1, 1, 0, 3), (1, 2, 0, 3), (1, 3, 0, 1), (2, 3, 0, 1), (4, 3, 0, 1), (7, 4, 0, 4)]
    assert leaks.drop_leaks(docs, benchmark).count() == len(rows)
