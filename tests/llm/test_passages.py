"""Passage removal against a plain search of all windows."""

from __future__ import annotations

import random

import pytest

from fundlens.llm import passages


def plain(rows, size):
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in split:
        for i in range(len(words) - size + 1):
            if d is not None:
                w = tuple(words[i : i + size])
                first[w] = min(first.get(w, d), d)
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if d is not None and first[tuple(words[i : i + size])] < d:
                gone.update(range(i, i + size))
        out.append((d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("size", [7, 13])
def test_matches_plain_search(spark, size):
    """Made-up texts that share passages of lengths around the window at any offset."""
    rng = random.Random(size)
    words = [f"wort{i}ß" for i in range(500)]
    passage = [rng.choices(words, k=k) for k in (size - 1, size, size + 1, 40)]
    rows = []
    for d in range(80):
        text = []
        for _ in range(rng.randint(0, 6)):
            text += rng.choices(words, k=rng.randint(0, 30)) + rng.choice(passage)
        rows.append((d * 7 % 80, "\n\t ".join(text)))
    rows += [(90, None), (91, ""), (92, "the " * 5000), (93, "the " * 60), (4, rows[0][1]), (None, rows[1][1]), (95, rows[1][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, removed string")
    found = [tuple(r) for r in passages.drop_repeated_passages(docs, size).collect()]
    assert sorted(found, key=str) == sorted(plain(rows, size), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.drop_repeated_passages(docs).collect() == []
