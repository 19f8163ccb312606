"""License notices in made-up documents."""

from __future__ import annotations

import random

from fundlens.llm import licenses


def test_finds_every_notice_at_any_place(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgé", k=4)) for _ in range(n))
    rows, expected = [], set()
    for k in range(10 * len(licenses.NOTICES)):
        name, notice = licenses.NOTICES[k % len(licenses.NOTICES)]
        written = [notice, notice.upper(), notice.replace(" ", "\n * ")][k % 3]
        rows.append((k, f"{filler(rng.randint(0, 30))}. {written}, {filler(rng.randint(0, 30))}"))
        expected.add((k, name))
    rows += [(1000, None), (1001, ""), (1002, "the license"), (1003, filler(40_000) + " released under the MIT license"), (1004, "licensed under the general terms of version 3")]
    rows += [rows[0], (None, "Released under the MIT License.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = licenses.find_licenses(docs).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == expected | {(1003, "MIT"), (None, "MIT")}
    assert len(found) == len(expected) + 2
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_short_notices_are_never_missed(spark):
    """Made-up notices of one shingle, each at the start, in the middle and at the end of texts."""
    rng = random.Random(5)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notices = [(f"made up {k}", filler(5)) for k in range(100)]
    rows, expected = [], set()
    for name, notice in notices:
        for before, after in [(0, 20), (10, 20), (11, 20), (20, 0), (21, 0)] * 4:
            expected.add((len(rows), name))
            rows.append((len(rows), f"{filler(before)} {notice}. {filler(after)}".strip()))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == expected


def test_changed_notice_must_share_most_shingles(spark):
    words = [f"w{k}" for k in range(44)]  # 40 shingles; a changed word breaks up to five
    notice = [("made up", " ".join(words))]
    one, two = words[:20] + ["x"] + words[21:], words[:15] + ["x"] + words[16:30] + ["y"] + words[31:]
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two)), (3, " ".join(words[4:]))], "doc_id long, text string")
    found = {r["doc_id"]: r["share"] for r in licenses.find_licenses(docs, notice).collect()}
    assert found == {1: 35 / 40, 3: 36 / 40}


def test_notices_under_five_words(spark):
    """Made-up notices; the one of five words ends with a full stop that texts need not have."""
    notices = [("made up", "Freely usable."), ("other", "Use it as you like."), ("empty", "...")]
    rows = [(1, "freely USABLE"), (2, "a text, freely usable, and freely usable again"), (3, "freely usables"), (4, "so use it as you like today"), (5, None), (6, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r["doc_id"], r["license"], r["share"]) for r in found} == {(1, "made up", 1.0), (2, "made up", 1.0), (4, "other", 1.0)}
    assert {r["doc_id"]: r["word"] for r in found if r["license"] == "made up"} == {1: 0, 2: 2}
