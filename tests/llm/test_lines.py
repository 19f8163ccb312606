"""Fuzzy line groups against a plain comparison of all pairs of lines."""

from __future__ import annotations

import random

import numpy as np

from fundlens.llm import lines


def sets(text):
    return {text[i : i + 8] for i in range(len(text) - 7)}


def plain(rows, similarity=0.8):
    """Texts left, by comparing every pair of lines that are not blank."""
    found = []
    for d, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            norm = " ".join(line.lower().split())
            if d is not None and norm:
                found.append((d, k, sets(norm) or {norm}))
    found.sort(key=lambda x: x[:2])
    group = list(range(len(found)))
    for i, a in enumerate(found):
        for j, b in enumerate(found[:i]):
            if len(a[2] & b[2]) >= similarity * len(a[2] | b[2]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {found[i][:2] for i in range(len(found)) if group[i] != i}
    return [(d, None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone)) for d, t in rows]


def made_up_rows():
    """Made-up documents whose lines are copies with zero to three letters changed."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh  ié", k=rng.randint(15, 300))).strip() for _ in range(60)]
    rows = []
    for d in range(50):
        own = []
        for _ in range(rng.randint(0, 8)):
            line = list(rng.choice(base))
            for _ in range(rng.choice((0, 0, 1, 2))):
                line[rng.randrange(len(line))] = rng.choice("XYZ")
            own.append("".join(line))
        rows.append((d, "\n".join(own)))
    return [*rows, (60, None), (61, ""), (62, "\n\n"), (63, "word " * 20_000), (None, rows[3][1]), (3, rows[3][1])]


def test_matches_all_pairs(spark):
    """Banding may miss a rare pair near the limit, so nearly all texts must agree, and none may lose more."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id int, text string, line int")
    found = lines.drop_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    got, want = sorted(((r.doc_id, r.text) for r in found), key=str), sorted(plain(rows), key=str)
    differ = [(g, w) for g, w in zip(got, want, strict=True) if g != w]
    assert len(differ) <= 1
    assert all(len(g[1]) > len(w[1]) for g, w in differ)
    assert sum(r.n_removed for r in found) > 50


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(lines, "TILE", 3)
    test_matches_all_pairs(spark)


def test_short_lines(spark):
    """Equal lines group at any length, nearly equal ones from the first shingle on."""
    rows = [(1, "Les.\n\n}\nabcdefghijkl\nSee also"), (2, "les. \n\n}\nabcdefghijklm\nSee below\nLes"), (3, "}\n \nSEE  ALSO\nLes.\nabcdefg\nabcdefgh")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in found}
    assert left == {1: rows[0][1], 2: "\nSee below\nLes", 3: " \nabcdefg\nabcdefgh"} == dict(plain(rows))
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 3, 3: 3}


def test_bands_find_similar_lines():
    """Pairs at a similarity near 0.85 share a band almost always, unlike lines almost never."""
    rng = random.Random(2)
    a, b = [], []
    for _ in range(600):
        line = "".join(rng.choices("abcdefghijklmnop ", k=200))
        a.append(line)
        b.append(line[:100] + "#" + line[101:120] + "".join(rng.choices("xyz", k=1)) + line[121:])
    same = (lines.band_keys(a) == lines.band_keys(b)).any(1)
    similarity = np.mean([len(sets(x) & sets(y)) / len(sets(x) | sets(y)) for x, y in zip(a, b, strict=True)])
    assert 0.8 < similarity < 0.9 and same.mean() > 0.98
    assert (lines.band_keys(a) == lines.band_keys(b[1:] + b[:1])).any(1).mean() < 0.01


def test_only_sets_with_a_rare_value_in_common_are_compared():
    """Made-up sets: all share common values, and every tenth is nearly equal to the one before."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        own = set(rows[-1]) - {max(rows[-1])} if i % 10 == 9 else {*range(10), *rng.sample(range(100, 10**6), 30)}
        rows.append(sorted(own))
    values, starts = np.concatenate(rows).astype(np.uint64), np.cumsum([0, *map(len, rows[:-1])])
    for own in (400, 199):
        pairs = [(i, j) for i in range(own) for j in range(own if own < 400 else i + 1, 400)]
        want = [(i, j) for i, j in pairs if len({*rows[i]} & {*rows[j]}) >= 0.8 * len({*rows[i]} | {*rows[j]})]
        assert list(lines.similar(values, starts, own, np.arange(400), 0.8)) == want
        assert sum(len(near) for _, near in lines._sharing(values, starts, own, 0.8)) < len(pairs) / 50
    assert len(want) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).collect() == []


def test_long_lines_are_hashed_few_at_a_time(monkeypatch):
    whole, sizes = lines.shingles, []
    monkeypatch.setattr(lines, "CHARACTERS", 1_000)
    monkeypatch.setattr(lines, "shingles", lambda part: sizes.append(sum(map(len, part))) or whole(part))
    texts = [f"{k} is the number of this line" * 4 for k in range(200)]
    keys, starts = lines.shingle_sets(texts)
    assert max(sizes) < 1_200
    for k in (0, 57, 199):
        own, _ = whole([texts[k]])
        assert keys[starts[k] : starts[k + 1]].tolist() == sorted({int(h) >> 24 for h in own})
