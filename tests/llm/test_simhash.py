"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from fundlens.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def made_up_texts():
    """Made-up texts with near copies, exact copies, odd white space and empty ones."""
    rng = random.Random(5)
    words = [f"Wörd{i}" for i in range(300)]
    texts = {}
    for i in range(60):
        texts[i] = " ".join(rng.choices(words, k=rng.randint(1, 400)))
    for i in range(60, 140):
        near = texts[i % 30].split(" ")
        for _ in range(rng.randint(0, 2)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts[i] = " \n".join(near)
    texts |= {200: None, 201: "", 202: " \t\n", 203: "ONE two", 204: "one TWO", 205: "a b \x1cc", 206: "long " * 30_000}
    return texts


def test_matches_all_pairs(spark):
    texts = made_up_texts()
    rows = [(d, t, "x") for d, t in texts.items()] + [(3, texts[3], "y"), (None, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id string")
    found = simhash.near_duplicates(docs).collect()
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    groups = plain_groups(prints)
    assert len(found) == len(rows)
    assert len(set(groups.values())) < len(groups) - 20
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and int(r.fingerprint, 16) == prints[203]
        else:
            assert int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16
            assert r.component_id == groups[r.doc_id]

    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))


def test_links_of_random_bits(spark):
    """Fingerprints at every distance from 0 to 5 around random centres."""
    rng = random.Random(1)
    bits = set()
    for _ in range(40):
        centre = rng.getrandbits(64)
        bits |= {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 5, 5)}
    signed = {b - 2**64 if b >= 2**63 else b: b for b in bits}
    links = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 64 for r in links)
    group = {b: b for b in bits}

    def top(b):
        while group[b] != b:
            b = group[b]
        return b

    for r in links:
        group[top(signed[r.a])] = top(signed[r.b])
    want = plain_groups(dict(zip(sorted(bits), sorted(bits), strict=True)))
    for a in bits:
        for b in bits:
            assert (top(a) == top(b)) == (want[a] == want[b])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
