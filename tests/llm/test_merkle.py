"""The manifest against a tree built in plain Python, and proofs of altered documents."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import merkle

SCHEMA = "text string, lang string, doc_id long, source string, n_chars int, leaf int, place string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def written(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and each leaf's siblings, by halving a list until one node is left."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            if i ^ 1 < len(nodes):
                paths[k].append(nodes[i ^ 1])
            at[k] = i // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    langs = {}
    for text, lang, doc_id, source, n_chars, *_ in rows:
        langs.setdefault(lang, []).append((doc_id is not None, doc_id or 0, written([doc_id, source, lang, n_chars, text])))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf for *_, leaf in sorted(langs[x])]) for x in order}
    root, above = tree([trees[x][0] for x in order])
    found = []
    for x, up in zip(order, above, strict=True):
        for (known, doc_id, leaf), path in zip(sorted(langs[x]), trees[x][1], strict=True):
            found.append((doc_id if known else None, leaf, trees[x][0], root, digest(*path, *up)))
    return sorted(found, key=repr)


def rows(n):
    """Made-up documents: one large language, small ones, nulls, repeats and a very long text."""
    out = [(f"text é {i}", "de" if i % 3 else ["fr", "é", "Z", None][i % 4], i * 7 % n, f"s{i % 5}", i, 0, "x") for i in range(n)]
    return [*out, (None, "de", None, None, None, 1, None), ("", "es", 3, "", 0, 1, ""), out[0], out[-1], ("x" * 300_000, "de", 3, "a", 1, 1, "")]


@pytest.mark.parametrize(("n", "height"), [(1, 2), (150, 2), (150, 3), (300, 12)])
def test_manifest_matches_plain_tree(spark, n, height):
    given = rows(n)
    signed = merkle.manifest(spark.createDataFrame(given, SCHEMA), height=height)
    proved = signed.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof")))
    found = [tuple(r) for r in proved.collect()]
    assert sorted((r[:5] for r in found), key=repr) == expected(given)
    assert all(r[5] == r[3] for r in found)


def test_altered_document_leads_elsewhere(spark):
    """Only the document whose missing ``n_chars`` stays missing is unchanged."""
    docs = spark.createDataFrame(rows(40), SCHEMA)
    other = merkle.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text")).alias("other")
    found = merkle.manifest(docs, [other], height=2).select("doc_id", merkle.folded_root(F.col("other"), F.col("proof")) == F.col("root"))
    assert [r[0] for r in found.collect() if r[1]] == [None]


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fewest_missing_nodes():
    assert merkle.missing(np.array([2, 3, 5]), 7) == [(0, 4), (1, 0), (1, 3)]
    assert merkle.missing(np.arange(7), 7) == []
    assert merkle.missing(np.array([0]), 1) == []
