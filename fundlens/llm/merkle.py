"""Merkle manifest: one root hash for a table of documents, and a proof for each of them.

Documents are the leaves of one binary tree per language, and the languages' roots the
leaves of a last tree. A document's proof lists the siblings on its way to the root, so
a single document can be checked against the root without the others.

Leaves are dealt to aligned blocks. A block hashes its own subtree, works out which nodes
outside it the proofs of its leaves share (the octopus multiproof: the fewest nodes that
lead from a set of leaves to the root), fetches each of them once, and expands the
documents' own proofs from both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.session import settled

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of the subtree that one task hashes: blocks of 4,096 leaves.
HEIGHT = 12
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_NODES = "tree string, block long, level int, index long, digest string"


def leaf(*values: Column) -> Column:
    """Hash of a row's values, each written as its UTF-8 byte count, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a leaf and the ``proof`` of :func:`manifest` lead to."""
    return F.aggregate(proof, digest, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Hash of a proof's siblings from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def depth(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def missing(places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """``(level, index)`` of the fewest nodes that lead from the leaves at ``places`` to the root."""
    wanted = []
    for level in range(depth(leaves)):
        beside = np.setdiff1d(places ^ 1, places)
        wanted += [(level, i) for i in beside[beside < leaves].tolist()]
        places, leaves = np.unique(places >> 1), -(-leaves // 2)
    return wanted


def subtree(digests: list[str], size: int, height: int) -> list[list[str]]:
    """``digests`` and the levels above them, up to ``height`` levels or the root.

    They are consecutive nodes, from a multiple of ``2 ** height`` on, of a level that has
    ``size`` nodes. A last node without a partner is hashed alone.
    """
    levels = [digests]
    while size > 1 and len(levels) <= height:
        digests = [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        levels.append(digests)
        size = -(-size // 2)
    return levels


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, their number within ``tree`` by ``doc_id``, then hash.

    Rows are sorted in ranges of bounded size and the ranges' sizes added up.
    """
    parts = max(int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(leaves.count() / 500_000))
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    ranges = settled(leaves.repartitionByRange(parts, "tree", *order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranges.withColumn("own", own).join(before, ["tree", "range"]).withColumn("place", F.col("before") + F.col("own") - 1).drop("range", "own", "before")


def _nodes(leaves: DataFrame, sizes: dict[str, int], height: int) -> DataFrame:
    """All nodes from the blocks' roots up, and with a null ``digest`` those that each block asks for."""

    def start(key: tuple, table: pa.Table) -> pa.Table:
        tree, block = (x.as_py() for x in key)
        table = table.sort_by("place")
        levels = subtree(table["leaf"].to_pylist(), sizes[tree], height)
        asked = missing(table["place"].to_numpy(), sizes[tree])
        rows = [(len(levels) - 1, block, levels[-1][0]), *((*at, None) for at in asked)]
        return _rows(tree, block, rows)

    def rise(key: tuple, table: pa.Table) -> pa.Table:
        tree, block = (x.as_py() for x in key)
        table = table.sort_by("index")
        level, first = table["level"][0].as_py(), table["index"][0].as_py()
        levels = subtree(table["digest"].to_pylist(), -(-sizes[tree] >> level), height)
        rows = [(level + k, (first >> k) + i, x) for k, nodes in enumerate(levels) if k for i, x in enumerate(nodes)]
        return _rows(tree, block, rows)

    made = settled(leaves.select("tree", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(start, _NODES))
    top, level = made, height
    while level < depth(max(sizes.values(), default=1)):
        reached = top.where((F.col("level") == level) & F.col("digest").isNotNull()).withColumn("block", F.shiftright("index", height))
        top = settled(reached.groupBy("tree", "block").applyInArrow(rise, _NODES))
        made, level = made.unionAll(top), level + height
    return made


def _rows(tree: str, block: int, rows: list[tuple[int, int, str | None]]) -> pa.Table:
    level, index, digest = zip(*rows, strict=True) if rows else ((), (), ())
    kinds = {"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "index": pa.int64(), "digest": pa.string()}
    columns = [[tree] * len(rows), [block] * len(rows), level, index, digest]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _proofs(places: np.ndarray, digests: list[str], fetched: dict[tuple[int, int], str], leaves: int, height: int, above: list[tuple[str, str]]) -> pa.Array:
    """The proofs of a block's leaves; ``above`` leads on from the tree's root."""
    first, pool = int(places[0]), [""]
    known: dict[tuple[int, int], int] = {}
    own = ((k, (first >> k) + i, x) for k, nodes in enumerate(subtree(digests, leaves, height)) for i, x in enumerate(nodes))
    for level, index, digest in (*own, *((*at, x) for at, x in fetched.items())):
        known[level, index] = len(pool)
        pool.append(digest)
    steps = depth(leaves)
    sides = np.zeros((len(places), steps + len(above), 2), np.int64)
    for level in range(steps):
        nodes, at = np.unique(places >> level, return_inverse=True)
        beside = np.array([known.get((level, i ^ 1), 0) for i in nodes.tolist()])[at]
        sides[np.arange(len(places)), level, 1 - (places >> level & 1)] = beside
    for k, pair in enumerate(above):
        sides[:, steps + k] = [len(pool), len(pool) + 1]
        pool += pair
    texts = pa.array(pool)
    pairs = pa.StructArray.from_arrays([texts.take(pa.array(sides[:, :, s].ravel())) for s in (0, 1)], ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * sides.shape[1], pa.int32()), pairs)


def manifest(docs: DataFrame, keep: Sequence[Column] = (), height: int = HEIGHT) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row of ``docs``.

    A leaf is the hash of :data:`FIELDS`. Within a language leaves stand by ``doc_id``;
    two neighbours make a node, a last one alone too, and one node is left, the language's
    ``subroot``. The subroots, by language with null first, make the ``root`` likewise.
    ``proof`` has the sibling on the ``left`` and on the ``right`` of every step, empty
    where there is none; :func:`folded_root` follows it.

    Nulls in any column are hashed as such, and null ids stand first. Rows that repeat an
    id stand by their hash, and equal rows have each a leaf. Other columns don't matter;
    those named in ``keep`` are handed through. An empty table gives no rows. The driver
    and every task hold one hash per language.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = settled(docs.select(tree.alias("tree"), "doc_id", leaf(*map(F.col, FIELDS)).alias("leaf"), *keep))
    kept = [f for f in leaves.schema if f.name != "tree"]
    sizes = {r["tree"]: r["count"] for r in leaves.groupBy("tree").count().collect()}
    placed = settled(_numbered(leaves).withColumn("block", F.shiftright("place", height)))
    nodes = _nodes(placed, sizes, height)

    firsts = nodes.where("index = 0 and digest is not null").select("tree", "level", "digest").collect()
    subroots = {r["tree"]: r["digest"] for r in firsts if r["level"] == depth(sizes[r["tree"]])}
    trees = sorted(subroots, key=str.encode)
    levels = subtree([subroots[t] for t in trees], len(trees), len(trees))
    above: dict[str, list[tuple[str, str]]] = {}
    for i, t in enumerate(trees):
        beside = [(k, (i >> k) ^ 1) for k in range(len(levels) - 1)]
        found = [levels[k][j] if j < len(levels[k]) else "" for k, j in beside]
        above[t] = [("", x) if j % 2 else (x, "") for (_, j), x in zip(beside, found, strict=True)]

    def expand(key: tuple, own: pa.Table, fetched: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        own = own.sort_by("place")
        outside = {(r["level"], r["index"]): r["digest"] for r in fetched.to_pylist()}
        proofs = _proofs(own["place"].to_numpy(), own["leaf"].to_pylist(), outside, sizes[tree], height, above[tree])
        roots = [pa.array([x] * len(own)) for x in (subroots[tree], levels[-1][0])]
        columns = [own[f.name] for f in kept]
        return pa.table([*columns, *roots, proofs], names=[*(f.name for f in kept), "subroot", "root", "proof"])

    asked = nodes.where("digest is null").drop("digest")
    fetched = asked.join(nodes.where("digest is not null").drop("block"), ["tree", "level", "index"])
    schema = T.StructType([*kept, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", PROOF)])
    return placed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema)
