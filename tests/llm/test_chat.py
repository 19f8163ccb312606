"""Chat formatting: exact round trips, loss flags and role order."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fundlens.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    """Made-up chats of markers, backslashes and odd roles come back exactly."""
    rng = random.Random(8)
    bits = ["\\", "### ", "#", "##", "</turn>", "</turn>\n", "<", "/turn>", "\\\\", ": ", "user", "é🙂", " ", "\n", "<\\/turn>", "#\\## "]
    chats = {}
    for c in range(300):
        roles = rng.choice((["user", "assistant"], ["system", "user", "assistant", "user", "assistant"], ["assistant"], ["a: ### ", ""]))
        chats[c] = [(r, "".join(rng.choices(bits, k=rng.randint(0, 9)))) for r in roles]
    chats[400] = [("user", "long " * 50_000), ("assistant", "")]
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = made.select("conv_id", "valid", "segments", chat.read_turns(chat.joined(F.col("segments"))).alias("turns")).collect()
    digests = {r.conv_id: r for r in chat.summarize_chats(made).collect()}
    assert len(read) == len(digests) == len(chats)
    for r in read:
        turns = chats[r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.valid == ([t[0] for t in turns] in (["user", "assistant"], ["system", "user", "assistant", "user", "assistant"]))
        trained = "".join(t for role, t in turns if role == "assistant")
        d = digests[r.conv_id]
        assert (d.n_turns, d.loss_chars, d.loss_sha256) == (len(turns), len(trained), sha(trained))
        assert d.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert d.formatted_chars == sum(len(s.text) for s in r.segments)


def test_role_order(spark):
    """Orders that the template allows, and made-up ones that it does not."""
    orders = {
        1: (["user", "assistant"], True),
        2: (["system", "user", "assistant"], True),
        3: (["user"], False),
        4: (["assistant", "user", "assistant"], False),
        5: (["user", "user", "assistant"], False),
        6: (["user", "assistant", "system", "user", "assistant"], False),
        7: (["user", "tool", "assistant"], False),
    }
    rows = [(c, i, r, "x") for c, (roles, _) in orders.items() for i, r in enumerate(roles)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: r.valid for r in found} == {c: ok for c, (_, ok) in orders.items()}


def test_nulls_ties_and_clashing_columns(spark):
    rows = [(1, 0, None, "a", 5), (1, 0, "user", None, 6), (1, None, "user", "first", 7), (None, 0, "user", "x", 8), (1, 0, "user", None, 6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments int")
    made = chat.format_chats(turns)
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in made.select("conv_id", chat.read_turns(chat.joined(F.col("segments"))).alias("turns")).collect()}
    assert found == {1: [("user", "first"), ("", "a"), ("user", ""), ("user", "")], None: [("user", "x")]}
    assert chat.format_chats(turns.limit(0)).collect() == []
