"""Packing: every token once, full sequences, and shares near the target."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundlens.llm import packing
from fundlens.llm.tokens import encoder


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows():
    rng = random.Random(4)
    rows = []
    for d in range(400):
        text = " ".join("".join(rng.choices("aeioust", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 300)))
        rows.append((d, text, rng.choices(("web", "books", None), (6, 3, 1))[0]))
    return [*rows, (500, None, "web"), (501, "", "web"), (502, "long words " * 20_000, "books"), (0, rows[0][1], "web"), (None, "no number", "web")]


def check_pieces(rows, found, tokenizer, size):
    tok = Tokenizer.from_file(tokenizer)
    want = Counter()
    ids = defaultdict(list)
    for d, text, _ in rows:
        ids[d].append([*tok.encode(text or "", add_special_tokens=False).ids, 1])
        want[d] += len(ids[d][-1])
    got, sequences = Counter(), defaultdict(list)
    for p in found:
        assert p.length > 0
        got[p.doc_id] += p.length
        parts = [x[p.start : p.start + p.length] for x in ids[p.doc_id] if len(x) == p.doc_tokens]
        assert p.ids_crc32 in [zlib.crc32(np.array(x, "<u4").tobytes()) for x in parts]
        sequences[p.sequence_id].append((p.offset, p.length))
    assert got == want
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    return sequences


@pytest.mark.parametrize("task_tokens", [4_000_000, 5_000])
def test_every_token_once(spark, tokenizer, task_tokens):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, source string, start int")
    found = packing.pack(docs, tokenizer, size=512, least=32, task_tokens=task_tokens).collect()
    sequences = check_pieces(rows, found, tokenizer, 512)
    short = sum(sum(n for _, n in s) < 512 for s in sequences.values())
    assert short <= 1 if task_tokens > 1e6 else short < len(sequences) / 20


def test_sequences_follow_the_mixture():
    """With enough tokens in every queue each sequence is within one turn of the target."""
    queue = lambda n: packing._Queue([(0, 0, n, np.zeros(n, np.uint16))])
    queues = {"a": queue(100_000), "b": queue(100_000), "c": queue(100_000)}
    target, credit = {"a": 0.6, "b": 0.38, "c": 0.02}, defaultdict(float)
    shares, total = defaultdict(Counter), Counter()
    sizes = {s: q.left() for s, q in queues.items()}
    for piece in packing.fill(queues, credit, target, 1000, 100, finish=False):
        shares[piece[5]]["n"] += piece[2]
    assert all(x["n"] == 1000 for x in shares.values())
    for s, q in queues.items():
        total[s] = sizes[s] - q.left()
    for s, share in target.items():
        assert abs(total[s] / sum(total.values()) - share) < 0.005
        assert abs(credit[s]) <= 300


def test_words_encode_like_whole_texts(tokenizer):
    """Made-up texts with rare letters, marks, controls and special tokens' strings."""
    with open(tokenizer) as f:
        words = encoder(f.read())
    assert words.by_word
    rng = random.Random(9)
    letters = list("aAbB'sS.,;!?3 \t\n\r\x0b\x0c\x1c\x85éÉßİΣσ́  中文🙂|<>-_") + ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "Ως"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25)))
        got = np.frombuffer(words.encode(text, 1), words.kind).tolist()
        assert got == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(docs, tokenizer).collect() == []


def test_words_are_forgotten_once_all_texts_are_encoded(tokenizer):
    with open(tokenizer) as f:
        words = encoder(f.read())
    row = {"shard": 0, "doc_id": 1, "start": 0, "doc_tokens": 3, "source": "web", "tokens": words.encode("two words", 1), "credit": None}
    found = packing._pack_task(pa.Table.from_pylist([row]), words.kind, {"web": 1.0}, 2048, 128, 0, True)
    assert found["length"].to_pylist() == [3]
    assert encoder.cache_info().currsize == 0
