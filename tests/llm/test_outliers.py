"""Quality rules: counts against plain ones, and outliers planted in made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from fundlens.llm import outliers


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    rng = random.Random(4)
    texts = []
    for _ in range(600):
        sentences = [" ".join("".join(rng.choices("abcdéfgh", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 15))) for _ in range(rng.randint(3, 9))]
        texts.append(" ".join(s.capitalize() + "." for s in sentences))
    for k in range(0, 600, 6):
        texts[k] = texts[k].replace(" ", "&& ") if k % 12 else texts[k].upper()
    return texts


def test_counts_and_outliers(spark):
    texts = made_up_texts()
    rows = [(k, t, "x", [None, "s0", "s1"][k // 7 % 3], 0.0) for k, t in enumerate(texts)]
    line = "one two three four five six seven eight nine ten\n"
    odd = [None, "", " \n\t", "ß $ " * 30_000, line * 3 + "\n\n", line + "a\x1cb " + line, "single", " ".join(map(str, range(40)))]
    rows += [(1000 + k, t, None, "s9", 1.0) for k, t in enumerate(odd)] + [rows[1], (None, texts[1], "x", "s1", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, distance double")
    found = outliers.quality_rules(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for doc, text, *_ in rows:
        n = plain_counts(text)
        assert tuple(by_id[doc][c] for c in outliers.COUNTS) == n
        assert by_id[doc]["base_failed"] == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (by_id[doc]["base_failed"] and by_id[doc]["kept"])
    assert all(by_id[k]["kept"] == (k % 6 != 0) for k in range(600))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert outliers.quality_rules(docs).collect() == []


def test_chi_square_limit():
    assert abs(outliers.chi_square_limit(0.95, 4) - 9.488) < 0.05
