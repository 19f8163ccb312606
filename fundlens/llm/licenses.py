"""License scan: which documents contain the notice of a known license.

Texts and notices are compared by their shingles of five words. A text is cut into windows
that overlap by half, and MinHash bands bring each window together with the notices that
share a part of it. What a notice and the text around such a window really have in common
decides. Everything is built from Spark's own column functions.

A notice of five shingles or more holds a whole window wherever it stands. A shorter one
may share every window with the words around it, so its shingles are also looked up one by
one. An unchanged notice is therefore always met.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
WINDOW = 4  # shingles
STEP = 2
BANDS = 12

#: License names and the notices that announce them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software"
        ' distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
        " of conditions and the following disclaimer.",
    ),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
]


def _with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles`` for ``text``: the hashes of its shingles, without case and punctuation."""
    words = F.transform(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE)
    shingles = F.transform(starts, lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(SHINGLE)]))
    whole = F.when(F.size("words") >= SHINGLE, shingles).otherwise(F.array().cast("array<bigint>"))
    return texts.withColumn("words", words).withColumn("shingles", whole).drop("text", "words")


def _windows(texts: DataFrame, step: int) -> DataFrame:
    """``texts`` with a row for every window's start ``at``, ``band`` and ``key``.

    Bands from :data:`BANDS` on hold the single shingles up to the next window's start.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(step))
    windows = texts.withColumn("at", F.explode(starts)).withColumn("band", F.explode(F.array(*map(F.lit, range(BANDS + step)))))
    shingles = [F.get("shingles", F.col("at") + k) for k in range(WINDOW)]
    lowest = F.least(*[F.when(s.isNotNull(), F.xxhash64(s, "band")) for s in shingles])
    single = F.get("shingles", F.col("at") + F.col("band") - BANDS)
    return windows.withColumn("key", F.when(F.col("band") < BANDS, lowest).when(single.isNotNull(), F.xxhash64(single, F.lit(BANDS))))


def notice_bands(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``key``, ``license`` and ``notice`` (its distinct shingles) of every notice's windows, and of a short one's shingles."""
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices]))
    texts = _with_shingles(spark.range(1).select(rows.alias("row")).select("row.license", "row.text"))
    windows = _windows(texts, 1).where((F.col("band") < BANDS) | (F.size("shingles") < WINDOW + STEP - 1))
    return windows.select("key", "license", F.array_distinct("shingles").alias("notice")).where("key is not null").distinct()


def _plain(notice: str) -> str:
    """A notice's words without case and punctuation, parted by single blanks."""
    return " ".join(re.findall(r"[^\W_]+", notice.lower()))


def _short_notices(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Where texts hold notices that are too short for a shingle, word for word."""
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    before = lambda notice: F.substring_index("plain", f" {notice} ", 1)
    place = lambda notice: F.when(F.contains("plain", F.lit(f" {notice} ")), F.size(F.split(before(notice), " ")) - 1)
    each = F.array(*[F.struct(F.lit(name).alias("license"), place(notice).alias("at")) for name, notice in notices])
    found = docs.select("doc_id", text.alias("plain")).select("doc_id", F.inline(each)).where("at is not null")
    return found.select("doc_id", "at", F.struct(F.lit(1.0).alias("share"), "license").alias("fit"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``share`` and ``word`` for every license that a document announces.

    ``share`` is the largest part of a notice's shingles found in one place, at least
    ``containment``; ``word`` is where a window first met it. Where several notices fit,
    the one with the largest share counts. Case and punctuation do not.

    A null or empty text has no license. Rows that repeat a ``doc_id`` are one document;
    so are all rows without one. Notices of fewer than five words must stand in the text
    unchanged; those without a word are left out. Other columns are ignored; an empty table
    gives no rows.
    """
    known = [(name, plain) for name, text in notices or NOTICES if (plain := _plain(text))]
    short = [(name, text) for name, text in known if len(text.split()) < SHINGLE]
    bands = F.broadcast(notice_bands(docs.sparkSession, known))  # as small as the list of notices
    near = _windows(_with_shingles(docs.select("doc_id", "text")), STEP).join(bands, "key")
    length = F.size("notice")
    around = F.slice("shingles", F.greatest(F.col("at") - length, F.lit(0)) + 1, 2 * length + WINDOW)
    share = F.size(F.array_intersect("notice", around)) / length
    # The share is filtered last: within the join it would end the code that Spark compiles
    # for all windows at once, and every window would carry a copy of its text.
    placed = near.select("doc_id", "at", F.struct(share.alias("share"), "license").alias("fit")).groupBy("doc_id", "at").agg(F.max("fit").alias("fit"))
    found = placed.where(F.col("fit.share") >= containment)
    if short:
        found = found.unionByName(_short_notices(docs, short))
    return found.groupBy("doc_id", "fit.license").agg(F.max("fit.share").alias("share"), F.min("at").cast("long").alias("word"))
