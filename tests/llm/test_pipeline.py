"""Every stage of the corpus pipeline on a small written folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

INSULT = "grobnick"  # made up for the test


def made_up_folder(spark, folder):
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeiklmnorst", k=rng.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {d: "\n".join(prose(12) for _ in range(6)) for d in range(300)}
    for d in range(0, 200, 4):
        texts[d] = texts[d].replace(" ", f" {INSULT} ", 1)
    item = prose(20)
    texts |= {301: texts[1], 302: texts[2] + " end", 303: prose(30) + " " + item + " " + prose(30), 304: None, 305: ""}
    docs = [(d, t, "xx", f"s{d % 3}", len(t or "")) for d, t in texts.items()] + [(None, prose(50), None, None, 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d, int(d % 4 == 0)) for d in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages(spark, scratch):
    made_up_folder(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/out/{number}")
        kept[name] = spark.read.parquet(f"{scratch}/out/{number}")
        if name != "packing":
            assert out.schema == docs.schema
            docs = kept[name]
    ids = {name: {r["doc_id"] for r in found.select("doc_id").collect()} for name, found in kept.items()}
    clean = {d for d in range(300) if d >= 200 or d % 4}
    assert ids["toxicity"] == clean | {301, 302, 303, 304, 305, None}
    assert ids["line dedup"] == ids["toxicity"]
    assert clean <= ids["near-dedup"]
    assert len(ids["near-dedup"] & {301, 302, 304, 305}) == 1  # their lines were repeats, so all four are empty
    assert ids["benchmark decontamination"] == ids["near-dedup"] - {303}
    assert ids["packing"] == ids["benchmark decontamination"]


def test_odd_tables(spark, scratch):
    """Columns named like the operators' own stay, only toxic labels teach nothing, and no rows give none."""
    made_up_folder(spark, scratch)
    spark.createDataFrame([(d, 1) for d in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/one/labels.parquet")
    spark.read.parquet(f"{scratch}/documents.parquet").write.parquet(f"{scratch}/one/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").drop("n_chars").selectExpr("*", "doc_id % 5 as n_lines", "'x' as score")
    kept = corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/one")
    assert kept.count() == docs.count()
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, scratch)
    assert lines.columns == docs.columns
    assert lines.where("n_lines != doc_id % 5").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).collect() == []


def test_run_packs_everything_kept(spark, scratch):
    made_up_folder(spark, scratch)
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 0
    assert packed.where("length > 2048").count() == 0
