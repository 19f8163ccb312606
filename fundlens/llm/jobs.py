"""One job per operator over the tables of a folder, each taking ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import labelled, language, leaks, licenses, lines, outliers, packing, passages, quality, simhash, toxicity

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_model(spark: SparkSession, root: str, most: int = 3000) -> toxicity.Model:
    """Trained on up to ``most`` labelled documents of each kind; every fourth fold is held out."""
    labels = _table(spark, root, "labels").where(labelled.fold(F.col("doc_id"), 4) != 2)
    return toxicity.train(*labelled.sample(_table(spark, root, "documents"), labels, "toxic", most))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document and whether training held it out."""
    scored = toxicity.score(_table(spark, root, "documents"), toxicity_model(spark, root))
    held_out = F.coalesce(labelled.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether training held it out (every fifth fold)."""
    docs, fold = _table(spark, root, "documents"), labelled.fold(F.col("doc_id"), 5)
    labels = _table(spark, root, "labels").where(fold != 0)
    scored = quality.score(docs, quality.train_on(docs, labels, "quality"))
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, radius=3)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that documents announce."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, words removed as repeats of an earlier one, and a digest of the rest."""
    kept = passages.drop_repeated_passages(_table(spark, root, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    return outliers.quality_rules(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item or an edited copy of one, with the item and its edits."""
    return leaks.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, sources mixed by their share of tokens.

    ``tokenizer`` is a tokenizer file; by default the one for lower-case words in the
    folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(_table(spark, root, "documents"), tokenizer, size=2048, end=1)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that nearly repeat another, and its line counts."""
    return lines.drop_repeated_lines(_table(spark, root, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, root: str, pieces: str | None = None) -> DataFrame:
    """Language of every document and whether training held it out (every fourth fold).

    ``pieces`` is a SentencePiece model file; by default the one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    docs, fold = _table(spark, root, "documents"), labelled.fold(F.col("doc_id"), 4)
    vocabulary = language.Vocabulary.load(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    found = language.predict(docs, language.train_on(docs.where(fold != 2), vocabulary))
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
