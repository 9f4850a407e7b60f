"""Corpus jobs: each applies one operator to a whole table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import article, decontaminate, language, mixing, packing, repeats, simhash, tokens, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that has seen three quarters of them at most.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out from training.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document.  ``vocabulary`` is the path of a SentencePiece model."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(_table(spark, folder, "documents"), tokens.piece_scores(path))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), max_bits=3, words_each=3)


def benchmark_contaminations(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    return decontaminate.contaminations(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids in mixed order, sources weighted by the square root of their size."""
    docs = _table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.power_shares(docs))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the spans kept and removed."""
    return repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near copies of every vector, within its label."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.98)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = _table(spark, folder, "pages").select("page_id", "url", article.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every token of every document goes in training sequences of 4096, with a checksum of each piece's ids.

    Sources keep their share of all tokens throughout.  Id 2 closes a document.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.packed(_table(spark, folder, "documents"), path, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
