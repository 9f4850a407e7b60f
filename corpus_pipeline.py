"""From raw documents to a training mixture, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the columns of
``documents``; the last one adds their place in the mixture.  Every stage is written to the shared work
folder and read again, so a lost executor costs one stage at most.  Stages treat rows that share a
doc_id as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import decontaminate, language, mixing, repeats, simhash
from pressroom.llm.shared import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised.  Those without a letter go, null texts included."""
    model = language.train(docs.select("text", "lang"))
    return docs.where(language.predict(model, F.col("text"))["accepted"])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near copies.  Those without an id stay."""
    groups = simhash.near_duplicates(docs, max_bits=3, words_each=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    cut = repeats.without_repeats(docs).where("text is null or trim(text) <> '' or size(removed) = 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    found = decontaminate.with_matches(docs.select(F.struct("*").alias("row"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("size(matches) = 0").select("row.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in mixed order, sources weighted by the square root of their size."""
    return mixing.mix(docs, mixing.power_shares(docs))


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs.orderBy("slot", "place")
