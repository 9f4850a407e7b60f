"""Full-text index over post bodies with BM25 weights, and ranked search in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import WORD_RE


def search_index(with_content: DataFrame) -> DataFrame:
    """One row per distinct word and post: how often it stands there and its BM25 weight.

    Documents per word are counted by an aggregate and joined back, so a word that is in every post is never
    gathered in one task.
    """
    key = ["gdocId", "wordpressId"]
    words = F.transform(F.regexp_extract_all("markdown", F.lit(WORD_RE), 0), F.lower)
    docs = with_content.select(*key, words.alias("words")).filter(F.size("words") > 0).select("*", F.size("words").alias("length"))
    counts = docs.select(*key, "length", F.explode("words").alias("term")).groupBy("term", *key, "length").agg(F.count(F.lit(1)).alias("occurrences"))
    corpus = docs.agg(F.count(F.lit(1)).alias("docs"), F.avg("length").alias("meanLength"))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("having"))
    weight = F.expr(
        "ln(1 + (docs - having + 0.5D) / (having + 0.5D)) * occurrences * 2.2D"
        " / (occurrences + 1.2D * (0.25D + 0.75D * length / meanLength))"
    )
    # The corpus measures are one row.
    return counts.join(spread, "term").join(F.broadcast(corpus)).select("term", *key, "occurrences", weight.alias("weight"))


def ranked_search(index: DataFrame, query: str, k: int = 20) -> DataFrame:
    """The ``k`` posts that score best for the words of ``query``: (gdocId, wordpressId, score)."""
    words = index.sparkSession.range(1).select(F.explode(F.regexp_extract_all(F.lit(query), F.lit(WORD_RE), 0)).alias("w"))
    terms = [r[0] for r in words.select(F.lower("w")).distinct().collect()]
    scores = index.filter(F.col("term").isin(terms)).groupBy("gdocId", "wordpressId").agg(F.sum("weight").alias("score"))
    return scores.orderBy(F.desc("score"), "gdocId", "wordpressId").limit(k)
