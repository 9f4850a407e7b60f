"""Substring index over post bodies: which posts contain which pieces of three characters.

A body that contains a term, or that matches a pattern, has every piece of the text that it must contain.
So a search looks its pieces up, and only the posts that have them all are read and checked.  The rows
found are those of ``search_posts`` and ``regex_search``, whatever the term or pattern.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import posts

KEY = ["gdocId", "wordpressId"]
#: Up to so many candidates are named in the filter of the scan, so that it skips all other bodies.
NAMED = 1000
#: Characters of the posts in one part of the index, about; their pieces are sorted in memory.
BLOCK_CHARACTERS = 4_000_000


def pieces(text: Column) -> Column:
    """Distinct runs of three code points of ``text``: every third one from each of three places."""
    each = [F.regexp_extract_all(F.substr(text, F.lit(at)), F.lit("(?s)..."), 0) for at in (1, 2, 3)]
    return F.array_distinct(F.concat(*each))


def substring_index(with_content: DataFrame) -> DataFrame:
    """One row for each distinct piece of each post's lower-cased markdown; short and NULL bodies have none."""
    return with_content.filter("markdown is not null").select(F.explode(pieces(F.lower("markdown"))).alias("piece"), *KEY)


def write_index(with_content: DataFrame, folder: str) -> DataFrame:
    """Write the index and the bodies that it leads to under ``folder``, and return the index as written.

    Both are sorted, so a scan with a filter reads few pages.  A part of the index covers a block of posts and
    is sorted by piece, so bodies travel between tasks, not their far more numerous pieces, and the few keys of
    a part take little room.
    """
    spark, bodies = with_content.sparkSession, with_content.select(*posts.UNIFIED_KEY, "markdown")
    bodies.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(f"{folder}/bodies.parquet")
    stored = spark.read.parquet(f"{folder}/bodies.parquet").filter("markdown is not null")
    blocks = 1 + (stored.agg(F.sum(F.length("markdown"))).first()[0] or 0) // BLOCK_CHARACTERS
    substring_index(stored.repartitionByRange(blocks, *KEY)).sortWithinPartitions("piece", *KEY).write.parquet(f"{folder}/pieces.parquet")
    return spark.read.parquet(f"{folder}/pieces.parquet")


def required_texts(pattern: str) -> list[str]:
    """Texts that every match of a Java regular expression contains, as far as its outermost level tells.

    Groups, classes and whatever may be left out end a text.  A pattern with alternatives, flags or
    unusual escapes requires nothing, so all bodies are checked for it.
    """
    found, run, depth, at = [], "", 0, 0

    def close(text: str) -> str:
        if depth == 0:
            found.append(text)
        return ""

    while at < len(pattern):
        c = pattern[at]
        after = pattern[at + 1 : at + 2]
        at += 1
        if c == "\\":
            at += 1
            if after.isalnum() and after not in "dDwWsSbBAzZhHvVRtnrf" or not after:
                return []
            run = close(run) if after.isalnum() else run + after
        elif c == "[":
            run, level = close(run), 1
            at += pattern.startswith("^", at)
            at += pattern.startswith("]", at)  # a bracket in the first place stands for itself
            while level:
                if at >= len(pattern):
                    return []
                level += {"[": 1, "]": -1}.get(pattern[at], 0)
                at += 2 if pattern[at] == "\\" else 1
        elif c == "(":
            if after == "?" and pattern[at + 1 : at + 2] not in (":", "=", "!", "<", ">"):
                return []
            run, depth = close(run), depth + 1
        elif c == ")":
            run, depth = "", depth - 1
        elif c == "|" and depth == 0:
            return []
        elif c in "?*{":
            run = close(run[:-1])
            at = pattern.find("}", at) + 1 or len(pattern) if c == "{" else at
        elif c in "+.^$|":
            run = close(run)
        elif c in "Σσς":  # lower-casing this letter depends on what stands behind it
            run = close(run)
        else:
            run += c
    close(run)
    return [text for text in found if len(text) > 2]


def candidates(index: DataFrame, texts: list[str]) -> DataFrame | None:
    """Keys of the posts that have all pieces of ``texts``, or None if those have no piece."""
    one = index.sparkSession.range(1)
    wanted = [r[0] for t in texts for r in one.select(F.explode(pieces(F.lower(F.lit(t))))).collect()]
    wanted = sorted(set(wanted))
    if not wanted:
        return None
    return index.filter(F.col("piece").isin(wanted)).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(wanted)).select(*KEY)


def candidate_bodies(spark: SparkSession, folder: str, texts: list[str]) -> DataFrame:
    """The stored posts that may contain all of ``texts``."""
    bodies = spark.read.parquet(f"{folder}/bodies.parquet")
    keys = candidates(spark.read.parquet(f"{folder}/pieces.parquet"), texts)
    if keys is None:
        return bodies
    named = keys.limit(NAMED + 1).collect()
    if len(named) <= NAMED:
        either = [F.col(k).isin([r[k] for r in named if r[k] is not None]) for k in KEY]
        return bodies.filter(reduce(Column.__or__, either))
    marked = keys.select(F.struct(*KEY).alias("k"))
    return bodies.withColumn("k", F.struct(*KEY)).join(marked, "k", "left_semi").drop("k")


def search(spark: SparkSession, folder: str, term: str) -> DataFrame:
    """``search_posts`` by way of the index in ``folder``."""
    return posts.search_posts(candidate_bodies(spark, folder, [term]), term)


def regex(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``regex_search`` by way of the index in ``folder``."""
    return posts.regex_search(candidate_bodies(spark, folder, required_texts(pattern)), pattern)
