"""Browsing a large table under filters: totals, facet counts and any page, by bitmaps of row ids.

The facet index has a bitmap of ids for each value of each facet column, cut in buckets of 32,768 ids.  Rows
that match a filter are bitmaps too, so a selection is an AND, and totals and facet counts are counts of
bits.  The counts per bucket also tell where a page begins, so a page reads the rows of its own buckets and none
of those before it.  Ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.operators.charts import FACET_K

#: Ids that share a bitmap.
BUCKET = 32_768


def facet_index(rows: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """(facet, value, bucket, ids) for every non-NULL value of ``columns``; values are text."""
    long = rows.select(F.col(key).alias("key"), *[F.col(c).cast("string").alias(c) for c in columns]).unpivot("key", columns, "facet", "value")
    return long.filter("value is not null").groupBy("facet", "value", F.bitmap_bucket_number("key").alias("bucket")).agg(_bits("key").alias("ids"))


def _bits(key: str) -> Column:
    return F.bitmap_construct_agg(F.bitmap_bit_position(key))


def matching(rows: DataFrame, key: str = "id") -> DataFrame:
    """(bucket, ids) of the rows given."""
    return rows.groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(_bits(key).alias("ids"))


def narrowed(matches: DataFrame, index: DataFrame, selected: dict[str, str]) -> DataFrame:
    """``matches`` that also have the selected value in each facet of ``selected``."""
    if not selected:
        return matches
    pairs = [(F.col("facet") == facet) & (F.col("value") == str(value)) for facet, value in selected.items()]
    either = pairs[0]
    for pair in pairs[1:]:
        either = either | pair
    both = matches.unionByName(index.filter(either).select("bucket", "ids")).groupBy("bucket")
    return both.agg(F.bitmap_and_agg("ids").alias("ids"), F.count("*").alias("n")).filter(F.col("n") == 1 + len(pairs)).drop("n")


def facets(matches: DataFrame, index: DataFrame, k: int = FACET_K) -> DataFrame:
    """The ``k`` commonest values of each facet among ``matches``: (facet, value, n, rank)."""
    met = index.join(matches.withColumnRenamed("ids", "matched"), "bucket").select("facet", "value", "bucket", F.explode(F.array("ids", "matched")).alias("ids"))
    counts = met.groupBy("facet", "value", "bucket").agg(F.bitmap_count(F.bitmap_and_agg("ids")).alias("n")).groupBy("facet", "value").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("facet").orderBy(F.desc("n"), "value"))
    return counts.filter("n > 0").withColumn("rank", rank).filter(F.col("rank") <= k)


def page(rows: DataFrame, matches: DataFrame, size: int, number: int, key: str = "id") -> DataFrame:
    """Page ``number``, from 1, of ``rows`` by descending key, with their ``position`` among all.

    ``matches`` are the bitmaps of ``rows``.
    """
    first, last = size * (number - 1), size * number
    # One row for each bucket of ids: the window is a few thousandths of a percent of the table.
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = matches.select("bucket", F.bitmap_count("ids").alias("n")).withColumn("before", before).filter((F.col("before") < last) & (F.col("before") + F.col("n") > first))
    ends = buckets.agg(F.min("bucket"), F.max("bucket")).first()
    low, high = (0, -2) if ends[0] is None else ends
    near = rows.filter(F.col(key).between((low - 2) * BUCKET, (high + 1) * BUCKET))  # reaches the scan
    place = F.col("before") + F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc(key)))
    found = near.withColumn("bucket", F.bitmap_bucket_number(key)).join(buckets.drop("n"), "bucket").withColumn("position", place)
    return found.filter((F.col("position") > first) & (F.col("position") <= last)).drop("bucket", "before")


def explore(rows: DataFrame, filtered: DataFrame, index: DataFrame, selected: dict[str, str], label: str, size: int, number: int) -> DataFrame:
    """Total, one page and facet counts of the ``filtered`` rows that have the ``selected`` facet values.

    ``rows`` is the whole table and ``index`` its facet index.  Returns (part, facet, position, value, label, n),
    in which ``part`` is total, row or facet.
    """
    matches = narrowed(matching(filtered), index, selected)
    for facet, value in selected.items():
        rows = rows.filter(F.col(facet).cast("string") == str(value))
    shown = page(rows.join(filtered.select("id"), "id", "left_semi"), matches, size, number)
    text = lambda v: F.lit(v).cast("string")
    total = matches.agg(F.coalesce(F.sum(F.bitmap_count("ids")), F.lit(0)).alias("n"))
    return (
        total.select(F.lit("total").alias("part"), text(None).alias("facet"), F.lit(1).cast("long").alias("position"), text(None).alias("value"), text(None).alias("label"), "n")
        .union(shown.select(F.lit("row"), text(None), "position", F.col("id").cast("string"), label, F.lit(None).cast("long")))
        .union(facets(matches, index).select(F.lit("facet"), "facet", F.col("rank").cast("long"), "value", text(None), "n"))
    )
