"""The log of value updates: applying it to stored observations, and charts it has left behind.

The stored table keeps one row per observation with the update that set it last, withdrawn ones
included.  Merging takes the later update of each key, so it doesn't matter in what order, how often or in
how many parts a log is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.values import KEY, checked_values


def checked_updates(updates: DataFrame, variables: DataFrame) -> DataFrame:
    """Each update once, with ``v`` (NULL withdraws the observation) and ``reason`` if it must not apply."""
    once = updates.dropDuplicates(["updateId"])
    return checked_values(once, variables, ("updateId", "loadedAt"), null_allowed=True)


def stored_observations(clean: DataFrame) -> DataFrame:
    """Clean values as a stored table that no update has touched yet."""
    none = [F.lit(None).cast("timestamp_ntz").alias("loadedAt"), F.lit(None).cast("bigint").alias("updateId")]
    return clean.select(*KEY, *none, F.lit(False).alias("withdrawn"), "value")


def merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` after the checked ``updates``: per key the row with the latest (loadedAt, updateId)."""
    fresh = updates.filter("reason is null").select(*KEY, "loadedAt", "updateId", F.col("v").isNull().alias("withdrawn"), F.col("v").alias("value"))
    rest = [c for c in stored.columns if c not in KEY]
    last = stored.unionByName(fresh).groupBy(*KEY).agg(F.max(F.struct("loadedAt", "updateId", "withdrawn", "value")).alias("last"))
    return last.select(*KEY, *[F.col(f"last.{c}").alias(c) for c in rest])


def current_values(stored: DataFrame) -> DataFrame:
    return stored.filter("not withdrawn").select(*KEY, "value", "loadedAt")


def chart_staleness(charts: DataFrame, dimensions: DataFrame, updates: DataFrame) -> DataFrame:
    """Charts that plot a variable with updates loaded after the chart was last edited.

    Updates come in loads of many rows, so they are counted per variable and load before the join.
    """
    loads = updates.select("updateId", "variableId", "loadedAt").distinct().groupBy("variableId", "loadedAt").agg(F.count(F.lit(1)).alias("n"))
    plotted = dimensions.select("chartId", "variableId").filter("variableId is not null").distinct()
    edited = charts.select(F.col("id").alias("chartId"), "title", "updatedAt")
    newer = edited.join(plotted, "chartId").join(loads, "variableId").filter("loadedAt > updatedAt")
    return newer.groupBy("chartId", "title", "updatedAt").agg(
        F.max("loadedAt").alias("lastLoadedAt"), F.count_distinct("variableId").alias("staleVariables"), F.sum("n").alias("newUpdates")
    )
