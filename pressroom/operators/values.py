"""Data values: validation and quarantine, cleaning, per-variable statistics and derived series.

``data_values`` is the largest table and its keys are skewed: one variable can hold a large share
of all rows.  Every aggregation here either groups by a key that includes entity and year, or uses
aggregates that combine partially before the shuffle, so no task ever holds a whole variable.
The exact medians rank ranges of distinct values instead of sorting a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions.numbers import with_parsed
from pressroom.operators.common import broadcast_if_small, cut_lineage, join_spread

KEY = ["variableId", "entityId", "year"]


def checked_values(data_values: DataFrame, variables: DataFrame, extra: tuple[str, ...] = (), null_allowed: bool = False) -> DataFrame:
    """data_values with ``reason`` (first failed check, NULL when the row passes) and ``v``.

    ``extra`` names more columns to keep; ``null_allowed`` lets rows without a value pass.
    """
    known = variables.select(F.col("id").alias("variableId"), F.lit(True).alias("known"))
    j = with_parsed(join_spread(data_values, known, "variableId", "left", "entityId", "year"))
    problem = F.nullif("problem", F.lit("null_value")) if null_allowed else F.col("problem")
    reason = F.coalesce(problem, F.when(F.col("known").isNull(), F.lit("unknown_variable")))
    return j.select(*KEY, *extra, "value", reason.alias("reason"), "v")


def data_values_quarantine(data_values: DataFrame, variables: DataFrame) -> DataFrame:
    return checked_values(data_values, variables).filter(F.col("reason").isNotNull()).select(*KEY, "value", "reason")


def data_values_clean(data_values: DataFrame, variables: DataFrame) -> DataFrame:
    """One row per observation key; conflicting repeats keep their count but lose the value.

    Values agree if the least is the greatest, so the distinct ones are counted only for readers of ``nDistinct``.
    """
    ok = checked_values(data_values, variables).filter(F.col("reason").isNull())
    g = ok.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("nRows"), F.count_distinct("v").alias("nDistinct"), F.min("v").alias("v1"), F.max("v").alias("v2")
    )
    return g.select(*KEY, "nRows", "nDistinct", F.when(F.col("v1") == F.col("v2"), F.col("v1")).alias("value"))


def counted_values(data_values: DataFrame) -> DataFrame:
    """Finite numeric values with exact repeats of (variable, entity, year, value) removed."""
    return with_parsed(data_values.select(*KEY, "value")).filter(F.col("v").isNotNull()).select(*KEY, "v").distinct()


def statistics() -> list[Column]:
    """Aggregates of counted values that make a row of variable statistics."""
    return [
        F.count(F.lit(1)).alias("nValues"),
        F.count_distinct("entityId").alias("nEntities"),
        F.min("year").alias("minYear"),
        F.max("year").alias("maxYear"),
        F.min("v").alias("minValue"),
        F.max("v").alias("maxValue"),
        F.avg("v").alias("meanValue"),
        F.stddev_samp("v").alias("stddevValue"),
    ]


def variable_statistics(data_values: DataFrame) -> DataFrame:
    return counted_values(data_values).groupBy("variableId").agg(*statistics())


def valued(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("value").isNotNull())


def latest_values(clean: DataFrame) -> DataFrame:
    """Most recent clean value per (variable, entity); conflicting years are skipped."""
    best = valued(clean).groupBy("variableId", "entityId").agg(F.max(F.struct("year", "value")).alias("b"))
    return best.select("variableId", "entityId", F.col("b.year").alias("year"), F.col("b.value").alias("value"))


def value_changes(clean: DataFrame) -> DataFrame:
    """Change against the previous available year, per (variable, entity).

    After cleaning there is one row per year in each (variable, entity) series, so a window over
    the series holds at most one row per distinct year.
    """
    w = Window.partitionBy("variableId", "entityId").orderBy("year")
    s = valued(clean).select(
        "variableId", "entityId", "year", "value",
        F.lag("year").over(w).alias("prevYear"), F.lag("value").over(w).alias("prevValue"),
    )
    change = F.col("value") - F.col("prevValue")
    return s.filter(F.col("prevYear").isNotNull()).select(
        "variableId", "entityId", "year", "value", "prevYear", "prevValue",
        change.alias("change"),
        F.when(F.col("prevValue") != 0, F.lit(100.0) * change / F.abs(F.col("prevValue"))).alias("pctChange"),
    )


def variable_year_coverage(clean: DataFrame) -> DataFrame:
    """Entities with a value per variable and year; a clean entity has one row a year, so rows are counted."""
    return valued(clean).groupBy("variableId", "year").agg(F.count("entityId").alias("nEntities"), F.sum("value").alias("sumValue"))


def entity_coverage(clean: DataFrame) -> DataFrame:
    return valued(clean).groupBy("entityId").agg(
        F.count_distinct("variableId").alias("nVariables"),
        F.count(F.lit(1)).alias("nValues"),
        F.min("year").alias("minYear"),
        F.max("year").alias("maxYear"),
    )


def distinct_entities_approx(data_values: DataFrame, log_buckets: int = 13) -> DataFrame:
    """Estimate of distinct entities per variable, by sketches that merge across tasks and stay small
    for variables with few entities."""
    rows = with_parsed(data_values.select("variableId", "entityId", "value")).filter(F.col("v").isNotNull())
    return rows.groupBy("variableId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entityId", log_buckets)).alias("approxEntities")
    )


def variable_quantiles_approx(data_values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and tail quantiles from mergeable quantile sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("v", [0.25, 0.5, 0.9, 0.99], accuracy)
    g = counted_values(data_values).groupBy("variableId").agg(F.count(F.lit(1)).alias("nValues"), q.alias("q"))
    return g.select("variableId", "nValues", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p90", "p99"])])


def variables_missing_statistics(variables: DataFrame, data_values: DataFrame, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Variables the statistics table leaves out: created at or after the cutoff, or without values."""
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    with_values = counted_values(data_values).select("variableId").distinct().withColumnRenamed("variableId", "id")
    early = variables.filter(F.col("createdAt") < cut).join(with_values, "id", "left_anti")
    late = variables.filter(~(F.col("createdAt") < cut) | F.col("createdAt").isNull())
    cols = ["id", "name", "datasetId", "createdAt"]
    return early.select(*cols, F.lit("no_values").alias("reason")).unionByName(
        late.select(*cols, F.lit("created_after_cutoff").alias("reason"))
    )


def exact_medians(values: DataFrame, key: str, col: str) -> DataFrame:
    """Exact median of ``col`` per ``key`` (mean of the two middle values for an even count).

    Equal values are counted first, and the distinct ones are dealt out in ranges.  Running counts over
    the ranges of a key tell which of them hold its middle ranks, and only those are ranked value by
    value.  So a task sees one range at most, however large or one-sided a group is.
    """
    counted = values.select(F.col(key).alias("k"), F.col(col).cast("double").alias("x")).groupBy("k", "x").agg(F.count(F.lit(1)).alias("n"))
    dealt = cut_lineage(counted.repartitionByRange("k", "x").withColumn("part", F.spark_partition_id()))
    so_far = Window.partitionBy("k").orderBy("part")
    parts = (
        dealt.groupBy("k", "part").agg(F.sum("n").alias("inPart"))
        .withColumn("before", F.sum("inPart").over(so_far) - F.col("inPart"))
        .withColumn("total", F.sum("inPart").over(Window.partitionBy("k")))
        .withColumn("lo", F.expr("(total - 1) div 2"))
        .withColumn("hi", F.expr("total div 2"))
        .filter("before <= hi and lo < before + inPart")
    )
    upto = F.sum("n").over(Window.partitionBy("k", "part").orderBy("x"))
    ranked = dealt.join(parts, ["k", "part"]).withColumn("end", F.col("before") + upto).withColumn("start", F.col("end") - F.col("n"))
    middle = ranked.filter("start <= hi and lo < end").groupBy("k").agg(((F.min("x") + F.max("x")) / 2).alias("median"))
    return middle.withColumnRenamed("k", key)


def value_outliers(clean: DataFrame, min_rows: int = 10, threshold: float = 5.0) -> DataFrame:
    """Values further than ``threshold`` median absolute deviations from their variable's median."""
    rows = valued(clean).select("variableId", "entityId", "year", "value").persist()
    sizes = rows.groupBy("variableId").agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") >= min_rows)
    eligible = rows.join(broadcast_if_small(sizes.select("variableId")), "variableId", "left_semi")
    med = exact_medians(eligible, "variableId", "value").persist()
    dev = eligible.join(broadcast_if_small(med), "variableId").withColumn("dev", F.abs(F.col("value") - F.col("median")))
    mad = exact_medians(dev, "variableId", "dev").withColumnRenamed("median", "mad").persist()
    scored = dev.join(broadcast_if_small(mad), "variableId").filter((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad")))
    return scored.select(
        "variableId", "entityId", "year", "value", "median", "mad", (F.col("dev") / F.col("mad")).alias("score")
    )
