"""Statistics of every variable, kept current while value updates arrive.

Three tables are kept: the observations, the measures of each variable over each range of entities, and the
statistics that follow from those.  A batch of updates rewrites the observations of the ranges it
touches, measures just those anew, and merges measures for the variables concerned.  Least and greatest
values stay right when they are revised or withdrawn, and a variable with very many rows costs no more
than the ranges that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import updates
from pressroom.sources.catalog import SCHEMAS
from pressroom.streaming.parts import part_of, read_parts, touched, write_parts
from pressroom.streaming.sinks import exists, write_batch

#: Entities in a range.
RANGE = 64
OBSERVATIONS = "variableId long, entityId long, year int, loadedAt timestamp_ntz, updateId long, withdrawn boolean, value double"
MEASURES = "variableId long, range long, nValues long, nEntities long, minYear int, maxYear int, minValue double, maxValue double, meanValue double, squares double"
STATISTICS = "variableId long, nValues long, nEntities long, minYear int, maxYear int, minValue double, maxValue double, meanValue double, stddevValue double"


def _range() -> Column:
    return F.floor(F.col("entityId") / RANGE).alias("range")


def _by_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", part_of("variableId", _range()))


def _by_variable(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", part_of("variableId"))


def measures(observations: DataFrame) -> DataFrame:
    """Measures of each variable and range of entities; a range whose values were all withdrawn has none.

    ``squares`` is the sum of squared deviations from the range's own mean, which can be merged.
    """
    valued = lambda c: F.when(F.col("value").isNotNull(), F.col(c))
    return observations.groupBy("variableId", _range()).agg(
        F.count("value").alias("nValues"),
        F.count_distinct(valued("entityId")).alias("nEntities"),
        F.min(valued("year")).alias("minYear"),
        F.max(valued("year")).alias("maxYear"),
        F.min("value").alias("minValue"),
        F.max("value").alias("maxValue"),
        F.avg("value").alias("meanValue"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
    )


def merged(ranges: DataFrame) -> DataFrame:
    """Statistics of each variable from the measures of its ranges; ``nValues`` is 0 if all values are gone."""
    mean = F.try_divide(F.sum(F.col("nValues") * F.col("meanValue")), F.sum("nValues"))
    apart = F.col("squares") + F.col("nValues") * F.pow(F.col("meanValue") - F.col("mean"), 2)
    return ranges.join(ranges.groupBy("variableId").agg(mean.alias("mean")), "variableId").groupBy("variableId").agg(
        F.sum("nValues").alias("nValues"),
        F.sum("nEntities").alias("nEntities"),
        F.min("minYear").alias("minYear"),
        F.max("maxYear").alias("maxYear"),
        F.min("minValue").alias("minValue"),
        F.max("maxValue").alias("maxValue"),
        F.first("mean").alias("meanValue"),
        F.when(F.sum("nValues") > 1, F.sqrt(F.sum(apart) / (F.sum("nValues") - 1))).alias("stddevValue"),
    )


def fill(clean: DataFrame, store: str) -> None:
    """Fill a new ``store`` from clean data values, as version 0 of its tables."""
    spark = clean.sparkSession
    write_parts(_by_range(updates.stored_observations(clean)), f"{store}/observations", 0)
    write_parts(_by_variable(measures(read_parts(spark, f"{store}/observations", OBSERVATIONS))), f"{store}/measures", 0)
    write_parts(_by_variable(merged(read_parts(spark, f"{store}/measures", MEASURES))), f"{store}/statistics", 0)


def apply_batch(rows: DataFrame, variables: DataFrame, store: str, version: int) -> None:
    """Bring all tables up to date with a batch of the update log, as ``version`` of the parts it touches."""
    spark, table = rows.sparkSession, lambda name: f"{store}/{name}"
    checked = updates.checked_updates(rows, variables).persist()
    write_batch(checked.filter("reason is not null").drop("v"), table("quarantine"), version)
    changed = checked.filter("reason is null").select("variableId", _range(), part_of("variableId", _range()).alias("rangePart"), part_of("variableId")).distinct().persist()
    ranges, parts = touched(changed.select(F.col("rangePart").alias("part"))), touched(changed)
    if parts:
        stored = read_parts(spark, table("observations"), OBSERVATIONS, ranges, version).drop("part")
        write_parts(_by_range(updates.merge_updates(stored, checked)), table("observations"), version)
        key = ["variableId", "range"]
        current = read_parts(spark, table("observations"), OBSERVATIONS, ranges, version + 1).withColumn("range", _range())
        anew = measures(current.join(changed, key, "left_semi"))
        others = read_parts(spark, table("measures"), MEASURES, parts, version).drop("part").join(changed, key, "left_anti")
        write_parts(_by_variable(others.unionByName(anew)), table("measures"), version)
        write_parts(_by_variable(merged(read_parts(spark, table("measures"), MEASURES, parts, version + 1))), table("statistics"), version)
    changed.unpersist()
    checked.unpersist()


def read_statistics(spark: SparkSession, store: str) -> DataFrame:
    """The statistics table: one row for each variable that has a value now."""
    return read_parts(spark, f"{store}/statistics", STATISTICS).filter("nValues > 0").drop("part")


def update_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["value_updates"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def maintain(stream: DataFrame, clean: DataFrame, variables: DataFrame, store: str, checkpoint: str, once: bool = True):
    """Apply each batch of the update log to ``store``, which is filled from ``clean`` if it is new.

    Late and repeated updates change nothing, since the latest update of an observation counts whenever it
    comes.  Updates that fail a check are stored under ``quarantine`` with the reason.
    """
    if not exists(clean.sparkSession, f"{store}/statistics/version=0/_SUCCESS"):
        fill(clean, store)
    writer = stream.writeStream.foreachBatch(lambda rows, batch: apply_batch(rows, variables, store, batch + 1)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query
