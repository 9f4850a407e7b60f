"""Statistics kept from a stream of updates equal those computed afresh, after any part of it."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pressroom.operators import updates
from pressroom.operators.values import data_values_clean
from pressroom.sources.catalog import Catalog
from pressroom.streaming import parts, statistics

from tests.conftest import _close, data_dir, spark_rows
from tests.test_jobs import split_files


def afresh(spark, clean, log, variables):
    """Statistics of the observations that are current after ``log``."""
    now = updates.current_values(updates.merge_updates(updates.stored_observations(clean), updates.checked_updates(log, variables))).filter("value is not null")
    return now.groupBy("variableId").agg(
        F.count("*").alias("nValues"), F.count_distinct("entityId").alias("nEntities"), F.min("year").alias("minYear"), F.max("year").alias("maxYear"),
        F.min("value").alias("minValue"), F.max("value").alias("maxValue"), F.avg("value").alias("meanValue"), F.stddev_samp("value").alias("stddevValue"),
    )


def same(a, b):
    rows = [{r[0]: r for r in spark_rows(df)[1]} for df in (a, b)]
    assert rows[0].keys() == rows[1].keys() and all(_close(r, rows[1][k]) for k, r in rows[0].items())


def test_any_part_of_the_stream_gives_current_statistics(spark, tmp_path):
    root, feed, store = data_dir("sf0.001"), tmp_path / "feed", str(tmp_path / "store")
    c = Catalog(spark, root)
    clean, log = data_values_clean(c.data_values, c.variables).cache(), pq.read_table(os.path.join(root, "value_updates.parquet"))
    files = split_files(log, tmp_path / "files", 4, "updates")
    feed.mkdir()
    for n, path in enumerate([files[2], files[0], files[3], files[1]]):  # late updates come after newer ones
        shutil.copy(path, feed / f"{n}.parquet")
        # every round stops and starts again from the saved progress
        statistics.maintain(statistics.update_stream(spark, str(feed), files_per_batch=1), clean, c.variables, store, f"{store}/checkpoint")
        same(statistics.read_statistics(spark, store), afresh(spark, clean, spark.read.parquet(str(feed)), c.variables))
    before = statistics.read_statistics(spark, store).cache()
    before.count()
    statistics.apply_batch(spark.read.parquet(str(feed)), c.variables, store, 5)  # all of it once more
    same(before, statistics.read_statistics(spark, store))
    failed = spark.read.parquet(f"{store}/quarantine").select("updateId", "reason").distinct()
    assert failed.count() == updates.checked_updates(c.value_updates, c.variables).filter("reason is not null").count() > 0


def test_withdrawn_values_leave_and_untouched_variables_stay(spark, tmp_path):
    store = str(tmp_path)
    clean = spark.createDataFrame([(1, 1, 2000, 5.0), (1, 70, 2001, 9.0), (2, 1, 2000, 3.0), (3, 1, 2000, None)], "variableId long, entityId long, year int, value double")
    variables = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    batch = lambda *rows: spark.createDataFrame(rows, "updateId long, variableId long, entityId long, year int, value string, at string").withColumn("loadedAt", F.to_timestamp_ntz("at")).drop("at")
    statistics.fill(clean, store)
    get = lambda: {r.variableId: (r.nValues, r.nEntities, r.minYear, r.maxValue, r.stddevValue) for r in statistics.read_statistics(spark, store).collect()}
    assert get() == {1: (2, 2, 2000, 9.0, 8**0.5), 2: (1, 1, 2000, 3.0, None)}
    statistics.apply_batch(batch((1, 1, 70, 2001, None, "2026-01-01 00:00:00")), variables, store, 1)
    assert get() == {1: (1, 1, 2000, 5.0, None), 2: (1, 1, 2000, 3.0, None)}
    assert len(parts.touched(spark.read.parquet(f"{store}/observations/version=1"))) == 1
    statistics.apply_batch(batch((2, 1, 1, 2000, None, "2026-01-02 00:00:00"), (3, 3, -5, 2000, "4", "2026-01-02 00:00:00"), (4, 2, 1, 2000, "x", "2026-01-02 00:00:00")), variables, store, 2)
    assert get() == {2: (1, 1, 2000, 3.0, None), 3: (1, 1, 2000, 4.0, None)}
