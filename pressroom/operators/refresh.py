"""Incremental refresh of the stored variable statistics table.

Each run aggregates the counted values once, to the statistics of every variable and a fingerprint of
its values (count and two XOR-folded hashes of the distinct observations).  Variables whose fingerprint
is unchanged keep their stored row; new and changed variables get their new one; variables without counted
values are dropped.  Only such rows of one variable each are joined, never the observations: a join by
variable would put all observations of the largest one in one task.  The result is
committed as a new version with a marker written last, so a stopped run leaves the previous
version in force and a rerun writes the same version again.  Unchanged input writes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.values import counted_values, statistics
from pressroom.sources.snapshot import MANIFEST, hadoop_fs, read_text, write_text

STAT_COLUMNS = ["variableId", "nValues", "nEntities", "minYear", "maxYear", "minValue", "maxValue", "meanValue", "stddevValue"]


def fingerprinted_statistics(data_values: DataFrame, covered: DataFrame | None = None) -> DataFrame:
    """``variable_statistics`` of variables with an id, and a fingerprint of what they were computed from."""
    now = counted_values(data_values).filter("variableId is not null").groupBy("variableId").agg(
        *statistics(),
        F.count(F.lit(1)).alias("fpCount"),
        F.bit_xor(F.xxhash64("entityId", "year", "v")).alias("fpA"),
        F.bit_xor(F.xxhash64(F.lit(1), "v", "year", "entityId")).alias("fpB"),
    )
    return now if covered is None else now.join(covered, "variableId", "left_semi")


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = hadoop_fs(spark, f"{root}/versions")
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if name.isdigit() and read_text(spark, f"{root}/versions/{name}/{MANIFEST}") is not None:
            out.append(int(name))
    return sorted(out)


def stored_statistics(spark: SparkSession, root: str) -> DataFrame | None:
    v = _versions(spark, root)
    return spark.read.parquet(f"{root}/versions/{v[-1]:08d}/statistics.parquet") if v else None


def refresh_statistics(spark: SparkSession, data_values: DataFrame, root: str, covered: DataFrame | None = None) -> DataFrame:
    """Bring the statistics table under ``root`` up to date with ``data_values``; return it.

    With ``covered`` (variableId) the table leaves out all other variables.
    """
    root = root.rstrip("/")
    now = fingerprinted_statistics(data_values, covered).cache()
    stored = stored_statistics(spark, root)
    if stored is None:
        table = now
    else:
        key = ["variableId", "fpCount", "fpA", "fpB"]
        fresh = now.join(stored.select(*key), key, "left_anti")
        dropped = stored.join(now.select("variableId"), "variableId", "left_anti")
        if fresh.limit(1).count() == 0 and dropped.limit(1).count() == 0:
            now.unpersist()
            return stored.select(*STAT_COLUMNS)
        table = stored.join(now.select(*key), key, "left_semi").unionByName(fresh.select(*stored.columns))
    versions = _versions(spark, root)
    version = f"{(versions[-1] + 1) if versions else 1:08d}"
    folder = f"{root}/versions/{version}"
    table.write.mode("overwrite").parquet(f"{folder}/statistics.parquet")
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps({"version": version}))
    now.unpersist()
    return spark.read.parquet(f"{folder}/statistics.parquet").select(*STAT_COLUMNS)
