"""What changed between two published snapshots, found from digests instead of the rows themselves.

Rows of a relation are digested once per version and summed up by key, and keys by group.  The sums of a
version are stored beside it.  Two versions are compared group by group first; only the keys of groups that
differ are read and compared, and no row is ever joined to another.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.snapshot import MANIFEST, read_text
from pressroom.streaming.sinks import exists

#: Groups of keys in a relation.
GROUPS = 1024
_SUMS = ["n", "a", "b"]


def key_digests(rows: DataFrame, key: Column) -> DataFrame:
    """(bucket, rowKey, n, a, b): number of rows under each key and the sums of two 64-bit digests of them.

    Equal sums mean equal rows in any order, repeats counted.  A NULL has a digest of its own.
    """
    cells = [c for name in rows.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    total = lambda h: F.sum(h.cast("decimal(20,0)"))
    sums = rows.groupBy(key.alias("rowKey")).agg(F.count(F.lit(1)).alias("n"), total(F.xxhash64(*cells)).alias("a"), total(F.xxhash64(F.lit("b"), *cells)).alias("b"))
    return sums.withColumn("bucket", F.pmod(F.xxhash64("rowKey"), F.lit(GROUPS)))


def _digests(spark: SparkSession, folder: str, relation: str, key: Column) -> tuple[DataFrame, DataFrame]:
    """Sums by group and by key of a relation of the version in ``folder``; they are stored on first use."""
    path = f"{folder}/digests/{relation}"
    if not exists(spark, f"{path}/groups.parquet/_SUCCESS"):
        keys = key_digests(spark.read.parquet(f"{folder}/{relation}.parquet"), key)
        keys.repartitionByRange("bucket").sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{path}/keys.parquet")
        groups = spark.read.parquet(f"{path}/keys.parquet").groupBy("bucket").agg(*[F.sum(c).alias(c) for c in _SUMS])
        groups.coalesce(1).write.mode("overwrite").parquet(f"{path}/groups.parquet")
    return spark.read.parquet(f"{path}/groups.parquet"), spark.read.parquet(f"{path}/keys.parquet")


def _differing(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change) where the sums of both sides differ."""
    sides = [df.select(F.col(key), F.struct(*_SUMS).alias(side)) for df, side in ((old, "was"), (new, "now"))]
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return sides[0].join(sides[1], key, "full").filter("not (was <=> now)").select(key, change.alias("change"))


def relation_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(rowKey, change) between two versions of a relation, given their sums by group and by key."""
    groups = [r[0] for r in _differing(old[0], new[0], "bucket").collect()]  # GROUPS of them at most
    inside = F.col("bucket").isin(groups)
    return _differing(old[1].filter(inside), new[1].filter(inside), "rowKey")


def snapshot_changes(spark: SparkSession, old: str, new: str, key: Callable[[str], Column]) -> DataFrame:
    """(relation, rowKey, change) between the versions in the folders ``old`` and ``new``.

    ``key`` gives the key of a relation's rows.  ``change`` is added, removed or changed.
    """
    names = sorted({r["relation"] for folder in (old, new) for r in json.loads(read_text(spark, f"{folder}/{MANIFEST}"))["relations"]})
    found = [relation_changes(*[_digests(spark, folder, name, key(name)) for folder in (old, new)]).select(F.lit(name).alias("relation"), "rowKey", "change") for name in names]
    return reduce(DataFrame.unionByName, found)
