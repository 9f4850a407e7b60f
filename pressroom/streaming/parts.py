"""Keyed tables that streams rewrite part by part.

Rows are dealt out by a hash of their key to a fixed number of parts.  A micro-batch writes whole new
versions of the parts it touches, into its own ``version=<n>`` folder, and the table is the newest complete
version of every part.  So it holds one row per key without readers resolving anything, a batch costs what
it touches, and a replayed batch rewrites its own folder with the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.snapshot import hadoop_fs

PARTS = 64


def part_of(*key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int").alias("part")


def touched(rows: DataFrame) -> list[int]:
    """The parts that ``rows`` belong to; there are ``PARTS`` of them at most."""
    return sorted(r[0] for r in rows.select("part").distinct().collect())


def write_parts(rows: DataFrame, table: str, version: int) -> None:
    """Replace the parts in ``rows``, which has the column ``part`` and all rows of those parts."""
    rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{table}/version={version}")


def _newest(spark: SparkSession, table: str, before: int | None) -> dict[int, str]:
    """{part: folder of its newest complete version}."""
    path, fs = hadoop_fs(spark, table)
    if not fs.exists(path):
        return {}
    inside = spark._jvm.org.apache.hadoop.fs.Path
    number = lambda status: int(status.getPath().getName().split("=", 1)[1])
    versions = [s for s in fs.listStatus(path) if fs.exists(inside(s.getPath(), "_SUCCESS")) and (before is None or number(s) < before)]
    return {number(s): s.getPath().toString() for v in sorted(versions, key=number) for s in fs.listStatus(v.getPath()) if "=" in s.getPath().getName()}


def read_parts(spark: SparkSession, table: str, schema: str, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
    """The table as it is now, or as versions below ``before`` left it; ``parts`` reads only those."""
    newest = _newest(spark, table, before)
    wanted = [newest[p] for p in (newest if parts is None else parts) if p in newest]
    if not wanted:
        return spark.createDataFrame([], f"{schema}, part int")
    return spark.read.schema(f"{schema}, version int, part int").option("basePath", table).parquet(*wanted).drop("version")
