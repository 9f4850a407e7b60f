"""Batch-keyed sinks that make ``foreachBatch`` writes exactly-once.

Each micro-batch writes only into its own ``batch=<id>`` folder, replacing it whole.  Spark replays
an uncommitted batch with the same id and the same input after a restart, so a replay rewrites
the same folder with the same rows: nothing is lost and nothing is counted twice.  Readers read
only batches the stream has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.sources.snapshot import hadoop_fs


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def complete_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Paths of batch folders whose write finished (Spark's success marker is present)."""
    if not exists(spark, root):
        return []
    p, fs = hadoop_fs(spark, root)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if before is not None and int(name.split("=", 1)[1]) >= before:
            continue
        if fs.exists(jvm_path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().toString())
    return sorted(out)


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of the completely written batch folders under ``root`` (ids below ``before`` when
    given), with their ``batch`` id; None when there are none.  A folder still being written, or
    left half-written by a crash, is not read; its batch is replayed and rewritten on restart."""
    paths = complete_batches(spark, root, before)
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths)


def table_files(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """(folder, file pattern) to stream a table from, be it one file or a folder of part files."""
    path, fs = hadoop_fs(spark, f"{root.rstrip('/')}/{table}.parquet")
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return f"{root.rstrip('/')}/{table}.parquet", "*.parquet"
    return root, f"{table}.parquet"
