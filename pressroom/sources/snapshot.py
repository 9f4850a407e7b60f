"""Publishing read-only catalog snapshots with an all-or-nothing commit.

A snapshot is a folder ``<root>/versions/<version>/`` holding one Parquet dataset per relation.
The folder becomes visible to readers only when its ``_MANIFEST`` file exists, and the manifest is
written last, after every relation is complete.  Readers pick the newest version that has a
manifest, so they see the previous snapshot or the complete new one, never a mix.  Rewriting the
same version after a stop overwrites each relation and ends in the same snapshot.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_MANIFEST"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file through the cluster file system: to a temporary name, then rename."""
    p, fs = hadoop_fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str) -> list[tuple[str, int]]:
    """Write every relation of ``tables`` into a new version folder, then commit it.

    Returns (relation, rows) pairs.  A version that already has a manifest is left untouched and
    its recorded counts are returned, so re-running a finished publish changes nothing.
    """
    folder = version_path(root, version)
    done = read_text(spark, f"{folder}/{MANIFEST}")
    if done is not None:
        return [(r["relation"], r["nRows"]) for r in json.loads(done)["relations"]]
    counts = []
    for name, df in tables.items():
        target = f"{folder}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    manifest = {"version": version, "relations": [{"relation": n, "nRows": c} for n, c in counts]}
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest))
    return counts


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    p, fs = hadoop_fs(spark, f"{root.rstrip('/')}/versions")
    if not fs.exists(p):
        return None
    committed = []
    for status in fs.listStatus(p):
        path = status.getPath()
        if status.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, MANIFEST)):
            committed.append(path.getName())
    return version_path(root, max(committed)) if committed else None


def next_version(spark: SparkSession, root: str) -> str:
    """Name of the version after the newest committed one; a version left unfinished is written anew."""
    newest = latest_snapshot(spark, root)
    return f"{int(newest.rsplit('/', 1)[1]) + 1 if newest else 1:06d}"


def open_snapshot(spark: SparkSession, root: str, prefix: str = "") -> dict[str, DataFrame]:
    """Register every relation of the newest committed version as a temp view."""
    folder = latest_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    manifest = json.loads(read_text(spark, f"{folder}/{MANIFEST}"))
    frames = {}
    for r in manifest["relations"]:
        df = spark.read.parquet(f"{folder}/{r['relation']}.parquet")
        df.createOrReplaceTempView(prefix + r["relation"])
        frames[r["relation"]] = df
    return frames
