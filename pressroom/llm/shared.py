"""Helpers that several corpus operators share: lineage cuts, connected components and running totals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pressroom.session import new_work_dir, work_root

#: Letters of scripts that put no blanks between words, for a character class: Thai to Burmese, Khmer, kana, ideographs.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps reread it instead of redoing it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as links (a, b) of 64-bit ids.

    Returns (node, component) for every linked node, component being the least id it reaches.
    Rounds alternate two rewrites: each node hands its larger neighbours to its least neighbour,
    then each node hands its smaller neighbours to the least of them.  Links only ever shrink
    towards stars around the least ids, so a round needs no more room than the input, and a hub
    is never gathered in one task: minima are partial aggregates and the joins can be split.
    The loop ends when a round changes nothing.  Null ends and self-links are ignored.
    """
    edges = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(small.union(least.select("u", "m")).distinct())
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a compressed table in the shared work folder, for intermediate results of many rows."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _summed(amount: str):
    def run(batches):
        total = 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(amounts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - amounts)], names=[*batch.schema.names, "behind"])
            total = ends[-1] if len(ends) else total

    return run


def running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``behind``: the sum of the long column ``amount`` over all rows before, in order, nulls first.

    Rows are dealt out in ranges of ``order`` and summed up range by range, so neither the whole nor a
    group of it is sorted in one task.  Rows equal in ``order`` take any order among themselves; the
    result is stored, so it stays the same.
    """
    sums = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_summed(amount), StructType([*rows.schema, StructField("behind", LongType())]))
    ranges = stored(sums.withColumn("range", F.spark_partition_id()), "running-totals")
    # One row for each range, whatever the size of the table.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum(amount).alias("size")).select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("range_start"))
    return ranges.join(F.broadcast(starts), "range").withColumn("behind", F.col("behind") + F.col("range_start")).drop("range", "range_start")
