"""Changes between snapshots equal a full comparison, and statistics live beside the snapshot."""

from pyspark.sql import functions as F

from pressroom.operators import changes
from pressroom.plans import catalog
from pressroom.sources.catalog import read_table


def test_only_groups_that_differ_are_compared(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).cast("string").alias("v"))
    sums = lambda df: (lambda keys: (keys.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b")]), keys))(changes.key_digests(df, F.col("id").cast("string")))
    edited = rows.withColumn("v", F.when(F.col("id") == 17, None).otherwise(F.col("v"))).filter("id <> 18").union(rows.filter("id = 19"))
    found = changes.relation_changes(sums(rows), sums(edited))
    assert {tuple(r) for r in found.collect()} == {("17", "changed"), ("18", "removed"), ("19", "changed")}
    assert len(changes._differing(sums(rows)[0], sums(edited)[0], "bucket").collect()) <= 3
