"""The current state of GDocs posts maintained from their revision rows read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.posts import CURRENT_COLUMNS
from pressroom.sources.catalog import SCHEMAS
from pressroom.streaming.parts import part_of, read_parts, touched, write_parts

STATE = "id string, revisionId string, slug string, title string, type string, published boolean, publishedAt timestamp_ntz, updatedAt timestamp_ntz"


def revision_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["posts_gdocs"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _newest(df: DataFrame) -> DataFrame:
    rest = [c for c in CURRENT_COLUMNS if c not in ("id", "updatedAt", "revisionId")]
    g = df.groupBy("id").agg(F.max(F.struct("updatedAt", "revisionId", *rest)).alias("r"))
    return g.select("id", *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def upsert_revisions(rows: DataFrame, batch_id: int, state_root: str) -> None:
    """Upsert the newest revision per id among ``rows`` into the current-state table, as this batch's version.

    Only the parts of the table that hold these ids are read and rewritten.  Older and repeated revisions
    change nothing.
    """
    fresh = _newest(rows).withColumn("part", part_of("id")).persist()
    parts = touched(fresh)
    if parts:
        write_parts(_newest(read_parts(rows.sparkSession, state_root, STATE, parts, before=batch_id).unionByName(fresh)).withColumn("part", part_of("id")), state_root, batch_id)
    fresh.unpersist()


def maintain_current(stream: DataFrame, state_root: str, checkpoint: str, once: bool = True):
    """Upsert each batch's newest revision per id into the current-state table.

    A revision older than (or equal to) a stored one is ignored, so late and repeated rows change
    nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_revisions(batch, batch_id, state_root)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
    return q


def read_current(spark: SparkSession, state_root: str) -> DataFrame:
    """The current-state table: one row per id."""
    return read_parts(spark, state_root, STATE).select(*CURRENT_COLUMNS)
