"""Streaming jobs over the page-view log.

A view may be delivered more than once, and its earliest delivery counts, in whatever order the
deliveries are read.  No batch reads all earlier ones: ingest appends what a batch brings and readers pick
each view's earliest delivery, while the counts keep that delivery in Spark's state store.  Late
events (event time far behind arrival) are kept and counted in their own day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.times import as_instant, floor_to, from_instant
from pressroom.functions.urls import site_path
from pressroom.operators.traffic import earliest_deliveries
from pressroom.sources.catalog import SCHEMAS
from pressroom.streaming.sinks import batch_path, read_batches, write_batch

VIEW_COLUMNS = ("viewId", "ts", "receivedAt", "url", "referrer", "visitorId", "country", "device", "userAgent")


def view_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The page-view files under ``source`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["pageviews"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True, mode: str = "append"):
    """Start a foreachBatch query; with ``once`` it drains the available input and stops,
    otherwise it keeps running and the query handle is returned."""
    w = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def ingest(stream: DataFrame, views_root: str, checkpoint: str, once: bool = True):
    """Append each batch's views to the views table, exactly once across restarts.

    ``read_views`` gives the table with one row per view."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(earliest_deliveries(batch, VIEW_COLUMNS).select(*VIEW_COLUMNS), views_root, batch_id)

    return _run(stream, handle, checkpoint, once)


def read_views(spark: SparkSession, views_root: str) -> DataFrame:
    """Every view once, as its earliest delivery."""
    df = read_batches(spark, views_root)
    if df is None:
        return spark.createDataFrame([], SCHEMAS["pageviews"])
    return earliest_deliveries(df, VIEW_COLUMNS).select(*VIEW_COLUMNS)


def _recounted(stream: DataFrame, period, count, views_root: str, counts_root: str, checkpoint: str, once: bool):
    """Keep counts per ``period``, a function of the event time, up to date as late and repeated deliveries arrive.

    The state holds each view's earliest delivery and all periods its deliveries named.  A batch stores
    the views it changed under each of these periods, with a path only where the view counts, and then
    counts anew only the periods it touched.  So a view that an earlier delivery moves to another
    period leaves the old one.  Rows are sorted by period, which lets Parquet skip the others.
    ``count`` aggregates (period, path, visitorId) rows, one per view.
    """
    first = F.min(F.struct("receivedAt", "ts", "url", "visitorId")).alias("d")
    changed = stream.groupBy("viewId").agg(first, F.collect_set(period("ts")).alias("periods"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("viewId", "d", F.explode("periods").alias("period"))
        rows = rows.select("viewId", "period", F.when(period("d.ts") == F.col("period"), site_path("d.url")).alias("path"), "d.visitorId")
        write_batch(rows.sortWithinPartitions("period"), views_root, batch_id)
        touched = spark.read.schema(rows.schema).parquet(batch_path(views_root, batch_id)).select("period").distinct()
        # As text, the bounds do not depend on the session's time zone.
        low, high = (F.lit(x).cast(rows.schema["period"].dataType) for x in touched.agg(F.min("period").cast("string"), F.max("period").cast("string")).first())
        stored = read_batches(spark, views_root, before=batch_id + 1).filter(F.col("period").between(low, high))
        latest = F.max_by(F.struct("path", "visitorId"), "batch").alias("v")
        views = stored.join(touched, "period", "left_semi").groupBy("period", "viewId").agg(latest).select("period", "v.*")
        counts = count(views.filter(F.col("path").isNotNull()))
        write_batch(counts.unionByName(touched, allowMissingColumns=True), counts_root, batch_id)

    return _run(changed, handle, checkpoint, once, "update")


def _read_counts(spark: SparkSession, counts_root: str, schema: str) -> DataFrame:
    """The rows that the latest batch to touch each period wrote for it."""
    df = read_batches(spark, counts_root)
    if df is None:
        return spark.createDataFrame([], schema)
    latest = df.groupBy("period").agg(F.max("batch").alias("batch"))
    return df.join(latest, ["period", "batch"]).filter(F.col("views").isNotNull())


def daily_counts(stream: DataFrame, views_root: str, daily_root: str, checkpoint: str, once: bool = True):
    """Views and distinct visitors per (event day, site path), updated as late events arrive."""
    def count(views: DataFrame) -> DataFrame:
        return views.groupBy("period", "path").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))

    return _recounted(stream, F.to_date, count, views_root, daily_root, checkpoint, once)


def read_daily(spark: SparkSession, daily_root: str) -> DataFrame:
    df = _read_counts(spark, daily_root, "period date, path string, views bigint, visitors bigint")
    return df.select(F.col("period").alias("day"), "path", "views", "visitors")


def page_kind(path: Column) -> Column:
    return F.when(path == "", "home").when(path.startswith("grapher/"), "chart").otherwise("page")


def hourly_counts(stream: DataFrame, views_root: str, hourly_root: str, checkpoint: str, once: bool = True):
    """Views per (event hour, page kind), updated as late events arrive."""
    def count(views: DataFrame) -> DataFrame:
        return views.groupBy("period", page_kind(F.col("path")).alias("kind")).agg(F.count(F.lit(1)).alias("views"))

    return _recounted(stream, lambda ts: floor_to(ts, 3600), count, views_root, hourly_root, checkpoint, once)


def read_hourly(spark: SparkSession, hourly_root: str) -> DataFrame:
    df = _read_counts(spark, hourly_root, "period timestamp_ntz, kind string, views bigint")
    return df.select(F.col("period").alias("windowStart"), (F.col("period") + F.expr("INTERVAL 1 HOUR")).alias("windowEnd"), "kind", "views")


def watermarked_hourly(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "1 hour", once: bool = True):
    """Hourly views per site path with a lateness limit: events more than ``lateness`` behind the
    latest event time are dropped, and each window is written once, when the watermark passes it.
    Deduplication by viewId is bounded by the same watermark, so state stays small."""
    v = (
        stream.withColumn("eventTime", as_instant("ts"))
        .withWatermark("eventTime", lateness)
        .dropDuplicatesWithinWatermark(["viewId"])
        .withColumn("path", site_path(F.col("url")))
        .filter(F.col("path").isNotNull())
    )
    counts = v.groupBy(F.window("eventTime", "1 hour"), "path").agg(F.count(F.lit(1)).alias("views"))
    out = counts.select(
        from_instant(F.col("window.start")).alias("windowStart"), from_instant(F.col("window.end")).alias("windowEnd"), "path", "views"
    )
    w = out.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        q.awaitTermination()
    return q
