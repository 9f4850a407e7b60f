"""Streaming jobs run to completion over the catalog folder, each in a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators.values import data_values_clean
from pressroom.session import new_work_dir
from pressroom.sources.catalog import Catalog
from pressroom.streaming import gdocs, pageviews, statistics
from pressroom.streaming.sinks import table_files


def pageviews_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "pageviews_ingest")
    pageviews.ingest(pageviews.view_stream(spark, *table_files(spark, root, "pageviews")), f"{work}/views", f"{work}/checkpoint")
    return pageviews.read_views(spark, f"{work}/views")


def pageviews_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "pageviews_daily")
    pageviews.daily_counts(pageviews.view_stream(spark, *table_files(spark, root, "pageviews")), f"{work}/views", f"{work}/daily", f"{work}/checkpoint")
    return pageviews.read_daily(spark, f"{work}/daily")


def pageviews_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "pageviews_hourly")
    pageviews.hourly_counts(pageviews.view_stream(spark, *table_files(spark, root, "pageviews")), f"{work}/views", f"{work}/hourly", f"{work}/checkpoint")
    return pageviews.read_hourly(spark, f"{work}/hourly")


def pageviews_watermarked_hourly(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "pageviews_watermarked")
    pageviews.watermarked_hourly(pageviews.view_stream(spark, *table_files(spark, root, "pageviews")), f"{work}/hourly", f"{work}/checkpoint")
    return spark.read.schema("windowStart timestamp_ntz, windowEnd timestamp_ntz, path string, views bigint").parquet(f"{work}/hourly")


def gdocs_revision_stream(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "gdocs_current")
    gdocs.maintain_current(gdocs.revision_stream(spark, *table_files(spark, root, "posts_gdocs")), f"{work}/state", f"{work}/checkpoint")
    return gdocs.read_current(spark, f"{work}/state")


def variable_statistics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every variable after the whole update log has come in as a stream."""
    c, work = Catalog(spark, root), new_work_dir(spark, "variable_statistics_stream")
    stream = statistics.update_stream(spark, *table_files(spark, root, "value_updates"))
    statistics.maintain(stream, data_values_clean(c.data_values, c.variables), c.variables, work, f"{work}/checkpoint")
    return statistics.read_statistics(spark, work)
