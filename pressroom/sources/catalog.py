"""Declared schemas of the raw catalog tables and a checked reader for them.

Each table is one Parquet dataset named ``<table>.parquet`` under a catalog folder.  Reading checks
the file schema against the declaration before any job runs, so a renamed or retyped column fails
fast instead of producing silently wrong results downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column names and types of the raw catalog tables and of the log of value updates.
SCHEMAS: dict[str, str] = {
    "posts": "id bigint, title string, slug string, type string, status string, content string, "
    "excerpt string, published_at timestamp_ntz, updated_at timestamp_ntz, gdocSuccessorId string",
    "posts_gdocs": "id string, revisionId string, slug string, title string, type string, content string, "
    "published boolean, publishedAt timestamp_ntz, updatedAt timestamp_ntz, authors array<string>",
    "charts": "id bigint, slug string, title string, config string, createdAt timestamp_ntz, "
    "updatedAt timestamp_ntz, publishedAt timestamp_ntz, lastEditedByUserId bigint",
    "chart_slug_redirects": "id bigint, slug string, chart_id bigint, createdAt timestamp_ntz",
    "chart_tags": "chartId bigint, tagId bigint, keyChartLevel int, createdAt timestamp_ntz",
    "post_tags": "post_id bigint, tag_id bigint, createdAt timestamp_ntz",
    "tags": "id bigint, name string, slug string, parentId bigint, isBulkImport boolean, createdAt timestamp_ntz",
    "datasets": "id bigint, name string, shortName string, namespace string, version string, description string, "
    "isPrivate boolean, isArchived boolean, createdAt timestamp_ntz, updatedAt timestamp_ntz, createdByUserId bigint",
    "sources": "id bigint, name string, description string, datasetId bigint, createdAt timestamp_ntz, "
    "updatedAt timestamp_ntz",
    "variables": "id bigint, name string, unit string, shortUnit string, description string, datasetId bigint, "
    "sourceId bigint, display string, catalogPath string, createdAt timestamp_ntz, updatedAt timestamp_ntz",
    "data_values": "variableId bigint, entityId bigint, year int, value string",
    "pageviews": "viewId bigint, ts timestamp_ntz, receivedAt timestamp_ntz, url string, referrer string, "
    "visitorId string, country string, device string, userAgent string",
    "value_updates": "updateId bigint, variableId bigint, entityId bigint, year int, value string, loadedAt timestamp_ntz",
}

# Tables that are opened by name for SQL; the update log is applied to data_values instead.
RAW_TABLES = tuple(name for name in SCHEMAS if name != "value_updates")

# Columns that must be filled in every row of each table; rows breaking this are quarantined.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "posts": ("content", "id", "status", "type", "updated_at"),
    "posts_gdocs": ("content", "id", "published", "revisionId", "title", "type", "updatedAt"),
    "charts": ("config", "createdAt", "id", "title", "updatedAt"),
    "chart_slug_redirects": ("chart_id", "createdAt", "id", "slug"),
    "chart_tags": ("chartId", "createdAt", "tagId"),
    "post_tags": ("createdAt", "post_id", "tag_id"),
    "tags": ("createdAt", "id", "isBulkImport", "name"),
    "datasets": ("createdAt", "createdByUserId", "id", "isArchived", "isPrivate", "name", "namespace", "updatedAt"),
    "sources": ("createdAt", "id", "name", "updatedAt"),
    "variables": ("createdAt", "datasetId", "display", "id", "name", "updatedAt"),
    "data_values": ("entityId", "variableId", "year"),
    "pageviews": ("receivedAt", "ts", "url", "userAgent", "viewId"),
    "value_updates": ("entityId", "loadedAt", "updateId", "variableId", "year"),
}


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it under another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, checked: bool = True) -> DataFrame:
    """Read one raw table, checked against its declared schema, columns in declared order.

    The check compares the Parquet footer schema only; no data is read.  Extra columns in the file
    are ignored, so Catalyst never asks the scan for them.
    """
    df = spark.read.parquet(table_path(root, name))
    if name not in SCHEMAS:
        return df
    declared = declared_schema(name)
    if checked:
        check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def required_filled(name: str):
    """Predicate true when every required column of ``name`` is non-NULL."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS.get(name, ()):
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass
class Catalog:
    """Lazily opened raw tables of one catalog folder, read once per name and reused."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def load_snapshot(spark: SparkSession, root: str, names=None, prefix: str = "") -> dict[str, DataFrame]:
    """Open a catalog or snapshot folder and register each table as a temp view for SQL.

    ``prefix`` lets two databases live side by side in one session (``catalog_posts``,
    ``analytics_pageviews``), so cross-database joins are plain SQL joins.
    """
    names = list(names or RAW_TABLES)
    frames = {}
    for name in names:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(f"{prefix}{name}")
        frames[name] = df
    return frames
