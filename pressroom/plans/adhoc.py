"""Ad-hoc SQL over the catalog and the analytics database in one session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators.charts import ROW_LIMIT
from pressroom.sources.catalog import load_snapshot

CATALOG_TABLES = ("posts", "posts_gdocs", "charts", "chart_slug_redirects", "chart_tags", "post_tags", "tags",
                  "datasets", "sources", "variables", "data_values")
ANALYTICS_TABLES = ("pageviews",)

# Example question across both databases: human views of each chart page, with the chart title.
# Views are counted by slug before the join, so that a popular chart takes part in it as one row.
CHART_VIEWS_SQL = """
SELECT c.id AS chartId, c.slug, c.title, SUM(v.views) AS views
FROM (
  SELECT regexp_extract(url, '^(?i:https?://(?:www\\.)?site\\.example\\.org)/grapher/([^/?#]+)', 1) AS slug, COUNT(*) AS views
  FROM analytics_pageviews
  WHERE NOT (lower(userAgent) LIKE '%bot%' OR lower(userAgent) LIKE '%spider%'
             OR lower(userAgent) LIKE '%crawl%' OR userAgent LIKE 'curl/%')
  GROUP BY 1
) v
JOIN charts c ON c.slug = v.slug
GROUP BY c.id, c.slug, c.title
ORDER BY views DESC, chartId
"""


def register(spark: SparkSession, catalog_root: str, analytics_root: str | None = None) -> None:
    """Catalog tables under their own names; analytics tables prefixed with ``analytics_``."""
    load_snapshot(spark, catalog_root, CATALOG_TABLES)
    load_snapshot(spark, analytics_root or catalog_root, ANALYTICS_TABLES, prefix="analytics_")


def run_sql(spark: SparkSession, sql: str, limit: int = ROW_LIMIT) -> DataFrame:
    """Run one statement; at most ``limit`` rows come back, as in the browsing interface."""
    return spark.sql(sql).limit(limit)


def adhoc_sql(spark: SparkSession, root: str, sql: str = CHART_VIEWS_SQL) -> DataFrame:
    register(spark, root)
    return run_sql(spark, sql)
