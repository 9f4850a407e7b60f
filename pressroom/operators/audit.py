"""Integrity audits of the catalog: dangling references and slug collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.posts import published_gdocs, published_legacy


def dangling(name: str, refs: DataFrame, col: str, targets: DataFrame, key: str) -> DataFrame:
    """Counts for one reference: rows with a value, rows whose value names no target, distinct ones."""
    r = refs.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    t = targets.select(F.col(key).alias("v"), F.lit(True).alias("hit")).filter(F.col("v").isNotNull()).distinct()
    j = r.join(t, "v", "left")
    miss = F.col("hit").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("nRows"),
        F.count(F.when(miss, 1)).alias("nDangling"),
        F.count_distinct(F.when(miss, F.col("v"))).alias("nDistinctDangling"),
    ).select(F.lit(name).alias("reference"), "nRows", "nDangling", "nDistinctDangling")


def referential_integrity_audit(t: dict[str, DataFrame], dimensions: DataFrame) -> DataFrame:
    """One row per foreign key of the catalog with its dangling counts."""
    checks = [
        ("post_tags.post_id->posts.id", t["post_tags"], "post_id", t["posts"], "id"),
        ("post_tags.tag_id->tags.id", t["post_tags"], "tag_id", t["tags"], "id"),
        ("chart_tags.chartId->charts.id", t["chart_tags"], "chartId", t["charts"], "id"),
        ("chart_tags.tagId->tags.id", t["chart_tags"], "tagId", t["tags"], "id"),
        ("chart_slug_redirects.chart_id->charts.id", t["chart_slug_redirects"], "chart_id", t["charts"], "id"),
        ("tags.parentId->tags.id", t["tags"], "parentId", t["tags"], "id"),
        ("variables.datasetId->datasets.id", t["variables"], "datasetId", t["datasets"], "id"),
        ("variables.sourceId->sources.id", t["variables"], "sourceId", t["sources"], "id"),
        ("sources.datasetId->datasets.id", t["sources"], "datasetId", t["datasets"], "id"),
        ("data_values.variableId->variables.id", t["data_values"], "variableId", t["variables"], "id"),
        ("charts.config.dimensions.variableId->variables.id", dimensions, "variableId", t["variables"], "id"),
        ("posts.gdocSuccessorId->posts_gdocs.id", t["posts"], "gdocSuccessorId", t["posts_gdocs"], "id"),
    ]
    out = None
    for c in checks:
        d = dangling(*c)
        out = d if out is None else out.unionByName(d)
    return out


def slug_conflicts(charts: DataFrame, redirects: DataFrame, posts: DataFrame, current: DataFrame) -> DataFrame:
    """Slugs shared between charts and redirects, or by several charts or published posts of one store."""
    def repeated(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.filter(F.col("slug").isNotNull())
            .groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .select(F.lit(kind).alias("kind"), "slug", "n")
        )

    live = charts.select("slug").filter(F.col("slug").isNotNull()).distinct()
    both = (
        redirects.filter(F.col("slug").isNotNull())
        .join(live, "slug", "left_semi")
        .groupBy("slug")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("chart_and_redirect").alias("kind"), "slug", "n")
    )
    return (
        both.unionByName(repeated(charts, "chart"))
        .unionByName(repeated(published_legacy(posts), "legacy_published"))
        .unionByName(repeated(published_gdocs(current), "gdocs_published"))
    )
