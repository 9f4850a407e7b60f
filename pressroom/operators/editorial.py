"""What editors work from: the reach of datasets, a list of things to mend, and links worth adding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.urls import is_site_url, strip_space
from pressroom.operators.links import link_target


def resolved_embeds(embeds: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct (store, postKey, chartId) of embeds that lead to a chart."""
    return embeds.join(lookup.select("slug", "chartId"), "slug").select("store", "postKey", "chartId").distinct()


def dataset_impact(datasets: DataFrame, variables: DataFrame, dimensions: DataFrame, embedded: DataFrame, chart_views: DataFrame) -> DataFrame:
    """Charts that plot a dataset's variables, posts that embed these charts, and the charts' page views."""
    plotted = (
        dimensions.select("chartId", F.col("variableId").alias("id"))
        .join(variables.select("id", "datasetId"), "id")
        .select("datasetId", "chartId")
        .distinct()
    )
    views = plotted.join(chart_views.select("chartId", "views"), "chartId", "left")
    charts = views.groupBy("datasetId").agg(F.count(F.lit(1)).alias("charts"), F.sum("views").alias("chartViews"))
    posts = plotted.join(embedded, "chartId").groupBy("datasetId").agg(F.count_distinct("store", "postKey").alias("posts"))
    out = datasets.select(F.col("id").alias("datasetId"), "name").join(charts, "datasetId", "left").join(posts, "datasetId", "left")
    return out.select("datasetId", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("charts", "posts", "chartViews")])


def findings(rows: DataFrame, issue: str, kind: str | None, key: str) -> DataFrame:
    """How many ``rows`` an audit has for each entity; without ``kind`` the column ``store`` names it."""
    entity = F.col("store") if kind is None else F.lit(kind)
    return rows.groupBy(entity.alias("entityKind"), F.col(key).cast("string").alias("entityId")).agg(F.count(F.lit(1)).alias("findings")).withColumn("issue", F.lit(issue))


def worklist(issues: list[DataFrame], slugs: DataFrame, path_views: DataFrame, chart_views: DataFrame) -> DataFrame:
    """All findings in one list, each with the page views of its entity.

    ``slugs`` (entityKind, entityId, slug) tells at which path a post is read.
    """
    posts = slugs.join(path_views.withColumnRenamed("path", "slug"), "slug").select("entityKind", "entityId", "views")
    charts = chart_views.select(F.lit("chart").alias("entityKind"), F.col("chartId").cast("string").alias("entityId"), "views")
    found = reduce(DataFrame.unionByName, issues)
    return found.join(posts.unionByName(charts), ["entityKind", "entityId"], "left").select(
        "entityKind", "entityId", "issue", "findings", F.coalesce("views", F.lit(0)).alias("views")
    )


def markdown_targets(markdown: DataFrame) -> DataFrame:
    """Targets on this site of the URLs in markdown (post, markdown)."""
    urls = markdown.select("post", F.explode(F.regexp_extract_all("markdown", F.lit(r"(?i)https?://[^\s)]+"), 0)).alias("url"))
    return urls.filter(is_site_url("url")).select("post", link_target(F.col("url")).alias("target"))


def link_suggestions(unified: DataFrame, tags: DataFrame, charts: DataFrame, targets: DataFrame) -> DataFrame:
    """Pairs of posts that share a tag or a chart while neither links to the other.

    ``tags`` (post, tagId), ``charts`` (post, chartId) and ``targets`` (post, target) use the keys 'g:' + gdocId
    and 'w:' + wordpressId.  The result grows with the square of the posts under one tag, since every
    such pair is a suggestion.
    """
    key = F.coalesce(F.concat(F.lit("g:"), "gdocId"), F.concat(F.lit("w:"), F.col("wordpressId").cast("string")))
    posts = unified.filter(strip_space("slug") != "").select(key.alias("post"), "slug")
    traits = tags.select("post", F.lit("tag").alias("kind"), F.col("tagId").alias("trait")).union(charts.select("post", F.lit("chart"), "chartId")).distinct()
    traits = traits.join(posts, "post")
    a = traits.select("kind", "trait", F.col("post").alias("postA"), F.col("slug").alias("slugA"))
    b = traits.select("kind", "trait", F.col("post").alias("postB"), F.col("slug").alias("slugB"))
    pairs = (
        a.join(b, ["kind", "trait"])
        .filter("postA < postB and slugA <> slugB")
        .groupBy("postA", "postB")
        .agg(F.count_if(F.col("kind") == "tag").alias("sharedTags"), F.count_if(F.col("kind") == "chart").alias("sharedCharts"))
    )
    linked = targets.join(posts.select(F.col("post").alias("other"), F.col("slug").alias("target")), "target")
    linked = linked.select(F.least("post", "other").alias("postA"), F.greatest("post", "other").alias("postB")).distinct()
    return pairs.join(linked, ["postA", "postB"], "left_anti")
