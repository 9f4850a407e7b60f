"""Jobs for editors: reach of datasets, stale charts, things to mend, links to add, ranked search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import charts, editorial, links, posts, redirects, search_index, substring_index, tags, traffic, updates
from pressroom.session import new_work_dir
from pressroom.sources.catalog import Catalog


class _Site:
    """What several of these jobs derive from the catalog."""

    def __init__(self, spark: SparkSession, root: str):
        c = self.catalog = Catalog(spark, root)
        self.current = posts.gdocs_current(c.posts_gdocs, ("content",))
        self.unified = posts.posts_unified(c.posts, self.current)
        self.dimensions = charts.chart_dimensions(c.charts)
        self.lookup = links.chart_slug_lookup(c.charts, c.chart_slug_redirects)
        self.embeds = links.all_chart_embeds(links.post_charts(c.posts), links.gdoc_chart_embeds(self.current))

    def chart_views(self) -> DataFrame:
        return traffic.chart_views_resolved(self.catalog.pageviews, self.lookup)


def dataset_impact(spark: SparkSession, root: str) -> DataFrame:
    s = _Site(spark, root)
    embedded = editorial.resolved_embeds(s.embeds, s.lookup)
    return editorial.dataset_impact(s.catalog.datasets, s.catalog.variables, s.dimensions, embedded, s.chart_views())


def chart_staleness(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return updates.chart_staleness(c.charts, charts.chart_dimensions(c.charts), c.value_updates)


def editorial_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Findings of all audits of posts and charts in one list, with page views."""
    s = _Site(spark, root)
    c, found = s.catalog, editorial.findings
    issues = [
        found(links.broken_chart_embeds(s.embeds, s.lookup), "broken_chart_embed", None, "postKey"),
        found(links.broken_internal_links(links.post_links(c.posts), s.unified), "broken_internal_link", "wordpress", "postId"),
        found(links.charts_broken_origin_url(c.charts, s.unified), "broken_origin_url", "chart", "chartId"),
        found(charts.charts_missing_variables(s.dimensions, c.variables), "missing_variable", "chart", "chartId"),
        found(charts.chart_config_validation(c.charts), "invalid_config", "chart", "chartId"),
        found(posts.gdoc_content_validation(s.current), "invalid_content", "gdocs", "gdocId"),
        found(updates.chart_staleness(c.charts, s.dimensions, c.value_updates), "newer_values", "chart", "chartId"),
    ]
    slugs = c.posts.select(F.lit("wordpress").alias("entityKind"), F.col("id").cast("string").alias("entityId"), "slug").union(
        s.current.select(F.lit("gdocs"), "id", "slug")
    )
    return editorial.worklist(issues, slugs, traffic.path_views(c.pageviews), s.chart_views())


def post_link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    s = _Site(spark, root)
    c = s.catalog
    legacy, gdoc = F.concat(F.lit("w:"), F.col("postId").cast("string")).alias("post"), F.concat(F.lit("g:"), "gdocId").alias("post")
    tagged = c.post_tags.select(F.col("post_id").alias("postId"), F.col("tag_id").alias("tagId")).join(c.tags.select(F.col("id").alias("tagId")), "tagId", "left_semi")
    embedded = editorial.resolved_embeds(s.embeds, s.lookup).select(F.concat(F.substring("store", 1, 1), F.lit(":"), "postKey").alias("post"), "chartId")
    targets = links.internal_link_targets(links.post_links(c.posts)).select(legacy, "target").union(
        editorial.markdown_targets(posts.gdoc_markdown(posts.published_gdocs(s.current)).select(gdoc, "markdown"))
    )
    return editorial.link_suggestions(s.unified, tagged.select(legacy, "tagId"), embedded, targets)


def post_tag_suggestions(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    content = posts.posts_unified_with_content(c.posts, posts.gdocs_current(c.posts_gdocs, ("content",)))
    return tags.post_tag_suggestions(content, c.tags, tags.tagged_posts(c.posts, c.post_tags, c.tags))


def redirect_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Dead addresses still in use, each with the live page of the most similar address."""
    s = _Site(spark, root)
    c = s.catalog
    used = redirects.used_paths(
        traffic.path_views(c.pageviews),
        links.broken_internal_links(links.post_links(c.posts), s.unified),
        links.broken_chart_embeds(s.embeds, s.lookup),
        links.charts_broken_origin_url(c.charts, s.unified),
    )
    return redirects.redirect_suggestions(used, links.site_urls(s.unified, c.charts), s.lookup)


def post_search_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the full-text index sorted by word, so that a search reads only the parts with its words."""
    c, path = Catalog(spark, root), path or f"{new_work_dir(spark, 'tables')}/search_index.parquet"
    content = posts.posts_unified_with_content(c.posts, posts.gdocs_current(c.posts_gdocs, ("content",)))
    index = search_index.search_index(content)
    index.repartitionByRange("term", "gdocId", "wordpressId").sortWithinPartitions("term").write.parquet(path)
    return spark.read.parquet(path)


def post_substring_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the index of three-character pieces and the bodies it leads to under ``folder``.

    ``operators.substring_index`` then searches terms and patterns there, reading only bodies that may match.
    """
    c = Catalog(spark, root)
    content = posts.posts_unified_with_content(c.posts, posts.gdocs_current(c.posts_gdocs, ("content",)))
    return substring_index.write_index(content, folder or new_work_dir(spark, "substring-index"))
