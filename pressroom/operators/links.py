"""Links and chart embeds extracted from post bodies, slug resolution and link audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions import jsonx
from pressroom.functions.text import A_HREF_RE, IFRAME_SRC_RE, IMG_SRC_RE, quoted_values, strip_ignored_markup
from pressroom.functions.urls import (
    SITE,
    grapher_slug,
    is_http,
    is_site_url,
    normalized_origin_path,
    strip_slashes,
    strip_space,
    url_host,
    url_path,
)
from pressroom.operators.posts import published_gdocs, published_legacy


def post_links(posts: DataFrame) -> DataFrame:
    """Links and images in published legacy HTML, as internal_link, external_link or image.

    Comments, scripts and styles are removed first; anchors and images are found by pattern and
    exploded, so each post is handled in one pass inside the JVM.
    """
    clean = published_legacy(posts).select("id", strip_ignored_markup(F.col("content")).alias("html"))
    tagged = F.concat(
        F.transform(quoted_values(F.col("html"), A_HREF_RE), lambda v: F.struct(v.alias("v"), F.lit("a").alias("tag"))),
        F.transform(quoted_values(F.col("html"), IMG_SRC_RE), lambda v: F.struct(v.alias("v"), F.lit("img").alias("tag"))),
    )
    raw = clean.select(F.col("id").alias("postId"), F.explode(tagged).alias("e"))
    link = F.regexp_replace(strip_space(F.col("e.v")), "&amp;", "&")
    low = F.lower(F.col("link"))
    keep = (F.col("link") != "") & ~low.startswith("#") & ~low.startswith("mailto:") & ~low.startswith("javascript:")
    internal = (F.col("link").startswith("/") & ~F.col("link").startswith("//")) | is_site_url(F.col("link"))
    kind = (
        F.when(F.col("e.tag") == "img", "image")
        .when(internal, "internal_link")
        .when(F.coalesce(is_http(F.col("link")), F.lit(False)), "external_link")
    )
    return (
        raw.select("postId", link.alias("link"), "e")
        .filter(keep)
        .select("postId", "link", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
        .distinct()
    )


def post_charts(posts: DataFrame) -> DataFrame:
    """Charts embedded by iframe in published legacy HTML: one row per (postId, slug)."""
    clean = published_legacy(posts).select("id", strip_ignored_markup(F.col("content")).alias("html"))
    srcs = clean.select(F.col("id").alias("postId"), F.explode(quoted_values(F.col("html"), IFRAME_SRC_RE)).alias("src"))
    return srcs.select("postId", grapher_slug(F.col("src")).alias("slug")).filter(F.col("slug").isNotNull()).distinct()


def gdoc_chart_embeds(current_with_content: DataFrame) -> DataFrame:
    """Charts embedded as chart blocks in published GDocs bodies: one row per (gdocId, slug)."""
    body = jsonx.get_array(jsonx.parse_object(F.col("content")), "$.body")
    blocks = published_gdocs(current_with_content).select(F.col("id").alias("gdocId"), F.explode(body).alias("b"))
    b = F.col("b")
    url = F.when(jsonx.get_string(b, "$.type") == "chart", jsonx.get_string(b, "$.value"))
    return blocks.select("gdocId", grapher_slug(url).alias("slug")).filter(F.col("slug").isNotNull()).distinct()


def chart_slug_lookup(charts: DataFrame, redirects: DataFrame) -> DataFrame:
    """Every slug that resolves to a chart: (slug, chartId, resolvedBy).

    A live slug names the chart carrying it (the largest id if several) and wins over a redirect;
    otherwise the redirect with the largest id names the chart, provided that chart exists.
    The table is keyed by slug, so resolving references is one equi-join.
    """
    live = charts.filter(F.col("slug").isNotNull()).groupBy("slug").agg(F.max("id").alias("liveId"))
    redirected = (
        redirects.groupBy("slug")
        .agg(F.max_by("chart_id", "id").alias("redirectId"))
        .join(charts.select(F.col("id").alias("redirectId")), "redirectId", "left_semi")
    )
    both = live.join(redirected, "slug", "full")
    return both.select(
        "slug",
        F.coalesce("liveId", "redirectId").alias("chartId"),
        F.when(F.col("liveId").isNotNull(), "slug").otherwise("redirect").alias("resolvedBy"),
    )


def post_chart_embeds_resolved(embeds: DataFrame, lookup: DataFrame) -> DataFrame:
    return embeds.join(lookup, "slug", "left").select("postId", "slug", "chartId", "resolvedBy")


def all_chart_embeds(legacy_embeds: DataFrame, gdoc_embeds: DataFrame) -> DataFrame:
    """Chart embeds of both stores as (store, postKey, slug)."""
    w = legacy_embeds.select(F.lit("wordpress").alias("store"), F.col("postId").cast("string").alias("postKey"), "slug")
    g = gdoc_embeds.select(F.lit("gdocs").alias("store"), F.col("gdocId").alias("postKey"), "slug")
    return w.unionByName(g)


def broken_chart_embeds(embeds: DataFrame, lookup: DataFrame) -> DataFrame:
    return embeds.join(lookup.select("slug"), "slug", "left_anti").select("store", "postKey", "slug").distinct()


def chart_embed_counts(embeds: DataFrame, lookup: DataFrame, charts: DataFrame) -> DataFrame:
    """Published posts of each store embedding each chart, counting a post once per chart."""
    resolved = embeds.join(lookup.select("slug", "chartId"), "slug").select("store", "postKey", "chartId").distinct()
    counts = resolved.groupBy("chartId").agg(
        F.count(F.when(F.col("store") == "wordpress", 1)).alias("wordpressPosts"),
        F.count(F.when(F.col("store") == "gdocs", 1)).alias("gdocPosts"),
    )
    return counts.join(charts.select(F.col("id").alias("chartId"), "slug"), "chartId").select(
        "chartId", "slug", "wordpressPosts", "gdocPosts", (F.col("wordpressPosts") + F.col("gdocPosts")).alias("totalPosts")
    )


def link_target(link: Column) -> Column:
    """Site-relative target of an internal link: scheme and host removed, query and fragment
    dropped, edge slashes stripped, case kept."""
    path = F.when(link.startswith("/"), F.regexp_extract(link, r"^([^?#]*)", 1)).otherwise(url_path(link))
    return strip_slashes(path)


def internal_link_targets(links: DataFrame) -> DataFrame:
    return links.filter(F.col("kind") == "internal_link").select("postId", "link", link_target(F.col("link")).alias("target"))


def broken_internal_links(links: DataFrame, unified: DataFrame) -> DataFrame:
    """Internal links that reach no published post (home, grapher and uploads paths are fine)."""
    t = internal_link_targets(links)
    fine_path = (F.col("target") == "") | F.col("target").startswith("grapher/") | F.col("target").startswith("uploads/")
    slugs = unified.select(F.col("slug").alias("target")).filter(F.col("target").isNotNull()).distinct()
    return t.filter(~fine_path).join(slugs, "target", "left_anti").select("postId", "link", "target").distinct()


def orphan_posts(links: DataFrame, unified: DataFrame) -> DataFrame:
    """Published posts that no internal link of a legacy post points to."""
    targets = internal_link_targets(links).select(F.col("target").alias("slug")).distinct()
    return unified.join(targets, "slug", "left_anti").select("slug", "type", "gdocId", "wordpressId")


def external_link_domains(links: DataFrame) -> DataFrame:
    domain = F.regexp_replace(url_host(F.col("link")), r"^www\.", "")
    return (
        links.filter(F.col("kind") == "external_link")
        .select("postId", domain.alias("domain"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("nLinks"), F.count_distinct("postId").alias("nPosts"))
    )


def chart_origins(charts: DataFrame) -> DataFrame:
    """Charts with an origin URL: (chartId, slug, title, originUrl as stored, originPath or NULL)."""
    v = jsonx.parse_object(F.col("config"))
    origin = jsonx.get_string(v, "$.originUrl")
    o = charts.select(F.col("id").alias("chartId"), "slug", "title", origin.alias("originUrl"))
    o = o.filter(F.col("originUrl").isNotNull() & (strip_space(F.col("originUrl")) != ""))
    return o.withColumn("originPath", normalized_origin_path(F.col("originUrl")))


def charts_broken_origin_url(charts: DataFrame, unified: DataFrame) -> DataFrame:
    """Charts whose origin URL names no published post; redirects are not followed."""
    slugs = unified.select(F.col("slug").alias("originPath")).filter(F.col("originPath").isNotNull()).distinct()
    o = chart_origins(charts)
    return o.join(slugs, "originPath", "left_anti").select("chartId", "slug", "originUrl")


def related_charts(charts: DataFrame, unified: DataFrame) -> DataFrame:
    """Charts related to the post their origin URL names: the complement of the broken origins."""
    slugs = unified.select(F.col("slug").alias("originPath")).filter(F.col("originPath").isNotNull()).distinct()
    o = chart_origins(charts).filter(F.col("originPath").isNotNull())
    return (
        o.join(slugs, "originPath")
        .select(F.col("originPath").alias("postSlug"), "chartId", F.col("slug").alias("chartSlug"), F.col("title").alias("chartTitle"))
        .distinct()
    )


def site_urls(unified: DataFrame, charts: DataFrame) -> DataFrame:
    """Every public URL of the site, as for a sitemap: published posts and published charts."""
    def not_blank(c: Column) -> Column:
        return c.isNotNull() & (strip_space(c) != "")

    posts = unified.filter(not_blank(F.col("slug"))).select(
        F.concat(F.lit(SITE + "/"), F.col("slug")).alias("url"), F.lit("post").alias("kind")
    )
    published = jsonx.get_boolean(jsonx.parse_object(F.col("config")), "$.isPublished")
    chart_rows = charts.filter((published == F.lit(True)) & not_blank(F.col("slug"))).select(
        F.concat(F.lit(SITE + "/grapher/"), F.col("slug")).alias("url"), F.lit("chart").alias("kind")
    )
    return posts.unionByName(chart_rows).distinct()
