"""Jobs over the page-view log, alone or joined with the catalog."""

from __future__ import annotations

from pressroom.operators import links, posts, traffic
from pressroom.sources.catalog import Catalog


def top_pages_by_views(spark, root):
    return traffic.top_pages_by_views(Catalog(spark, root).pageviews)


def trending_pages(spark, root, end: str = "2026-12-01 00:00:00"):
    return traffic.trending_pages(Catalog(spark, root).pageviews, end)


def views_by_country_device(spark, root):
    return traffic.views_by_country_device(Catalog(spark, root).pageviews)


def bot_traffic_share(spark, root):
    return traffic.bot_traffic_share(Catalog(spark, root).pageviews)


def unique_visitors_approx(spark, root):
    return traffic.unique_visitors_approx(Catalog(spark, root).pageviews)


def late_pageviews_audit(spark, root):
    return traffic.late_pageviews_audit(Catalog(spark, root).pageviews)


def pageview_sessions(spark, root):
    return traffic.pageview_sessions(Catalog(spark, root).pageviews)


def page_transitions(spark, root):
    return traffic.page_transitions(Catalog(spark, root).pageviews)


def chart_views_resolved(spark, root):
    c = Catalog(spark, root)
    return traffic.chart_views_resolved(c.pageviews, links.chart_slug_lookup(c.charts, c.chart_slug_redirects))


def post_views_by_type(spark, root):
    c = Catalog(spark, root)
    return traffic.post_views_by_type(c.pageviews, posts.posts_unified(c.posts, posts.gdocs_current(c.posts_gdocs)))


def tag_views(spark, root):
    c = Catalog(spark, root)
    unified = posts.posts_unified(c.posts, posts.gdocs_current(c.posts_gdocs))
    return traffic.tag_views(c.pageviews, unified, c.post_tags, c.tags)


def chart_popularity(spark, root):
    c = Catalog(spark, root)
    lookup = links.chart_slug_lookup(c.charts, c.chart_slug_redirects)
    current = posts.gdocs_current(c.posts_gdocs, ("content",))
    embeds = links.all_chart_embeds(links.post_charts(c.posts), links.gdoc_chart_embeds(current))
    views = traffic.chart_views_resolved(c.pageviews, lookup)
    return traffic.chart_popularity(c.charts, views, links.chart_embed_counts(embeds, lookup, c.charts))


def referrer_sources(spark, root):
    return traffic.referrer_sources(Catalog(spark, root).pageviews)


def referrer_domains(spark, root):
    return traffic.referrer_domains(Catalog(spark, root).pageviews)


def gdoc_revision_views(spark, root):
    c = Catalog(spark, root)
    return traffic.revision_views(c.posts_gdocs, c.pageviews)
