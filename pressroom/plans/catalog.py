"""Jobs over posts, charts, tags and catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import audit, charts, explorer, links, metadata, posts, tags, urls, values
from pressroom.plans.tables import write_table
from pressroom.session import new_work_dir
from pressroom.sources.catalog import Catalog
from pressroom.streaming import gdocs as gdocs_state


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def _current(c: Catalog, extra: tuple[str, ...] = ()) -> DataFrame:
    return posts.gdocs_current(c.posts_gdocs, extra)


def _unified(c: Catalog) -> DataFrame:
    return posts.posts_unified(c.posts, _current(c))


def _with_content(c: Catalog) -> DataFrame:
    return posts.posts_unified_with_content(c.posts, _current(c, ("content",)))


def _slug_lookup(c: Catalog) -> DataFrame:
    return links.chart_slug_lookup(c.charts, c.chart_slug_redirects)


def _all_embeds(c: Catalog) -> DataFrame:
    return links.all_chart_embeds(links.post_charts(c.posts), links.gdoc_chart_embeds(_current(c, ("content",))))


# posts
def gdocs_current(spark, root):
    """Upsert every revision row into a current-state table keyed by id and return that table."""
    state = f"{new_work_dir(spark, 'gdocs_current')}/state"
    gdocs_state.upsert_revisions(_cat(spark, root).posts_gdocs, 0, state)
    return gdocs_state.read_current(spark, state)


def published_posts(spark, root):
    c = _cat(spark, root)
    return posts.published_posts(c.posts, _current(c))


def legacy_post_types(spark, root):
    return posts.legacy_post_types(_cat(spark, root).posts)


def posts_unified(spark, root):
    return write_table(spark, "posts_unified", _unified(_cat(spark, root)))


def posts_unified_with_content(spark, root):
    return _with_content(_cat(spark, root))


def post_markdown(spark, root):
    return posts.post_markdown(_cat(spark, root).posts)


def gdoc_markdown(spark, root):
    return posts.gdoc_markdown(_current(_cat(spark, root), ("content",)))


def search_posts(spark, root, term: str = "attention"):
    return posts.search_posts(_with_content(_cat(spark, root)), term)


def regex_search(spark, root, pattern: str = "[Ss]atellite [a-z]+"):
    return posts.regex_search(_with_content(_cat(spark, root)), pattern)


def post_word_counts(spark, root):
    return posts.post_word_counts(_with_content(_cat(spark, root)))


def posts_published_by_month(spark, root):
    c = _cat(spark, root)
    return posts.posts_published_by_month(posts.published_posts(c.posts, _current(c)))


def author_post_counts(spark, root):
    return posts.author_post_counts(_current(_cat(spark, root), ("authors",)))


def gdoc_revision_history(spark, root):
    return posts.gdoc_revision_history(_cat(spark, root).posts_gdocs)


def successor_audit(spark, root):
    c = _cat(spark, root)
    return posts.successor_audit(c.posts, _current(c))


def gdoc_content_blocks(spark, root):
    return posts.gdoc_content_blocks(_current(_cat(spark, root), ("content",)))


def gdoc_content_validation(spark, root):
    return write_table(spark, "gdoc_content_validation", posts.gdoc_content_validation(_current(_cat(spark, root), ("content",))))


# links and embeds
def post_links(spark, root):
    return write_table(spark, "post_links", links.post_links(_cat(spark, root).posts))


def post_charts(spark, root):
    return write_table(spark, "post_charts", links.post_charts(_cat(spark, root).posts))


def gdoc_chart_embeds(spark, root):
    return links.gdoc_chart_embeds(_current(_cat(spark, root), ("content",)))


def post_chart_embeds_resolved(spark, root):
    c = _cat(spark, root)
    return links.post_chart_embeds_resolved(links.post_charts(c.posts), _slug_lookup(c))


def broken_chart_embeds(spark, root):
    c = _cat(spark, root)
    return links.broken_chart_embeds(_all_embeds(c), _slug_lookup(c))


def chart_embed_counts(spark, root):
    c = _cat(spark, root)
    return links.chart_embed_counts(_all_embeds(c), _slug_lookup(c), c.charts)


def broken_internal_links(spark, root):
    c = _cat(spark, root)
    return links.broken_internal_links(links.post_links(c.posts), _unified(c))


def orphan_posts(spark, root):
    c = _cat(spark, root)
    return links.orphan_posts(links.post_links(c.posts), _unified(c))


def external_link_domains(spark, root):
    return links.external_link_domains(links.post_links(_cat(spark, root).posts))


def charts_broken_origin_url(spark, root):
    c = _cat(spark, root)
    return write_table(spark, "charts_broken_origin_url", links.charts_broken_origin_url(c.charts, _unified(c)))


def related_charts(spark, root):
    c = _cat(spark, root)
    return links.related_charts(c.charts, _unified(c))


def site_urls(spark, root):
    c = _cat(spark, root)
    return links.site_urls(_unified(c), c.charts)


# charts
def chart_config_fields(spark, root):
    return charts.chart_config_fields(_cat(spark, root).charts)


def chart_config_validation(spark, root):
    return write_table(spark, "chart_config_validation", charts.chart_config_validation(_cat(spark, root).charts))


def chart_dimensions(spark, root):
    return charts.chart_dimensions(_cat(spark, root).charts)


def chart_config_pretty(spark, root):
    return charts.chart_config_pretty(_cat(spark, root).charts)


def chart_facets(spark, root, k: int = charts.FACET_K):
    return charts.chart_facets(charts.chart_config_fields(_cat(spark, root).charts), k)


def browse_charts(spark, root):
    return charts.browse_charts(_cat(spark, root).charts)


def charts_missing_variables(spark, root):
    c = _cat(spark, root)
    return charts.charts_missing_variables(charts.chart_dimensions(c.charts), c.variables)


def unused_variables(spark, root):
    c = _cat(spark, root)
    return charts.unused_variables(c.variables, charts.chart_dimensions(c.charts))


# tags
def tag_ancestors(spark, root):
    return tags.tag_ancestors(_cat(spark, root).tags)


def tag_rollup_counts(spark, root):
    c = _cat(spark, root)
    anc = tags.tag_ancestors(c.tags)
    return tags.tag_rollup_counts(c.tags, anc, c.chart_tags, c.charts, c.post_tags, c.posts)


def tagged_charts(spark, root):
    c = _cat(spark, root)
    return tags.tagged_charts(c.charts, c.chart_tags, c.tags)


def topic_combinations(spark, root, min_percent: float = 1.0):
    """Topics that charts often combine, for topic pages that span several tags."""
    c = _cat(spark, root)
    return tags.topic_combinations(tags.tagged_charts(c.charts, c.chart_tags, c.tags), tags.tag_ancestors(c.tags), min_percent)


def tagged_posts(spark, root):
    c = _cat(spark, root)
    return tags.tagged_posts(c.posts, c.post_tags, c.tags)


def chart_tags_labeled(spark, root):
    c = _cat(spark, root)
    return tags.chart_tags_labeled(c.chart_tags, c.charts, c.tags)


# metadata
def variable_lineage(spark, root):
    c = _cat(spark, root)
    return metadata.variable_lineage(c.variables, c.datasets, c.sources)


def namespace_summary(spark, root):
    c = _cat(spark, root)
    return metadata.namespace_summary(c.datasets, c.variables)


def dataset_summary(spark, root):
    c = _cat(spark, root)
    stats = values.variable_statistics(c.data_values)
    return metadata.dataset_summary(c.datasets, c.variables, stats, charts.chart_dimensions(c.charts))


def filter_variables(spark, root, name_term="per capita", since="2020-01-01 00:00:00", until="2024-01-01 00:00:00"):
    return metadata.filter_variables(_cat(spark, root).variables, name_term, since, until)


def variable_facets(spark, root, k: int = charts.FACET_K):
    return metadata.variable_facets(_cat(spark, root).variables, k)


def variable_explorer(
    spark, root, name_term="per capita", since="2020-01-01 00:00:00", until="2024-01-01 00:00:00", selected=None, page_size: int = 100, page: int = 1
):
    """A page of the variables under a filter, with their total and facet counts over the same rows.

    ``selected`` maps facet columns to values.  A page has 6000 rows at most.
    """
    variables = _cat(spark, root).variables
    index = write_table(spark, "variable_facet_index", explorer.facet_index(variables, metadata.VARIABLE_FACETS))
    filtered = metadata.filter_variables(variables, name_term, since, until)
    return explorer.explore(variables, filtered, index, selected or {}, "name", min(page_size, charts.ROW_LIMIT), page)


def source_descriptions(spark, root):
    return metadata.source_descriptions(_cat(spark, root).sources)


def referential_integrity_audit(spark, root):
    c = _cat(spark, root)
    names = ["posts", "posts_gdocs", "charts", "chart_slug_redirects", "chart_tags", "post_tags", "tags",
             "datasets", "sources", "variables", "data_values"]
    return audit.referential_integrity_audit({n: c.table(n) for n in names}, charts.chart_dimensions(c.charts))


def slug_conflicts(spark, root):
    c = _cat(spark, root)
    return audit.slug_conflicts(c.charts, c.chart_slug_redirects, c.posts, _current(c))


# urls
def entity_urls(spark, root):
    c = _cat(spark, root)
    return urls.entity_urls(c.charts, c.variables, c.datasets, c.tags, _unified(c), _current(c))


def foreign_key_urls(spark, root):
    c = _cat(spark, root)
    return urls.foreign_key_urls(c.variables, c.chart_tags)


def table_cell_links(spark, root):
    c = _cat(spark, root)
    tables = {name: getattr(c, name) for name in urls.CATALOG_LINKS}
    tables["posts"] = posts.published_legacy(c.posts)
    tables["posts_gdocs"] = posts.published_gdocs(_current(c))
    return urls.table_cell_links(tables)
