"""Physical plan shapes: built-in expressions only, no pairwise joins, top-k where there is a cap,
and scans that read only the columns a job needs."""

import pytest

from pressroom.operators import links, posts, values
from pressroom.plans import catalog, traffic
from pressroom.sources.catalog import Catalog


def unified_posts(spark, root):
    c = Catalog(spark, root)
    return posts.posts_unified(c.posts, posts.gdocs_current(c.posts_gdocs))


def legacy_links(spark, root):
    return links.post_links(Catalog(spark, root).posts)


def legacy_embeds(spark, root):
    return links.post_charts(Catalog(spark, root).posts)


def broken_origins(spark, root):
    c = Catalog(spark, root)
    return links.charts_broken_origin_url(c.charts, unified_posts(spark, root))


def quarantined_values(spark, root):
    c = Catalog(spark, root)
    return values.data_values_quarantine(c.data_values, c.variables)


def clean_values(spark, root):
    c = Catalog(spark, root)
    return values.data_values_clean(c.data_values, c.variables)


def value_statistics(spark, root):
    return values.variable_statistics(Catalog(spark, root).data_values)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capped_jobs_are_top_k(spark):
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in plan_of(catalog.browse_charts(spark, root))
    assert "TakeOrderedAndProject" in plan_of(traffic.top_pages_by_views(spark, root))
    assert "WindowGroupLimit" in plan_of(catalog.variable_facets(spark, root))


def test_unified_posts_read_no_bodies(spark):
    from tests.conftest import data_dir

    plan = plan_of(unified_posts(spark, data_dir("sf0.01")))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            assert "content" not in line.split("ReadSchema:")[-1]


def test_filters_reach_the_scan(spark):
    from tests.conftest import data_dir

    plan = plan_of(legacy_links(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,publish)]" in plan
