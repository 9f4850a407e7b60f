"""Hand-built edge cases and brute-force checks of operators that have no SQL twin."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressroom.functions.text import html_to_markdown
from pressroom.operators import charts, common, links, traffic, urls, values


def test_markdown_edge_cases(spark):
    # made-up HTML for the test: comments, scripts, quotes, upper-case tags, entities
    html = (
        "<!-- wp:heading --><H2 class='x'>Title &amp; more</H2><!-- /wp:heading -->"
        "<script>var a = '<a href=\"/hidden\">x</a>';</script><style>p{}</style>"
        "<p>See <A HREF='/post-1'>this</A> and <a href=\"https://x.example.net/?a=1&amp;b=2\">that</a>.</p>"
        "<img alt=\"A chart\" src=\"/uploads/a.png\"><IMG SRC='b.png'>"
        "<ul><li>one</li><li>two</li></ul><p>&lt;tag&gt; &quot;q&quot; &#39;s&#39;</p>"
    )
    df = spark.createDataFrame([(html,), ("",)], "h string")
    out = [r[0] for r in df.select(html_to_markdown(F.col("h"))).collect()]
    md = " ".join(out[0].split())
    assert "## Title & more" in md
    assert "[this](/post-1)" in md and "[that](https://x.example.net/?a=1&b=2)" in md
    assert "![A chart](/uploads/a.png)" in md and "![](b.png)" in md
    assert "- one" in md and "- two" in md
    assert "hidden" not in md and "p{}" not in md
    assert '<tag> "q" \'s\'' in md
    assert out[1] == ""


def test_post_links_and_charts_edge_cases(spark):
    # made-up posts for the test
    html = (
        "<a href='/post-2#top'>a</a><a href=\"https://WWW.SITE.EXAMPLE.ORG/post-3/\">b</a>"
        "<a href='https://site.example.org.mirror.example.net/x'>c</a><a href='mailto:x@y.z'>m</a>"
        "<a href='#frag'>f</a><a href='javascript:void(0)'>j</a><a href='//cdn.example.net/x'>s</a>"
        "<a href=' https://other.example.com/a?x=1&amp;y=2 '>o</a><a href='/post-2#top'>dup</a>"
        "<!-- <a href='/in-comment'>c</a> --><img src='https://img.example.com/p.png'>"
        "<iframe src=\"https://site.example.org/grapher/life-exp?tab=map\"></iframe>"
        "<IFRAME SRC='https://site-example.org/grapher/fake'></IFRAME>"
        "<iframe src='https://www.youtube.com/embed/x'></iframe><iframe src='https://site.example.org/grapher/'></iframe>"
    )
    posts = spark.createDataFrame(
        [(1, "publish", html), (2, "draft", html)], "id bigint, status string, content string"
    )
    got = {(r.link, r.kind) for r in links.post_links(posts).collect()}
    assert got == {
        ("/post-2#top", "internal_link"),
        ("https://WWW.SITE.EXAMPLE.ORG/post-3/", "internal_link"),
        ("https://site.example.org.mirror.example.net/x", "external_link"),
        ("https://other.example.com/a?x=1&y=2", "external_link"),
        ("https://img.example.com/p.png", "image"),
    }
    assert {(r.postId, r.slug) for r in links.post_charts(posts).collect()} == {(1, "life-exp")}


def test_origin_paths(spark):
    cases = [
        ("https://site.example.org/post-1", "post-1"),
        ("site.example.org/post-1/", "post-1"),
        ("/post-1?x=1#y", "post-1"),
        ("HTTP://WWW.SITE.EXAMPLE.ORG/Post-1", "Post-1"),
        ("https://elsewhere.example.com/post-1", None),
        ("https://site.example.org/", None),
        ("ht tp://??", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "o string")
    got = [r[0] for r in df.select(links.normalized_origin_path(F.col("o"))).collect()]
    assert got == [e for _, e in cases]


def test_slug_lookup_rules(spark):
    chart_rows = [(1, "live"), (2, "both"), (3, None), (4, "dup"), (5, "dup")]
    charts_df = spark.createDataFrame(chart_rows, "id bigint, slug string")
    redirects = spark.createDataFrame(
        [(10, "old", 1), (11, "both", 3), (12, "gone", 99), (13, "old2", 99), (14, "old2", 2)],
        "id bigint, slug string, chart_id bigint",
    )
    got = {r.slug: (r.chartId, r.resolvedBy) for r in links.chart_slug_lookup(charts_df, redirects).collect()}
    assert got == {"live": (1, "slug"), "both": (2, "slug"), "dup": (5, "slug"), "old": (1, "redirect"), "old2": (2, "redirect")}


def test_exact_medians_match_numpy(spark):
    rng = random.Random(3)
    rows = []
    for key, n in [(1, 5000), (2, 4001), (3, 7), (4, 1), (5, 3000)]:
        for _ in range(n):
            v = float(rng.randint(-50, 50)) if key != 5 else 42.0
            rows.append((key, v))
    rows += [(6, 100.0)] * 1990 + [(6, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "k bigint, x double")
    got = {r.k: r.median for r in values.exact_medians(df, "k", "x").collect()}
    for key in (1, 2, 3, 4, 5, 6):
        xs = [x for k, x in rows if k == key]
        assert got[key] == pytest.approx(float(np.median(xs)))


def test_quantiles_and_distinct_within_bounds(spark, sf001):
    from pressroom.sources.catalog import Catalog

    dv = Catalog(spark, sf001).data_values
    counted = values.counted_values(dv).select("variableId", "entityId", "v").toPandas()
    q = values.variable_quantiles_approx(dv).toPandas().set_index("variableId")
    d = values.distinct_entities_approx(dv).toPandas().set_index("variableId")
    for vid, g in counted.groupby("variableId"):
        xs = np.sort(g["v"].to_numpy())
        n = len(xs)
        assert q.loc[vid, "nValues"] == n
        for f, col in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            val = q.loc[vid, col]
            ranks = np.nonzero(xs == val)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - f * n)) <= 0.01 * n + 1
        exact = g["entityId"].nunique()
        assert abs(d.loc[vid, "approxEntities"] - exact) <= 0.15 * exact


def test_sessions_stitch_across_chunks(spark):
    base = datetime(2026, 9, 1, 0, 0)
    offsets = [0, 10, 39, 59, 61, 95, 200, 230, 231, 262]  # minutes
    rows = [(i, base + timedelta(minutes=m), base + timedelta(minutes=m, seconds=1), "https://site.example.org/",
             "v1", "Mozilla/5.0") for i, m in enumerate(offsets)]
    rows.append((100, base, base, "https://site.example.org/", "v2", "Googlebot/2.1"))
    rows.append((1, base, base + timedelta(days=1), "https://site.example.org/", "v1", "Mozilla/5.0"))
    df = spark.createDataFrame(rows, "viewId bigint, ts timestamp_ntz, receivedAt timestamp_ntz, url string, visitorId string, userAgent string")
    got = sorted((r.sessionStart, r.views) for r in traffic.pageview_sessions(df, chunk_seconds=1800).collect())
    assert [v for _, v in got] == [5, 1, 3, 1]
    assert got[0][0] == base and got[2][0] == base + timedelta(minutes=200)


def test_pretty_json_round_trip(spark, sf001):
    from pressroom.sources.catalog import Catalog

    cs = Catalog(spark, sf001).charts
    rows = cs.select("id", "config").join(charts.chart_config_pretty(cs).withColumnRenamed("chartId", "id"), "id").collect()
    for r in rows:
        try:
            expected = json.loads(r.config, object_pairs_hook=list)
        except ValueError:
            assert r.pretty is None
            continue
        assert json.loads(r.pretty, object_pairs_hook=list) == expected
        assert all(line.strip() for line in r.pretty.splitlines())


def test_entity_url_columns(spark):
    df = spark.createDataFrame([(1, "a-slug", 7, " ")], "id bigint, slug string, variableId bigint, chartSlug string")
    row = urls.with_entity_urls(df, "charts").collect()[0]
    assert row.id_url == "https://admin.example.org/admin/charts/1/edit"
    assert row.slug_url == "https://site.example.org/grapher/a-slug"
    assert row.variableId_url == "https://admin.example.org/admin/variables/7"
    assert row.chartSlug_url is None
    posts = urls.with_entity_urls(spark.createDataFrame([("p",)], "slug string"), "posts").collect()[0]
    assert posts.slug_url == "https://site.example.org/p"
    paths = urls.with_entity_urls(spark.createDataFrame([("/catalog/tags/3", 1), ("text", 2)], "ref string, n int"), "result")
    assert [r.ref_url for r in paths.collect()] == ["https://admin.example.org/admin/tags/3", None] and "n_url" not in paths.columns


def test_foreign_key_paths(spark):
    df = spark.createDataFrame([("/catalog/charts/5",), ("/catalog/unknown/1",), ("catalog/tags/3",), ("/catalog/posts_gdocs/g1",)], "p string")
    got = [r[0] for r in df.select(urls.foreign_key_url("p")).collect()]
    assert got == ["https://admin.example.org/admin/charts/5/edit", None, None, "https://admin.example.org/admin/gdocs/g1/preview"]


def test_min_hash_functions_differ(spark):
    from pressroom.operators.similarity import min_hash

    df = spark.createDataFrame([(list(range(1, 200)),)], "sh array<bigint>")
    row = df.select(*[min_hash("sh", s).alias(f"m{s}") for s in range(20)]).collect()[0]
    assert len(set(row)) == 20


def test_rows_of_one_variable_are_shared_by_tasks(spark):
    rows = spark.range(8000).selectExpr("if(id < 7900, 1, id) as variableId", "id as entityId", "2000 as year", "cast(id % 5 as string) as value")
    known = spark.range(7950).selectExpr("id as variableId", "true as known")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = common.join_spread(rows, known, "variableId", "left", "entityId", "year", max_rows=100)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 8000 and max(sizes) < 4000
        assert joined.filter("known").count() == 7950 and joined.columns == ["variableId", "entityId", "year", "value", "known"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
