"""More checks of jobs without a SQL twin: estimates within bounds, body blocks against Python's
JSON parser, the watermarked stream on made-up events, and the ad-hoc SQL row cap."""

import json
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pressroom.operators import posts, traffic
from pressroom.plans import adhoc
from pressroom.sources.catalog import SCHEMAS, Catalog
from pressroom.streaming import pageviews as pv


def test_unique_visitors_within_bounds(spark, sf001):
    pvs = Catalog(spark, sf001).pageviews
    approx = {r.path: (r.approxVisitors, r.views) for r in traffic.unique_visitors_approx(pvs).collect()}
    exact = traffic.site_views(pvs, ("visitorId",)).filter(F.col("visitorId").isNotNull()).groupBy("path").agg(
        F.count_distinct("visitorId").alias("v"), F.count(F.lit(1)).alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    within5 = 0
    for r in rows:
        est, views = approx[r.path]
        assert views == r.n
        assert abs(est - r.v) <= 0.15 * r.v
        within5 += abs(est - r.v) <= 0.05 * r.v
    assert within5 >= 0.99 * len(rows)


def test_content_blocks_match_python_json(spark, sf001):
    gd = Catalog(spark, sf001).posts_gdocs
    current = posts.gdocs_current(gd, ("content",))
    got = {(r.gdocId, r.position): r for r in posts.gdoc_content_blocks(current).collect()}
    expected = {}
    for r in current.select("id", "content").collect():
        try:
            doc = json.loads(r.content)
        except (TypeError, ValueError):
            continue
        body = doc.get("body") if isinstance(doc, dict) else None
        if not isinstance(body, list):
            continue
        for i, b in enumerate(body):
            b = b if isinstance(b, dict) else {}
            kind = b.get("type") if isinstance(b.get("type"), str) else None
            level = b.get("level") if kind == "heading" and type(b.get("level")) is int else None
            value = b.get("value")
            text = value if isinstance(value, str) else None
            items = value if isinstance(value, list) and all(isinstance(x, str) for x in value) else None
            expected[(r.id, i)] = (kind, level, text, items)
    assert set(got) == set(expected)
    for k, (kind, level, text, items) in expected.items():
        row = got[k]
        assert (row.blockType, row.level, row.text) == (kind, level, text)
        assert (list(row.items) if row.items is not None else None) == items


def test_watermarked_hourly_drops_events_beyond_lateness(spark, tmp_path):
    base = datetime(2026, 9, 1, 10, 0)
    # made-up view events for the test, one file per arrival window
    files = [
        [(1, base + timedelta(minutes=5)), (2, base + timedelta(minutes=20)), (3, base + timedelta(hours=1, minutes=10))],
        [(4, base + timedelta(hours=3)), (3, base + timedelta(hours=1, minutes=10))],
        [(6, base + timedelta(hours=2, minutes=30)), (7, base + timedelta(hours=5))],
        [(9, base + timedelta(hours=6))],
        [(8, base + timedelta(minutes=50))],
    ]
    src = tmp_path / "src"
    src.mkdir()
    schema = pa.schema([("viewId", pa.int64()), ("ts", pa.timestamp("us")), ("receivedAt", pa.timestamp("us")),
                        ("url", pa.string()), ("referrer", pa.string()), ("visitorId", pa.string()),
                        ("country", pa.string()), ("device", pa.string()), ("userAgent", pa.string())])
    for i, rows in enumerate(files):
        n = len(rows)
        cols = {
            "viewId": [r[0] for r in rows], "ts": [r[1] for r in rows], "receivedAt": [r[1] for r in rows],
            "url": ["https://site.example.org/a"] * n, "referrer": [None] * n, "visitorId": ["v"] * n,
            "country": [None] * n, "device": [None] * n, "userAgent": ["Mozilla/5.0"] * n,
        }
        path = src / f"pageviews-{i}.parquet"
        pq.write_table(pa.table(cols, schema=schema), path)
        os.utime(path, (1_800_000_000 + 60 * i, 1_800_000_000 + 60 * i))
    sink, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    pv.watermarked_hourly(pv.view_stream(spark, str(src), "pageviews-*.parquet", files_per_batch=1), sink, cp)
    out = sorted((r.windowStart, r.views) for r in spark.read.parquet(sink).collect())
    # view 8 arrives hours behind the watermark and is dropped; the repeat of view 3 counts once;
    # windows still open at the end are not written; each window is written once
    assert out == [(base, 2), (base + timedelta(hours=1), 1), (base + timedelta(hours=2), 1), (base + timedelta(hours=3), 1)]


def test_adhoc_sql_joins_both_databases_and_caps_rows(spark, sf001):
    adhoc.register(spark, sf001)
    assert adhoc.adhoc_sql(spark, sf001).count() > 0
    capped = adhoc.run_sql(spark, "SELECT * FROM data_values CROSS JOIN (SELECT 1 AS one)")
    assert capped.count() == min(6000, spark.table("data_values").count())
    assert spark.table("analytics_pageviews").count() == spark.read.parquet(os.path.join(sf001, "pageviews.parquet")).count()
    assert spark.table("analytics_pageviews").columns == [f.split()[0] for f in SCHEMAS["pageviews"].split(", ")]


def test_views_are_counted_before_charts_join_them(spark, sf001):
    plan = adhoc.adhoc_sql(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") < plan.rindex("Aggregate ")
