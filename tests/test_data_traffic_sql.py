"""Data-value, page-view and streaming jobs against their DuckDB statements."""

import pytest

from pressroom.plans import catalog, streams, traffic, traffic_sql

from tests.conftest import assert_same


TIME_CASES = [
    ("bot_traffic_share", traffic.bot_traffic_share, traffic_sql.BOT_TRAFFIC_SHARE),
    ("late_pageviews_audit", traffic.late_pageviews_audit, traffic_sql.LATE_PAGEVIEWS_AUDIT),
    ("pageview_sessions", traffic.pageview_sessions, traffic_sql.PAGEVIEW_SESSIONS),
    ("trending_pages", traffic.trending_pages, traffic_sql.TRENDING_PAGES),
    ("pageviews_hourly_stream", streams.pageviews_hourly_stream, traffic_sql.PAGEVIEWS_HOURLY),
]


@pytest.mark.parametrize("name,job,sql", TIME_CASES, ids=[c[0] for c in TIME_CASES])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, duck_sf001, name, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf001), duck_sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
