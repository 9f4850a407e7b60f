"""DuckDB statements stating what the page-view jobs return, for the tests."""

from __future__ import annotations

from pressroom.plans.catalog_sql import (
    CHART_EMBED_COUNTS,
    CHART_SLUG_LOOKUP,
    GDOCS_CURRENT,
    POSTS_UNIFIED,
    host_sql,
    scheme_sql,
    site_path_sql,
)

FIRST_DELIVERIES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY viewId ORDER BY receivedAt, ts, url) AS rn FROM pageviews
) WHERE rn = 1
"""

BOT = "(contains(lower(userAgent), 'bot') OR contains(lower(userAgent), 'spider') OR contains(lower(userAgent), 'crawl') OR starts_with(userAgent, 'curl/'))"

SITE_VIEWS = f"SELECT *, {BOT} AS isBot FROM (SELECT *, {site_path_sql('url')} AS path FROM ({FIRST_DELIVERIES})) WHERE path IS NOT NULL"

HUMAN_VIEWS = f"SELECT * FROM ({SITE_VIEWS}) WHERE NOT isBot"

TOP_PAGES_BY_VIEWS = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, path) AS INTEGER) AS rank, path, views FROM (
  SELECT path, count(*) AS views FROM ({HUMAN_VIEWS}) GROUP BY path ORDER BY views DESC, path LIMIT 100)
"""

TRENDING_PAGES = f"""
SELECT path, recentViews, previousViews, recentViews - previousViews AS change FROM (
  SELECT path,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-11-24 00:00:00' AND ts < TIMESTAMP '2026-12-01 00:00:00') AS recentViews,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-11-17 00:00:00' AND ts < TIMESTAMP '2026-11-24 00:00:00') AS previousViews
  FROM ({HUMAN_VIEWS}) GROUP BY path
) WHERE recentViews >= 20 ORDER BY change DESC, path LIMIT 50
"""

VIEWS_BY_COUNTRY_DEVICE = f"""
SELECT country, device, count(*) AS views, count(DISTINCT visitorId) AS visitors FROM (
  SELECT CASE WHEN upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) <> 'XX' THEN upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) END AS country,
    device, visitorId FROM ({HUMAN_VIEWS})
) GROUP BY country, device
"""

BOT_TRAFFIC_SHARE = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS views, count(*) FILTER (WHERE isBot) AS botViews,
  count(*) FILTER (WHERE isBot) / count(*) AS botShare
FROM ({SITE_VIEWS}) GROUP BY 1
"""

LATE_PAGEVIEWS_AUDIT = """
WITH v AS (
  SELECT viewId, arg_min(ts, (receivedAt, ts)) AS ts, min(receivedAt) AS receivedAt, count(*) AS deliveries
  FROM pageviews GROUP BY viewId
)
SELECT CAST(ts AS DATE) AS day, count(*) AS views,
  count(*) FILTER (WHERE epoch_us(receivedAt) - epoch_us(ts) > 3600000000) AS lateViews,
  CAST(floor(max(epoch_us(receivedAt) - epoch_us(ts)) / 1000000) AS BIGINT) AS maxLagSeconds,
  count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM v GROUP BY 1
"""

PAGEVIEW_SESSIONS = f"""
WITH v AS (
  SELECT visitorId, ts FROM ({FIRST_DELIVERIES}) WHERE visitorId IS NOT NULL AND NOT {BOT}
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM v WINDOW w AS (PARTITION BY visitorId ORDER BY ts)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY visitorId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT visitorId, min(ts) AS sessionStart, max(ts) AS sessionEnd, count(*) AS views FROM s GROUP BY visitorId, sid
"""

CHART_VIEWS_RESOLVED = f"""
SELECT k.chartId, count(*) AS views, count(DISTINCT v.visitorId) AS visitors
FROM (SELECT *, regexp_extract(path, '^grapher/([^/]*)', 1) AS slug FROM ({HUMAN_VIEWS}) WHERE starts_with(path, 'grapher/')) v
JOIN ({CHART_SLUG_LOOKUP}) k ON k.slug = v.slug
GROUP BY k.chartId
"""

POST_VIEWS_BY_TYPE = f"""
SELECT t.type, count(*) AS views, count(DISTINCT v.visitorId) AS visitors
FROM ({HUMAN_VIEWS}) v JOIN (SELECT DISTINCT slug, type FROM ({POSTS_UNIFIED}) WHERE slug IS NOT NULL) t ON t.slug = v.path
GROUP BY t.type
"""

TAG_VIEWS = f"""
WITH legacy AS (SELECT slug, wordpressId AS postId FROM ({POSTS_UNIFIED}) WHERE wordpressId IS NOT NULL AND slug IS NOT NULL),
pt AS (SELECT DISTINCT pt.post_id AS postId, t.id AS tagId, t.name AS tagName FROM post_tags pt JOIN tags t ON t.id = pt.tag_id)
SELECT pt.tagId, pt.tagName, count(DISTINCT v.viewId) AS views, count(DISTINCT legacy.postId) AS posts
FROM ({HUMAN_VIEWS}) v JOIN legacy ON legacy.slug = v.path JOIN pt ON pt.postId = legacy.postId
GROUP BY pt.tagId, pt.tagName
"""

CHART_POPULARITY = f"""
SELECT c.id AS chartId, c.slug, coalesce(v.views, 0) AS views, coalesce(e.totalPosts, 0) AS embeds
FROM charts c LEFT JOIN ({CHART_VIEWS_RESOLVED}) v ON v.chartId = c.id LEFT JOIN ({CHART_EMBED_COUNTS}) e ON e.chartId = c.id
"""

PAGEVIEWS_INGEST = f"SELECT viewId, ts, receivedAt, url, referrer, visitorId, country, device, userAgent FROM ({FIRST_DELIVERIES})"

PAGEVIEWS_DAILY = f"""
SELECT CAST(ts AS DATE) AS day, path, count(*) AS views, count(DISTINCT visitorId) AS visitors FROM ({SITE_VIEWS}) GROUP BY 1, 2
"""

PAGEVIEWS_HOURLY = f"""
SELECT date_trunc('hour', ts) AS windowStart, date_trunc('hour', ts) + INTERVAL 1 HOUR AS windowEnd,
  CASE WHEN path = '' THEN 'home' WHEN starts_with(path, 'grapher/') THEN 'chart' ELSE 'page' END AS kind, count(*) AS views
FROM ({SITE_VIEWS}) GROUP BY 1, 2, 3
"""

GDOCS_REVISION_STREAM = GDOCS_CURRENT

REFERRER_DOMAINS = f"""
WITH v AS (
  SELECT CASE WHEN {scheme_sql('referrer')} IN ('http', 'https') THEN nullif(regexp_replace({host_sql('referrer')}, '^www\\.', ''), '') END AS domain, visitorId
  FROM ({HUMAN_VIEWS})
)
SELECT domain, coalesce(domain = 'site.example.org', false) AS isInternal, count(*) AS views, count(DISTINCT visitorId) AS visitors
FROM v GROUP BY domain
"""

GDOC_REVISION_VIEWS = f"""
WITH r AS (
  SELECT *, lead(updatedAt) OVER (PARTITION BY id ORDER BY updatedAt, revisionId) AS liveUntil
  FROM (SELECT DISTINCT id, revisionId, slug, published, updatedAt FROM posts_gdocs)
)
SELECT id AS gdocId, revisionId, updatedAt AS liveFrom, liveUntil, count(*) AS views, count(DISTINCT visitorId) AS visitors
FROM r JOIN ({HUMAN_VIEWS}) v ON v.path = r.slug AND v.ts >= updatedAt AND (liveUntil IS NULL OR v.ts < liveUntil) WHERE published GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
WITH v AS (
  SELECT visitorId, path, ts, lag(ts) OVER w AS prev, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS late, row_number() OVER w AS n
  FROM ({HUMAN_VIEWS}) WHERE visitorId IS NOT NULL WINDOW w AS (PARTITION BY visitorId ORDER BY ts, viewId)
), visits AS (
  SELECT visitorId, path, n, sum(CASE WHEN prev IS NULL OR late THEN 1 ELSE 0 END) OVER (PARTITION BY visitorId ORDER BY n) AS visit FROM v
), pages AS (
  SELECT * FROM visits QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY visitorId, visit ORDER BY n)
), steps AS (
  SELECT visitorId, lag(path) OVER (PARTITION BY visitorId, visit ORDER BY n) AS fromPath, path AS toPath FROM pages
  UNION ALL
  SELECT visitorId, arg_max(path, n), NULL FROM pages GROUP BY visitorId, visit
)
SELECT fromPath, toPath, count(*) AS steps, count(DISTINCT visitorId) AS visitors FROM steps GROUP BY fromPath, toPath
"""
