"""Page-view analytics over the raw view log.

The log holds redelivered events, so every job first keeps each viewId's earliest delivery.  That
is a min over a struct led by (receivedAt, ts, url): an order-independent aggregate that combines
partially before its shuffle.  Only the columns a job needs travel through that shuffle.
Views are the large, skewed side of every join here (one page can draw a large share of all
views), so catalog lookups are broadcast after a size check rather than shuffled by page.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions.times import micros
from pressroom.operators.common import broadcast_if_small
from pressroom.functions.urls import SITE_HOSTS, is_bot, is_http, site_path, strip_space, url_host

# Inactivity that ends a browsing session.
SESSION_GAP_SECONDS = 30 * 60


def earliest_deliveries(pageviews: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per viewId: its delivery with the least receivedAt, then least ts, then least url."""
    rest = [c for c in columns if c not in ("viewId", "receivedAt", "ts", "url")]
    first = F.min(F.struct("receivedAt", "ts", "url", *rest)).alias("d")
    return pageviews.groupBy("viewId").agg(first).select("viewId", "d.*")


def site_views(pageviews: DataFrame, columns: tuple[str, ...] = (), humans_only: bool = True) -> DataFrame:
    """Deduplicated views on the site with their path; bots removed unless ``humans_only`` is off."""
    need = tuple(dict.fromkeys(("userAgent",) + tuple(columns)))
    v = earliest_deliveries(pageviews, need).withColumn("path", site_path(F.col("url"))).filter(F.col("path").isNotNull())
    v = v.withColumn("isBot", is_bot(F.col("userAgent")))
    return v.filter(~F.col("isBot")) if humans_only else v


def top_pages_by_views(pageviews: DataFrame, k: int = 100) -> DataFrame:
    top = path_views(pageviews).orderBy(F.col("views").desc(), F.col("path").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "views")


def trending_pages(pageviews: DataFrame, end: str = "2026-12-01 00:00:00", min_recent: int = 20, k: int = 50) -> DataFrame:
    """Paths whose human views grew most in the last week against the week before."""
    e = F.to_timestamp_ntz(F.lit(end))
    week = F.expr("INTERVAL 7 DAYS")
    ts = F.col("ts")
    v = site_views(pageviews).filter((ts >= e - week - week) & (ts < e))
    g = v.groupBy("path").agg(
        F.count(F.when(ts >= e - week, 1)).alias("recentViews"),
        F.count(F.when(ts < e - week, 1)).alias("previousViews"),
    )
    return (
        g.filter(F.col("recentViews") >= min_recent)
        .withColumn("change", F.col("recentViews") - F.col("previousViews"))
        .orderBy(F.col("change").desc(), F.col("path").asc())
        .limit(k)
    )


def views_by_country_device(pageviews: DataFrame) -> DataFrame:
    c = F.upper(strip_space(F.col("country")))
    v = site_views(pageviews, ("country", "device", "visitorId")).withColumn("country", F.when(c != "XX", c))
    return v.groupBy("country", "device").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))


def bot_traffic_share(pageviews: DataFrame) -> DataFrame:
    v = site_views(pageviews, humans_only=False)
    g = v.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(F.col("isBot"), 1)).alias("botViews")
    )
    return g.withColumn("botShare", F.col("botViews") / F.col("views"))


def unique_visitors_approx(pageviews: DataFrame, log_buckets: int = 13) -> DataFrame:
    v = site_views(pageviews, ("visitorId",)).filter(F.col("visitorId").isNotNull())
    return v.groupBy("path").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitorId", log_buckets)).alias("approxVisitors"), F.count(F.lit(1)).alias("views")
    )


def late_pageviews_audit(pageviews: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per event day: views, views arriving over an hour late, the largest lag, and redeliveries."""
    per_view = pageviews.groupBy("viewId").agg(
        F.min(F.struct("receivedAt", "ts")).alias("d"), F.count(F.lit(1)).alias("deliveries")
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("d.ts"), F.col("d.receivedAt"))
    v = per_view.select(F.to_date("d.ts").alias("day"), lag_us.alias("lag"), "deliveries")
    return v.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("lag") > late_seconds * 1_000_000, 1)).alias("lateViews"),
        F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("maxLagSeconds"),
        F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
    )


def pageview_sessions(pageviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of each visitor's human views, split by more than ``gap_seconds`` of inactivity.

    A visitor's timeline is cut into fixed time chunks that are sessionized in parallel; the
    chunk-local sessions are then stitched in time order.  A very active visitor therefore spreads
    over many tasks, and the stitching step sees at most a few local sessions per chunk.
    """
    v = earliest_deliveries(pageviews, ("visitorId", "userAgent"))
    v = v.filter(F.col("visitorId").isNotNull() & ~is_bot(F.col("userAgent"))).select("visitorId", "ts")
    v = v.withColumn("us", micros("ts")).withColumn("chunk", F.floor(F.col("us") / (chunk_seconds * 1_000_000)))
    gap = gap_seconds * 1_000_000
    wl = Window.partitionBy("visitorId", "chunk").orderBy("us")
    local = v.withColumn("prev", F.lag("us").over(wl)).withColumn(
        "brk", F.when(F.col("prev").isNull() | (F.col("us") - F.col("prev") > gap), 1).otherwise(0)
    )
    local = local.withColumn("li", F.sum("brk").over(wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = local.groupBy("visitorId", "chunk", "li").agg(
        F.min("us").alias("s"), F.max("us").alias("e"), F.min("ts").alias("start"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("views"),
    )
    wg = Window.partitionBy("visitorId").orderBy("s", "chunk", "li")
    stitched = pieces.withColumn("prevEnd", F.lag("e").over(wg)).withColumn(
        "brk", F.when(F.col("prevEnd").isNull() | (F.col("s") - F.col("prevEnd") > gap), 1).otherwise(0)
    )
    stitched = stitched.withColumn("sid", F.sum("brk").over(wg.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return stitched.groupBy("visitorId", "sid").agg(
        F.min("start").alias("sessionStart"), F.max("end").alias("sessionEnd"), F.sum("views").alias("views")
    ).select("visitorId", "sessionStart", "sessionEnd", F.col("views").cast("bigint"))


def page_transitions(pageviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 3600) -> DataFrame:
    """How often readers go from one page to another within a visit, with entries and exits.

    A NULL ``fromPath`` is an entry and a NULL ``toPath`` an exit; repeated views of one page in a row are one
    step.  Views are ordered within a visitor's fixed time chunks, and only the first and last view
    of each chunk are ordered across them, so a very active visitor spreads over many tasks.
    """
    v = site_views(pageviews, ("visitorId",)).filter(F.col("visitorId").isNotNull())
    v = v.select("visitorId", "viewId", "path", micros("ts").alias("us"))
    v = v.withColumn("chunk", F.floor(F.col("us") / (chunk_seconds * 1_000_000)))
    here, order = F.struct("us", "path"), ("us", "viewId")
    within = Window.partitionBy("visitorId", "chunk").orderBy(*order)
    v = v.withColumn("before", F.lag(here).over(within)).withColumn("after", F.lead(here).over(within))
    across = Window.partitionBy("visitorId").orderBy(*order)
    ends = v.filter("before is null or after is null").withColumn("opens", F.col("before").isNull())
    ends = ends.withColumn("before", F.lag(here).over(across)).withColumn("final", F.lead("us").over(across).isNull())
    moves = v.filter("before is not null").select("visitorId", "before", here.alias("here"), F.lit(False).alias("final"))
    moves = moves.union(ends.filter("opens").select("visitorId", "before", here, F.lit(False)))
    moves = moves.union(ends.filter("final").select("visitorId", here, F.lit(None).cast("struct<us:bigint,path:string>"), "final"))

    def step(a, b):
        return F.struct(a.alias("fromPath"), b.alias("toPath"))

    outside, left, reached = F.lit(None).cast("string"), F.col("before.path"), F.col("here.path")
    new_visit = F.col("here.us") - F.col("before.us") > gap_seconds * 1_000_000
    steps = (
        F.when(F.col("final"), F.array(step(left, outside)))
        .when(F.col("before").isNull(), F.array(step(outside, reached)))
        .when(new_visit, F.array(step(left, outside), step(outside, reached)))
        .when(left != reached, F.array(step(left, reached)))
    )
    return moves.select("visitorId", F.explode(steps).alias("s")).groupBy("s.fromPath", "s.toPath").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("visitorId").alias("visitors")
    )


def chart_views_resolved(pageviews: DataFrame, lookup: DataFrame) -> DataFrame:
    """Human views of chart pages per chart, following renamed slugs through the slug lookup."""
    v = site_views(pageviews, ("visitorId",))
    slug = F.when(F.col("path").startswith("grapher/"), F.regexp_extract("path", r"^grapher/([^/]*)", 1))
    v = v.withColumn("slug", slug).filter(F.col("slug").isNotNull())
    return v.join(broadcast_if_small(lookup.select("slug", "chartId")), "slug").groupBy("chartId").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )


def post_views_by_type(pageviews: DataFrame, unified: DataFrame) -> DataFrame:
    """Human views per page type of the unified post whose slug equals the viewed path."""
    types = unified.filter(F.col("slug").isNotNull()).select(F.col("slug").alias("path"), "type").distinct()
    v = site_views(pageviews, ("visitorId",)).select("viewId", "path", "visitorId")
    return v.join(broadcast_if_small(types), "path").groupBy("type").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )


def tag_views(pageviews: DataFrame, unified: DataFrame, post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Human views of published legacy posts per tag, each view at most once per tag."""
    legacy = unified.filter(F.col("wordpressId").isNotNull() & F.col("slug").isNotNull()).select(
        F.col("slug").alias("path"), F.col("wordpressId").alias("postId")
    )
    post_tag = (
        post_tags.select(F.col("post_id").alias("postId"), F.col("tag_id").alias("tagId"))
        .join(tags.select(F.col("id").alias("tagId"), F.col("name").alias("tagName")), "tagId")
        .distinct()
    )
    per_path = (
        legacy.join(post_tag, "postId")
        .groupBy("tagId", "tagName", "path")
        .agg(F.count_distinct("postId").alias("posts"))
        .join(path_views(pageviews), "path")
    )
    return per_path.groupBy("tagId", "tagName").agg(F.sum("views").alias("views"), F.sum("posts").alias("posts"))


def chart_popularity(charts: DataFrame, chart_views: DataFrame, embed_counts: DataFrame) -> DataFrame:
    out = charts.select(F.col("id").alias("chartId"), "slug")
    out = out.join(chart_views.select("chartId", "views"), "chartId", "left").join(
        embed_counts.select("chartId", F.col("totalPosts").alias("embeds")), "chartId", "left"
    )
    return out.select("chartId", "slug", F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("embeds", F.lit(0)).alias("embeds"))


def path_views(pageviews: DataFrame) -> DataFrame:
    """Human views of every site path.

    Views are counted by URL first, so each URL is taken apart once.  A filter on the path would be moved
    before that count, so views off the site go by their missing sum.
    """
    urls = earliest_deliveries(pageviews, ("userAgent",)).filter(~is_bot("userAgent")).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    on_site = F.when(F.col("path").isNotNull(), F.col("n"))
    return urls.select(site_path("url").alias("path"), "n").groupBy("path").agg(F.sum(on_site).alias("views")).filter("views is not null")


def referrer_sources(pageviews: DataFrame, search: tuple[str, ...] = ("search.example.com",), social: tuple[str, ...] = ("social.example.net",)) -> DataFrame:
    """Human views per day, path and kind of referrer: direct, internal, search, social or other.

    ``search`` and ``social`` list hosts; their subdomains belong to them.
    """
    v = earliest_deliveries(pageviews, ("referrer", "userAgent")).withColumn("path", site_path("url"))
    v = v.filter(F.col("path").isNotNull() & ~is_bot("userAgent")).select("ts", "path", strip_space("referrer").alias("r"))
    host = F.when(is_http("r"), url_host("r"))

    def among(hosts: tuple[str, ...]):
        return reduce(or_, [(host == h) | host.endswith(f".{h}") for h in hosts], F.lit(False))

    source = (
        F.when(F.col("r").isNull() | (F.col("r") == ""), "direct")
        .when(host.isin(*SITE_HOSTS), "internal")
        .when(among(search), "search")
        .when(among(social), "social")
        .otherwise("other")
    )
    return v.groupBy(F.to_date("ts").alias("day"), "path", source.alias("source")).agg(F.count(F.lit(1)).alias("views"))


def referrer_domains(pageviews: DataFrame) -> DataFrame:
    """Where human visitors to the site come from: views and visitors per referring domain.

    The domain is the referrer's host, lower-cased with one leading 'www.' removed; views without
    an http(s) referrer count under a NULL domain (direct visits).  ``isInternal`` marks the site's
    own pages, so navigation inside the site can be told apart from outside traffic.
    """
    v = site_views(pageviews, ("referrer", "visitorId"))
    host = F.when(F.coalesce(is_http(F.col("referrer")), F.lit(False)), url_host(F.col("referrer")))
    domain = F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))
    v = v.select(domain.alias("domain"), "visitorId")
    g = v.groupBy("domain").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))
    return g.select("domain", F.coalesce(F.col("domain").isin(*[h.removeprefix("www.") for h in SITE_HOSTS]), F.lit(False)).alias("isInternal"), "views", "visitors")


#: Views and revisions meet in spans of this length, so that a busy post is spread over tasks by time.
REVISION_SPAN_SECONDS = 7 * 86_400


def revision_views(gdocs: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Views and visitors of each published revision of a GDocs post while it was in force.

    A revision is in force until the next one of its document.  Each is put under all spans of its time that
    the view log covers, which makes the interval join an equi-join on path and span.
    """
    revisions = gdocs.select("id", "revisionId", "slug", "published", F.col("updatedAt").alias("liveFrom")).dropDuplicates(["id", "revisionId"])
    following = Window.partitionBy("id").orderBy("liveFrom", "revisionId")
    live = revisions.withColumn("liveUntil", F.lead("liveFrom").over(following)).filter("published and slug is not null")
    span = lambda ts: F.floor(micros(ts) / F.lit(REVISION_SPAN_SECONDS * 1_000_000))
    logged = pageviews.agg(F.min(span("ts")).alias("firstSpan"), F.max(span("ts")).alias("lastSpan"))
    live = live.join(F.broadcast(logged)).withColumn("start", F.greatest(span("liveFrom"), "firstSpan"))  # one row
    live = live.withColumn("end", F.least(F.coalesce(span("liveUntil"), "lastSpan"), "lastSpan")).filter("start <= end")
    live = live.select(F.col("id").alias("gdocId"), "revisionId", "liveFrom", "liveUntil", F.col("slug").alias("path"), F.explode(F.sequence("start", "end")).alias("span"))
    views = site_views(pageviews, ("visitorId",)).select("path", span("ts").alias("span"), "ts", "visitorId")
    read = views.join(live, ["path", "span"]).filter("ts >= liveFrom and (liveUntil is null or ts < liveUntil)")
    return read.groupBy("gdocId", "revisionId", "liveFrom", "liveUntil").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))
