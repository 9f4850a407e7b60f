"""The tag tree and tag bridges: ancestors, roll-up counts and labelled links."""

from __future__ import annotations

import math
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.operators.common import broadcast_if_small, cut_lineage


# Rows per partition of each round's frontier; frontiers are sized from their row count so a small
# tree is not spread over hundreds of near-empty partitions.
ROWS_PER_PARTITION = 1_000_000


def tag_ancestors(tags: DataFrame) -> DataFrame:
    """All (tagId, ancestorId, depth) pairs of the tag tree, by repeated parent joins.

    Each round extends every open chain by one parent; a chain ends at a missing parent or
    before it would revisit a tag already on it, so cycles terminate.  Rounds equal the depth of
    the deepest chain.  Each round's frontier is cached for the next; every eighth round it is
    checkpointed instead, which keeps plans short on deep trees.
    """
    ids = tags.select(F.col("id").alias("pid"))
    edges = (
        tags.filter(F.col("parentId").isNotNull())
        .select(F.col("id").alias("child"), F.col("parentId").alias("pid"))
        .join(ids, "pid", "left_semi")
        .select("child", F.col("pid").alias("parent"))
        .distinct()
    )
    edges = broadcast_if_small(edges.persist())
    frontier = cut_lineage(
        edges.select(
            F.col("child").alias("tagId"), F.col("parent").alias("ancestorId"), F.lit(1).alias("depth"),
            F.array("child", "parent").alias("path"),
        )
    )
    frontier = frontier.coalesce(max(1, -(-frontier.count() // ROWS_PER_PARTITION)))
    result = [frontier.drop("path")]
    for depth in count(2):
        step = (
            frontier.join(edges, frontier["ancestorId"] == edges["child"])
            .filter(~F.array_contains("path", F.col("parent")))
            .select(
                "tagId", F.col("parent").alias("ancestorId"), (F.col("depth") + 1).alias("depth"),
                F.concat("path", F.array("parent")).alias("path"),
            )
        )
        kept = cut_lineage(step) if depth % 8 == 0 else step.persist()
        n = kept.count()
        if n == 0:
            break
        frontier = kept.coalesce(max(1, -(-n // ROWS_PER_PARTITION)))
        result.append(frontier.drop("path"))
    out = result[0]
    for r in result[1:]:
        out = out.unionByName(r)
    return out.groupBy("tagId", "ancestorId").agg(F.min("depth").cast("int").alias("depth"))


def tag_rollup_counts(tags: DataFrame, ancestors: DataFrame, chart_tags: DataFrame, charts: DataFrame, post_tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Charts and posts per tag, directly and through all descendant tags."""
    ct = chart_tags.select(F.col("chartId").alias("item"), F.col("tagId")).join(charts.select(F.col("id").alias("item")), "item", "left_semi").distinct()
    pt = post_tags.select(F.col("post_id").alias("item"), F.col("tag_id").alias("tagId")).join(posts.select(F.col("id").alias("item")), "item", "left_semi").distinct()
    up = ancestors.select("tagId", F.col("ancestorId").alias("rollTag"))

    def counts(bridge: DataFrame, direct: str, total: str) -> DataFrame:
        d = bridge.groupBy("tagId").agg(F.count(F.lit(1)).alias(direct))
        via = bridge.join(up, "tagId").select(F.col("rollTag").alias("tagId"), "item")
        t = bridge.unionByName(via).distinct().groupBy("tagId").agg(F.count(F.lit(1)).alias(total))
        return d.join(t, "tagId", "full")

    out = tags.select(F.col("id").alias("tagId"), "name")
    out = out.join(counts(ct, "directCharts", "totalCharts"), "tagId", "left").join(counts(pt, "directPosts", "totalPosts"), "tagId", "left")
    return out.select(
        "tagId", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["directCharts", "totalCharts", "directPosts", "totalPosts"]],
    )


def tagged_charts(charts: DataFrame, chart_tags: DataFrame, tags: DataFrame) -> DataFrame:
    pairs = chart_tags.select("chartId", "tagId").distinct()
    return (
        pairs.join(charts.select(F.col("id").alias("chartId"), F.col("title").alias("chartTitle")), "chartId")
        .join(tags.select(F.col("id").alias("tagId"), F.col("name").alias("tagName")), "tagId")
        .select("chartId", "chartTitle", "tagId", "tagName")
    )


def tagged_posts(posts: DataFrame, post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    pairs = post_tags.select(F.col("post_id").alias("postId"), F.col("tag_id").alias("tagId")).distinct()
    return (
        pairs.join(posts.select(F.col("id").alias("postId"), F.col("title").alias("postTitle"), "status"), "postId")
        .join(tags.select(F.col("id").alias("tagId"), F.col("name").alias("tagName")), "tagId")
        .select("postId", "postTitle", "status", "tagId", "tagName")
    )


def tag_mentions(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """Where the words of a tag's name stand one after another in a post's title or markdown.

    Returns (gdocId, wordpressId, tagId, inTitle, mentions).  Texts are cut into runs of as many words as tag
    names have, which meet the names in an equi-join; nothing is compared text by tag.
    """

    def words(c: str) -> Column:
        return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    names = tags.select(F.col("id").alias("tagId"), words("name").alias("words")).filter(F.size("words") > 0)
    sizes = names.agg(F.collect_set(F.size("words")).alias("sizes"))  # one row, as long as the longest name at most
    names = names.select("tagId", F.array_join("words", " ").alias("run"))
    both = F.array(*[F.struct(F.lit(c == "title").alias("title"), words(c).alias("words")) for c in ("title", "markdown")])
    t = texts.select("gdocId", "wordpressId", F.explode(both).alias("t")).filter(F.size("t.words") > 0)
    t = t.join(F.broadcast(sizes)).select("gdocId", "wordpressId", "t.*", F.explode("sizes").alias("size")).filter(F.size("words") >= F.col("size"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))
    t = t.select("gdocId", "wordpressId", "title", F.explode(runs).alias("run"))
    return t.join(broadcast_if_small(names), "run").groupBy("gdocId", "wordpressId", "tagId").agg(
        F.bool_or("title").alias("inTitle"), F.count_if(~F.col("title")).alias("mentions")
    )


def post_tag_suggestions(texts: DataFrame, tags: DataFrame, tagged: DataFrame) -> DataFrame:
    """Tags that a post mentions by name without carrying them; ``tagged`` holds (postId, tagId) of legacy posts."""
    carried = tagged.select(F.col("postId").alias("wordpressId"), "tagId")
    return tag_mentions(texts, tags).join(carried, ["wordpressId", "tagId"], "left_anti").select("gdocId", "wordpressId", "tagId", "inTitle", "mentions")


def chart_tags_labeled(chart_tags: DataFrame, charts: DataFrame, tags: DataFrame) -> DataFrame:
    """Every chart-tag row with the chart title and tag name, NULL where the reference dangles."""
    return (
        chart_tags.select("chartId", "tagId", "keyChartLevel")
        .join(charts.select(F.col("id").alias("chartId"), F.col("title").alias("chartTitle")), "chartId", "left")
        .join(tags.select(F.col("id").alias("tagId"), F.col("name").alias("tagName")), "tagId", "left")
        .select("chartId", "tagId", "keyChartLevel", "chartTitle", "tagName")
    )


def topic_combinations(tagged: DataFrame, ancestors: DataFrame, min_percent: float = 1.0, min_charts: int = 3) -> DataFrame:
    """Sets of topics that charts often have together, with how much more often than by chance.

    A chart's topics are its tags in ``tagged`` (chartId, tagId) and all tags above them.  Frequent sets are
    mined in parallel by FP-growth; those that hold a topic and one above it say nothing new and are dropped.
    """
    own = tagged.select("chartId", "tagId")
    topics = own.union(own.join(ancestors, "tagId").select("chartId", "ancestorId")).distinct().persist()
    baskets = topics.groupBy("chartId").agg(F.collect_list("tagId").alias("items")).persist()
    total = baskets.count()
    least = max(min_charts, math.ceil(total * min_percent / 100))
    # Half a chart below the limit, so that no rounding of the share moves it.
    mined = FPGrowth(minSupport=(least - 0.5) / max(total, least)).fit(baskets).freqItemsets
    sets = cut_lineage(mined.filter(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("charts")))
    single = topics.groupBy("tagId").agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    members = sets.select("items", "charts", F.explode("items").alias("tagId"))
    nested = members.join(ancestors, "tagId").filter(F.array_contains("items", F.col("ancestorId"))).select("items")
    apart = members.join(nested, "items", "left_anti").join(single, "tagId").groupBy("items", "charts").agg(F.product("share").alias("chance"))
    out = apart.select(F.array_join(F.col("items").cast("array<string>"), ",").alias("tagIds"), F.size("items").alias("size"), "charts", (F.col("charts") / F.lit(total) / F.col("chance")).alias("lift"))
    out = cut_lineage(out)
    baskets.unpersist()
    topics.unpersist()
    return out
