"""Posts of both stores: current GDocs revisions, publication, page types, unification, search.

Legacy posts are WordPress rows with HTML bodies; GDocs posts arrive as one row per saved revision
with a JSON body.  A published GDocs post supersedes the legacy post with the same slug.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions import jsonx
from pressroom.functions.text import html_to_markdown, word_count
from pressroom.functions.urls import strip_space

CURRENT_COLUMNS = ("id", "revisionId", "slug", "title", "type", "published", "publishedAt", "updatedAt")


def gdocs_current(gdocs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per GDocs id: the revision with the latest updatedAt, ties to the greatest revisionId.

    Each column is taken with ``max_by`` on (updatedAt, revisionId): order-independent, blind to
    exact repeats (rows equal in id and revisionId are copies), and combined partially before the
    shuffle, so a document with very many revisions never lands whole in one task.  Because every
    column is its own aggregate, a consumer that needs only a few columns never shuffles the rest,
    the document body in particular.  ``extra`` adds more columns (the body, the authors).
    """
    order = F.struct("updatedAt", "revisionId")
    cols = [c for c in CURRENT_COLUMNS[1:] + tuple(extra) if c not in ("updatedAt", "revisionId")]
    aggs = [F.max(order).alias("_key")] + [F.max_by(c, order).alias(c) for c in cols]
    out = gdocs.groupBy("id").agg(*aggs)
    out = out.withColumn("revisionId", F.col("_key.revisionId")).withColumn("updatedAt", F.col("_key.updatedAt"))
    return out.select("id", *CURRENT_COLUMNS[1:], *extra)


def published_gdocs(current: DataFrame) -> DataFrame:
    return current.filter(F.col("published") == F.lit(True))


def published_legacy(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("status") == "publish")


def published_posts(posts: DataFrame, current: DataFrame) -> DataFrame:
    """Published rows of both stores; drafts, private, pending and trashed posts never appear."""
    legacy = published_legacy(posts).select(
        F.lit("wordpress").alias("store"),
        F.col("id").cast("string").alias("postId"),
        "slug",
        "title",
        F.col("published_at").alias("publishedAt"),
        F.col("updated_at").alias("updatedAt"),
    )
    gdocs = published_gdocs(current).select(
        F.lit("gdocs").alias("store"), F.col("id").alias("postId"), "slug", "title", "publishedAt", "updatedAt"
    )
    return legacy.unionByName(gdocs)


def legacy_type(slug: Column, wp_type: Column) -> Column:
    """Page type retrofitted to a legacy post from its slug and WordPress type."""
    return (
        F.when((slug == "about") | slug.startswith("about/"), "about-page")
        .when(slug.startswith("team/"), "author")
        .when(wp_type == "page", "linear-topic-page")
        .otherwise("article")
    )


def legacy_post_types(posts: DataFrame) -> DataFrame:
    return posts.select("id", "slug", legacy_type(F.col("slug"), F.col("type")).alias("type"))


def posts_unified(posts: DataFrame, current: DataFrame, legacy_extra: tuple = (), gdoc_extra: tuple = ()) -> DataFrame:
    """Both stores merged: published GDocs posts, plus published legacy posts whose slug no
    published GDocs post carries.  A NULL slug matches nothing, so it never hides a row."""
    gd = published_gdocs(current)
    legacy = published_legacy(posts).join(gd.select("slug").filter(F.col("slug").isNotNull()), "slug", "left_anti")
    g = gd.select(
        "slug",
        "title",
        "type",
        F.col("id").alias("gdocId"),
        F.lit(None).cast("bigint").alias("wordpressId"),
        *gdoc_extra,
    )
    w = legacy.select(
        "slug",
        "title",
        legacy_type(F.col("slug"), F.col("type")).alias("type"),
        F.lit(None).cast("string").alias("gdocId"),
        F.col("id").alias("wordpressId"),
        *legacy_extra,
    )
    return g.unionByName(w)


def gdoc_markdown_column(content: Column) -> Column:
    """Markdown copy of a GDocs body: headings, text and list items in order, blank-line separated.

    NULL for invalid JSON or a missing body array; '' for an empty body.
    """
    body = jsonx.get_array(jsonx.parse_object(content), "$.body")

    def piece(b: Column) -> Column:
        kind = F.try_variant_get(b, "$.type", "string")
        value = jsonx.get_string(b, "$.value")
        level = jsonx.get_integer(b, "$.level")
        items = jsonx.get_array(b, "$.value")
        item_lines = F.array_join(
            F.transform(
                F.filter(items, lambda e: jsonx.element_type(e) == "STRING"),
                lambda e: F.concat(F.lit("- "), F.try_variant_get(e, "$", "string")),
            ),
            "\n",
        )
        return (
            F.when((kind == "heading") & value.isNotNull(), F.concat(F.repeat(F.lit("#"), F.coalesce(level, F.lit(1)).cast("int")), F.lit(" "), value))
            .when((kind == "text") & value.isNotNull(), value)
            .when((kind == "list") & items.isNotNull(), item_lines)
        )

    pieces = F.filter(F.transform(body, piece), lambda p: p.isNotNull() & (p != ""))
    return F.when(body.isNotNull(), F.array_join(pieces, "\n\n"))


def gdoc_markdown(current_with_content: DataFrame) -> DataFrame:
    return current_with_content.select(F.col("id").alias("gdocId"), gdoc_markdown_column(F.col("content")).alias("markdown"))


def post_markdown(posts: DataFrame) -> DataFrame:
    """Searchable markdown copy of each published legacy post's HTML."""
    return published_legacy(posts).select(F.col("id").alias("postId"), html_to_markdown(F.col("content")).alias("markdown"))


def posts_unified_with_content(posts: DataFrame, current_with_content: DataFrame) -> DataFrame:
    """Unified posts plus the archieml (GDocs JSON) and markdown bodies of their own store."""
    return posts_unified(
        posts,
        current_with_content,
        legacy_extra=(F.lit(None).cast("string").alias("archieml"), html_to_markdown(F.col("content")).alias("markdown")),
        gdoc_extra=(F.col("content").alias("archieml"), gdoc_markdown_column(F.col("content")).alias("markdown")),
    )


UNIFIED_KEY = ("slug", "title", "type", "gdocId", "wordpressId")


def search_posts(with_content: DataFrame, term: str = "attention") -> DataFrame:
    """Posts whose markdown contains ``term`` as a case-insensitive literal substring."""
    hit = F.lower(F.col("markdown")).contains(F.lower(F.lit(term)))
    return with_content.filter(hit).select(*UNIFIED_KEY)


def regex_search(with_content: DataFrame, pattern: str = "[Ss]atellite [a-z]+") -> DataFrame:
    """Posts whose markdown matches ``pattern``, with the leftmost match and the match count."""
    p = F.lit(pattern)
    n = F.regexp_count(F.col("markdown"), p)
    return (
        with_content.filter(F.col("markdown").isNotNull() & F.regexp_like(F.col("markdown"), p))
        .select(
            "slug",
            "gdocId",
            "wordpressId",
            F.regexp_substr(F.col("markdown"), p).alias("firstMatch"),
            n.cast("int").alias("nMatches"),
        )
    )


def post_word_counts(with_content: DataFrame, words_per_minute: int = 200) -> DataFrame:
    words = word_count(F.col("markdown"))
    return with_content.select(
        "slug",
        "gdocId",
        "wordpressId",
        words.alias("words"),
        F.ceil(words / F.lit(words_per_minute)).cast("bigint").alias("readingMinutes"),
    )


def posts_published_by_month(published: DataFrame) -> DataFrame:
    return (
        published.filter(F.col("publishedAt").isNotNull())
        .groupBy("store", F.trunc(F.to_date("publishedAt"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def author_post_counts(current_with_authors: DataFrame) -> DataFrame:
    """Published GDocs documents per author (trimmed, exact case), with first and last publication."""
    authors = (
        published_gdocs(current_with_authors)
        .select("id", "publishedAt", F.explode("authors").alias("author"))
        .select("id", "publishedAt", strip_space(F.col("author")).alias("author"))
        .filter(F.col("author").isNotNull() & (F.col("author") != ""))
        .dropDuplicates(["id", "author"])
    )
    return authors.groupBy("author").agg(
        F.count(F.lit(1)).alias("nPosts"),
        F.min("publishedAt").alias("firstPublishedAt"),
        F.max("publishedAt").alias("lastPublishedAt"),
    )


def gdoc_revision_history(gdocs: DataFrame) -> DataFrame:
    """Revision counts and span per document, and whether it was ever unpublished after publishing."""
    pub = F.col("published") == F.lit(True)
    unpub = F.col("published") == F.lit(False)
    g = gdocs.groupBy("id").agg(
        F.count_distinct("revisionId").alias("nRevisions"),
        F.min("updatedAt").alias("firstUpdatedAt"),
        F.max("updatedAt").alias("lastUpdatedAt"),
        F.count_distinct(F.when(pub, F.col("revisionId"))).alias("publishedRevisions"),
        F.min(F.when(pub, F.col("updatedAt"))).alias("firstPublished"),
        F.max(F.when(unpub, F.col("updatedAt"))).alias("lastUnpublished"),
    )
    return g.select(
        F.col("id").alias("gdocId"),
        "nRevisions",
        "firstUpdatedAt",
        "lastUpdatedAt",
        "publishedRevisions",
        F.coalesce(F.col("lastUnpublished") > F.col("firstPublished"), F.lit(False)).alias("wasUnpublished"),
    )


def successor_audit(posts: DataFrame, current: DataFrame) -> DataFrame:
    """Check each migrated legacy post against its GDocs successor: missing, unpublished, slug, ok."""
    legacy = posts.filter(F.col("gdocSuccessorId").isNotNull()).select(
        F.col("id").alias("postId"), "gdocSuccessorId", F.col("slug").alias("legacySlug")
    )
    cur = current.select(
        F.col("id").alias("gdocSuccessorId"),
        F.lit(True).alias("found"),
        F.col("published").alias("gPublished"),
        F.col("slug").alias("gSlug"),
    )
    result = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("gPublished") == F.lit(False), "unpublished")
        .when(~F.coalesce(F.col("gSlug") == F.col("legacySlug"), F.lit(False)), "slug_differs")
        .otherwise("ok")
    )
    return legacy.join(cur, "gdocSuccessorId", "left").select("postId", "gdocSuccessorId", result.alias("result"))


def gdoc_content_blocks(current_with_content: DataFrame) -> DataFrame:
    """One row per body block of each current GDocs revision, with typed fields."""
    body = jsonx.get_array(jsonx.parse_object(F.col("content")), "$.body")
    blocks = current_with_content.select(F.col("id").alias("gdocId"), F.posexplode(body).alias("position", "b"))
    b = F.col("b")
    items = jsonx.get_array(b, "$.value")
    all_strings = F.forall(items, lambda e: jsonx.element_type(e) == "STRING")
    return blocks.select(
        "gdocId",
        F.col("position").cast("int"),
        jsonx.get_string(b, "$.type").alias("blockType"),
        F.when(jsonx.get_string(b, "$.type") == "heading", jsonx.get_integer(b, "$.level")).cast("int").alias("level"),
        jsonx.get_string(b, "$.value").alias("text"),
        F.when(all_strings, F.transform(items, lambda e: F.try_variant_get(e, "$", "string"))).alias("items"),
    )


def gdoc_content_validation(current_with_content: DataFrame) -> DataFrame:
    """First failed content check per current GDocs revision; passing documents give no row."""
    v = jsonx.parse_object(F.col("content"))
    body = jsonx.get_array(v, "$.body")
    title = jsonx.get_string(v, "$.title")
    reason = (
        F.when(v.isNull(), "invalid_json")
        .when(title.isNull() | ~F.coalesce(title == F.col("title"), F.lit(False)), "title_mismatch")
        .when(body.isNull() | (F.size(body) == 0), "empty_body")
    )
    return (
        current_with_content.select(F.col("id").alias("gdocId"), "revisionId", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
