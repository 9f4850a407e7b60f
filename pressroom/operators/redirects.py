"""Dead addresses that readers, posts or charts still use, and live pages to redirect them to."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.urls import normalized_origin_path, site_path
from pressroom.operators.common import cut_lineage

#: One edit is allowed for every so many characters of a dead path.
CHARACTERS_PER_EDIT = 5
#: Edits within which every dead path looks for a live one at first.
FIRST_RADIUS = 2
#: Live and dead paths that meet in one task, about.
LIVE_BLOCK, DEAD_BLOCK = 20_000, 20_000
#: Pairs of paths that are measured at a time, at least.
MEASURED = 10_000


def used_paths(path_views: DataFrame, broken_links: DataFrame, broken_embeds: DataFrame, broken_origins: DataFrame) -> DataFrame:
    """(path, views, posts, charts) of every address that views, broken links, embeds or origins name.

    Each kind of use is counted by path before they are put together, so a much viewed page moves as one row.
    """
    linking = broken_links.select(F.col("target").alias("path"), F.lit("wordpress").alias("store"), F.col("postId").cast("string").alias("postKey")).union(
        broken_embeds.select(F.concat(F.lit("grapher/"), "slug"), "store", "postKey")
    )
    origins = broken_origins.select(normalized_origin_path("originUrl").alias("path"), "chartId").filter("path is not null")
    none = F.lit(0).cast("bigint")
    parts = (
        path_views.select("path", "views", none.alias("posts"), none.alias("charts"))
        .union(linking.groupBy("path").agg(F.count_distinct("store", "postKey").alias("posts")).select("path", none, "posts", none))
        .union(origins.groupBy("path").agg(F.count_distinct("chartId").alias("charts")).select("path", none, none, "charts"))
    )
    return parts.groupBy("path").agg(*[F.sum(c).alias(c) for c in ("views", "posts", "charts")])


def dead_paths(used: DataFrame, live: DataFrame, chart_slugs: DataFrame) -> DataFrame:
    """Used paths that are neither the home page, a ``live`` path, nor a chart under a present or former slug."""
    slug = F.when(F.col("path").startswith("grapher/"), F.regexp_extract("path", r"^grapher/([^/]*)", 1))
    gone = used.filter("path <> ''").join(live, "path", "left_anti").withColumn("slug", slug)
    return gone.join(chart_slugs.select("slug"), "slug", "left_anti").drop("slug")


class _Texts:
    """Texts as one array of characters, and for each text a set of 256 bits with one for each two neighbours."""

    def __init__(self, texts: pa.Array):
        chars = [t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()]
        self.length = np.fromiter(map(len, chars), np.int64, len(chars))
        self.start = np.cumsum(self.length) - self.length
        self.flat = np.frombuffer("".join(chars).encode("utf-32-le"), np.uint32)
        self.of = np.repeat(np.arange(len(chars)), self.length)
        at = np.flatnonzero(self.of[1:] == self.of[:-1])
        bit = (self.flat[at] * np.uint32(2654435761) + self.flat[at + 1] * np.uint32(2246822519)) * np.uint32(3266489917) >> np.uint32(24)
        self.marks = np.zeros((4, len(chars)), np.uint64)
        np.bitwise_or.at(self.marks, (bit >> 6, self.of[at]), np.uint64(1) << (bit & 63).astype(np.uint64))

    def places(self) -> np.ndarray:
        """For each text and character, the bits of the places where it stands; characters 128 apart share them."""
        found = np.zeros((len(self.length), 128), np.uint64)
        place = np.arange(len(self.flat)) - self.start[self.of]
        few = place < 64
        np.bitwise_or.at(found, (self.of[few], self.flat[few] & 127), np.uint64(1) << place[few].astype(np.uint64))
        return found


def _edits(places: np.ndarray, dead: _Texts, i: np.ndarray, live: _Texts, j: np.ndarray) -> np.ndarray:
    """At least so many edits lie between each pair of texts; 0 for dead ones of more than 64 characters.

    This is Myers' bit-parallel edit distance, over all pairs at once: a number holds a column of the table.
    """
    one, length, start = np.uint64(1), live.length[j], live.start[j]
    last = (np.clip(dead.length[i], 1, 64) - 1).astype(np.uint64)
    more, less, edits = np.full(len(i), ~np.uint64(0)), np.zeros(len(i), np.uint64), dead.length[i].copy()
    for at in range(length.max()):
        same = places[i, live.flat[start + np.minimum(at, length - 1)] & 127]
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more), more & across
        edits += np.where(at < length, (up >> last & one).astype(np.int64) - (down >> last & one).astype(np.int64), 0)
        up, down, kept = up << one | one, down << one, same | less
        more, less = down | ~(kept | up), up & kept
    return np.where(dead.length[i] > 64, 0, edits)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Pair of blocks, whether of its dead paths, and rows, from batches sorted by these."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pair", "dead")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield int(keys[a, 0]), bool(keys[a, 1]), batch.slice(a, b - a)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a dead and a live path of each pair of blocks that may be within the dead path's radius.

    An edit breaks up two pairs of neighbouring characters at most and makes two new ones, so paths within r
    edits differ in at most 4 r marks, and in length by r.
    """

    at, kept, live = None, [], None
    for pair, is_dead, batch in _blocks(batches):
        if pair != at:
            at, kept, live = pair, [], None
        if not is_dead:
            kept.append(batch)
            continue
        if not kept:
            continue
        if live is None:
            rows = pa.Table.from_batches(kept)
            rows = rows.take(np.argsort(pc.utf8_length(rows["low"]), kind="stable"))
            live = _Texts(rows["low"].combine_chunks())
        dead, radius = _Texts(batch.column("low")), batch.column("radius").to_numpy()
        places, found, many = dead.places(), [], 0
        first, last = np.searchsorted(live.length, dead.length - radius), np.searchsorted(live.length, dead.length + radius, "right")
        for i, (a, b, r) in enumerate(zip(first, last, radius)):
            differ = np.bitwise_count(live.marks[0, a:b] ^ dead.marks[0, i])
            for word in (1, 2, 3):
                differ += np.bitwise_count(live.marks[word, a:b] ^ dead.marks[word, i])
            near = np.flatnonzero(differ <= 4 * r)
            found.append((np.full(len(near), i), near + a))
            many += len(near)
            if many and (many >= MEASURED or i == len(radius) - 1):
                x, y = map(np.concatenate, zip(*found))
                close = _edits(places, dead, x, live, y) <= radius[x]
                d, s = pa.Table.from_batches([batch]).take(x[close]), rows.take(y[close])
                columns = [d["low"], d["k"], d["radius"], s["low"], s["path"]]
                yield from pa.table(columns, names=["low", "k", "radius", "near", "suggestion"]).to_batches()
                found, many = [], 0


def near_pairs(dead: DataFrame, n_dead: int, live: DataFrame, n_live: int) -> DataFrame:
    """Pairs of a dead path and a live one within its radius, and those of very long dead ones that may be.

    Blocks of dead paths meet blocks of live ones, so a task holds one block and a path travels once for each
    block of the other side.
    """
    across, down = -(-n_live // LIVE_BLOCK), -(-n_dead // DEAD_BLOCK)
    block, every = "cast(pmod(xxhash64(low), {}) as int)", "explode(sequence(0, {}))"
    d = dead.withColumn("a", F.expr(block.format(down))).withColumn("b", F.expr(every.format(across - 1)))
    s = live.withColumn("b", F.expr(block.format(across))).withColumn("a", F.expr(every.format(down - 1)))
    pair = (F.col("a") * across + F.col("b")).alias("pair")
    none = F.lit(None).cast("int")
    both = s.select(pair, F.lit(False).alias("dead"), "low", "path", none.alias("k"), none.alias("radius")).union(
        d.select(pair, F.lit(True), "low", F.lit(None).cast("string"), "k", "radius")
    )
    met = both.repartition(across * down, "pair").sortWithinPartitions("pair", "dead")
    return met.mapInArrow(_candidates, "low string, k int, radius int, near string, suggestion string")


def similar_paths(dead: DataFrame, live: DataFrame) -> DataFrame:
    """The nearest ``live`` path of each ``dead`` path within a fifth of its characters, ignoring case.

    Returns (path, suggestion, distance); ties go to the least suggestion in binary order.  Most dead paths are
    a slip or two away from a live one, so all look within a small radius first, and only those that find
    nothing there look further.  Every two paths are compared by marks of their characters, and
    those that may be near enough are measured.
    """
    k = F.floor(F.length("path") / CHARACTERS_PER_EDIT).cast("int")
    dead = dead.select("path", F.lower("path").alias("low"), k.alias("k"))
    s = cut_lineage(live.filter("path <> ''").groupBy(F.lower("path").alias("low")).agg(F.min("path").alias("path")))
    left, n_live, radius, found = cut_lineage(dead.select("low", "k").distinct()), s.count(), FIRST_RADIUS, []
    while n_live and (n_left := left.count()):
        pairs = near_pairs(left.withColumn("radius", F.least("k", F.lit(radius))), n_left, s, n_live)
        pairs = pairs.withColumn("distance", F.expr("levenshtein(low, near, radius)")).filter("distance >= 0")
        near = cut_lineage(pairs.groupBy("low", "k").agg(F.min(F.struct("distance", "suggestion")).alias("best")))
        found.append(near)
        left = cut_lineage(left.filter(F.col("k") > radius).join(near, ["low", "k"], "left_anti"))
        radius += max(2, radius // 2)
    if not found:
        return dead.select("path", F.lit(None).cast("string").alias("suggestion"), F.lit(None).cast("int").alias("distance")).limit(0)
    return dead.join(reduce(DataFrame.union, found), ["low", "k"]).select("path", "best.suggestion", "best.distance")


def redirect_suggestions(used: DataFrame, site_urls: DataFrame, chart_slugs: DataFrame) -> DataFrame:
    """Every dead path with its uses and the most similar live path, if one is near enough."""
    live = cut_lineage(site_urls.select(site_path("url").alias("path")).distinct())
    # Cut here as well: filters on a path would be pushed into the long expressions that derive it.
    dead = cut_lineage(dead_paths(cut_lineage(used), live, chart_slugs))
    return dead.join(similar_paths(dead, live), "path", "left").select("path", "views", "posts", "charts", "suggestion", "distance")
