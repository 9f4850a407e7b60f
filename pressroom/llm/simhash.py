"""Near-duplicate documents by SimHash fingerprints and ball hashing that meets in the middle.

Two fingerprints within ``2k`` bits of each other share a variant that is within ``k`` bits of both.
So every fingerprint emits all variants within half the radius, equal variants meet in a shuffle,
and the pairs that meet are verified.  An odd radius is first made even: the 64 bits are cut in
as many parts as the radius, each part is left out in turn, and for one of them the rest differs in
a bit less.  Radius 3 takes 132 variants a fingerprint this way, where the ball of 2 bits has 2,081.

A crowded variant never emits all of its pairs.  Fingerprints that agree on the part left out are
all within the radius of each other, so each is linked to its neighbour in sort order only, and the
one nearest to the variant stands for them towards the rest.  Any linked pair stays connected: the
two nearest ones are no further apart than the pair itself.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressroom.llm.shared import components, settled

BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: For each byte value, its eight bits as the low bits of eight byte-wide counters.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, highest bit first."""
    spread = _COUNTERS[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def _fingerprint(text: str, words_each: int) -> int:
    data = text.encode("utf-8", "replace").lower()
    total, n, at, tail = np.zeros(64, np.int64), 0, 0, []
    digest = partial(xxh64_intdigest, seed=42)
    while at < len(data):
        cut = _SPACE.search(data, min(at + BLOCK, len(data)))
        end = cut.end() if cut else len(data)
        words = tail + data[at:end].split()
        at, tail = end, words[max(0, len(words) - words_each + 1) :]
        if len(words) >= words_each:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(words_each))))
            hashes = np.fromiter(map(digest, shingles), np.uint64)
            total += _bit_counts(hashes)
            n += len(hashes)
    if not n and tail:
        total, n = _bit_counts(np.array([digest(b" ".join(tail))], np.uint64)), 1
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_each: int = 3) -> Column:
    """64-bit SimHash of a text as a signed long.

    A-Z are lower-cased, words are runs without ASCII white space, and shingles are
    ``words_each`` words with repeats.  A text with fewer words is one shingle; null and blank texts
    have fingerprint 0.
    """

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words_each) if t else 0 for t in texts], dtype="int64")

    return F.pandas_udf(run, "long")(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ball(max_bits: int) -> list[tuple[int, int, int]]:
    """(bits kept, bits flipped, tag) of each variant; the tag tells the parts left out apart."""
    parts = [sum(1 << int(i) for i in p) for p in np.array_split(np.arange(64), max_bits)] if max_bits % 2 else [0]
    full, out = (1 << 64) - 1, []
    for tag, left_out in enumerate(parts):
        kept = [1 << i for i in range(64) if not left_out >> i & 1]
        place = (left_out & -left_out) * tag if left_out else 0
        for k in range(max_bits // 2 + 1):
            out += [(_signed(full ^ left_out), _signed(sum(flips)), _signed(place)) for flips in combinations(kept, k)]
    return out


def links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of fingerprints within ``max_bits`` bits that connect all that are so linked.

    ``fingerprints`` has one column ``f`` of distinct longs.
    """
    ball = F.array(*[F.struct(*[F.lit(x).cast("long").alias(n) for x, n in zip(v, ("kept", "flips", "tag"))]) for v in _ball(max_bits)])
    met = fingerprints.select("f", F.explode(ball).alias("v")).select(
        F.expr("(f & v.kept) ^ v.flips ^ v.tag").alias("variant"),
        F.expr("f & ~v.kept").alias("rest"),
        F.expr("bit_count(v.flips)").alias("off"),
        "f",
    )
    order = Window.partitionBy("variant").orderBy("rest", "off", "f")
    crowd = settled(
        met.select("variant", "rest", "f", F.lag("f").over(order).alias("f0"), F.lag("rest").over(order).alias("rest0"), F.lead("f").over(order).alias("f1"))
        .where("f0 is not null or f1 is not null")
        .drop("f1")
    )
    near = F.expr(f"bit_count(a ^ b) <= {max_bits}")
    same = crowd.where("rest = rest0").select(F.col("f0").alias("a"), F.col("f").alias("b"))
    heads = crowd.where("rest0 is null or rest <> rest0").select("variant", "rest", "f")
    across = heads.withColumnRenamed("f", "a").join(heads.select("variant", F.col("rest").alias("rest1"), F.col("f").alias("b")), "variant").where("rest < rest1")
    return same.where(near).union(across.select("a", "b").where(near)).distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 3, words_each: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and ``component_id`` is
    the least doc_id reached over links, the row's own included.  Exact copies and repeated rows
    share a fingerprint, so groups of any size count once.  A row without doc_id takes the
    component of its group; that is null if no row of the group has a doc_id.
    """
    rows = settled(docs.select("doc_id", fingerprint(F.col("text"), words_each).alias("f")))
    groups = rows.groupBy("f").agg(F.min("doc_id").alias("least_id"))
    reached = components(links(groups.select("f"), max_bits)).withColumnsRenamed({"node": "f", "component": "root"})
    rooted = settled(groups.join(reached, "f", "left").select("f", "least_id", F.coalesce("root", "f").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of = rooted.join(least, "root").select("f", "component_id")
    return rows.join(of, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
