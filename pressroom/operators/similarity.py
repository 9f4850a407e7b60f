"""Near-copy detection between published posts: word shingles, MinHash LSH and exact Jaccard.

Posts with identical shingle sets are first collapsed to one representative, so a large group of
exact copies never fills an LSH bucket.  Candidate pairs come from banded MinHash signatures and
are confirmed with their exact Jaccard similarity computed from the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import WORD_RE


def post_key(df: DataFrame) -> F.Column:
    return F.when(F.col("gdocId").isNotNull(), F.concat(F.lit("g:"), F.col("gdocId"))).otherwise(
        F.concat(F.lit("w:"), F.col("wordpressId").cast("string"))
    )


def min_hash(shingles: str, seed: int) -> F.Column:
    """Least hash of a shingle array under the hash function numbered ``seed``."""
    return F.array_min(F.transform(shingles, lambda h: F.xxhash64(F.lit(seed), h)))


def shingle_sets(with_content: DataFrame, k: int = 5) -> DataFrame:
    """(post, shingles): distinct hashes of runs of ``k`` consecutive lower-cased words."""
    words = F.regexp_extract_all(F.lower(F.col("markdown")), F.lit(WORD_RE), 0)
    df = with_content.select(post_key(with_content).alias("post"), words.alias("w")).filter(F.size("w") >= k)
    sh = F.transform(F.sequence(F.lit(1), F.size("w") - (k - 1)), lambda i: F.xxhash64(F.array_join(F.slice("w", i, k), " ")))
    return df.select("post", F.array_distinct(sh).alias("sh"))


def near_duplicate_posts(with_content: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (postA < postB) whose exact Jaccard similarity of 5-word shingles is at least ``threshold``.

    With 20 bands of 5 MinHash rows, a pair at similarity 0.9 becomes a candidate with
    probability above 1 - 1e-7; candidates are then checked exactly.
    """
    s = shingle_sets(with_content).withColumn("sig", F.xxhash64(F.array_sort("sh"))).withColumn("n", F.size("sh"))
    members = s.select("post", "sig")
    reps = s.groupBy("sig").agg(F.min("post").alias("rep"), F.first("sh").alias("sh"), F.first("n").alias("n"))
    mins = [min_hash("sh", seed) for seed in range(bands * rows)]
    band_keys = F.array(*[F.xxhash64(F.lit(b), *mins[b * rows : (b + 1) * rows]) for b in range(bands)])
    buckets = reps.select("rep", F.posexplode(band_keys).alias("band", "key"))
    a = buckets.select(F.col("rep").alias("ra"), "band", "key")
    b = buckets.select(F.col("rep").alias("rb"), "band", "key")
    cand = a.join(b, ["band", "key"]).filter(F.col("ra") < F.col("rb")).select("ra", "rb").distinct()
    sh = reps.select("rep", F.explode("sh").alias("h"))
    inter = (
        cand.join(sh.withColumnRenamed("rep", "ra"), "ra")
        .join(sh.withColumnRenamed("rep", "rb"), ["rb", "h"])
        .groupBy("ra", "rb")
        .agg(F.count(F.lit(1)).alias("i"))
    )
    sizes = reps.select("rep", "n")
    scored = (
        inter.join(sizes.withColumnRenamed("rep", "ra").withColumnRenamed("n", "na"), "ra")
        .join(sizes.withColumnRenamed("rep", "rb").withColumnRenamed("n", "nb"), "rb")
        .withColumn("similarity", F.col("i") / (F.col("na") + F.col("nb") - F.col("i")))
        .filter(F.col("similarity") >= threshold)
    )
    sig_of = reps.select("rep", "sig")
    across = (
        scored.join(sig_of.withColumnRenamed("rep", "ra").withColumnRenamed("sig", "sa"), "ra")
        .join(sig_of.withColumnRenamed("rep", "rb").withColumnRenamed("sig", "sb"), "rb")
        .join(members.withColumnRenamed("post", "pa").withColumnRenamed("sig", "sa"), "sa")
        .join(members.withColumnRenamed("post", "pb").withColumnRenamed("sig", "sb"), "sb")
        .select("pa", "pb", "similarity")
    )
    copies = (
        members.withColumnRenamed("post", "pa")
        .join(members.withColumnRenamed("post", "pb"), "sig")
        .filter(F.col("pa") < F.col("pb"))
        .select("pa", "pb", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(copies)
    return pairs.select(
        F.least("pa", "pb").alias("postA"), F.greatest("pa", "pb").alias("postB"), "similarity"
    ).filter(F.col("postA") != F.col("postB")).distinct()
