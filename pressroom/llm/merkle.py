"""Merkle manifest of a dataset: a digest for each row, source and the whole, with proofs for every row.

The rows of a source are the leaves of a tree in which each node is the digest of up to ``FAN`` nodes below
it; the roots of all sources are the leaves of one more tree.  A superblock is a subtree of three
levels.  Superblocks are reduced to one digest each, the few nodes above them are built from those, and
then every superblock is cogrouped with just the outer nodes that its proofs need.  One function finishes
the levels inside, joins inner and outer siblings to proofs and folds the claimed leaves up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.shared import running_totals, settled, stored

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
#: Roots of the sources form a tree under this name; names of sources begin with "=" or are empty.
_TOP = "*"


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 byte count, a colon and its text, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof, as ``manifest`` gives it with ``proofs``."""
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _inner(digests: list[str], size: int) -> list[list[str]]:
    """Levels of a superblock from its leaves up, in a tree of ``size`` leaves."""
    levels = [digests]
    while len(levels) <= LEVELS and FAN ** (len(levels) - 1) < size:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    top = _inner(rows.sort_values("place")["leaf"].tolist(), rows["size"].iloc[0])[-1]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "digest": top})


def _finish(proofs: bool):
    def run(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("place"), outer.iloc[0]
        levels, outside, out = _inner(rows["leaf"].tolist(), rows["size"].iloc[0]), [(s["before"], s["after"]) for s in above["path"]], []
        for at, claimed in enumerate(rows["claimed"]):
            steps = []
            for level in levels[:-1]:
                first = at // FAN * FAN
                steps.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN])))
                at //= FAN
            steps += outside
            for before, after in steps:
                claimed = _digest(before + claimed + after)
            out.append((_digest("".join(before + after for before, after in steps)), claimed, *([[{"before": b, "after": a} for b, a in steps]] if proofs else [])))
        found = pd.DataFrame(out, columns=["proof_sha256", "folded_root", "proof"][: 2 + proofs], index=rows.index)
        return rows[["doc_id", "leaf"]].assign(subroot=above["subroot"], root=above["root"], **found)

    return run


def _with_roots(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with ``root`` of their tree and ``path``: the siblings on the way up.

    ``size`` is the number of nodes that the tree has on this level.
    """
    empty = F.array().cast("array<struct<before:string,after:string>>")
    done = nodes.where("size = 1").select("tree", "place", F.col("digest").alias("root"), empty.alias("path"))
    if nodes.where("size > 1").isEmpty():
        return done
    run = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
    runs = settled(nodes.where("size > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("up"), F.ceil(F.col("size") / FAN).alias("size")).agg(run.alias("run")))
    above = _with_roots(runs.select("tree", F.col("up").alias("place"), "size", F.sha2(F.array_join("run", ""), 256).alias("digest")))
    step = F.struct(F.array_join(F.expr("slice(run, 1, at)"), "").alias("before"), F.array_join(F.expr(f"slice(run, at + 2, {FAN})"), "").alias("after"))
    below = runs.join(above.withColumnRenamed("place", "up"), ["tree", "up"]).select("tree", "up", "root", "path", "run", F.posexplode("run").alias("at", "own"))
    return done.union(below.select("tree", (F.col("up") * FAN + F.col("at")).alias("place"), "root", F.concat(F.array(step), "path")))


def manifest(rows: DataFrame, proofs: bool = False) -> DataFrame:
    """Digests and checked proofs for ``rows`` (doc_id, source, leaf, claimed), all other columns ignored.

    Returns doc_id, leaf, subroot (root of the source), root (of all), proof_sha256 (digest of all siblings from
    the leaf to the root), folded_root (what follows from ``claimed``, or from the leaf if that is null) and
    verified (whether that is the root).  ``proofs`` adds the siblings themselves, level by level.

    Leaves of a source are in order of doc_id, null first and then by digest, so repeated rows are leaves of
    their own.  Sources are in order of their bytes, null first.  No task holds more than a superblock of
    4096 leaves, however large a source is.  An empty table gives no rows.
    """
    kind = rows.schema["doc_id"].dataType
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(rows.select("doc_id", tree.alias("tree"), "leaf", F.coalesce("claimed", "leaf").alias("claimed"), F.lit(1).cast("long").alias("one")), "manifest-leaves")
    ordered = running_totals(leaves, ["tree", "doc_id", "leaf"], "one")
    trees = settled(ordered.groupBy("tree").agg(F.min("behind").alias("first"), F.count("*").alias("size")))
    # Ids travel as text, since pandas would turn a long column with nulls into doubles.
    placed = ordered.join(trees, "tree").select("tree", F.col("doc_id").cast("string").alias("doc_id"), "leaf", "claimed", "size", (F.col("behind") - F.col("first")).alias("place"))
    placed = stored(placed.withColumn("block", F.expr(f"place div {BLOCK}")), "manifest-places")
    tops = placed.groupBy("tree", "block").applyInPandas(_top, "tree string, block long, digest string")
    blocks = settled(tops.join(trees, "tree").select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest"))
    inside = settled(_with_roots(blocks))

    subroots = running_totals(inside.where("place = 0").select("tree", "root", F.lit(1).cast("long").alias("one")), ["tree"], "one")
    top = subroots.select(F.lit(_TOP).alias("tree"), F.col("behind").alias("place"), F.lit(trees.count()).cast("long").alias("size"), F.col("root").alias("digest"))
    whole = subroots.join(_with_roots(top).select(F.col("place").alias("behind"), F.col("root").alias("whole"), F.col("path").alias("rest")), "behind")
    outer = inside.join(whole.select("tree", "whole", "rest"), "tree").select(
        "tree", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "rest").alias("path")
    )
    found = placed.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _finish(proofs),
        "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
        + ", proof array<struct<before:string,after:string>>" * proofs,
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(kind)).withColumn("verified", F.col("folded_root") == F.col("root"))
