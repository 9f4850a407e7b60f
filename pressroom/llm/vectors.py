"""Near-duplicate embeddings: every two vectors of a label are compared, block by block.

The vectors of a label are dealt out in blocks, and every two blocks meet once.  A task keeps one of them in
memory while the other passes by in chunks.  Blocks are as large as memory allows, so a vector
travels once for each block of its label, which is a few times.  A chunk is compared by one matrix product in
single precision; vectors that come near the bound are compared again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.shared import components, stored
from pressroom.operators.common import broadcast_if_small

#: Numbers in a block that a task keeps in memory: 64 MB in double precision.
BLOCK_VALUES = 8_000_000
#: Smaller labels are dealt out in up to three blocks of at least so many vectors, so that several tasks share them.
SHARED_ROWS = 1000
#: Vectors that are compared at a time, with as many others.
CHUNK = 2048
#: More than a cosine in single precision is off.
MARGIN = 1e-3
_PAIR = ["label", "dims", "first", "second"]


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Pair of blocks, whether of its first one, and (unit vectors, nodes, weights), from batches sorted by pair and block."""
    for batch in batches:
        keys = batch.select([*_PAIR, "own"]).to_pandas().to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, CHUNK):
                part = batch.slice(at, min(CHUNK, b - at))
                x = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                *pair, own = keys[at]
                yield tuple(pair), own == pair[2], (_unit(x), part.column("node").to_numpy(), part.column("weight").to_numpy())


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of the pairs with the least id it is connected to, without those themselves."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    far = root != np.arange(len(ids))
    return ids[far], ids[root[far]]


def _linked(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``x`` and ``y`` of the unit vectors with at least this cosine."""
    near = np.flatnonzero((x.astype(np.float32) @ y.astype(np.float32).T).max(axis=1) >= cosine - MARGIN)
    i, j = np.nonzero(x[near] @ y.T >= cosine)
    return near[i], j


def _met(cosine: float):
    """Links between the vectors of each pair of blocks: (node, other, weight).

    Rows with a weight count links of ``node``; rows without one connect it to ``other``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, kept = None, []
        for pair, first, chunk in _chunks(batches):
            if pair != at:
                at, kept = pair, []
            if first:
                kept.append(chunk)
            if first and pair[2] != pair[3]:
                continue
            x, ids, weights = chunk
            found = []
            for y, others, their in kept:
                i, j = _linked(x, y, cosine)
                if others is ids:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    for nodes, ends, weight in ((ids, i, their[j]), (others, j, weights[i])):
                        links = np.bincount(ends, weight, len(nodes)).astype(np.int64)
                        found.append((nodes[links > 0], nodes[links > 0], links[links > 0]))
                    node, other = _forest(ids[i], others[j])
                    found.append((node, other, np.zeros(len(node), np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "weight"])

    return run


def block_pairs(vectors: DataFrame, counted: DataFrame) -> DataFrame:
    """Each of the ``vectors`` once for every block of its label: the pair of blocks that meet, and its own block.

    ``counted`` has a row (label, dims) for each vector or copy of one, to tell how many blocks there are.
    """
    n = F.count("*")
    blocks = F.greatest(F.ceil(n * F.col("dims") / BLOCK_VALUES), F.least(F.lit(3), F.ceil(n / SHARED_ROWS))).cast("int")
    dealt = vectors.join(broadcast_if_small(counted.groupBy("label", "dims").agg(blocks.alias("blocks"))), ["label", "dims"])
    dealt = dealt.withColumn("own", F.expr("cast(pmod(hash(node), blocks) as int)")).withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
    return dealt.select("label", "dims", F.least("own", "met").alias("first"), F.greatest("own", "met").alias("second"), "own", "node", "weight", "embedding")


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors (vec_id, label, embedding) of one label with at least this cosine.

    Returns (vec_id, n_links, component_id, kept) for each vec_id: the number of other vectors linked to it,
    the least vec_id it reaches over links, and whether that is itself.  Vectors that are null, empty or
    zero, hold a null or non-finite component, or lack a label or vec_id link with nothing; so do vectors of
    different lengths.  Of rows that share a vec_id the least by label and embedding counts.

    Equal vectors are one node with a weight, told by a digest, so that only one of them travels.  Links leave
    a task as counts and spanning forests.  The comparisons still grow with the square of a label's vectors.
    """
    rows = embeddings.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    usable = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 "
        "and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    digest = F.when(usable, F.unhex(F.md5(F.col("embedding").cast("string"))))
    rows = stored(rows.withColumn("dims", F.size("embedding")).withColumn("digest", digest), "vectors")
    good, same = rows.where("digest is not null"), ["label", "dims", "digest"]
    node = [F.min("vec_id").alias("node"), F.count("*").alias("weight")]
    pairs = block_pairs(good.groupBy(*same).agg(*node, F.any_value("embedding").alias("embedding")), good)
    met = pairs.repartition(*_PAIR).sortWithinPartitions(*_PAIR, "own").mapInArrow(_met(cosine), "node long, other long, weight long")
    met = stored(met, "vector-links")
    counts = met.where("weight > 0").groupBy("node").agg(F.sum("weight").alias("links"))
    reached = components(met.where("weight = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = good.groupBy(*same).agg(*node).join(counts, "node", "left").join(reached, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    done = rows.select("vec_id", *same).join(found, same, "left")
    component = F.coalesce("component", "vec_id")
    return done.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
