"""The internal link graph of published posts: link rank and connected clusters.

Both are iterative DataFrame jobs.  Every round checkpoints its result to the shared checkpoint
folder, so plans stay short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.common import cut_lineage
from pressroom.operators.links import internal_link_targets


def link_graph(unified: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes are distinct non-NULL unified slugs; edges run from a legacy post's
    slug to each internal link target that is another node, repeats once."""
    nodes = unified.select(F.col("slug").alias("node")).filter(F.col("node").isNotNull()).distinct()
    legacy = unified.filter(F.col("wordpressId").isNotNull() & F.col("slug").isNotNull()).select(
        F.col("wordpressId").alias("postId"), F.col("slug").alias("src")
    )
    t = internal_link_targets(links).select("postId", F.col("target").alias("dst"))
    edges = (
        legacy.join(t, "postId")
        .select("src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
        .distinct()
    )
    return nodes, edges


def link_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 300) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.  Returns slug, rank, inLinks, outLinks.

    The joins of a round are never broadcasts: those would send all ranks through the driver every time.
    """
    nodes = cut_lineage(nodes)
    edges = cut_lineage(edges)
    n = nodes.count()
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outLinks"))
    in_deg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("inLinks"))
    base = cut_lineage(
        nodes.join(out_deg, "node", "left").join(in_deg, "node", "left").select(
            "node", F.coalesce("outLinks", F.lit(0)).alias("outLinks"), F.coalesce("inLinks", F.lit(0)).alias("inLinks")
        )
    )
    if n == 0:
        return base.select(F.col("node").alias("slug"), F.lit(0.0).alias("rank"), "inLinks", "outLinks")
    weights = cut_lineage(edges.join(out_deg.withColumnRenamed("node", "src"), "src").select("src", "dst", (1.0 / F.col("outLinks")).alias("w")))
    ranks = cut_lineage(base.select("node", "outLinks", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.filter(F.col("outLinks") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (
            weights.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        teleport = (1.0 - damping) / n + damping * dangling / n
        new = cut_lineage(
            ranks.join(contrib.hint("merge"), "node", "left").select(
                "node", "outLinks", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"), F.col("rank").alias("old")
            )
        )
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(F.col("outLinks") == 0, F.col("rank")))
        ).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"link rank did not settle within {max_rounds} rounds")
    return ranks.join(base.select("node", "inLinks"), "node").select(
        F.col("node").alias("slug"), "rank", F.col("inLinks").cast("bigint"), F.col("outLinks").cast("bigint")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of each node: the least node id connected to it, with the component size.

    Rounds alternate min-label propagation over undirected edges with pointer jumping
    (label of the label), which shortens long chains geometrically.
    """
    und = cut_lineage(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        via = und.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl"))
        prop = labels.join(via, "node", "left").select("node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = prop.join(prop.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left").select(
            "node", F.least("label", F.coalesce("ll", "label")).alias("label")
        )
        jump = cut_lineage(jump)
        changed = jump.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("componentSize"))
    return labels.join(sizes, "label").select(F.col("node").alias("slug"), F.col("label").alias("component"), "componentSize")
