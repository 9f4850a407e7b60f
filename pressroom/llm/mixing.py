"""Interleaving sources by target weight with a Pfair schedule.

Documents of a source are cut in blocks.  In a schedule with one block a slot, block j of a source of
weight w may run from slot floor(j / w) and must run before slot ceil((j + 1) / w).  Taking the released
block with the earliest deadline each time meets all deadlines, so at any slot every source
is within one block of its share.

That takes a table of slots, so small sources get a common share first, and its slots are dealt out
among them: halved by weight again and again until each half is one source.  The nth slot of a half
follows from n and the two weights, so there may be any number of sources and weights are never
rounded to parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.llm.shared import settled
from pressroom.operators.common import broadcast_if_small

#: Name under which sources too small for a share of their own run together.
REST = ""


def power_shares(docs: DataFrame, power: float = 0.5, parts: int = 5000) -> DataFrame:
    """Target shares (source, share) for ``mix``, in proportion to a power of each source's rows.

    A power below 1 lifts small sources.  Sources with a hundredth of the total or more get a share of
    their own, to the nearest of ``parts`` parts; the others, and rows without source, get their weight
    within the rest.
    """
    sizes = settled(docs.groupBy(F.coalesce("source", F.lit(REST)).alias("source")).agg(F.pow(F.count("*").cast("double"), power).alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    own = (F.col("source") != REST) & (F.col("size") >= total / 100)
    rest, least = sizes.agg(F.sum(F.when(~own, F.col("size"))), F.min(F.when(own, F.struct("size", "source")))).first()
    if rest and rest < total / 100 and least:  # too little for a share that rounds well, so one more joins it
        own, rest = own & (F.col("source") != least["source"]), rest + least["size"]
    shares = sizes.select("source", F.when(own, F.round(F.col("size") * (parts / total))).otherwise(F.col("size") / (total + 1)).alias("share"))
    return shares.union(docs.sparkSession.createDataFrame([(REST, float(max(1, round((rest or 0) * parts / total))))], shares.schema)) if rest else shares


def cycle(shares: DataFrame) -> DataFrame:
    """One period of the schedule: (source, nth, slot, parts), the slot in which a source's nth block runs.

    With whole shares the schedule repeats after as many slots as there are parts.  It is folded over
    the slots in one expression; ``shares`` is a small table of targets, never of data.
    """
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("source", F.col("share").cast("long").alias("share")))).alias("s"), F.sum("share").cast("long").alias("parts"))
    # done[i] blocks of source i have run before slot t; its next one is released at done[i] * parts / share.
    runs = listed.select(
        "s",
        "parts",
        F.expr("""
        aggregate(
          sequence(0L, parts - 1),
          named_struct('done', transform(s, x -> 0L), 'runs', cast(array() as array<struct<i:int,nth:bigint>>)),
          (a, t) -> transform(
            array(array_min(transform(s, (x, i) -> if(
              a.done[i] * parts div x.share <= t,
              named_struct('deadline', ((a.done[i] + 1) * parts + x.share - 1) div x.share, 'i', i),
              null))).i),
            next -> named_struct(
              'done', transform(a.done, (d, i) -> if(i = next, d + 1, d)),
              'runs', concat(a.runs, array(named_struct('i', next, 'nth', a.done[next])))))[0],
          a -> a.runs)""").alias("runs"),
    )
    return runs.select("s", "parts", F.posexplode("runs").alias("slot", "run")).select(
        F.expr("s[run.i].source").alias("source"), "run.nth", F.col("slot").cast("long").alias("slot"), "parts"
    )


def turns(weights: DataFrame) -> DataFrame:
    """(source, turns) for sources with any positive weights: how to find the slots of each.

    Sources lie side by side on a line, sorted by size, each as long as its weight.  The line is halved
    until every piece holds the middle of one source.  Each halving that parts sources is a turn
    (level, right, own): the source is in the right half or not, and that half gets ``own`` of 2^30 slots.
    """
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    sized = weights.select("source", F.greatest(F.lit(1), F.round(F.col("weight") * (2.0**50 / total))).cast("long").alias("w"))
    sized = sized.withColumn("size", F.floor(F.log2("w"))).withColumn("part", F.pmod(F.xxhash64("source"), F.lit(256)))
    ahead = lambda w: F.coalesce(F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("size", "part").agg(F.sum("w").alias("w")).select("size", "part", ahead(Window.orderBy("size", "part")).alias("before"))
    placed = sized.withColumn("inner", ahead(Window.partitionBy("size", "part").orderBy("source"))).join(parts, ["size", "part"])
    halves = settled(
        placed.select("source", "w", F.expr("2 * (before + inner) + w").alias("middle"), F.explode(F.sequence(F.lit(0), F.lit(52))).alias("level"))
        .select("source", "w", "level", F.expr("shiftright(middle, level + 1)").alias("piece"), F.expr("shiftright(middle, level) & 1 = 1").alias("right"))
    )
    sums = halves.groupBy("level", "piece").agg(F.sum("w").alias("both"), F.sum(F.when(F.col("right"), F.col("w"))).alias("high"))
    # Both halves get a slot now and then, however small, and the two numbers add up to 2^30.
    sums = sums.where("high < both").select("level", "piece", F.expr("greatest(1L, least((1L << 30) - 1, cast(round(high / both * (1L << 30)) as long)))").alias("high"))
    turn = F.struct("level", "right", F.expr("if(right, high, (1L << 30) - high)").alias("own"))
    return halves.join(sums, ["level", "piece"]).groupBy("source").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def mix(docs: DataFrame, shares: DataFrame, block_rows: int = 50) -> DataFrame:
    """``docs`` in mixed order, with columns ``slot`` (the block's slot) and ``place`` (row in the block).

    ``shares`` (source, share) holds positive target shares.  Whole ones count slots.  Sources with a
    share below 1 divide the slots of the source ``REST`` in proportion to it, each within a few blocks
    of its part.  ``REST`` has one part if no whole share is listed for it.  Sources that are not listed,
    null ones too, run together as one source of the rest, with the share below 1 that is listed for
    ``REST``, or else the least one.  Every row is kept: once a source has run out its slots stay empty,
    and the others go on at their rates.  Blocks have ``block_rows`` rows, the last of a source maybe
    fewer.  Rows are dealt to blocks by a hash of all their columns; equal rows are interchangeable.

    A source is numbered in about as many groups as each group has rows, so neither a group nor the
    list of groups gathers a large source in one task.
    """
    shares = settled(shares.select("source", F.col("share").cast("double").alias("share")))
    lanes = shares.where("share >= 1").select(F.col("source").alias("lane"), F.col("share").cast("long").alias("share"))
    small = shares.where("share < 1").select("source", F.col("share").alias("weight"))
    if lanes.where(F.col("lane") == REST).isEmpty():
        lanes = lanes.union(docs.sparkSession.createDataFrame([(REST, 1)], lanes.schema))
    if small.where(F.col("source") == REST).isEmpty():
        small = small.union(small.agg(F.lit(REST), F.coalesce(F.min("weight"), F.lit(1.0))))
    lanes = settled(lanes)
    ways = small.select("source").join(turns(small), "source", "left").select("source", F.lit(REST).alias("lane"), "turns")
    ways = settled(ways.union(lanes.where(F.col("lane") != REST).select("lane", "lane", F.lit(None))).withColumnRenamed("source", "own"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("h"))
    rows = rows.join(broadcast_if_small(ways.select("own")), F.col("row.source") == F.col("own"), "left").withColumn("own", F.coalesce("own", F.lit(REST)))
    sizes = settled(rows.groupBy("own").agg(F.ceil(F.sqrt(F.count("*"))).alias("groups")))
    rows = rows.join(broadcast_if_small(sizes), "own").withColumn("group", F.pmod("h", "groups")).drop("groups")
    behind = Window.partitionBy("own").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("own", "group").agg(F.count("*").alias("n")).select("own", "group", F.coalesce(F.sum("n").over(behind), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("own", "group").orderBy("h")) - 1
    ranked = rows.withColumn("rank", nth).join(groups, ["own", "group"]).withColumn("rank", F.col("rank") + F.col("before"))
    slots = cycle(lanes.withColumnRenamed("lane", "source")).select(F.col("source").alias("lane"), "nth", F.col("slot").alias("first"), "parts")
    # From the smallest half up: which slot of the half around it the nth slot of a half is.
    block = F.expr(f"""
        aggregate(coalesce(turns, array()), rank div {block_rows}, (n, t) -> if(
          t.right,
          (2 * n + 1) * (1L << 29) div t.own,
          ((2 * n + 1) * (1L << 29) - 1) div t.own))""")
    placed = (
        ranked.join(broadcast_if_small(ways), "own")
        .withColumn("block", block)
        .join(F.broadcast(lanes), "lane")
        .withColumn("nth", F.expr("block % share"))
        .join(F.broadcast(slots), ["lane", "nth"])
        .select("row", F.expr("first + block div share * parts").alias("slot"), F.expr(f"cast(rank % {block_rows} as int)").alias("place"))
    )
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("slot", "place")]
    return placed.select(*columns, "slot", "place").orderBy("slot", "place")
