"""Small helpers shared by operators: checked broadcasts and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Tasks that share the rows of one key in a shuffled join.
SPREAD = 32


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger sides join by shuffle.

    The count runs over the narrow projection the join needs, so it is a cheap column scan.
    Beyond the bound, the shuffle join path applies and adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str, *within: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row a ``key``, when few keys may hold most of the rows.

    A lookup that is too large for a broadcast is repeated ``SPREAD`` times, and the rows of a key are dealt
    out to the copies by the columns ``within`` it.  So no task gets a whole key, neither in the join
    nor in an aggregation behind it, which would otherwise take over the partitions of the join.
    """
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), key, how)
    copies = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_copy", F.pmod(F.xxhash64(*within), F.lit(SPREAD)).cast("int"))
    return dealt.join(copies, [key, "_copy"], how).drop("_copy")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so iterative jobs keep short plans and
    survive lost executors."""
    return df.checkpoint(eager=True)
