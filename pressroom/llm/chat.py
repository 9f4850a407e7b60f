"""Chat transcripts from event logs, rendered for training with a loss mask.

A log holds what happened to the messages of a conversation: they are created, grow by streamed deltas,
are edited and regenerated.  Window functions fold the log into final messages, so a conversation is
never replayed event by event outside Spark's own sorts and aggregates.

Each message becomes ``<turn ROLE>``, its text and ``</turn>`` on lines of their own.  Inside a text, a
control string gets a backslash in front, after doubling those it already has there, so every text can
be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CREATE, DELTA, EDIT, REGENERATE = "create", "delta", "edit", "regenerate"
_CLOSE = "\n</turn>\n"


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log (conv_id, seq, message, action, role, text).

    Events count in order of ``seq``; ``message`` is a message's place in its conversation.  ``create``,
    ``edit`` and ``regenerate`` start the text anew and ``delta`` appends to it.  Regenerating a message
    also drops everything logged before for it and for the messages behind it.  A role holds
    until an event names another.  Null texts are empty and a null action is a delta.  Events that
    share a seq are taken by action and text.
    """
    order = [F.col("seq").asc_nulls_first(), F.col("action").asc_nulls_first(), F.col("text").asc_nulls_first()]
    later = Window.partitionBy("conv_id").orderBy(*[F.col(c).desc_nulls_last() for c in ("seq", "action", "text")]).rowsBetween(Window.unboundedPreceding, -1)
    message = Window.partitionBy("conv_id", "message").orderBy(*order)
    return (
        events.withColumn("role", F.last("role", ignorenulls=True).over(message))
        .withColumn("undone", F.min(F.when(F.col("action") == REGENERATE, F.col("message"))).over(later))
        .where("undone is null or message is null or message < undone")
        .withColumn("at", F.row_number().over(message))
        .withColumn("begin", F.max(F.when(F.col("action").isin(CREATE, EDIT, REGENERATE), F.col("at"))).over(message.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .groupBy("conv_id", "message")
        .agg(
            F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"),
            F.sort_array(F.collect_list(F.when(F.expr("begin is null or at >= begin"), F.struct("at", F.coalesce("text", F.lit("")).alias("text"))))).alias("parts"),
        )
        .select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text"))
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)(</?turn)", r"$1$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)\1\\(</?turn)", "$1$2")


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, segments): each conversation as pieces (text, loss) that put together are its training text.

    ``loss`` marks the texts of role ``learned`` and nothing of the template.  A null role is written as
    an empty one.  Messages are in order of ``message``, null first.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    pieces = F.array(
        F.struct(F.concat(F.lit("<turn "), role, F.lit(">\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == learned, F.lit(False)).alias("loss")),
        F.struct(F.lit(_CLOSE).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", pieces.alias("pieces")))).alias("turns"))
    return turns.select("conv_id", F.flatten("turns.pieces").alias("segments"))


def read_back(formatted: Column) -> Column:
    """The array of (role, text) that a rendered conversation was made of."""
    turns = F.split(formatted, _CLOSE)

    def turn(t: Column) -> Column:
        head = F.substring_index(t, ">\n", 1)
        role = F.substr(head, F.lit(7))
        role = F.array_join(F.transform(F.split(role, r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")
        return F.struct(role.alias("role"), unescaped(F.substr(t, F.length(head) + 3)).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def summary(rendered: DataFrame) -> DataFrame:
    """Sizes and digests of rendered conversations, all read back from their segments.

    ``turns_sha256`` covers role, line break, text, line break of each turn, ``loss_sha256`` the texts
    under the loss mask.  Lengths are in code points.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = rendered.select("conv_id", F.array_join("segments.text", "").alias("formatted"), loss.alias("loss"))
    turns = read.select("*", read_back(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as a log: every row creates a message.

    Repeated rows are turns of their own.  Turns without a number come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select("conv_id", place.alias("seq"), place.alias("message"), F.lit(CREATE).alias("action"), "role", "text")
