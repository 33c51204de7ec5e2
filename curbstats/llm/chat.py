"""Conversations written as training text, from trees of replies.

Each path from a first message to one without replies is a conversation. Paths are found by
joining the messages with themselves: each pass doubles how far a message's known ancestor is, so
a conversation of n turns takes about log2(n) passes. Everything is a DataFrame operation.

A turn is written as `<turn ROLE>TEXT</turn>` and a line break. In roles and texts `&` becomes
`&amp;` and `<` becomes `&lt;` (in roles also `>` `&gt;`), so no text can look like a mark, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstats.llm.exchange import saved

CLOSE = "</turn>\n"


def chain(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as messages that each answer the one before.

    Equal turn numbers are ordered by role and text. Rows without a conv_id are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.withColumns({"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)})


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` paths of each tree of replies, each as one text.

    Needs conv_id, message_id (unique in its conversation), parent_id (null or unknown: a first
    message), role, text and score; further columns are left out. Paths rank by their mean score
    (null: 0), then by the smaller last message_id. Null roles and texts are empty. Messages that answer each other
    in a circle have no first one and are left out. Returns conv_id, branch (from 1), formatted,
    and loss: structs (start, length) of each assistant text in formatted, in characters from 0.
    """
    key = F.xxhash64("conv_id", F.isnull("conv_id"), "message_id")
    known = messages.select("conv_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    nodes = saved(known.withColumns({"node": key, "above": F.when(F.col("parent_id").isNotNull(),
                                                                   F.xxhash64("conv_id", F.isnull("conv_id"), "parent_id"))}))
    ids = nodes.select(F.col("node").alias("above"))
    jumps = saved(nodes.select("node", "above").join(ids, "above", "left_semi").select("node", "above"))
    leaves = nodes.select("node").join(jumps.select(F.col("above").alias("node")), "node", "left_anti")
    paths = saved(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")))
    step, most = 1, nodes.count()
    while step <= most and not jumps.isEmpty():
        further = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = saved(paths.union(further))
        jumps = saved(jumps.join(jumps.select(F.col("node").alias("above"), F.col("above").alias("top")), "above").select(
            "node", F.col("top").alias("above")))
        step *= 2
    if step > most:  # what still has ancestors goes round in a circle
        paths = paths.join(paths.join(jumps, "node", "left_semi").select("leaf").distinct(), "leaf", "left_anti")

    told = paths.join(nodes, "node")
    text = _escaped(F.col("text"))
    turn = F.struct((-F.col("up")).alias("order"), F.concat(F.lit("<turn "), F.replace(_escaped(F.col("role")), F.lit(">"), F.lit("&gt;")), F.lit(">")).alias("open"),
                    text.alias("text"), (F.col("role") == "assistant").alias("learnt"))
    whole = told.groupBy("leaf").agg(
        F.first("conv_id").alias("conv_id"), F.avg("score").alias("score"), F.min_by("message_id", "up").alias("last"),
        F.array_sort(F.collect_list(turn)).alias("turns"))
    ranked = whole.withColumn("branch", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "last")))
    kept = ranked.where(F.col("branch") <= branches)
    return kept.select("conv_id", "branch", F.array_join(F.transform("turns", lambda t: F.concat(t["open"], t["text"], F.lit(CLOSE))), "").alias("formatted"),
                       _loss(F.col("turns")).alias("loss"))


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _loss(turns: Column) -> Column:
    """Where the assistant's texts lie in the formatted text."""
    kind = "array<struct<start:int,length:int>>"

    def add(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.length(t["open"]), F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length"))).cast(kind)
        return F.struct((start + length + len(CLOSE)).alias("at"), F.when(t["learnt"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), add, lambda done: done["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs (role, text)."""
    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescaped(F.replace(F.regexp_extract(p, r"(?s)^<turn ([^>]*)>", 1), F.lit("&gt;"), F.lit(">"))).alias("role"),
        unescaped(F.regexp_replace(p, r"(?s)^<turn [^>]*>", "")).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
