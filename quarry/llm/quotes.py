"""Conversations from messages that quote each other.

Replies repeat parts of earlier messages behind ``>`` signs. Each quoted line is
hashed and joined to the first message of the conversation that wrote it, which
gives every reply its parent. Conversations are then put in reply order, without
the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .text import BLANK, let, text_of

#: The signs in front of a quoted line: one per level, with or without spaces.
MARKS = "^(?:[ \\t]*>)+"


def parse_lines(text: Column) -> Column:
    """The lines of a message as structs of level (0 for its own), and line without its marks."""
    def line_of(line):
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, MARKS + "[ ]?", "").alias("line"))
    return F.transform(F.split(text, "\\r?\\n"), line_of)


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case with white space as single spaces; null for a blank line."""
    plain = F.lower(F.trim(F.regexp_replace(line, BLANK + "+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def own_text(text: Column) -> Column:
    """A message without its quoted lines."""
    own = lambda lines: F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.trim(F.array_join(let(parse_lines(text), own), "\n"), F.lit(" \t\r\n"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to) for every turn of messages (conv_id, turn, text).

    ``reply_to`` is the latest turn among the writers of the lines quoted at the
    first level, null where nothing is quoted or no earlier turn wrote it. A line
    that several turns wrote counts as the first one's, so a common line makes no
    pairs.
    """
    lines = (messages.select("conv_id", "turn", F.explode(parse_lines(text_of("text"))).alias("x"))
             .select("conv_id", "turn", "x.level", line_hash(F.col("x.line")).alias("hash")).where("hash IS NOT NULL"))
    # Only hashes that are quoted matter, and written out they let Spark split a hot conversation in the join.
    written = materialize(lines.groupBy("conv_id", "hash").agg(
        F.min(F.when(F.col("level") == 0, F.col("turn"))).alias("origin"), F.max("level").alias("deepest"))
        .where("deepest > 0 AND origin IS NOT NULL").drop("deepest"))
    parents = (lines.where("level = 1").join(written, ["conv_id", "hash"]).where("origin < turn")
               .select("conv_id", "turn", F.col("origin").alias("reply_to")))
    every = messages.select("conv_id", "turn", F.lit(None).cast("long").alias("reply_to"))
    return every.union(parents).groupBy("conv_id", "turn").agg(F.max("reply_to").alias("reply_to"))


def find_threads(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, thread, depth) from (conv_id, turn, reply_to).

    ``thread`` is the turn that the chain of replies started with and ``depth`` the
    number of replies since. Every step doubles the distance that pointers reach,
    and is written to the checkpoint folder.
    """
    now = replies.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"),
                         F.col("reply_to").isNotNull().cast("long").alias("depth"))
    while True:
        above = now.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        after = materialize(now.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.coalesce("more", F.lit(0)) > 0).alias("moved")))
        now = after.drop("moved")
        if after.where("moved").isEmpty():
            return now


def chat(role: Column, text: Column) -> Column:
    """One turn in chat format: the role on a line of its own, the text, and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), text, F.lit("\n<|end|>"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) in reply order, without quotes.

    Columns: conv_id, thread, turn, reply_to, depth, role, text, formatted. Rows
    are sorted by conversation, thread and turn, so every reply follows its
    parent. Null and empty texts keep their row with an empty text, a null role
    counts as user, and repeated turns share one place in the order. Messages
    without a conversation or turn reply to nothing.
    """
    kept = messages.select("conv_id", "turn", "role", "text")
    replies = materialize(link_replies(kept))
    threads = find_threads(replies).join(replies, ["conv_id", "turn"])
    rows = kept.select("conv_id", "turn", "role", own_text(text_of("text")).alias("text"))
    return (rows.join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "role", "text", chat(F.col("role"), F.col("text")).alias("formatted"))
            .orderBy("conv_id", "thread", "turn"))
