"""Conversations from messages that quote each other.

Quoted lines (``>``, ``>>``, ...) are hashed without their marks, spaces and case and joined to
the message that first wrote them. A message answers the one it quotes at the lowest level that
is found; following these links gives threads in reply order, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"^[ ]*(?:>[ ]*)+"
#: A line that introduces a quote, such as "Ana wrote:".
INTRODUCTION = r"^.{0,200}\b(?:wrote|schrieb|escribió|a écrit) ?:[ ]*$"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\r?\n", -1)


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def own_text(text: Column) -> Column:
    """A message without quoted lines, the lines that introduce them and, where such lines went, outer
    empty lines. A message that quotes nothing stays as it is."""
    lines = _lines(text)

    def quoted(at: Column) -> Column:
        return F.coalesce(quote_level(F.get(lines, at)) > 0, F.lit(False))

    def introduces(line: Column, at: Column) -> Column:  # an empty line may lie between
        return line.rlike(INTRODUCTION) & (quoted(at + 1) | (F.trim(F.get(lines, at + 1)) == "") & quoted(at + 2))

    own = F.filter(lines, lambda line, at: (quote_level(line) == 0) & ~introduces(line, at))
    trimmed = F.regexp_replace(F.array_join(own, "\n"), r"\A(?:[ \t]*\n)+|\s+\z", "")
    return F.when(F.contains(text, F.lit(">")) & (F.size(own) < F.size(lines)), trimmed).otherwise(text)


def _hashed(line: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", "")))


def _parents(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, parent) of each message that quotes an earlier one of its conversation."""
    lines = (messages.select("conv_id", "turn", F.explode(_lines(F.col("text"))).alias("line"))
             .where(F.trim(F.regexp_replace("line", MARKS, "")) != "")
             .select("conv_id", "turn", quote_level(F.col("line")).alias("level"), _hashed(F.col("line")).alias("hash")))
    writer = (lines.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("parent"))
              .checkpoint())  # so that adaptive execution can split a conversation's common lines
    return (lines.where("level > 0").join(writer, ["conv_id", "hash"]).where("parent < turn")
            .groupBy("conv_id", "turn", "level", "parent").count()
            .groupBy("conv_id", "turn")
            .agg(F.max(F.struct(-F.col("level"), "count", "parent"))["parent"].alias("parent")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) as (conv_id, thread, depth, turn, parent, role, text).

    ``thread`` is the turn that the thread began with and ``depth`` the number of answers from
    there; reading in order of conv_id, thread, depth and turn gives every answer after what it
    answers. Messages that quote nothing known begin a thread. Null texts stay null and quote
    nothing; repeated rows stay repeated; a row without conv_id or turn is a thread of its own;
    other columns are left out."""
    parents = _parents(messages).checkpoint()
    open_ends = parents.select("conv_id", "turn", F.col("parent").alias("top"), F.lit(1).alias("depth"))
    above = open_ends.limit(0)  # messages whose thread is known
    while not open_ends.isEmpty():  # each round doubles the answers that are stepped over
        higher = above.unionAll(open_ends).select("conv_id", F.col("turn").alias("top"), F.col("top").alias("higher"),
                                                  F.col("depth").alias("more"))
        stepped = (open_ends.join(higher, ["conv_id", "top"], "left")
                   .select("conv_id", "turn", F.coalesce("higher", "top").alias("top"),
                           (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                           F.col("more").isNotNull().alias("open")).checkpoint())
        above = above.unionAll(stepped.where("not open").drop("open"))
        open_ends = stepped.where("open").drop("open")
    placed = parents.join(above, ["conv_id", "turn"]).checkpoint()
    return (messages.select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"))
            .join(placed, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("top", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "parent", "role", "text"))
