"""Chat formatting: collapse logged snapshots of one conversation, then render what remains.

Chat logs often store a conversation again after every turn. Each snapshot is then a
prefix of the next. Every conversation gets a rolling hash per turn; one whose last
hash also stands inside a longer conversation is such a prefix and goes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.sources.storage import Scratch


def _prefixes(turns: DataFrame) -> DataFrame:
    """Place and two rolling hashes of each turn. Both cover the place, role and text of all turns so far."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.distinct().withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a NULL is hashed as an absent value, and told from an empty string by the flags
    facts = ["place", "role", "text", F.col("role").isNull(), F.col("text").isNull()]
    return (placed.withColumn("one", F.bit_xor(F.xxhash64(*facts, F.lit(1))).over(so_far))
            .withColumn("two", F.bit_xor(F.xxhash64(*facts, F.lit(2))).over(so_far)))


def maximal_conversations(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, n_turns, n_snapshots) of the conversations that are no prefix of a longer one.

    Of equal conversations the one with the least ``conv_id`` stays; ``n_snapshots``
    counts how many, itself included, said exactly the same.
    """
    rolled = scratch.save("prefixes", _prefixes(turns).select("conv_id", "place", "one", "two"))
    whole = rolled.groupBy("conv_id").agg(F.max(F.struct("place", "one", "two")).alias("end")).select("conv_id", "end.*")
    distinct = whole.groupBy("place", "one", "two").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots"))
    # every prefix that some conversation goes beyond, once however many do
    inner = (rolled.join(whole.select("conv_id", F.col("place").alias("length")), "conv_id")
             .where("place < length").select("place", "one", "two").distinct())
    return (distinct.join(inner, ["place", "one", "two"], "left_anti")
            .select("conv_id", F.col("place").cast("long").alias("n_turns"), "n_snapshots"))


def _without_marks(text: Column, marks: list[str]) -> Column:
    """``text`` with a space after the first character of every mark, also where marks overlap."""
    found = "|".join(re.escape(mark) for mark in marks)
    return F.regexp_replace(text, rf"(?s)(?=(?:{found}))(.)", "$1 ")


def render_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text) for chat training.

    Returns ``conv_id``, ``n_turns``, ``n_snapshots`` and ``rendered``: per turn, in order,
    the opening mark, the role, a line break, the text and the closing mark. Marks inside
    a text or role are broken up by a space, and line breaks in a role become spaces, so that
    nothing said can open or close a turn. Rows that repeat
    exactly count once; turns with the same number stand in order of role and text, and
    those without a number last. A turn without a role is a user's; one without text is
    empty. Rows without a ``conv_id`` belong to no conversation. Other columns are ignored.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    kept = scratch.save("kept", maximal_conversations(turns, scratch))
    role, text = (_without_marks(F.coalesce(c, F.lit(none)), [opening, closing]) for c, none in (("role", "user"), ("text", "")))
    said = F.concat(F.lit(opening), F.regexp_replace(role, r"\R", " "), F.lit("\n"), text, F.lit(f"{closing}\n"))
    place = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    return (turns.distinct().join(kept, "conv_id")
            .groupBy("conv_id", "n_turns", "n_snapshots")
            .agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), said.alias("said")))).alias("turns"))
            .select("conv_id", "n_turns", "n_snapshots", F.array_join("turns.said", "").alias("rendered")))
