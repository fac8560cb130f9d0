"""Render logged conversations for training, each conversation once.

Chat logs often hold a snapshot of the conversation after every turn. Each turn
gets a rolling hash of the conversation up to it. A conversation whose full hash
is also the hash of a proper prefix elsewhere was logged again later with more
turns; an anti-join removes it. Of identical conversations the one with the
smallest id stays. Only then are the turns joined into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import staged


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add to turns (conv, turn, role, text) their place and the hashes of the prefix they end.

    The hash of a prefix folds in one hash per turn and place, so it rolls on from
    turn to turn. Two 64-bit hashes make chance matches negligible.
    """
    one = Window.partitionBy("conv")
    order = one.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (turns.withColumn("place", F.row_number().over(order))
            .withColumn("a", F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far))
            .withColumn("b", F.bit_xor(F.xxhash64("text", "role", "place")).over(so_far))
            .withColumn("n_turns", F.count(F.lit(1)).over(one)))


def render_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", *, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """(``key``, n_turns, text) for every maximal conversation.

    Each turn is rendered as ``start`` role, a line break, the text and ``end``. Turns
    stand in the order of ``turn``, ties in the order of role and text, nulls first.
    Exactly repeated rows count once. A null role reads "unknown", a null text is
    empty, and turns with a null key form a conversation of their own. Other columns
    are not read.
    """
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("unknown")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    placed = staged(prefix_hashes(rows), "conversation-prefixes")
    last = F.col("place") == F.col("n_turns")
    ids = F.min(F.struct(F.col("conv").isNull().alias("unnamed"), "conv")).alias("first")
    full = placed.where(last).groupBy("a", "b", "place").agg(ids)
    prefixes = placed.where(~last).select("a", "b", "place").distinct()
    kept = full.join(prefixes, ["a", "b", "place"], "left_anti").select(F.col("first.conv").alias("kept"))
    shown = F.concat(F.lit(start), F.col("role"), F.lit("\n"), F.col("text"), F.lit(end))
    chosen = placed.join(kept, F.col("conv").eqNullSafe(F.col("kept")), "left_semi")
    return (chosen.groupBy("conv").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("place", shown.alias("shown")))).alias("parts"))
        .select(F.col("conv").alias(key), "n_turns", F.array_join(F.col("parts.shown"), "\n").alias("text")))
