"""Chat logs rendered for training, without snapshots of longer conversations.

A service often logs a conversation again after every turn, so the log holds each
conversation many times, cut at different lengths. A rolling hash over the turns
names every beginning of every conversation; one that equals the beginning of a
longer conversation is a snapshot and goes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.text import stored
from cinelytics.operators.joins import salted_join

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame, block_turns: int = 1000) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one; of equal ones the smallest.

    ``turns`` has conv_id, turn, role and text. Turns are compared by number,
    role and text; null is a value like any other, and rows repeated within a
    conversation count once. Rows without conv_id belong to no conversation.
    Long conversations are hashed in blocks of ``block_turns`` turn numbers, so
    that none has to fit into one task.
    """
    parts = [F.coalesce("turn", F.lit(-1)), F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    hashed = (
        turns.where("conv_id is not null")
        .select(
            "conv_id",
            F.coalesce("turn", F.lit(-1)).alias("turn"),
            F.xxhash64(*parts).alias("a"),
            F.xxhash64(F.lit("second"), *parts).alias("b"),
        )
        .distinct()
        .groupBy("conv_id", "turn", F.floor(F.col("turn") / block_turns).alias("block"))
        .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    within = stored(
        hashed.select("conv_id", "block", "turn", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"]), "chat_prefixes"
    )
    blocks = within.groupBy("conv_id", "block").agg(F.max_by(F.struct("turn", "a", "b"), "turn").alias("end"))
    earlier = Window.partitionBy("conv_id").orderBy("block")
    offsets = blocks.select(
        "conv_id",
        "block",
        *[F.coalesce(F.bit_xor(f"end.{c}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"{c}0") for c in "ab"],
        F.max("end.turn").over(Window.partitionBy("conv_id")).alias("last"),
    )
    prefixes = within.join(offsets, ["conv_id", "block"]).select(
        "conv_id",
        "turn",
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
        (F.col("turn") == F.col("last")).alias("whole"),
    )
    whole = prefixes.where("whole").groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("not whole").select("turn", "a", "b").distinct()
    return whole.join(begun, ["turn", "a", "b"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, block_turns: int = 1000) -> DataFrame:
    """``(conv_id, block, n_turns, text)`` of every maximal conversation, ready for training.

    A conversation of up to ``block_turns`` turns is one row; a longer one goes
    on in the next block, and the texts of its blocks in order are the whole.
    Turns stand in order of number, role and text. A null role reads
    ``unknown``, a null text is empty. Markers inside a message get a space, so
    that no message can open or close a turn.
    """
    block = F.floor(F.coalesce("turn", F.lit(-1)) / block_turns)
    placed = turns.where("conv_id is not null").select("conv_id", block.alias("block"), "turn", "role", "text")
    kept = maximal_conversations(turns, block_turns)
    places = placed.select("conv_id", "block").distinct().join(kept, "conv_id", "left_semi")
    message = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    line = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), message, F.lit(TURN_END + "\n"))
    return (
        salted_join(placed, places, ["conv_id", "block"], "left_semi", ["turn"], salts=4)
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
        .select("conv_id", "block", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("text"))
    )
