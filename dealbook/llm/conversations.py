"""Chat logs as training texts, without snapshots of conversations that went on.

A chat service that logs the whole history at every turn leaves many records
that are the beginning of a longer one. Every turn gets a hash of all turns up
to it. A conversation whose last such hash is found inside another one is a
snapshot of it and is left out; of equal conversations, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.llm.texts import read

START, END = "<|im_start|>", "<|im_end|>"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's number ``n`` in its conversation and ``prefix``, a hash of all turns up to it.

    The hash is the exclusive or of the turns' own hashes, which depend on
    their numbers, so it rolls on from turn to turn.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    turns = turns.withColumn("n", F.row_number().over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    parts = [F.bit_xor(F.xxhash64(F.lit(seed), "n", F.col("role").isNull(), "role", F.col("text").isNull(), "text"))
             .over(rolling) for seed in (1, 2)]
    return turns.withColumn("prefix", F.struct(*(p.alias(f"h{i}") for i, p in enumerate(parts))))


def maximal(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """The turns (conv, n, role, text) of conversations that are no beginning of another.

    Turns are ordered by ``turn``, then role and text. Repeated rows count
    once. A null conversation id is a conversation of its own.
    """
    turns = turns.select(turns[conversation].alias("conv"), turns[turn].alias("turn"), turns[role].alias("role"),
                         turns[text].alias("text")).distinct()
    hashed = with_prefix_hashes(turns)
    length = Window.partitionBy("conv")
    hashed = hashed.withColumn("turns", F.max("n").over(length))
    # one row per distinct conversation against one per distinct beginning: frequent ones can't pile up
    whole = hashed.filter("n = turns").groupBy("prefix").agg(F.min(F.struct(F.col("conv").isNull(), "conv"))["conv"]
                                                             .alias("conv"))
    begun = hashed.filter("n < turns").select("prefix").distinct()
    kept = whole.join(begun, "prefix", "left_anti").select(F.col("conv").alias("kept"))
    return hashed.join(kept, F.col("conv").eqNullSafe(F.col("kept")), "left_semi").select("conv", "n", "role", "text")


def render(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``turns`` and the ``text`` in chat markup.

    A null role is 'user' and a null text empty.
    """
    line = F.concat(F.lit(START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")),
                    F.lit(END + "\n"))
    lines = F.sort_array(F.collect_list(F.struct("n", line.alias("line"))))
    return turns.groupBy("conv").agg(F.count("*").alias("turns"), F.concat_ws("", lines["line"]).alias("text")) \
        .withColumnRenamed("conv", conversation)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The maximal conversations as training texts; see ``maximal`` and ``render``."""
    return render(maximal(turns, conversation, turn, role, text), conversation)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All maximal conversations as training texts."""
    return format_chats(read(spark, folder, "conversations"))
