"""Render logged conversations as chat text, each conversation once and in its longest form.

Chat services log a conversation again after every turn, so the log holds prefixes of longer
conversations. A running hash over the turns names each prefix; conversations whose whole hash
is that of a longer one's prefix are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.sources.tables import read_table

PREFIX = ["position", "sum0", "sum1", "sum2", "sum3"]


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, each with a 128-bit hash of the conversation up to it and whether it is the last.

    The hash is a running sum over hashes of (position, role, text), in four parts of 32 bits so
    that sums can't overflow.
    """
    turns = (conversations.where("conv_id is not null")
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct())
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("position", F.row_number().over(ordered)).withColumn("is_last", F.lead("position").over(ordered).isNull())
    one, two = F.xxhash64("position", "role", "text"), F.xxhash64("text", "position", "role")
    parts = [one.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(one, 32), two.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(two, 32)]
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return turns.select("*", *(F.sum(p).over(running).alias(f"sum{i}") for i, p in enumerate(parts)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that are no prefix of a longer one; of equal conversations the smallest id."""
    whole = turns.where("is_last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    prefixes = turns.where("not is_last").select(*PREFIX).distinct()
    return whole.join(prefixes, PREFIX, "left_anti").select("conv_id")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of the maximal conversations.

    Repeated rows count once. Turns with equal numbers follow each other by role, then text.
    Null roles and texts are empty. Rows without a conversation id belong to none and are left
    out. Marks of the chat format within a text lose their bars, so no text can forge a turn.
    """
    turns = hashed_turns(conversations)
    safe = F.regexp_replace(F.concat("role", F.lit("\n"), "text"), r"<\|(im_start|im_end)\|>", "<$1>")
    rendered = turns.join(maximal_conversations(turns), "conv_id", "left_semi").select(
        "conv_id", F.struct("position", F.concat(F.lit("<|im_start|>"), safe, F.lit("<|im_end|>\n")).alias("text")).alias("turn"))
    return rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"))


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the whole conversations table."""
    return chat_texts(read_table(spark, tables_dir, "conversations"))
