"""Render logged conversations for training, each only in its longest form.

Chat logs often hold a snapshot after every turn: the same conversation with
one, two, three turns.  Each prefix of a conversation gets a hash that rolls
on from turn to turn.  A conversation whose own hash is that of another's
shorter prefix is a snapshot of it and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def render_longest(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", template: str = TURN) -> DataFrame:
    """Conversations that are not the beginning of another one, as text.

    Returns ``conversation_col``, ``turns``, ``copies`` (conversations with
    exactly these turns, of which the smallest id stands here) and
    ``rendered``.  Turns follow their number; those without one come last,
    and turns that repeat number, role and text count once.  A NULL
    role is rendered as ``unknown``, a NULL text as empty.  Turns without a
    conversation id belong to none and are left out.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("unknown")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).distinct()
    so_far = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = rows.withColumn("number", F.row_number().over(so_far))

    def rolled(seed: int):
        return F.bit_xor(F.xxhash64("number", "role", "text", F.lit(seed))).over(so_far.rowsBetween(Window.unboundedPreceding, 0))

    numbered = stored_step(
        numbered.withColumn("prefix", F.struct("number", rolled(1).alias("a"), rolled(2).alias("b")))
        .withColumn("last", F.lead("number").over(so_far).isNull()), "chat-turns")

    whole = numbered.where("last").groupBy("prefix").agg(F.min("conv").alias("conv"), F.count("*").alias("copies"))
    beginnings = numbered.where("not last").select("prefix").distinct()
    longest = whole.join(beginnings, "prefix", "left_anti").select("conv", "copies")

    before, between, after = template.partition("{role}")[0], *template.partition("{role}")[2].split("{text}")
    line = F.concat(F.lit(before), "role", F.lit(between), "text", F.lit(after))
    return (
        numbered.select("conv", "number", line.alias("line")).join(longest, "conv")
        .groupBy("conv", "copies").agg(F.sort_array(F.collect_list(F.struct("number", "line"))).alias("lines"))
        .select(F.col("conv").alias(conversation_col), F.size("lines").cast("bigint").alias("turns"), "copies",
                F.array_join("lines.line", "").alias("rendered"))
    )


def run_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations in their longest form, rendered turn by turn."""
    return render_longest(read_table(spark, folder, "conversations"))
