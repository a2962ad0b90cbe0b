"""Chat training text from conversations, once from the point of view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Consecutive turn numbers that are rendered as one row.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render every dialogue once for each participant, who speaks as the assistant.

    All others become users who are called by name, and system messages stay. Returns
    conversation, ``speaker``, ``part``, ``text`` and ``learn``: the character ranges ``start, end``
    (end excluded) of the assistant's messages with their end marks, on which a model is trained.

    A dialogue is cut into parts of ``PART_TURNS`` turn numbers, so that a conversation of any length
    spreads over many rows; the texts of its parts in order are the whole. Turns are in order of
    number, then speaker and text; those without a number come last, in part null.

    A turn that is stored several times counts once. A null speaker is called ``unknown``, a null text
    is empty, and a null conversation is one conversation. Signs other than letters, digits, ``-`` and
    ``_`` in names become ``_``. Marks inside messages are broken up with a space, so no message can
    end its turn. A conversation with system messages alone has no participant and gives no row.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.regexp_replace(speaker_col, r"[^\p{L}\p{N}_-]", "_"), F.lit("unknown")).alias("name"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |")).alias("message"),
    ).distinct()
    parts = (rows.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
             .groupBy("conversation", "part")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "name", "message"))).alias("turns")))
    speakers = (rows.where(F.col("name") != SYSTEM)
                .select(F.col("conversation").alias("of"), F.col("name").alias("speaker")).distinct())
    views = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("of")))

    def render(turn: Column) -> Column:
        role = (F.when(turn["name"] == F.col("speaker"), F.lit("assistant"))
                .when(turn["name"] == SYSTEM, F.lit(SYSTEM))
                .otherwise(F.concat(F.lit("user name="), turn["name"])))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(turn["message"], F.lit(END)).alias("body"),
                        (turn["name"] == F.col("speaker")).alias("own"))

    nowhere = F.array().cast("array<struct<start:int,end:int>>")

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"),
                        F.when(turn["own"], F.array_append(state["learn"], span)).otherwise(state["learn"]).alias("learn"))

    return views.withColumn("rendered", F.transform("turns", render)).select(
        F.col("conversation").alias(conversation_col), "speaker", "part",
        F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("rendered", F.struct(F.lit(0).alias("at"), nowhere.alias("learn")), advance,
                    lambda state: state["learn"]).alias("learn"))
