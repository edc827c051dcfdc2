"""Turn conversations into training examples: one per assistant reply.

An example is the conversation up to and including a reply, and only that reply is
trained on.  Turns after the last reply close the conversation in an example without a
trained part, so the output holds every turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts one
backslash more is put between ``<`` and ``|``, so no text can imitate a mark, and reading
takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def prefix_examples(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``<id>, example, text, loss_start, loss_length`` with the trained span in characters.

    Null roles and texts are empty.  Turns with equal numbers are ordered by role and
    text, repeated rows are repeated turns, and rows without a conversation id form one
    conversation.  A conversation must fit into a row, as its longest example does.
    """
    said = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        escape(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    whole = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), t["text"], F.lit(END)))
    last = whole.select(id_col, "turns", written.alias("written"), F.posexplode("turns").alias("at", "said"))
    last = last.where((F.col("said.role") == "assistant") | (F.col("at") == F.size("turns") - 1))
    trained = F.when(F.col("said.role") == "assistant", F.length("said.text")).otherwise(0)
    examples = last.select(
        id_col, F.col("at").alias("example"), F.array_join(F.slice("written", F.lit(1), F.col("at") + 1), "").alias("text"),
        trained.alias("loss_length"),
    )
    return examples.withColumn("loss_start", F.length("text") - len(END) - F.col("loss_length"))


def read_examples(examples: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold: digests of all turns and of the trained text."""
    loss = F.struct("example", F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")).alias("text"))
    whole = examples.groupBy(id_col).agg(
        F.max_by("text", "example").alias("last"),
        F.sort_array(F.collect_list(loss)).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parts = F.split("last", r"<\|end\|>")
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.split(F.substring(t, len(TURN) + 1, 1 << 30), r"<\|text\|>"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))), "")
    trained = F.array_join(F.transform("losses", lambda x: unescape(x["text"])), "")
    read = whole.select(id_col, turns.alias("turns"), trained.alias("trained"), "formatted_chars")
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
