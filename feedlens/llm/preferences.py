"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair begin alike.  The turns they share become the
prompt, rendered once, and what follows in each is its completion.  Only what
the assistant says in a completion is trained on; the spans say where that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|start|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def _turns(conversations: DataFrame, keys: list[str], role: str, text: str, turn: str, name: str) -> DataFrame:
    """Turns of each conversation in order; those that are equal in all respects count once."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    return conversations.groupBy(*keys).agg(F.transform(
        F.array_sort(F.collect_set(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    ).alias(name))


def rendered(turns: Column) -> Column:
    """Turns as one text, each with its role and markers."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit(ROLE_END), t["text"], F.lit(TURN_END))), "")


def trained_spans(turns: Column) -> Column:
    """(start, end) in characters of what the assistant says in the rendered turns, end marker included."""
    head = len(TURN_START) + len(ROLE_END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, t: Column) -> Column:
        said = acc["at"] + head + F.length(t["role"])
        end = said + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(said.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == ASSISTANT, F.concat(acc["spans"], span)).otherwise(
            acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, prompt_turns, prompt, chosen, rejected, chosen_spans, rejected_spans), one row per pair.

    ``chosen`` and ``rejected`` hold a row per turn; conversations with the same
    id are a pair, and an id that only one table has makes no pair.  The prompt
    is the longest run of first turns with equal role and text.  A null role or
    text counts as empty, and a turn given twice counts once.  Turns without an
    id or a number are kept in order before the others of their group (null ids
    form one).  Two equal conversations give empty completions.

    A pair is one training row, so its turns meet in one task.
    """
    keys = [id_col]
    a = _turns(chosen, keys, role_col, text_col, turn_col, "a")
    b = _turns(rejected, keys, role_col, text_col, turn_col, "b").withColumnRenamed(id_col, "other")
    pairs = a.join(b, F.col(id_col).eqNullSafe(F.col("other")))
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1))) for c in ("a", "b")}
    return pairs.select(
        id_col, "prompt_turns", rendered(F.slice("a", 1, F.col("prompt_turns"))).alias("prompt"),
        rendered(rest["a"]).alias("chosen"), rendered(rest["b"]).alias("rejected"),
        trained_spans(rest["a"]).alias("chosen_spans"), trained_spans(rest["b"]).alias("rejected_spans"))
