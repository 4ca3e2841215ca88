"""Preference examples for chat models: one prompt, and a preferred and a rejected continuation.

Two conversations share their turns up to some point. These turns are rendered once as the
prompt. What follows in each is a completion, in segments that say whether the model should
learn to write them: the assistant's words and the marker that ends them, nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(f"{END}\n"))


def _segments(turns: Column) -> Column:
    """Two segments per turn: its marker with the role, and its text with the end marker."""
    head = lambda t: F.struct(_head(t).alias("text"), F.lit(False).alias("learn"))
    body = lambda t: F.struct(_body(t).alias("text"), (t["role"] == LEARNED_ROLE).alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(head(t), body(t))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt, prompt_turns, chosen, rejected and differs.

    turns: pair_id, chosen (whether the turn belongs to the preferred conversation), turn,
    role and text. ``chosen`` and ``rejected`` are arrays of (text, learn); their texts joined
    are the rendered completions.

    The prompt leaves at least one turn to each conversation that has any. If both are equal,
    ``differs`` is false. A null role or text counts as empty, and a repeated row once; turns
    with the same number follow by role and text, those without one come first. A missing
    conversation has an empty completion, and the other one is then no prompt.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.sort_array(F.collect_set(F.when(F.coalesce("chosen", F.lit(False)) == side, turn))).alias(name) for side, name in ((True, "good"), (False, "bad"))]
    pairs = turns.groupBy("pair_id").agg(*sides)
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, False)
    shorter = F.least(F.size("good"), F.size("bad"))
    common = F.greatest(F.when(first_other > 0, F.least(first_other - 1, shorter - 1)).otherwise(shorter - 1), F.lit(0)).cast("int")
    split = pairs.withColumn("prompt_turns", common).withColumn("differs", first_other > 0)
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return split.select(
        "pair_id",
        F.array_join(F.transform(F.slice("good", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
        "prompt_turns",
        _segments(rest("good")).alias("chosen"),
        _segments(rest("bad")).alias("rejected"),
        "differs",
    )
