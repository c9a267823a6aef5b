"""Format preference pairs: one shared prompt, two masked completions.

A pair's chosen and rejected conversations share their first turns.  The
longest common prefix of turns becomes the prompt, written once; what follows
on either side becomes a completion.  In a completion only the assistant's
words are to be learned, so each carries the spans a loss applies to.  All of
it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame, text: str = "text") -> DataFrame:
    """One row per conversation of a table of turns: ``conv_id`` and its ordered ``turns``.

    Turns without a number come last; equal numbers are ordered by role and text.
    """
    row = F.struct(F.col("turn").isNull().alias("_last"), "turn", "role", F.col(text).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _written(turn: Column) -> Column:
    return F.concat(_head(turn), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _written), "")


def _learned(turns: Column) -> Column:
    """``(start, length)`` of the learned characters of rendered ``turns``: the assistant's text and its line end."""
    span = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        head, size = F.char_length(_head(turn)), F.char_length(_written(turn))
        own = F.array(F.struct((done["at"] + head).alias("start"), (size - head).alias("length")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"])
        return F.struct((done["at"] + size).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, span, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Add prompt and completions to pairs with ``chosen`` and ``rejected`` turns (role, text).

    ``n_prompt_turns`` is the length of the common prefix; two turns are equal
    when role and text are, nulls included.  Where one conversation is a
    prefix of the other, its completion is empty.  A null conversation has no
    turns, and an empty table gives an empty result.  Other columns stay, but
    columns named like a new one are replaced.
    """
    chosen, rejected = (F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in ("chosen", "rejected"))
    # The first pair of turns that differ; zip_with fills the shorter side with nulls.
    differ = F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b))
    common = F.array_position(differ, True) - 1
    shared = F.when(common < 0, F.size(chosen)).otherwise(common).cast("int")
    out = pairs.withColumn("n_prompt_turns", shared)
    rest = {c: F.slice(t, F.col("n_prompt_turns") + 1, F.size(t) + 1) for c, t in (("chosen", chosen), ("rejected", rejected))}
    return out.withColumns(
        {
            "prompt": _render(F.slice(chosen, F.lit(1), F.col("n_prompt_turns"))),
            "chosen_text": _render(rest["chosen"]),
            "chosen_learned": _learned(rest["chosen"]),
            "rejected_text": _render(rest["rejected"]),
            "rejected_learned": _learned(rest["rejected"]),
        }
    ).drop("chosen", "rejected")
