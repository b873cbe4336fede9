"""Preference pairs in the form that preference training reads.

A pair holds two conversations with one beginning: one that people chose and one that they
rejected. The turns that both share are rendered once as the prompt. What follows in either
conversation becomes its completion, as a list of segments of which only the assistant's count in
training. Everything is expressed in Spark's own functions and works within each row.

A null conversation counts as one without turns, a null role or text as an empty one. Equal
conversations have everything in the prompt and empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation from a table of turns, with ``turns`` in order.

    Repeated turn numbers are ordered by role and text. Rows without a conversation id belong to
    no conversation and are left out before they would all meet in one row.
    """
    entry = F.struct(F.col(turn).alias("turn"), F.col("role"), F.col("text"))
    return (
        turns.where(F.col(conv_id).isNotNull())
        .groupBy(conv_id)
        .agg(F.sort_array(F.collect_list(entry)).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    )


def _clean(turns: Column) -> Column:
    empty = F.lit("")
    return F.transform(
        F.coalesce(turns, F.array().cast(TURNS)),
        lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")),
    )


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _segments(turns: Column, trained_role: str) -> Column:
    """Two segments a turn: its head, never trained on, and its body with the end mark."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_head(t["role"]).alias("text"), F.lit(False).alias("trained")),
                F.struct(
                    F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == trained_role).alias("trained")
                ),
            ),
        )
    )


def format_preferences(
    pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", trained_role: str = "assistant"
) -> DataFrame:
    """``pairs`` with ``_prompt``, ``_chosen`` and ``_rejected``.

    The completions are arrays of (text, trained) segments; their texts, joined and put after the
    prompt, give back the whole conversation. Columns that already have these names are replaced.
    """
    pairs = pairs.drop("_prompt", "_chosen", "_rejected", "_a", "_b", "_shared")
    clean = pairs.withColumns({"_a": _clean(F.col(chosen)), "_b": _clean(F.col(rejected))})
    shorter = F.least(F.size("_a"), F.size("_b"))
    differs = F.transform(F.arrays_zip("_a", "_b"), lambda z: ~z["_a"].eqNullSafe(z["_b"]))
    first = F.array_position(differs, True)
    counted = clean.withColumn("_shared", F.when(first > 0, first - 1).otherwise(shorter).cast("int"))
    rest = {c: _segments(F.slice(c, F.col("_shared") + 1, F.greatest(F.size(c), F.lit(1))), trained_role) for c in ("_a", "_b")}
    prompt = F.transform(
        F.slice("_a", F.lit(1), F.col("_shared")), lambda t: F.concat(_head(t["role"]), t["text"], F.lit("<|end|>\n"))
    )
    return counted.select(
        *pairs.columns,
        F.array_join(prompt, "").alias("_prompt"),
        rest["_a"].alias("_chosen"),
        rest["_b"].alias("_rejected"),
    )
