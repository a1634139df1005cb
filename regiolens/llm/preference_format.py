"""Preference pairs as one shared prompt and two masked completions.

A chosen and a rejected conversation usually start with the same turns.  Those are
rendered once, as the prompt; what follows is rendered for each side, with the spans of
the assistant's own words that a training loss should cover.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

_COMMON = """
    coalesce(nullif(array_position(transform(arrays_zip(chosen_turns, rejected_turns),
                                             t -> t.chosen_turns <=> t.rejected_turns), false), 0) - 1,
             size(chosen_turns))"""


def _turns(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order, as (role, text)."""
    clean = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    ordered = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("pair"), "turn", F.coalesce("role", F.lit("user")).alias("role"), clean.alias("text")).distinct()
    return ordered.groupBy("pair").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(name)).select(
        "pair", F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _rendered(turns: str) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE + "\n")))


def _spans(turns: str, rendered: str) -> Column:
    """Start and length, in characters, of the assistant's words and end marks in the joined turns."""
    header = len(OPEN) + 1
    spans = F.expr(f"""
        transform({turns}, (t, i) -> struct(
            aggregate(slice({rendered}, 1, i), 0L, (n, r) -> n + length(r)) + {header} + length(t.role) as start,
            cast(length(t.text) + {len(CLOSE)} as bigint) as length, t.role as role))""")
    return F.transform(F.filter(spans, lambda s: s["role"] == "assistant"),
                       lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per key that both tables of turns (key, turn, role, text) hold.

    Columns: the key; ``n_common``, the number of leading turns that are equal in role
    and text; ``prompt``, those turns rendered; ``chosen`` and ``rejected``, the other
    turns of each side; ``chosen_spans`` and ``rejected_spans``, where the loss applies.

    Turns are ordered by number, then role and text; exact repetitions count once.  A
    null role is a user's, a null text is empty, and rows without a key belong to no
    conversation.  Marks of the chat format inside a text lose their bars.  Equal
    conversations give two empty completions.
    """
    both = _turns(chosen, key, "chosen_turns").join(_turns(rejected, key, "rejected_turns"), "pair")
    both = both.withColumn("n_common", F.expr(_COMMON))
    for side in ("chosen", "rejected"):
        both = (both.withColumn(f"{side}_rest", F.expr(f"slice({side}_turns, int(n_common) + 1, size({side}_turns))"))
                .withColumn(f"{side}_text", _rendered(f"{side}_rest")))
    return both.select(
        F.col("pair").alias(key), "n_common",
        F.array_join(F.slice(_rendered("chosen_turns"), F.lit(1), F.col("n_common").cast("int")), "").alias("prompt"),
        F.array_join("chosen_text", "").alias("chosen"), F.array_join("rejected_text", "").alias("rejected"),
        _spans("chosen_rest", "chosen_text").alias("chosen_spans"),
        _spans("rejected_rest", "rejected_text").alias("rejected_spans"))
