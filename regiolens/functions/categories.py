"""Ordered substring rules that classify a free-text weapon label.

Matching is on the lower-cased label; the first rule with a matching keyword
wins and a label matching none (NULL included) gets the fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category rules in priority order: (category, keywords).
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("uav", ("uav", "shahed", "geran", "gerbera", "drone")),
    ("guided_bomb", ("kab", "guided bomb")),
)
FALLBACK_CATEGORY = "missile"
CATEGORIES = ("uav", "guided_bomb", "missile")


def classify(label: Column,
             rules: Sequence[tuple[str, Sequence[str]]] = CATEGORY_RULES,
             fallback: str = FALLBACK_CATEGORY) -> Column:
    text = F.lower(F.coalesce(label, F.lit("")))
    expr = None
    for category, keywords in rules:
        hit = None
        for kw in keywords:
            cond = F.instr(text, kw) > 0
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))
