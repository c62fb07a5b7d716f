"""Cooking-method labels read from the end of a food name.

A label is the first vocabulary entry, in vocabulary order, whose suffix form
ends the name exactly (case-sensitive, nothing after the closing parenthesis).
The expression is a chain of ``CASE WHEN`` branches, evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cooking methods the published summary uses, in match order.
DEFAULT_METHODS = (
    "boiled", "caramelized", "deep-fried", "pan-fried", "pasteurized", "pickled",
    "raw", "roasted", "steamed", "stewed", "stir-fried", "UHT",
)


def suffix_forms(method: str, qualified: bool) -> list[str]:
    """Suffixes that carry ``method``: ' (m)', and with ``qualified`` also ' m)'."""
    forms = [f" ({method})"]
    if qualified:
        forms.append(f" {method})")
    return forms


def suffix_label(name: Column, methods: Sequence[str], qualified: bool = False) -> Column:
    """The first method whose suffix ends ``name``, else null."""
    expr = None
    for method in methods:
        cond = None
        for form in suffix_forms(method, qualified):
            test = name.endswith(F.lit(form))
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, F.lit(method)) if expr is None else expr.when(cond, F.lit(method))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))
