"""Display labels of the statistics report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_label(elapsed: Column, total: Column) -> Column:
    """Progress label such as ``317 de 395`` (days elapsed 'de' days in term)."""
    return F.concat(elapsed.cast("string"), F.lit(" de "), total.cast("string"))


def percent_label(pct: Column) -> Column:
    """A percentage with exactly two decimals followed by ``%``; null stays null.

    ``format_number`` with the pattern ``0.00`` rounds the exact binary value
    half-even and uses no grouping, so 2.675 gives ``2.67`` and -0.001 gives
    ``-0.00``, like Python's ``f"{x:.2f}"``.
    """
    text = F.call_function("format_number", pct, F.lit("0.00"))
    return F.when(pct.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(text, F.lit("%"))
    )
