"""Evaluate expensive derived columns exactly once per row.

The optimizer pushes filters below projections by substituting the projected
expressions, so a filter on a column derived from a JSON parse would repeat
the parse (and every path lookup) inside the filter.  Producing the columns
from a one-element ``inline`` generator gives them a single evaluation point
that filters cannot be pushed through, while staying in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per input row."""
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
