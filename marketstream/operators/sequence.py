"""Previous row in order per key, without sending a hot key to one task.

A plain ``lag`` over ``partitionBy(key)`` puts every row of a key in one
task.  Here rows are first split into coarse, ordered buckets of the order
column: ``lag`` runs per (key, bucket), and the first row of each bucket takes
the last row of the nearest earlier non-empty bucket from a small per-bucket
summary.  The result equals the global ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``carry`` column: the value of the previous row.

    Rows are ordered per ``keys`` by ``order`` (which must be unique per key);
    ``bucket`` is a non-decreasing function of ``order``.  The first row of a
    key gets nulls.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    within = Window.partitionBy(*keys, b).orderBy(*order)
    packed = F.struct(*[F.col(c) for c in carry])
    rows = rows.withColumn("_prev", F.lag(packed).over(within))

    last_key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], packed.alias("_v"))
    summary = rows.groupBy(*keys, b).agg(F.max(last_key).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(*keys, b, F.lag(F.col("_last._v")).over(by_bucket).alias("_carry"))

    joined = rows.join(summary, on=[*keys, b], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *df.columns, *[prev[c].alias(f"{prefix}{c}") for c in carry]
    )
