"""Latest row per key by a total order, as a partial aggregate.

``max(struct(order..., rest...))`` aggregates map-side before the shuffle, so
a hot key costs one row per map task instead of all its rows in one reducer,
and it is a valid streaming aggregate.  Struct comparison puts nulls lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], output: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by every other column in ``output`` order.

    Columns compare with null lowest, so the choice is total and repeats are harmless.
    """
    rest = [c for c in output if c not in order and c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    fields = {c: F.col(f"_latest._o{i}") for i, c in enumerate(order)}
    fields.update({c: F.col(f"_latest.{c}") for c in rest})
    fields.update({k: F.col(k) for k in keys})
    return agg.select(*[fields[c].alias(c) for c in output])
