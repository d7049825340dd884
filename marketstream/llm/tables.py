"""Intermediate tables in the cluster's shared folder, and joins that check a side's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.session import run_folder

#: A side of a join is sent to every executor only if it holds at most this many numbers (32 MB).
BROADCAST_NUMBERS = 4_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later jobs neither repeat its work nor depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, numbers: Column | None = None) -> DataFrame:
    """A saved table, marked for broadcast if it is small; a larger one is joined by a shuffle.

    ``numbers``: how many numbers a row holds; else one for each column.
    """
    held = small.agg(F.sum(numbers if numbers is not None else F.lit(len(small.columns)))).first()[0] or 0
    return F.broadcast(small) if held <= BROADCAST_NUMBERS else small
