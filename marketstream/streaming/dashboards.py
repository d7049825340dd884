"""Dashboards kept current while records stream in.

The dashboard aggregate (the same function as the batch dashboard) runs as
a stateful streaming aggregation in update mode without a watermark, so late
records still count in their bucket.  Each micro-batch's changed rows are
written to a slot of their own, and after every few batches the latest row of every key to a
slot for all of them, so the slots can be used again and reading costs as much as the number of keys.
Slots are written with a dynamic partition overwrite, which makes a replayed batch
idempotent; the current dashboard is the latest row per key.  The state store (RocksDB
on a cluster) holds one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import LongType, StructField, StructType

from marketstream.operators.latest import latest_by

BATCH_COLUMN, SLOT_COLUMN = "_batch_id", "_slot"
#: After so many micro-batches the changelog is folded into one row per key.
FOLD_EVERY = 32


def start_dashboard_stream(
    aggregated: DataFrame,
    target: str,
    checkpoint: str,
    keys: Sequence[str],
    available_now: bool = False,
    processing_time: str | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Emit changed dashboard rows, known by their ``keys``, of every micro-batch into the changelog at ``target``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, target, keys, fold_every)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_changes(batch: DataFrame, batch_id: int, target: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> None:
    """Write one micro-batch's rows to the slot it shares with every ``fold_every``-th batch.

    What a slot held before is in a folded slot by then.  Folds take turns with two slots, so the last
    one is whole while the next is written.
    """

    def write(rows: DataFrame, slot: int) -> None:
        rows = rows.withColumn(SLOT_COLUMN, F.lit(slot))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SLOT_COLUMN).parquet(target)

    changes = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    write(changes, batch_id % fold_every)
    if batch_id % fold_every == fold_every - 1:
        log = batch.sparkSession.read.schema(changes.schema).parquet(target)
        write(latest_by(log, keys, [BATCH_COLUMN], changes.columns), -1 - batch_id // fold_every % 2)


def read_dashboard(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Current dashboard: for each key, the row of the latest micro-batch that changed it.

    With the rows' ``schema``, a dashboard that no record has reached yet reads as empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))
    log = reader.parquet(target)
    latest = latest_by(log, keys, [BATCH_COLUMN], [*columns, BATCH_COLUMN])
    return latest.select(*columns)
