"""Sinks for enriched feed rows.

* ``append_to_index`` / ``start_index_stream``: append-only writes to a named
  index, created on first write and never overwritten.  With the search-index
  connector the index name is the resource; offline each index is a Parquet
  folder under a root.
* ``merge_into_index``: documents keyed by an id, so replayed or re-run input
  replaces documents instead of duplicating them.
* ``store_by_date``: tables partitioned by UTC date where a run replaces only
  the dates it brings.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def index_location(root: str | None, index_name: str, fmt: str) -> str:
    """Where an index lives: the bare index name for the search-index connector, else a folder."""
    if fmt == SEARCH_INDEX_FORMAT or not root:
        return index_name
    return f"{root.rstrip('/')}/{index_name}"


def append_to_index(
    df: DataFrame, index_name: str, root: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Append a batch of rows to ``index_name``; existing documents are never replaced."""
    df.write.mode("append").format(fmt).options(**(options or {})).save(index_location(root, index_name, fmt))


def start_index_stream(
    df: DataFrame,
    index_name: str,
    checkpoint: str,
    root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending a stream of rows to ``index_name`` with its own checkpoint.

    The checkpoint records consumed offsets and committed batches, so a
    restart on it resumes without loss; the file sink commits each batch
    exactly once.
    """
    writer = (
        df.writeStream.format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(index_location(root, index_name, fmt))


def read_index(spark: SparkSession, index_name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(index_location(root, index_name, fmt))


# Documents of one (topic, partition) are grouped in blocks of this many offsets.
OFFSET_BLOCK = 1 << 20


def document_id() -> F.Column:
    """Document id of a topic record: ``<topic>/<partition>/<offset>``."""
    return F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def merge_into_index(spark: SparkSession, docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Merge documents into the index at ``path`` by ``doc_id``; a second run changes nothing.

    ``docs`` needs ``doc_id``, ``topic``, ``partition`` and ``offset``.  The
    index is partitioned by topic, partition and offset block, so a run
    rewrites only the blocks its input touches: the touched blocks are read,
    documents with incoming ids are replaced, the result is staged in a folder
    this run creates and then swapped in with a dynamic partition overwrite.
    With the search-index connector the connector upserts by id instead.
    """
    if fmt == SEARCH_INDEX_FORMAT:
        (
            docs.write.format(fmt)
            .option("es.mapping.id", "doc_id")
            .option("es.write.operation", "upsert")
            .mode("append")
            .save(path)
        )
        return
    incoming = docs.withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK)).dropDuplicates(["doc_id"])
    parts = ["topic", "partition", "offset_block"]
    if path_exists(spark, path):
        # One range for each topic partition, so that only folders of touched blocks are read.
        block = F.col("offset_block")
        ranges = incoming.groupBy("topic", "partition").agg(F.min(block).alias("low"), F.max(block).alias("high")).collect()
        touches = [(F.col("topic") == r.topic) & (F.col("partition") == r.partition) & block.between(r.low, r.high) for r in ranges]
        stored = spark.read.format(fmt).load(path).where(reduce(or_, touches, F.lit(False)))
        touched = incoming.select(*parts).distinct()
        kept = stored.join(touched, on=parts, how="left_semi").join(
            incoming.select("doc_id"), on="doc_id", how="left_anti"
        )
        merged = kept.unionByName(incoming, allowMissingColumns=True)
    else:
        merged = incoming
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    merged.hint("rebalance", *parts).write.format(fmt).partitionBy(*parts).save(staging)
    (
        spark.read.format(fmt)
        .load(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*parts)
        .save(path)
    )
    p, fs = _hadoop_path(spark, staging)
    fs.delete(p, True)


def store_by_date(df: DataFrame, path: str, date_column: str = "date", fmt: str = "parquet") -> None:
    """Write rows partitioned by ``date_column``, replacing only the dates present in ``df``.

    Running twice with the same input leaves the same table.  Rows are
    rebalanced by date before the write, so each date gets a few well-sized
    files and adaptive execution splits a date that is too large for one task.
    """
    (
        df.hint("rebalance", date_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(date_column)
        .save(path)
    )
