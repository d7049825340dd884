"""Feed topics: reading topic records and publishing wire records.

On a cluster the topics live in a message queue (``format="kafka"``, with
``subscribe`` and ``kafka.bootstrap.servers`` options); offline the same
records are Parquet folders with the record columns (``topic``,
``partition``, ``offset``, ``timestamp``, ``timestamp_type``, ``key``,
``value``).  Lost offsets never fail a stream (``failOnDataLoss=false``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestamp_type", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)

SCAN_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def read_topics(
    spark: SparkSession,
    path: str | None = None,
    topics: Iterable[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Topic records as a batch table, optionally restricted to ``topics``."""
    topics = list(topics) if topics else None
    if fmt == "kafka":
        opts = {"failOnDataLoss": "false", **(options or {})}
        if topics and "subscribe" not in opts and "subscribePattern" not in opts:
            opts["subscribe"] = ",".join(topics)
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(RECORD_SCHEMA).options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.format(fmt).load(path)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def stream_topics(
    spark: SparkSession,
    path: str | None = None,
    topics: Iterable[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a stream; gaps in offsets are not an error.

    With ``fmt="kafka"`` the topics are subscribed directly and lost offsets
    are tolerated.  Like any queue reader, a first run starts at the end of
    the topic unless ``options`` sets ``startingOffsets`` (for example
    ``earliest``); ``maxOffsetsPerTrigger`` in ``options`` caps a micro-batch.
    With a file format, new files in ``path`` are new records, the filter on
    ``topic`` is pushed into the scan and ``max_files_per_trigger`` caps a
    micro-batch.
    """
    topics = list(topics) if topics else None
    if fmt == "kafka":
        opts = {"failOnDataLoss": "false", **(options or {})}
        if topics and "subscribe" not in opts and "subscribePattern" not in opts:
            opts["subscribe"] = ",".join(topics)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.format(fmt).load(path)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def publish_records(records: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append ``topic``/``value`` records, unkeyed, to a folder per topic (or to the queue).

    Equal values are not merged: every input row becomes one published record.
    Rows with a null value are not published.  Folders keep a column ``timestamp`` if there is one; a
    queue stamps records itself.
    """
    given = ["timestamp"] if "timestamp" in records.columns else []
    out = records.where(F.col("value").isNotNull()).select("topic", *given, "value")
    if fmt == "kafka":
        out.select("topic", "value").write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").format(fmt).options(**(options or {})).partitionBy("topic").save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Published records read back from a folder per topic: ``topic`` and ``value``."""
    return spark.read.format(fmt).load(target).select("topic", "value")
