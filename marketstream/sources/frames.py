"""Captured socket frames: ``conn_id``, ``received_at``, ``value`` (the frame text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

FRAME_SCHEMA = StructType(
    [
        StructField("conn_id", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)


def read_frames(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """Captured frames as a batch table from Parquet."""
    reader = spark.read.schema(FRAME_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def stream_frames(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captured frames as a stream of Parquet files arriving in ``path``.

    Frames are handed on unchanged: no parsing, trimming or dropping.
    """
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def frames_from_records(records: DataFrame) -> DataFrame:
    """Frames carried on a raw-frame topic, batch or stream, as captured frames.

    ``conn_id`` names the topic and partition the frame came from,
    ``received_at`` is the record timestamp and ``value`` the UTF-8 frame
    text, so every frame operator runs on a queue of raw frames as well.
    """
    return records.select(
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string")).alias("conn_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )
