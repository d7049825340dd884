"""Daily capture jobs: raw socket frames to validated wire records on the feed topics.

A capture keeps the frames of the chosen pairs and channels (exact stream
names), inside the daily capture window, validates them, and writes each good
frame's record as UTF-8 JSON to its feed's topic; rejected frames go to one
quarantine with their reason.  The frames are read and parsed once: good
records and rejects leave in a single write, partitioned by route (one route
per topic plus ``quarantine``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstream.feeds import DEFAULT_PAIRS, FEEDS, Feed
from marketstream.operators.filters import (
    CAPTURE_LENGTH_MS,
    CAPTURE_START_MS,
    frame_time_ms,
    in_capture_window,
    stream_names,
)
from marketstream.operators.records import decode_feed
from marketstream.operators.validate import record_struct_column, with_validation

QUARANTINE = "quarantine"
ROUTE = "route"

# Layout of a capture folder: one partition per route (topic or quarantine).
CAPTURE_SCHEMA = (
    "value binary, conn_id string, received_at timestamp, frame string, reason string, field string, route string"
)


def captured_frames(
    frames: DataFrame,
    feeds: Iterable[Feed] = FEEDS,
    pairs: Iterable[str] = DEFAULT_PAIRS,
    start_ms: int = CAPTURE_START_MS,
    length_ms: int = CAPTURE_LENGTH_MS,
) -> DataFrame:
    """Validated frames of the chosen streams inside the capture window.

    Frames of other pairs or channels are left out and are not rejects.
    """
    feeds = tuple(feeds)
    checked = with_validation(frames)
    wanted = stream_names([f.channel for f in feeds], pairs)
    selected = checked.where(F.col("is_json") & F.col("stream").isin(*wanted))
    return selected.where(in_capture_window(frame_time_ms(F.col("_doc")), start_ms, length_ms))


def write_capture(captured: DataFrame, target: str) -> None:
    """Write good records to ``<target>/route=<topic>`` and rejects to ``<target>/route=quarantine``.

    Both leave in one projection of one scan, so the frames are parsed once.
    """
    route = F.coalesce(
        F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE)),
        *[F.when(F.col("channel") == f.channel, F.lit(f.topic)) for f in FEEDS],
    )
    values = None
    for f in FEEDS:
        cond = F.col("reason").isNull() & (F.col("channel") == f.channel)
        payload = F.to_json(F.col(record_struct_column(f)), {"ignoreNullFields": "false"})
        values = F.when(cond, payload) if values is None else values.when(cond, payload)
    rejected = F.col("reason").isNotNull()
    out = captured.select(
        route.alias(ROUTE),
        values.cast("binary").alias("value"),
        F.when(rejected, F.col("conn_id")).alias("conn_id"),
        F.when(rejected, F.col("received_at")).alias("received_at"),
        F.when(rejected, F.col("value")).alias("frame"),
        F.col("reason"),
        F.col("field"),
    )
    out.write.mode("append").partitionBy(ROUTE).parquet(target)


def _read_capture(spark: SparkSession, target: str) -> DataFrame:
    # The schema is given, so a capture without any row of a route still reads as empty.
    return spark.read.schema(CAPTURE_SCHEMA).parquet(target)


def read_topic_folder(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Records written to one topic's folder: ``topic`` and ``value`` (only that folder is read)."""
    return _read_capture(spark, target).where(F.col(ROUTE) == topic).select(F.col(ROUTE).alias("topic"), "value")


def read_all_topics(spark: SparkSession, target: str) -> DataFrame:
    """Records of every topic folder written by a capture: ``topic`` and ``value``."""
    return _read_capture(spark, target).where(F.col(ROUTE) != QUARANTINE).select(F.col(ROUTE).alias("topic"), "value")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected frames of a capture: ``conn_id``, ``received_at``, ``value``, ``reason``, ``field``."""
    return _read_capture(spark, target).where(F.col(ROUTE) == QUARANTINE).select(
        "conn_id", "received_at", F.col("frame").alias("value"), "reason", "field"
    )


def run_capture(spark: SparkSession, frames: DataFrame, target: str, feeds: Iterable[Feed] = FEEDS, **kw) -> None:
    """Capture ``frames`` for ``feeds`` into ``target`` (topic folders plus quarantine)."""
    write_capture(captured_frames(frames, feeds, **kw), target)


def captured_records(spark: SparkSession, target: str, feed: Feed) -> DataFrame:
    """The feed's records written by a capture, decoded back into the feed's columns."""
    return decode_feed(read_topic_folder(spark, target, feed.topic), feed)
