"""Row filters on raw frames: daily capture window, stream selection and subscriptions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.feeds import DEFAULT_PAIRS
from marketstream.functions.json import json_value, parse_frame
from marketstream.functions.time import MS_PER_DAY, epoch_ms
from marketstream.operators.envelope import with_envelope

CAPTURE_START_MS = 0
CAPTURE_LENGTH_MS = 600_000


def frame_time_ms(doc: Column | None = None) -> Column:
    """Time of a frame in epoch ms: arrival time, else the frame's event time ``data.E``.

    ``data.E`` only counts when it is a JSON integer; otherwise the frame has no time.
    """
    doc = parse_frame("value") if doc is None else doc
    arrival = epoch_ms(F.col("received_at"))
    return F.when(F.col("received_at").isNotNull(), arrival).otherwise(json_value(doc, "$.data.E", "bigint"))


def in_capture_window(time_ms: Column, start_ms: int = CAPTURE_START_MS, length_ms: int = CAPTURE_LENGTH_MS) -> Column:
    """True when ``time_ms`` falls ``length_ms`` or less after ``start_ms`` past UTC midnight."""
    return F.coalesce(F.pmod(time_ms - F.lit(start_ms), F.lit(MS_PER_DAY)) < length_ms, F.lit(False))


def capture_window(
    frames: DataFrame, start_ms: int = CAPTURE_START_MS, length_ms: int = CAPTURE_LENGTH_MS
) -> DataFrame:
    """Frames inside the daily capture window, unchanged and as often as they occur.

    With the defaults this keeps the first 600 s after 00:00 UTC: 00:09:59.999
    is kept, 00:10:00.000 is not.  A frame without arrival time is placed by
    its event time; a frame with neither is dropped.
    """
    keep = in_capture_window(frame_time_ms(), start_ms, length_ms)
    return frames.where(keep)


def stream_names(channels: Iterable[str], pairs: Iterable[str] = DEFAULT_PAIRS) -> list[str]:
    """Combined-stream names ``<pair>@<channel>`` for every pair and channel."""
    return [f"{p}@{c}" for c in channels for p in pairs]


def select_streams(frames_with_envelope: DataFrame, streams: Iterable[str]) -> DataFrame:
    """Frames whose stream name equals one of ``streams`` exactly (case-sensitive)."""
    return frames_with_envelope.where(F.col("is_json") & F.col("stream").isin(*list(streams)))




def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def active_subscriptions(watchlist: DataFrame) -> DataFrame:
    """Distinct lower-case stream keys ``<symbol>@<channel>`` of active watchlist entries."""
    symbol = trim_space(F.col("symbol"))
    channel = trim_space(F.col("channel"))
    return (
        watchlist.where(F.col("active") == F.lit(True))
        .where(symbol != "")
        .select(F.lower(F.concat(symbol, F.lit("@"), channel)).alias("stream_key"))
        .distinct()
    )


def select_subscription(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Frames whose stream matches an active watchlist entry, ignoring case.

    The watchlist is a small hand-edited table; the semi join keeps each frame
    at most once however many spellings of an entry exist.
    """
    env = with_envelope(frames).where(F.col("is_json") & F.col("stream").isNotNull())
    keyed = env.withColumn("stream_key", F.lower(F.col("stream")))
    return keyed.join(active_subscriptions(watchlist), on="stream_key", how="left_semi").select(
        "conn_id", "received_at", "value"
    )
