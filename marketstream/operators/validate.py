"""Validation of raw frames: keep complete records, quarantine the rest with a reason.

A frame is good when it is a JSON object with a ``data`` object, its channel
is one of the five feeds (exact case) and every column of that feed's record
is non-null.  Rejected frames carry the first reason that applies:
``not_json``, ``no_data``, ``unknown_channel`` or ``missing_field`` (with the
first null column in the feed's column order).  Good plus rejected is exactly
the input, row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.feeds import FEEDS, Feed
from marketstream.operators.envelope import with_envelope
from marketstream.operators.normalize import raw_record, record_columns
from marketstream.operators.once import with_columns_once

FRAME_COLUMNS = ["conn_id", "received_at", "value"]


def record_struct_column(feed: Feed) -> str:
    return f"_rec_{feed.name}"


def _first_null(feed: Feed) -> Column:
    rec = F.col(record_struct_column(feed))
    return F.coalesce(*[F.when(rec[name].isNull(), F.lit(name)) for name in feed.columns])


def with_validation(frames: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Frames with envelope fields, one record struct per feed and ``reason``/``field``.

    Only the struct of the frame's own channel is filled; the others are null,
    so each frame's JSON paths are read once for its own feed.
    """
    env = with_envelope(frames)
    raws = {f"_raw_{f.name}": F.when(F.col("channel") == f.channel, raw_record(F.col("value"), f)) for f in feeds}
    env = with_columns_once(env, raws)
    recs = {
        record_struct_column(f): F.when(
            F.col("channel") == f.channel,
            F.struct(*record_columns(F.col(f"_raw_{f.name}"), F.col("_doc"), F.col("data_symbol"), f)),
        )
        for f in feeds
    }
    env = with_columns_once(env, recs)
    missing = None
    for f in feeds:
        branch = _first_null(f)
        missing = (
            F.when(F.col("channel") == f.channel, branch)
            if missing is None
            else missing.when(F.col("channel") == f.channel, branch)
        )
    known = F.col("channel").isin(*[f.channel for f in feeds])
    reason = (
        F.when(~F.col("is_json"), F.lit("not_json"))
        .when(~F.col("has_data"), F.lit("no_data"))
        .when(F.col("channel").isNull() | ~known, F.lit("unknown_channel"))
        .when(F.col("_missing").isNotNull(), F.lit("missing_field"))
    )
    checked = with_columns_once(env, {"_missing": missing})
    return with_columns_once(checked, {"reason": reason}).withColumn(
        "field", F.when(F.col("reason") == "missing_field", F.col("_missing"))
    )


def drop_bad_frames(frames: DataFrame) -> DataFrame:
    """Frames that decode to a complete record of one of the five feeds, with their channel."""
    return with_validation(frames).where(F.col("reason").isNull()).select(*FRAME_COLUMNS, "channel")


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames that ``drop_bad_frames`` does not keep, with the first reason they fail."""
    return with_validation(frames).where(F.col("reason").isNotNull()).select(*FRAME_COLUMNS, "reason", "field")
