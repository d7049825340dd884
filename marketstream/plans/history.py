"""One clean history of exchange events from capture runs that overlap, were retried or are merged twice.

An event is known by its channel, symbol and the exchange's own id.  When several frames bring it,
the first to arrive counts; frames that arrived together are told apart by their text, then by
their run.  A frame without an arrival time comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketstream.feeds import BOOK_TICKER, DEPTH, FEEDS, KLINE, TICKER, TRADE, Feed
from marketstream.functions.json import json_value
from marketstream.functions.time import epoch_ms, utc_day
from marketstream.operators.records import frame_records, with_record
from marketstream.operators.validate import record_struct_column, with_validation
from marketstream.sources.indexes import path_exists

EVENT_KEY = ["channel", "symbol", "event_id"]
HISTORY_COLUMNS = [*EVENT_KEY, "date", "conn_id", "received_at", "value"]
STORED_SCHEMA = (
    "symbol string, event_id string, conn_id string, received_at timestamp, value string, frame_hash bigint, channel string, date string"
)


# The fields of a feed's record that make up an event's id; the trade id is not part of the record.
_ID_FIELDS = {
    DEPTH.name: ["last_update_id"],
    BOOK_TICKER.name: ["update_id"],
    TICKER.name: ["event_time"],
    KLINE.name: ["start_time", "event_time"],
}


def _event_id(feed: Feed) -> F.Column:
    if feed.name == TRADE.name:
        return json_value(F.col("_doc"), "$.data.t", "bigint").cast("string")
    return F.concat_ws("/", *[F.col(record_struct_column(feed))[c].cast("string") for c in _ID_FIELDS[feed.name]])


def merged_events(frames: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Every event that the good frames of ``feeds`` bring, once, with the frame that counts for it.

    ``date`` is the UTC date of the event, for book tickers that of the arrival.  Trades without an
    exchange trade id can't be told apart and give no row.
    """
    good = with_validation(frames, feeds).where(F.col("reason").isNull())
    of_feed = lambda value: F.coalesce(*[F.when(F.col("channel") == f.channel, value(f)) for f in feeds])
    dated = lambda f: F.col(record_struct_column(f))[f.date_column] if f.date_column else epoch_ms("received_at")
    events = good.select(
        "channel", F.col("data_symbol").alias("symbol"), of_feed(_event_id).alias("event_id"), utc_day(of_feed(dated)).alias("date"),
        "conn_id", "received_at", "value",
    )
    return _first_frames(events.where(F.col("event_id").isNotNull()))


def _first_frames(events: DataFrame) -> DataFrame:
    frame = F.struct(F.col("received_at").isNull().alias("undated"), "received_at", "value", "conn_id", "date")
    first = events.groupBy(*EVENT_KEY).agg(F.min(frame).alias("_first"))
    return first.select(*EVENT_KEY, *[F.col(f"_first.{c}").alias(c) for c in HISTORY_COLUMNS if c not in EVENT_KEY])


def merge_into_history(spark: SparkSession, frames: DataFrame, path: str) -> None:
    """Add the events of a capture run to the history at ``path``, stored by channel and date.

    Only what the history lacks is appended: new events, and frames that arrived before the stored
    ones of their events.  Nothing stored is rewritten, so a run that fails half way can simply be
    merged again, and merging a run twice adds nothing.  Of the stored rows, only ids and arrival
    times are read.
    """
    events = merged_events(frames).withColumn("frame_hash", F.xxhash64("value", "conn_id"))
    if path_exists(spark, path):
        new, old = events.alias("new"), spark.read.schema(STORED_SCHEMA).parquet(path).alias("old")
        same_event = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in EVENT_KEY]
        arrived, stored = F.col("new.received_at"), F.col("old.received_at")
        earlier = stored.isNotNull() & (arrived.isNull() | (stored < arrived))
        same_frame = stored.eqNullSafe(arrived) & (F.col("old.frame_hash") == F.col("new.frame_hash"))
        events = new.join(old, on=[*same_event, earlier | same_frame], how="left_anti")
    events.hint("rebalance", "channel", "date").write.mode("append").partitionBy("channel", "date").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, each event once: a frame merged late replaces a stored one that arrived after it."""
    return _first_frames(spark.read.schema(STORED_SCHEMA).parquet(path)).select(*HISTORY_COLUMNS)


def missing_history(events: DataFrame, records: DataFrame) -> DataFrame:
    """The wire records of a history's events from before their symbol's first record in their feed's topic.

    ``events`` is a merged history and ``records`` what the topics hold.  A symbol that a topic lacks
    gets nothing there.  Events without an arrival time can't be placed and are left out.  With the
    result published under its arrival times, nothing is missing any more.
    """
    known = with_record(records.where(F.col("topic").isin(*[f.topic for f in FEEDS])), StructType([StructField("symbol", StringType())]))
    starts = known.groupBy("topic", F.col("_record.symbol").alias("symbol")).agg(F.min("timestamp").alias("start"))
    topic = F.coalesce(*[F.when(F.col("channel") == f.channel, F.lit(f.topic)) for f in FEEDS])
    before = events.withColumn("topic", topic).join(starts, on=["topic", "symbol"]).where(F.col("received_at") < F.col("start"))
    encoded = with_validation(before.select("event_id", "received_at", "value"))
    topic, record = frame_records()
    return encoded.select(
        topic.alias("topic"), F.col("data_symbol").alias("symbol"), "event_id", "received_at", record.cast("string").alias("value")
    )
