"""Data-quality reports on raw frames and topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.feeds import FEEDS, TRADE, Feed
from marketstream.functions.json import is_single_value, json_value
from marketstream.functions.time import MS_PER_MINUTE, epoch_ms, utc_day
from marketstream.operators.envelope import with_envelope
from marketstream.operators.filters import frame_time_ms, in_capture_window
from marketstream.operators.normalize import frames_of_channel
from marketstream.operators.once import with_columns_once
from marketstream.operators.sequence import with_previous
from marketstream.operators.validate import with_validation

LATE_MS = 5_000


def unlisted_symbols(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Frames per channel whose symbol is not a listed pair (``unlisted``) or not trading (``not_trading``)."""
    env = with_envelope(frames).where(F.col("channel").isNotNull() & F.col("data_symbol").isNotNull())
    listed = pairs.select(F.col("symbol").alias("data_symbol"), "status")
    joined = env.select("channel", "data_symbol").join(listed, on="data_symbol", how="left")
    reason = F.when(F.col("status").isNull(), F.lit("unlisted")).when(F.col("status") != "TRADING", F.lit("not_trading"))
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("channel", "data_symbol", "reason")
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )


def feed_latency(frames: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Arrival minus exchange event time per channel, symbol and UTC day of arrival."""
    env = with_envelope(frames)
    env = with_columns_once(env, {"event_ms": json_value(F.col("_doc"), "$.data.E", "bigint")})
    rows = env.where(
        F.col("received_at").isNotNull()
        & F.col("channel").isNotNull()
        & F.col("data_symbol").isNotNull()
        & F.col("event_ms").isNotNull()
    ).select(
        "channel",
        "data_symbol",
        utc_day(epoch_ms("received_at")).alias("day"),
        F.try_subtract(epoch_ms("received_at"), F.col("event_ms")).alias("latency"),
    )
    return rows.groupBy("channel", "data_symbol", "day").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("latency").alias("min_ms"),
        F.avg("latency").alias("avg_ms"),
        F.max("latency").alias("max_ms"),
        F.count(F.when(F.col("latency") > late_ms, 1)).alias("n_late"),
        F.count(F.when(F.col("latency") < 0, 1)).alias("n_negative"),
    )


def capture_coverage(frames: DataFrame) -> DataFrame:
    """Per capture run: frames, time covered, frames inside the daily window, rejects and symbols."""
    checked = with_validation(frames)
    rows = checked.select(
        "conn_id",
        "received_at",
        "data_symbol",
        in_capture_window(frame_time_ms(F.col("_doc"))).alias("in_window"),
        F.col("reason").isNotNull().alias("rejected"),
    )
    return rows.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.when(F.col("in_window"), 1)).alias("n_in_window"),
        F.count(F.when(F.col("rejected"), 1)).alias("n_rejected"),
        F.countDistinct("data_symbol").alias("n_symbols"),
    )


def capture_gaps(frames: DataFrame, min_gap_ms: int = 5_000, bucket_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Silent stretches longer than ``min_gap_ms`` between consecutive distinct arrival times of a run."""
    times = (
        frames.where(F.col("received_at").isNotNull())
        .select("conn_id", "received_at")
        .distinct()
        .withColumn("ms", epoch_ms("received_at"))
    )
    bucket = F.col("ms") - F.pmod(F.col("ms"), F.lit(bucket_ms))
    prev = with_previous(times, ["conn_id"], ["received_at"], ["received_at"], bucket)
    gap = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    return prev.where(F.col("prev_received_at").isNotNull() & (gap > 1000 * min_gap_ms)).select(
        "conn_id", F.col("prev_received_at").alias("gap_start"), F.col("received_at").alias("gap_end"), F.floor(gap / 1000).alias("gap_ms")
    )


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Frames that occur more than once with all columns equal (null arrival equals null).

    Candidate groups are found first on (run, arrival, 64-bit hash and length
    of the text), which shuffles small keys instead of whole frames; only the
    frames of candidate groups are then grouped on their full text, so a hash
    collision can never report frames that differ.  When the candidates are
    few, adaptive execution broadcasts them and the frames never shuffle.
    """
    hashed = frames.select(
        "conn_id", "received_at", "value", F.xxhash64("value").alias("_h"), F.length("value").alias("_len")
    )
    candidates = (
        hashed.groupBy("conn_id", "received_at", "_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    a, b = hashed.alias("a"), candidates.alias("b")
    same_group = (
        (F.col("a.conn_id") == F.col("b.conn_id"))
        & F.col("a.received_at").eqNullSafe(F.col("b.received_at"))
        & (F.col("a._h") == F.col("b._h"))
        & (F.col("a._len") == F.col("b._len"))
    )
    rows = a.join(b, same_group, "left_semi").select("a.conn_id", "a.received_at", "a.value")
    return (
        rows.groupBy("conn_id", "received_at", "value")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def topic_replays(records: DataFrame) -> DataFrame:
    """Topic records whose value was sent more than once, with the first position and time span.

    As for duplicate frames, candidate groups are found on (topic, hash and
    length of the value) and only their records are grouped on the full value.
    """
    hashed = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value",
        F.xxhash64("value").alias("_h"), F.length("value").alias("_len"),
    )
    candidates = (
        hashed.groupBy("topic", "_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    rows = hashed.join(candidates, on=["topic", "_h", "_len"], how="left_semi")
    agg = rows.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return agg.where(F.col("n_copies") > 1).select(
        "topic",
        "value",
        "n_copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "first_seen",
        "last_seen",
    )


def distinct_trade_ids_approx(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct exchange trade ids per symbol and UTC day of trade time (HyperLogLog++)."""
    env = frames_of_channel(frames, TRADE.channel)
    doc = F.col("_doc")
    rows = with_columns_once(
        env,
        {
            "symbol": json_value(doc, "$.data.s", "string"),
            "trade_id": json_value(doc, "$.data.t", "bigint"),
            "trade_time": json_value(doc, "$.data.T", "bigint"),
        },
    ).where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull() & F.col("trade_time").isNotNull())
    return (
        rows.withColumn("day", utc_day("trade_time"))
        .groupBy("symbol", "day")
        .agg(F.count(F.lit(1)).alias("n_frames"), F.approx_count_distinct("trade_id", rsd).alias("approx_ids"))
    )


def subscription_streams(watchlist: DataFrame, pairs: DataFrame) -> DataFrame:
    """Clean stream names from the hand-edited watchlist, with entry counts and listing status.

    Active entries only; symbol and channel are trimmed, the channel must name
    a feed ignoring case and takes the feed's spelling, the symbol is lower
    cased by Unicode rules.  ``listed`` is true when the upper-case symbol is
    a listed pair.
    """
    from marketstream.operators.filters import trim_space

    symbol = trim_space(F.col("symbol"))
    channel = trim_space(F.col("channel"))
    canonical = None
    for f in FEEDS:
        match = F.lower(channel) == f.channel.lower()
        canonical = F.when(match, F.lit(f.channel)) if canonical is None else canonical.when(match, F.lit(f.channel))
    rows = watchlist.where(F.col("active") == F.lit(True)).select(symbol.alias("sym"), canonical.alias("ch"))
    rows = rows.where((F.col("sym") != "") & F.col("ch").isNotNull())
    streams = rows.groupBy("sym", "ch").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lower("sym"), F.lit("@"), F.col("ch")).alias("stream"), F.upper("sym").alias("upper_symbol"), "n"
    )
    listed = pairs.select(F.col("symbol").alias("upper_symbol")).distinct().withColumn("listed", F.lit(True))
    per_stream = streams.join(listed, on="upper_symbol", how="left")
    return per_stream.groupBy("stream").agg(
        F.sum("n").alias("n_entries"), F.coalesce(F.max("listed"), F.lit(False)).alias("listed")
    )


def kline_late_updates(kline: DataFrame) -> DataFrame:
    """Candle updates sent after their candle closed, per symbol and UTC day of the candle start.

    A closing update normally arrives just after the minute; updates whose
    event time is past the candle's close time are counted with their delay,
    so a dashboard can tell late candles from missing ones.
    """
    rows = kline.where(
        F.col("symbol").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("close_time").isNotNull()
    )
    delay = F.try_subtract(F.col("event_time"), F.col("close_time"))
    late = delay > 0
    return (
        rows.select("symbol", utc_day("start_time").alias("day"), "is_closed", delay.alias("delay"), late.alias("late"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("n_updates"),
            F.count(F.when(F.col("late"), 1)).alias("n_after_close"),
            F.count(F.when(F.col("late") & (F.col("is_closed") == F.lit(True)), 1)).alias("n_closed_late"),
            F.max(F.when(F.col("late"), F.col("delay"))).alias("max_delay_ms"),
        )
    )


def topic_schema_drift(records: DataFrame) -> DataFrame:
    """Where records depart from their topic's field list, with how often and when.

    One row per topic, top-level field and problem: ``unknown`` (not in the list), ``missing``,
    ``null`` or ``wrong_type``.  Values that are no JSON object, and other topics, are left out.
    """
    text = F.col("value").cast("string")
    kind = lambda v: F.schema_of_variant(v)
    named = lambda k: (
        F.when(k == "STRING", "string").when(k == "BOOLEAN", "boolean").when(k == "VOID", "null")
        .when(k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), "number").otherwise("other")
    )
    members = F.when(is_single_value(text), F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>"))
    rows = with_columns_once(records, {"_kinds": F.transform_values(members, lambda _, v: named(kind(v)))})

    def problems(feed: Feed) -> Column:
        found = []
        for f in feed.fields:
            expected = f.wire_kind if f.wire_kind in ("string", "boolean") else "number"
            is_kind = F.try_element_at("_kinds", F.lit(f.name))
            problem = F.when(is_kind.isNull(), "missing").when(is_kind == "null", "null").when(is_kind != expected, "wrong_type")
            found.append(F.struct(F.lit(f.name).alias("field"), problem.alias("problem")))
        unknown = F.array_except(F.map_keys("_kinds"), F.array(*[F.lit(f.name) for f in feed.fields]))
        return F.concat(F.array(*found), F.transform(unknown, lambda k: F.struct(k.alias("field"), F.lit("unknown").alias("problem"))))

    by_topic = F.coalesce(*[F.when(F.col("topic") == f.topic, problems(f)) for f in FEEDS])
    found = rows.where(F.col("_kinds").isNotNull()).select("topic", "timestamp", F.inline(by_topic))
    return found.where(F.col("problem").isNotNull()).groupBy("topic", "field", "problem").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
