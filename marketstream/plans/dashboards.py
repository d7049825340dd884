"""Dashboard queries over the enriched feeds.

Every dashboard is a single ``groupBy().agg()`` of partial aggregates
(counts, sums, ``max(struct)``), so the same function runs as a batch job or
as a stateful streaming aggregation, and a hot symbol is combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.feeds import KLINE, TICKER
from marketstream.functions.time import MAX_RENDERABLE_MS, MIN_RENDERABLE_MS, MS_PER_HOUR, MS_PER_MINUTE, bucket_start
from marketstream.operators.enrich import enriched_columns
from marketstream.operators.latest import latest_by

TRADE_KEYS = ["symbol", "price", "quantity", "trade_time", "buyer_is_maker"]


def _time_key(rows: DataFrame, time_col: str, bucket_ms: int, late_ms: int | None, name: str):
    """Rows and the grouping column for fixed time buckets of ``time_col`` (epoch ms).

    Without ``late_ms`` the bucket is plain integer arithmetic and no record is
    ever dropped.  With ``late_ms`` the rows carry an event-time watermark that
    trails the newest event by ``late_ms`` and the bucket is an event-time
    window, so a stream drops state (and records) for buckets older than the
    watermark; on a batch the watermark does nothing.
    """
    if late_ms is None:
        return rows.withColumn(name, bucket_start(time_col, bucket_ms)), F.col(name)
    ts = rows.where(F.col(time_col).between(MIN_RENDERABLE_MS, MAX_RENDERABLE_MS)).withColumn(
        "_event_ts", F.timestamp_millis(F.col(time_col))
    )
    ts = ts.withWatermark("_event_ts", f"{late_ms} milliseconds")
    return ts, F.window("_event_ts", f"{bucket_ms} milliseconds").alias("_window")


def _bucket_out(name: str, late_ms: int | None) -> F.Column:
    if late_ms is None:
        return F.col(name)
    return F.unix_millis(F.col("_window.start")).alias(name)


def complete_trades(trades: DataFrame) -> DataFrame:
    """Trades with symbol, price, quantity, trade time and side all known."""
    cond = None
    for c in TRADE_KEYS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return trades.where(cond)


def ticker_overview(ticker: DataFrame) -> DataFrame:
    """Latest ticker snapshot per symbol (case-sensitive).

    Latest means greatest ``event_time``, then ``num_trades``, then the other
    columns in order; the 24-hour volumes are the feed's rolling figures and
    are never summed.
    """
    rows = ticker.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    return latest_by(rows, ["symbol"], ["event_time", "num_trades"], enriched_columns(TICKER))


def candles(kline: DataFrame, closed_only: bool = False, late_ms: int | None = None) -> DataFrame:
    """Latest update of every one-minute candle, one row per (symbol, start_time).

    Latest means greatest ``event_time``, then closed over open, then the
    other columns; out-of-order updates change nothing.  With
    ``closed_only`` only closed updates are considered.  ``late_ms`` bounds
    streaming state with a watermark on the candle start (see ``_time_key``).
    """
    rows = kline.where(F.col("symbol").isNotNull() & F.col("start_time").isNotNull())
    if closed_only:
        rows = rows.where(F.col("is_closed") == F.lit(True))
    columns = enriched_columns(KLINE)
    if late_ms is None:
        return latest_by(rows, ["symbol", "start_time"], ["event_time", "is_closed"], columns)
    rows, key = _time_key(rows, "start_time", MS_PER_MINUTE, late_ms, "_minute")
    rest = [c for c in columns if c not in ("symbol", "start_time", "event_time", "is_closed")]
    packed = F.struct("event_time", "is_closed", *rest, "start_time")
    agg = rows.groupBy("symbol", key).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col("symbol") if c == "symbol" else F.col(f"_latest.{c}").alias(c) for c in columns])


def closed_candles(kline: DataFrame) -> DataFrame:
    """Finished candles only: the latest closed update of each candle."""
    return candles(kline, closed_only=True)


def depth_profile(depth: DataFrame, bucket_ms: int = MS_PER_HOUR, late_ms: int | None = None) -> DataFrame:
    """Per symbol and time bucket: update count, mean first-level quantities and the last prices.

    The last prices come from the update with the highest ``last_update_id``,
    then ``event_time``, then bid and ask price.  ``late_ms`` bounds streaming
    state with an event-time watermark (see ``_time_key``).
    """
    rows = depth.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    last = F.max(F.struct("last_update_id", "event_time", "best_bid_price", "best_ask_price"))
    rows, key = _time_key(rows, "event_time", bucket_ms, late_ms, "bucket_start")
    return (
        rows.groupBy("symbol", key)
        .agg(
            F.count(F.lit(1)).alias("n_updates"),
            F.avg("best_bid_qty").alias("avg_bid_qty"),
            F.avg("best_ask_qty").alias("avg_ask_qty"),
            last.alias("_last"),
        )
        .select(
            "symbol",
            _bucket_out("bucket_start", late_ms),
            "n_updates",
            "avg_bid_qty",
            "avg_ask_qty",
            F.col("_last.best_bid_price").alias("bid_price"),
            F.col("_last.best_ask_price").alias("ask_price"),
        )
    )


def trade_flow(trades: DataFrame, bucket_ms: int = MS_PER_HOUR, late_ms: int | None = None) -> DataFrame:
    """Per symbol and time bucket: trades, buy and sell quantity, net quantity, notional and VWAP.

    A trade is a buy when the buyer is not the maker.  Re-sent copies count as
    trades; VWAP is notional over total quantity, null when that is zero.
    ``late_ms`` bounds streaming state with an event-time watermark (see ``_time_key``).
    """
    rows = complete_trades(trades)
    buy = F.col("buyer_is_maker") == F.lit(False)
    rows, key = _time_key(rows, "trade_time", bucket_ms, late_ms, "bucket_start")
    agg = (
        rows.groupBy("symbol", key)
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.when(buy, F.col("quantity")).otherwise(F.lit(0.0))).alias("buy_qty"),
            F.sum(F.when(~buy, F.col("quantity")).otherwise(F.lit(0.0))).alias("sell_qty"),
            F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        )
    )
    total = F.col("buy_qty") + F.col("sell_qty")
    return agg.select(
        "symbol",
        _bucket_out("bucket_start", late_ms),
        "n_trades",
        "buy_qty",
        "sell_qty",
        (F.col("buy_qty") - F.col("sell_qty")).alias("net_qty"),
        "notional",
        F.try_divide(F.col("notional"), F.when(total != 0, total)).alias("vwap"),
    )


def spread_stats(ticker: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Quoted-spread statistics per symbol and time bucket, absolute and in basis points of the mid."""
    rows = ticker.where(
        F.col("symbol").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("best_bid_price").isNotNull()
        & F.col("best_ask_price").isNotNull()
    )
    mid = (F.col("best_bid_price") + F.col("best_ask_price")) / 2
    bps = F.when(mid > 0, F.lit(10_000.0) * F.col("spread") / mid)
    return (
        rows.withColumn("bucket_start", bucket_start("event_time", bucket_ms))
        .groupBy("symbol", "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.min("spread").alias("min_spread"),
            F.avg("spread").alias("avg_spread"),
            F.max("spread").alias("max_spread"),
            F.count(F.when(F.col("spread") < 0, 1)).alias("n_crossed"),
            F.avg(bps).alias("avg_spread_bps"),
        )
    )
