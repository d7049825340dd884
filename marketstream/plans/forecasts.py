"""Forecasts of the next minute's price move, by a linear model learned from earlier days."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.functions.time import MS_PER_MINUTE, bucket_start, epoch_ms
from marketstream.plans.candles import candles_from_trades

#: How far a minute's mean trade price, last quote and mean quote lie from its last trade.
INPUTS = ("trades_gap", "quote_gap", "quotes_gap")


def _move_bps(start: str, end: str) -> Column:
    """The way from one price to another in basis points of its logarithm; null without two positive prices."""
    return F.when((F.col(start) > 0) & (F.col(end) > 0), 10_000 * F.ln(F.col(end) / F.col(start)))


def minute_moves(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each symbol's minutes that are followed by a minute with trades, with the price's move to its close.

    ``trades`` are decoded trades with ``partition`` and ``offset``, ``quotes`` decoded best bids and
    asks with their record's ``timestamp``.  ``INPUTS`` only depend on the minute's own records and
    are null where these give no price.  Both feeds are combined by symbol and minute before they meet.
    """
    candles = candles_from_trades(trades).where("close > 0")
    candles = candles.select("symbol", "start_time", "close", F.try_divide("quote_volume", "volume").alias("mean_price"))
    usable = quotes.where("best_bid_price > 0 and best_ask_price > 0").select(
        "symbol", "timestamp", "update_id", ((F.col("best_bid_price") + F.col("best_ask_price")) / 2).alias("mid")
    )
    mids = usable.groupBy("symbol", bucket_start(epoch_ms("timestamp"), MS_PER_MINUTE).alias("start_time")).agg(
        F.max(F.struct("timestamp", "update_id", "mid"))["mid"].alias("last_mid"), F.avg("mid").alias("mean_mid")
    )
    following = candles.select("symbol", (F.col("start_time") - MS_PER_MINUTE).alias("start_time"), F.col("close").alias("next_close"))
    minutes = candles.join(mids, on=["symbol", "start_time"], how="left").join(following, on=["symbol", "start_time"])
    gaps = [_move_bps("close", c).alias(n) for n, c in zip(INPUTS, ("mean_price", "last_mid", "mean_mid"))]
    return minutes.select("symbol", "start_time", *gaps, _move_bps("close", "next_close").alias("actual_bps"))


def next_minute_forecast(moves: DataFrame, first_day: str = "2024-03-22", limit_bps: float = 100.0) -> DataFrame:
    """Forecast and actual move of every minute from ``first_day`` (UTC) on.

    A last trade away from the minute's other prices tends to be followed by a move back.  How much of
    each gap is made up is learned by least squares from the minutes whose next minute ended before
    ``first_day``.  A missing gap counts as none, and beyond ``limit_bps`` gaps and learned moves count
    as that much, so a mistyped price doesn't bend the model.  Without earlier minutes the forecast is 0.
    ``moves`` (see ``minute_moves``) is read twice, so it is best a stored table.
    """
    begin = int(dt.datetime.fromisoformat(first_day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    limited = lambda c: F.greatest(F.least(F.coalesce(F.col(c), F.lit(0.0)), F.lit(limit_bps)), F.lit(-limit_bps))
    earlier = moves.where(F.col("start_time") + 2 * MS_PER_MINUTE <= begin).select(*[limited(c).alias(c) for c in (*INPUTS, "actual_bps")])
    # The sums of products are all that least squares needs, however many minutes there are.
    sums = earlier.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in INPUTS for b in (*INPUTS, "actual_bps")]).first()
    products = np.array(sums, dtype=float).reshape(len(INPUTS), len(INPUTS) + 1)
    weights = np.linalg.lstsq(products[:, :-1], products[:, -1], rcond=1e-9)[0]
    forecast = sum((limited(c) * float(w) for c, w in zip(INPUTS, weights)), F.lit(0.0))
    return moves.where(F.col("start_time") >= begin).select("symbol", "start_time", forecast.alias("forecast_bps"), "actual_bps")
