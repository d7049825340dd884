"""Candle analytics: candles from trades, hourly roll-ups, moving averages, volatility and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.functions.time import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, bucket_start, utc_day
from marketstream.plans.dashboards import complete_trades


def candles_from_trades(trades: DataFrame, interval_ms: int = MS_PER_MINUTE) -> DataFrame:
    """OHLCV candles per symbol and interval from individual trades.

    ``trades`` are decoded trade records with their ``partition`` and
    ``offset``; trades are ordered by trade time, then partition, then offset,
    which fixes open and close.  Re-sent copies count as trades.  All
    aggregates are partial, so a hot symbol is combined before the shuffle.
    """
    rows = complete_trades(trades).withColumn("start_time", bucket_start("trade_time", interval_ms))
    seq = F.struct("trade_time", "partition", "offset")
    buy = F.col("buyer_is_maker") == F.lit(False)
    return rows.groupBy("symbol", "start_time").agg(
        F.min_by("price", seq).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", seq).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
        F.sum(F.when(buy, F.col("quantity")).otherwise(F.lit(0.0))).alias("taker_buy_volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def hourly_candles(closed: DataFrame) -> DataFrame:
    """Finished one-minute candles rolled up into hourly candles per symbol."""
    rows = closed.where(
        F.col("open").isNotNull()
        & F.col("close").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("num_trades").isNotNull()
    ).withColumn("hour_start", bucket_start("start_time", MS_PER_HOUR))
    return rows.groupBy("symbol", "hour_start").agg(
        F.min_by("open", "start_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "start_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("num_trades").cast("long")).alias("num_trades"),
        F.count(F.lit(1)).alias("n_candles"),
    )


def realized_volatility(closed: DataFrame) -> DataFrame:
    """Daily realized volatility per symbol from candle log returns ln(close / open)."""
    rows = closed.where((F.col("open") > 0) & (F.col("close") > 0)).select(
        "symbol", utc_day("start_time").alias("day"), F.ln(F.col("close") / F.col("open")).alias("r")
    )
    agg = rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_candles"),
        F.avg("r").alias("mean_return"),
        F.sum(F.col("r") * F.col("r")).alias("sum_sq_return"),
    )
    return agg.select("symbol", "day", "n_candles", "mean_return", "sum_sq_return", F.sqrt("sum_sq_return").alias("realized_vol"))


def candle_positions(rows: DataFrame, order: str = "start_time") -> DataFrame:
    """``rows`` plus ``pos``, the 0-based position of each row in its symbol's ``order``.

    Positions come from a row number within each (symbol, UTC day) and the
    running count of earlier days, taken from a per-day summary, so no task
    holds a symbol's whole history.
    """
    rows = rows.withColumn("_day", bucket_start(order, MS_PER_DAY))
    in_day = Window.partitionBy("symbol", "_day").orderBy(order)
    rows = rows.withColumn("_in_day", F.row_number().over(in_day) - 1)
    days = rows.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("symbol", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return rows.join(days, on=["symbol", "_day"]).select(
        *[c for c in rows.columns if c not in ("_day", "_in_day")], (F.col("_base") + F.col("_in_day")).cast("long").alias("pos")
    )


# Candles per block of the moving-average window; the previous block's tail is copied in.
SMA_BLOCK = 1024


def candle_moving_average(closed: DataFrame, length: int = 20) -> DataFrame:
    """Simple moving average of the close over each candle and the ``length - 1`` before it.

    Candles are ordered per symbol by start time with no gap filling; the
    average is null until ``length - 1`` candles precede.  The trailing window
    runs per block of positions, with the last ``length - 1`` candles of the
    previous block copied in, so each task holds at most one block.
    """
    rows = candle_positions(closed.where(F.col("close").isNotNull()).select("symbol", "start_time", "close"))
    block = F.floor(F.col("pos") / SMA_BLOCK)
    own = rows.withColumn("_block", block).withColumn("_halo", F.lit(False))
    tail = rows.where(F.pmod(F.col("pos"), F.lit(SMA_BLOCK)) >= SMA_BLOCK - (length - 1)).withColumn(
        "_block", block + 1
    ).withColumn("_halo", F.lit(True))
    trailing = Window.partitionBy("symbol", "_block").orderBy("pos").rowsBetween(-(length - 1), Window.currentRow)
    both = own.unionByName(tail).withColumn("_avg", F.avg("close").over(trailing))
    return both.where(~F.col("_halo")).select(
        "symbol",
        "start_time",
        "close",
        F.col("pos").alias("n_before"),
        F.when(F.col("pos") >= length - 1, F.col("_avg")).alias(f"sma_{length}"),
    )


def _carried(parts: F.Column, seed: F.Column, weight: float) -> F.Column:
    """The EMA before each of some consecutive runs of candles (``before``) and after the last (``ema``).

    A run is a struct of its start, its number of candles ``n`` and ``last``, its own EMA from zero.
    """
    begin = F.struct(F.array().cast("array<double>").alias("before"), seed.cast("double").alias("ema"))
    return F.aggregate(
        parts,
        begin,
        lambda done, run: F.struct(
            F.concat(done["before"], F.array(done["ema"])).alias("before"),
            (run["last"] + F.pow(F.lit(weight), run["n"]) * done["ema"]).alias("ema"),
        ),
    )


def candle_ema(closed: DataFrame, periods: int = 20) -> DataFrame:
    """Exponential moving average of the close, alpha = 2 / (periods + 1), per symbol.

    The first candle's EMA is its close; each later one is
    ``alpha * close + (1 - alpha) * previous``.  The recurrence is evaluated
    by windowed sums within each (symbol, hour), whose summaries are folded per
    day, and the days' per symbol.  A task holds at most one summary for each day
    of a symbol.
    """
    alpha = 2.0 / (periods + 1)
    w = 1.0 - alpha
    rows = closed.where(F.col("close").isNotNull()).select("symbol", "start_time", "close")
    rows = rows.withColumn("block", bucket_start("start_time", MS_PER_HOUR))

    in_block = Window.partitionBy("symbol", "block").orderBy("start_time")
    j = (F.row_number().over(in_block) - 1).cast("double")
    rows = rows.withColumn("j", j)
    scaled = F.col("close") * F.pow(F.lit(w), -F.col("j"))
    rows = rows.withColumn(
        "local",
        F.lit(alpha) * F.pow(F.lit(w), F.col("j")) * F.sum(scaled).over(in_block.rowsBetween(Window.unboundedPreceding, 0)),
    )

    hours = rows.groupBy("symbol", "block").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("local", "start_time").alias("last"), F.min_by("close", "start_time").alias("first_close")
    )
    days = hours.groupBy("symbol", bucket_start("block", MS_PER_DAY).alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("block", "n", "last"))).alias("hours"),
        F.sum("n").alias("n"),
        F.min_by("first_close", "block").alias("first_close"),
    )
    runs = F.sort_array(F.collect_list(F.struct("day", "n", _carried(F.col("hours"), F.lit(0.0), w)["ema"].alias("last"))))
    symbols = days.groupBy("symbol").agg(runs.alias("days"), F.min_by("first_close", "day").alias("seed"))
    carried = F.arrays_zip(F.col("days.day").alias("day"), _carried(F.col("days"), F.col("seed"), w)["before"].alias("day_seed"))
    seeds = symbols.select("symbol", F.inline(carried).alias("day", "day_seed"))
    carried = F.arrays_zip(F.col("hours.block").alias("block"), _carried(F.col("hours"), F.col("day_seed"), w)["before"].alias("ema_before"))
    start = days.join(seeds, on=["symbol", "day"]).select("symbol", F.inline(carried).alias("block", "ema_before"))
    out = rows.join(start, on=["symbol", "block"], how="inner")
    ema = F.col("local") + F.pow(F.lit(w), F.col("j") + 1) * F.col("ema_before")
    return out.select("symbol", "start_time", "close", ema.alias(f"ema_{periods}"))


def return_correlation(closed: DataFrame) -> DataFrame:
    """Daily Pearson correlation of one-minute candle returns for every pair of symbols.

    Returns of two symbols are matched on candle start time within a UTC day.
    Each (day, minute) holds at most one candle per listed symbol, so the
    pairing per minute is bounded by the symbol count squared; pairs of
    symbols present on a day without a common minute get ``n_minutes`` 0.
    """
    rows = closed.where(F.col("price_change_percent").isNotNull()).select(
        "symbol", "start_time", utc_day("start_time").alias("day"), F.col("price_change_percent").alias("r")
    )
    a = rows.select("day", "start_time", F.col("symbol").alias("symbol_a"), F.col("r").alias("ra"))
    b = rows.select("day", "start_time", F.col("symbol").alias("symbol_b"), F.col("r").alias("rb"))
    matched = (
        a.join(b, on=["day", "start_time"], how="inner")
        .where(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("day", "symbol_a", "symbol_b")
        .agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop("ra", "rb"), F.stddev_pop("ra") * F.stddev_pop("rb")).alias("c"))
    )
    present = rows.select("day", "symbol").distinct()
    pairs = (
        present.select("day", F.col("symbol").alias("symbol_a"))
        .join(present.select("day", F.col("symbol").alias("symbol_b")), on="day")
        .where(F.col("symbol_a") < F.col("symbol_b"))
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    corr = F.when((n >= 2) & ~F.isnan(F.col("c")), F.col("c"))
    return pairs.join(matched, on=["day", "symbol_a", "symbol_b"], how="left").select(
        "day", "symbol_a", "symbol_b", n.alias("n_minutes"), corr.alias("corr")
    )


def trade_candle_reconciliation(trades: DataFrame, closed: DataFrame) -> DataFrame:
    """Candles built from trades against the feed's own finished candles, per symbol and minute.

    ``trades`` are decoded trade records with ``partition`` and ``offset``;
    ``closed`` are the latest closed candle updates.  Every (symbol, minute)
    present on either side gives one row with where it was seen and the
    differences built minus feed of open, high, low, close, volume and trade
    count (null when a side is missing).  Both sides are one row per key, so
    the full outer join is one to one.
    """
    built = candles_from_trades(trades)
    feed = closed.select(
        "symbol",
        "start_time",
        F.col("open").alias("feed_open"),
        F.col("high").alias("feed_high"),
        F.col("low").alias("feed_low"),
        F.col("close").alias("feed_close"),
        F.col("volume").alias("feed_volume"),
        F.col("num_trades").cast("long").alias("feed_trades"),
        F.lit(True).alias("in_candles"),
    )
    joined = built.withColumn("in_trades", F.lit(True)).join(feed, on=["symbol", "start_time"], how="full")
    return joined.select(
        "symbol",
        "start_time",
        F.coalesce(F.col("in_trades"), F.lit(False)).alias("in_trades"),
        F.coalesce(F.col("in_candles"), F.lit(False)).alias("in_candles"),
        (F.col("open") - F.col("feed_open")).alias("open_diff"),
        (F.col("high") - F.col("feed_high")).alias("high_diff"),
        (F.col("low") - F.col("feed_low")).alias("low_diff"),
        (F.col("close") - F.col("feed_close")).alias("close_diff"),
        (F.col("volume") - F.col("feed_volume")).alias("volume_diff"),
        (F.col("n_trades") - F.col("feed_trades")).alias("trades_diff"),
    )
