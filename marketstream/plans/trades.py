"""Trade analytics: largest trades, volume at price, turnover, as-of quotes, quantiles and tick checks.

Joins to ``pairs`` (the listed trading pairs, a small dimension table) are
plain equi-joins; Spark broadcasts that side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.functions.market import exact_decimal
from marketstream.functions.time import MS_PER_DAY, MS_PER_MINUTE, bucket_start, utc_day
from marketstream.plans.dashboards import complete_trades


def largest_trades(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest trades by value per symbol and UTC day, ties at the boundary included.

    rank = 1 + the number of trades with a strictly greater value.  The rank
    filter becomes a per-partition group limit before the shuffle, so a hot
    symbol ships at most ``top`` ranks per map task.
    """
    rows = complete_trades(trades).withColumn("day", utc_day("trade_time"))
    by_value = Window.partitionBy("symbol", "day").orderBy(F.col("trade_value").desc())
    ranked = rows.withColumn("rank", F.rank().over(by_value))
    return ranked.where(F.col("rank") <= top).select(
        "symbol", "day", "rank", "trade_time", "price", "quantity", "buyer_is_maker", "trade_value"
    )


def _listed(trades: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """Complete trades of listed pairs (exact symbol match) with the given pair columns."""
    return complete_trades(trades).join(pairs.select("symbol", *columns), on="symbol", how="inner")


def volume_profile(trades: DataFrame, pairs: DataFrame, ticks_per_level: int = 100) -> DataFrame:
    """Traded quantity per symbol, UTC day and price level of ``ticks_per_level`` ticks.

    The level is the greatest multiple of the step not above the price,
    computed exactly on decimal prices (0.62 with step 0.01 is level 0.62).
    """
    rows = _listed(trades, pairs, ["tick_size"])
    step = exact_decimal("tick_size") * F.lit(ticks_per_level)
    price = exact_decimal("price")
    level = F.when(step > 0, price - F.pmod(price, step))
    buy = F.col("buyer_is_maker") == F.lit(False)
    return (
        rows.select(
            "symbol",
            utc_day("trade_time").alias("day"),
            level.cast("double").alias("level"),
            "quantity",
            buy.alias("is_buy"),
        )
        .groupBy("symbol", "day", "level")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum("quantity").alias("qty"),
            F.sum(F.when(F.col("is_buy"), F.col("quantity")).otherwise(F.lit(0.0))).alias("buy_qty"),
            F.sum(F.when(~F.col("is_buy"), F.col("quantity")).otherwise(F.lit(0.0))).alias("sell_qty"),
        )
    )


def quote_asset_turnover(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Daily traded notional per quote asset, with trade and distinct-symbol counts."""
    rows = _listed(trades, pairs, ["quote_asset"]).withColumn("day", utc_day("trade_time"))
    return rows.groupBy("quote_asset", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.countDistinct("symbol").alias("n_symbols"),
    )


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade quantity per symbol and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1 / ``accuracy`` of the group size) and returns quantities from the group.
    """
    rows = trades.where(
        F.col("symbol").isNotNull() & F.col("quantity").isNotNull() & F.col("trade_time").isNotNull()
    ).withColumn("day", utc_day("trade_time"))
    agg = rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "symbol", "day", "n_trades", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def tick_size_check(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Trades whose price, quantity or value breaks the pair's tick size, step size or minimum notional.

    Prices and sizes are judged by their shortest decimal text, as exact decimals.  One with
    more places than the decimals hold is no multiple of a tick or step.
    """
    rows = _listed(trades, pairs, ["tick_size", "step_size", "min_notional"])
    price, qty = exact_decimal("price"), exact_decimal("quantity")
    tick, step = exact_decimal("tick_size"), exact_decimal("step_size")
    flagged = rows.select(
        "symbol",
        "trade_time",
        "price",
        "quantity",
        F.coalesce(F.when(tick > 0, (F.pmod(price, tick) != 0) | (price.cast("double") != F.col("price"))), F.lit(False)).alias("bad_tick"),
        F.coalesce(F.when(step > 0, (F.pmod(qty, step) != 0) | (qty.cast("double") != F.col("quantity"))), F.lit(False)).alias("bad_step"),
        (F.col("price") * F.col("quantity") < F.col("min_notional")).alias("below_min_notional"),
    )
    return flagged.where(F.col("bad_tick") | F.col("bad_step") | F.col("below_min_notional"))


def _quotes(quotes: DataFrame) -> DataFrame:
    """Complete quotes as ``symbol``, their time ``t`` and ``quote``, a struct in order of precedence."""
    known = quotes.dropna(subset=["symbol", "event_time", "best_bid_price", "best_ask_price"])
    quote = F.struct(
        F.col("event_time").alias("quote_time"), "num_trades", F.col("best_bid_price").alias("bid"), F.col("best_ask_price").alias("ask")
    )
    return known.select("symbol", F.col("event_time").alias("t"), quote.alias("quote"))


def _with_latest_quote(rows: DataFrame, quotes: DataFrame, keys: list[str], block_ms: int) -> DataFrame:
    """``rows`` with the latest ``quote`` of equal ``keys`` at or before their time ``t``, null without one.

    Rows and quotes are merged in one time-ordered run per block of time and the last quote is
    carried forward; a row with no quote earlier in its block takes the last one of the nearest
    earlier block from a per-block summary.  A hot symbol is split across blocks.
    """
    merged = rows.withColumn("is_row", F.lit(True)).unionByName(quotes.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    merged = merged.withColumn("block", bucket_start("t", block_ms))
    run = Window.partitionBy(*keys, "block").orderBy("t", "is_row", "quote").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("in_block", F.last("quote", ignorenulls=True).over(run)).where("is_row").drop("quote", "is_row")
    blocks = merged.groupBy(*keys, "block").agg(F.max("quote").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, "block", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    out = carried.join(before, on=[*keys, "block"], how="left")
    return out.withColumn("quote", F.coalesce("in_block", "before")).drop("in_block", "before", "block")


def trade_quote_asof(trades: DataFrame, quotes: DataFrame, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Attach to each trade the latest quote of its symbol at or before the trade time.

    Quotes at the same time are ordered by ``num_trades``, bid and ask (null lowest).
    """
    columns = ["symbol", "trade_time", "price", "quantity", "buyer_is_maker"]
    rows = complete_trades(trades).select(*columns, F.col("trade_time").alias("t"))
    out = _with_latest_quote(rows, _quotes(quotes), ["symbol"], block_ms)
    return out.select(
        *columns, "quote.quote_time", "quote.bid", "quote.ask", (F.col("trade_time") - F.col("quote.quote_time")).alias("quote_age_ms")
    )


def trade_markouts(trades: DataFrame, quotes: DataFrame, horizons_s: tuple[int, ...] = (1, 10, 60), block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """How far the quoted mid price moves after trades, in basis points, per symbol, side and horizon.

    A rise counts as positive for buys and a fall for sells.  Only quotes of the trade's UTC day
    count, and a trade only has a horizon if its symbol is still quoted on that day at its end.
    """
    keys = ["symbol", "day"]
    quoted = _quotes(quotes).withColumn("day", bucket_start("t", MS_PER_DAY))
    rows = complete_trades(trades).select(
        "symbol", "quantity", F.when(F.col("buyer_is_maker"), "sell").otherwise("buy").alias("side"),
        F.col("trade_time").alias("t"), bucket_start("trade_time", MS_PER_DAY).alias("day"),
    )
    mid = (F.col("quote.bid") + F.col("quote.ask")) / 2
    begun = _with_latest_quote(rows, quoted, keys, block_ms).withColumn("mid", mid).where(F.col("mid") > 0).drop("quote")
    last = quoted.groupBy(*keys).agg(F.max("t").alias("last_quote"))
    later = begun.withColumn("horizon_s", F.explode(F.array(*[F.lit(h) for h in horizons_s]))).withColumn("t", F.col("t") + 1000 * F.col("horizon_s"))
    later = later.join(last, on=keys).where(F.col("t") <= F.col("last_quote")).drop("last_quote")
    move = 10_000 * (mid - F.col("mid")) / F.col("mid") * F.when(F.col("side") == "buy", 1).otherwise(-1)
    moves = _with_latest_quote(later, quoted, keys, block_ms).withColumn("move", move)
    return moves.groupBy("symbol", "side", "horizon_s").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg("move").alias("avg_move_bps"),
        F.try_divide(F.sum(F.col("move") * F.col("quantity")), F.sum("quantity")).alias("weighted_move_bps"),
    )


def price_ranges(trades: DataFrame, length_ms: int = 5 * MS_PER_MINUTE, step_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Lowest and highest price, each with its first time, in overlapping windows of trades; batch or stream."""
    starts = F.array(*[bucket_start("trade_time", step_ms) - F.lit(k * step_ms) for k in range(length_ms // step_ms)])
    rows = complete_trades(trades).select("symbol", "price", "trade_time", F.explode(starts).alias("window_start"))
    low, high = F.min(F.struct("price", "trade_time")), F.max(F.struct("price", (-F.col("trade_time")).alias("before")))
    ranges = rows.groupBy("symbol", "window_start").agg(low.alias("_low"), high.alias("_high"))
    return ranges.select(
        "symbol", "window_start", F.col("_low.price").alias("low"), F.col("_high.price").alias("high"),
        F.when(F.col("_low.trade_time") < -F.col("_high.before"), "up").otherwise("down").alias("direction"),
    )


def price_alerts(ranges: DataFrame, percent: str = "0.3") -> DataFrame:
    """The windows of ``price_ranges`` in which the price moved by at least ``percent`` percent, judged on decimals."""
    low, high = exact_decimal("low"), exact_decimal("high")
    moved = ranges.where((low > 0) & (100 * (high - low) >= F.lit(percent).cast("decimal(9,4)") * low))
    return moved.select("symbol", "window_start", "low", "high", (100 * (F.col("high") - F.col("low")) / F.col("low")).alias("move_pct"), "direction")
