"""Reports across feeds and trading pairs: the daily market report, triangular arbitrage and money flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.feeds import BOOK_TICKER, KLINE, TICKER, TRADE
from marketstream.functions.json import json_value
from marketstream.functions.time import MS_PER_DAY, MS_PER_MINUTE, bucket_start, epoch_ms, utc_day
from marketstream.operators.latest import latest_by
from marketstream.operators.normalize import normalize
from marketstream.operators.validate import record_struct_column, with_validation
from marketstream.plans.candles import candles_from_trades, realized_volatility
from marketstream.plans.dashboards import spread_stats


def daily_market_report(trades: DataFrame, closed: DataFrame, ticker: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prices, turnover, buying pressure, volatility, spread and market share per symbol and UTC day.

    ``market_share`` is a symbol's part of the day's notional of all symbols with its quote
    asset.  Unlisted symbols have neither; what another feed doesn't give is null.
    """
    days = candles_from_trades(trades, MS_PER_DAY).withColumn("day", utc_day("start_time")).withColumnRenamed("quote_volume", "notional")
    spreads = spread_stats(ticker, MS_PER_DAY).select("symbol", utc_day("bucket_start").alias("day"), "avg_spread_bps")
    report = (
        days.join(realized_volatility(closed).select("symbol", "day", "realized_vol"), on=["symbol", "day"], how="left")
        .join(spreads, on=["symbol", "day"], how="left")
        .join(pairs.select("symbol", "quote_asset"), on="symbol", how="left")
    )
    markets = days.join(pairs.select("symbol", "quote_asset"), on="symbol").groupBy("day", "quote_asset").agg(F.sum("notional").alias("market"))
    per_volume = lambda c: F.try_divide(F.col(c), F.col("volume"))
    return report.join(markets, on=["day", "quote_asset"], how="left").select(
        "symbol", "day", "quote_asset", "open", "high", "low", "close", "n_trades", "volume", "notional",
        per_volume("notional").alias("vwap"), per_volume("taker_buy_volume").alias("buy_share"), "realized_vol", "avg_spread_bps",
        F.try_divide("notional", "market").alias("market_share"),
    )


def triangular_arbitrage(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Minutes in which trading round a triangle of pairs A/B, B/C and A/C returned more than it cost.

    Each pair counts with its last valid quote of the minute; fees and quantities are ignored.
    The triangles come from equal assets, so their number follows the listed pairs, not the quotes.
    """
    good = with_validation(frames, (BOOK_TICKER,)).where(F.col("reason").isNull() & F.col("received_at").isNotNull())
    minute = bucket_start(epoch_ms("received_at"), MS_PER_MINUTE)
    quotes = good.select("received_at", minute.alias("minute"), F.col(record_struct_column(BOOK_TICKER))["symbol"].alias("symbol"), *[
        F.col(record_struct_column(BOOK_TICKER))[c].alias(n) for c, n in (("update_id", "update_id"), ("best_bid_price", "bid"), ("best_ask_price", "ask"))
    ]).where((F.col("bid") > 0) & (F.col("ask") > 0))
    last = latest_by(quotes, ["symbol", "minute"], ["received_at", "update_id", "bid", "ask"], ["symbol", "minute", "received_at", "update_id", "bid", "ask"])
    trading = pairs.where("status = 'TRADING' and base_asset <> quote_asset").select("symbol", "base_asset", "quote_asset")
    last = last.join(trading, on="symbol")
    leg = lambda name, base, quote: last.select(
        "minute", F.col("base_asset").alias(base), F.col("quote_asset").alias(quote), F.col("symbol").alias(f"{name}_symbol"),
        F.col("bid").alias(f"{name}_bid"), F.col("ask").alias(f"{name}_ask"),
    )
    rounds = leg("first", "a", "b").join(leg("second", "b", "c"), on=["minute", "b"]).join(leg("cross", "a", "c"), on=["minute", "a", "c"])
    buy = F.col("cross_bid") / (F.col("first_ask") * F.col("second_ask"))
    sell = F.col("first_bid") * F.col("second_bid") / F.col("cross_ask")
    found = rounds.select("first_symbol", "second_symbol", "cross_symbol", "minute", buy.alias("buy_return"), sell.alias("sell_return"))
    return found.where((F.col("buy_return") > 1) | (F.col("sell_return") > 1))


def pair_turnover(history: DataFrame) -> DataFrame:
    """Trades, quantity and value bought and sold per symbol and UTC day, from a merged history.

    Trades without a positive price and quantity don't count.
    """
    trades = normalize(history.where(F.col("channel") == TRADE.channel).select("value"), TRADE)
    trades = trades.where((F.col("price") > 0) & (F.col("quantity") > 0))
    value, sold = F.col("price") * F.col("quantity"), F.col("buyer_is_maker")
    return trades.groupBy("symbol", utc_day("trade_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.when(~sold, value).otherwise(0.0)).alias("bought"),
        F.sum(F.when(sold, value).otherwise(0.0)).alias("sold"),
    )


def asset_money_flow(turnover: DataFrame, pairs: DataFrame, currency: str = "USDT", bridge: str = "BTC") -> DataFrame:
    """Daily money into and out of every asset over all its pairs, valued in ``currency``.

    A purchase moves its value out of the pair's quote asset into its base asset, a sale the other
    way.  Quote assets are valued through the price of ``bridge`` in them and in ``currency``: the
    mean price of the day, or of the last day before with trades.  What has no value yet is left out.
    ``turnover`` (see ``pair_turnover``) is read more than once, so it is best a stored table.
    """
    days = turnover.where(F.col("day").isNotNull()).join(pairs.select("symbol", "base_asset", "quote_asset"), on="symbol")
    prices = (
        days.where(F.col("base_asset") == bridge)
        .groupBy("day", F.col("quote_asset").alias("asset"))
        .agg((F.sum(F.col("bought") + F.col("sold")) / F.sum("quantity")).alias("price"))
    )
    asked = days.select("day", F.explode(F.array("quote_asset", F.lit(currency))).alias("asset")).distinct()
    so_far = Window.partitionBy("asset").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = asked.join(prices, on=["day", "asset"], how="left").withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    in_currency = known.where(F.col("asset") == currency).select("day", F.col("price").alias("bridge_value"))
    rate = (
        F.when(F.col("asset") == currency, F.lit(1.0))
        .when(F.col("asset") == bridge, F.col("bridge_value"))
        .otherwise(F.col("bridge_value") / F.col("price"))
    )
    rates = known.join(in_currency, on="day").select("day", F.col("asset").alias("quote_asset"), rate.alias("rate")).where("rate is not null")
    side = lambda asset, inflow, outflow: F.struct(
        F.col(asset).alias("asset"), (F.col(inflow) * F.col("rate")).alias("inflow"), (F.col(outflow) * F.col("rate")).alias("outflow")
    )
    flows = days.join(rates, on=["day", "quote_asset"]).select(
        "day", "n_trades", F.inline(F.array(side("base_asset", "bought", "sold"), side("quote_asset", "sold", "bought")))
    )
    totals = flows.groupBy("day", "asset").agg(*[F.sum(c).alias(c) for c in ("n_trades", "inflow", "outflow")])
    return totals.withColumn("net_flow", F.col("inflow") - F.col("outflow"))


# What is shown of each feed, as (column, record field), and the record fields that tell which record is newest.
_SHOWN = {
    TRADE: ([("last_price", "price"), ("trade_time", "trade_time")], ["trade_time"]),
    BOOK_TICKER: ([("bid", "best_bid_price"), ("ask", "best_ask_price")], ["update_id"]),
    TICKER: ([("change_24h_pct", "price_change_percent"), ("volume_24h", "volume")], ["event_time"]),
    KLINE: ([("candle_start", "start_time"), ("candle_open", "open"), ("candle_close", "close")], ["start_time", "event_time"]),
}


def market_state_by_second(frames: DataFrame) -> DataFrame:
    """What was known of each symbol by the end of every second in which one of its frames arrived.

    Shows the newest trade, quote, 24-hour ticker and candle by the exchange's own times and ids, out
    of all that had arrived on that UTC day, so a late frame replaces nothing newer and changes no
    earlier second.  Frames are settled per symbol and second before the running state is taken, so
    a task holds at most one day of a symbol, by seconds.
    """
    feeds = tuple(_SHOWN)
    good = with_validation(frames, feeds).where(F.col("reason").isNull() & F.col("received_at").isNotNull())
    trade_id = json_value(F.col("_doc"), "$.data.t", "bigint").alias("trade_id")

    def newest(feed) -> F.Column:
        shown, order = _SHOWN[feed]
        record = F.col(record_struct_column(feed))
        ranks = [record[c].alias(f"by_{c}") for c in order] + ([trade_id] if feed is TRADE else [])
        return F.max(F.when(F.col("channel") == feed.channel, F.struct(*ranks, *[record[c].alias(n) for n, c in shown]))).alias(feed.name)

    second = bucket_start(epoch_ms("received_at"), 1000)
    seconds = good.groupBy(F.col("data_symbol").alias("symbol"), second.alias("second_start")).agg(*[newest(f) for f in feeds])
    so_far = Window.partitionBy("symbol", bucket_start("second_start", MS_PER_DAY)).orderBy("second_start")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = seconds.select("symbol", "second_start", *[F.max(f.name).over(so_far).alias(f.name) for f in feeds])
    return states.select("symbol", "second_start", *[F.col(f"{f.name}.{n}").alias(n) for f in feeds for n, _ in _SHOWN[f][0]])
