"""Order books kept over time: the state of each symbol's book at the end of every minute with an update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.functions.market import exact_decimal
from marketstream.functions.time import MS_PER_MINUTE, bucket_start, epoch_ms
from marketstream.plans.book import snapshot_levels

#: The snapshot id of minutes before a symbol's first snapshot; every update is newer.
NO_SNAPSHOT = -(1 << 63)


def _minutes(updates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The minutes with an update, numbered per symbol, each with the newest snapshot taken by its end."""
    rows = updates.select("symbol", "minute", F.lit(None).cast("long").alias("taken"), F.lit(1).alias("active")).unionByName(
        snapshots.select("symbol", "minute", F.col("last_update_id").alias("taken"), F.lit(0).alias("active"))
    )
    rows = rows.groupBy("symbol", "minute").agg(F.max("taken").alias("taken"), F.max("active").alias("active"))
    so_far = Window.partitionBy("symbol").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "symbol", "minute", "active", F.sum("active").over(so_far).alias("n"),
        F.coalesce(F.max("taken").over(so_far), F.lit(NO_SNAPSHOT)).alias("snapshot"),
    )
    return rows.where("active = 1").drop("active")


def book_levels_by_minute(updates: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The minutes with an update, and the levels that stand in the book at the end of each.

    A book is the newest snapshot taken by then, changed by the updates with a greater id.  So the
    minutes of one snapshot form a period of its own: within it, a level's changes are settled once
    for each minute, hold until its next change, and are then repeated for the minutes between.
    Late updates change no earlier minute, and an update newer than a later snapshot counts there too.
    """
    minute = bucket_start("event_time", MS_PER_MINUTE)
    updates = updates.where(F.col("event_time").isNotNull() & (F.size("levels") > 0)).withColumn("minute", minute)
    snapshots = snapshots.withColumn("minute", bucket_start(epoch_ms("taken_at"), MS_PER_MINUTE))
    minutes = _minutes(updates, snapshots)

    by_period = Window.partitionBy("symbol").orderBy("snapshot")
    periods = (
        minutes.groupBy("symbol", "snapshot")
        .agg(F.min("n").alias("first_n"), F.max("n").alias("last_n"))
        .withColumn("next_snapshot", F.lead("snapshot").over(by_period))
    )
    placed = updates.join(minutes, on=["symbol", "minute"]).join(periods.drop("first_n", "last_n"), on=["symbol", "snapshot"])
    own = placed.where(F.col("u") > F.col("snapshot")).select("symbol", "snapshot", "n", "u", "levels")
    # Few updates are newer than a snapshot of a later minute.
    ahead = placed.where(F.col("u") > F.col("next_snapshot")).select("symbol", F.col("snapshot").alias("since"), "u", "levels")
    later = ahead.join(periods, on="symbol").where((F.col("snapshot") > F.col("since")) & (F.col("u") > F.col("snapshot")))
    later = later.select("symbol", "snapshot", F.col("first_n").alias("n"), "u", "levels")
    at_first = snapshot_levels(snapshots).withColumnRenamed("last_update_id", "snapshot").join(periods, on=["symbol", "snapshot"])
    at_first = at_first.select("symbol", "snapshot", F.col("first_n").alias("n"), F.col("snapshot").alias("u"), "levels")

    level = ["symbol", "snapshot", "side", "price"]
    changes = own.unionByName(later).unionByName(at_first).select("symbol", "snapshot", "n", "u", F.inline("levels"))
    changes = changes.groupBy(*level, "n").agg(F.max(F.struct("u", "qty")).alias("change"))
    in_order = Window.partitionBy(*level).orderBy("n")
    standing = changes.select(
        *level, "n", F.lead("n").over(in_order).alias("next_n"),
        F.max("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("change"),
    ).where("change.qty > 0")
    until = F.coalesce(F.col("next_n") - 1, F.col("last_n"))
    books = standing.join(periods.select("symbol", "snapshot", "last_n"), on=["symbol", "snapshot"]).select(
        "symbol", F.explode(F.sequence("n", until)).alias("n"), "side", "price", F.col("change.qty").alias("qty")
    )
    return minutes.select("symbol", "minute", "n"), books


def book_imbalance_by_minute(updates: DataFrame, snapshots: DataFrame, pairs: DataFrame, ticks: int = 10) -> DataFrame:
    """Best prices, the quantity resting within ``ticks`` ticks of them and its imbalance, per symbol and minute.

    ``updates`` are those of ``book.depth_updates``; they are read more than once, so they are best a
    stored table.  Only listed symbols with an update in the minute give a row.  An empty side has no
    price and quantity 0; with both empty there is no imbalance.  Prices are compared as exact decimals.
    """
    listed = pairs.select("symbol", "tick_size")
    updates, snapshots = (t.join(listed.select("symbol"), on="symbol", how="left_semi") for t in (updates, snapshots))
    minutes, books = book_levels_by_minute(updates, snapshots)
    is_bid = F.col("side") == "bid"
    book = Window.partitionBy("symbol", "n")
    rows = books.join(listed, on="symbol").select(
        "*", F.max(F.when(is_bid, F.col("price"))).over(book).alias("best_bid"), F.min(F.when(~is_bid, F.col("price"))).over(book).alias("best_ask")
    )
    away = F.when(is_bid, F.col("best_bid") - F.col("price")).otherwise(F.col("price") - F.col("best_ask"))
    near = away <= exact_decimal("tick_size", 20) * F.lit(ticks)
    resting = lambda side: F.sum(F.when(near & side, F.col("qty").cast("double")).otherwise(0.0))
    tops = rows.groupBy("symbol", "n").agg(
        F.first("best_bid").cast("double").alias("best_bid"), F.first("best_ask").cast("double").alias("best_ask"),
        resting(is_bid).alias("bid_qty"), resting(~is_bid).alias("ask_qty"),
    )
    bid, ask = (F.coalesce(c, F.lit(0.0)) for c in ("bid_qty", "ask_qty"))
    return minutes.join(tops, on=["symbol", "n"], how="left").select(
        "symbol", "minute", "best_bid", "best_ask", bid.alias("bid_qty"), ask.alias("ask_qty"),
        F.try_divide(bid - ask, bid + ask).alias("imbalance"),
    )
