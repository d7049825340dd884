"""Back-tests of moving-average trading strategies on finished candles."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.functions.market import exact_decimal
from marketstream.plans.candles import SMA_BLOCK, candle_positions


def strategy_backtest(
    closed: DataFrame, lengths: Iterable[int] = (5, 10, 20, 50), fee: float = 0.001, block_size: int = SMA_BLOCK
) -> DataFrame:
    """What each pair of moving averages would have earned per symbol, and its worst loss on the way.

    A strategy starts with 1 in cash.  After a candle it wants the asset if the mean of the last
    ``fast`` closes is above that of the last ``slow`` ones, else cash, and changes at the next
    candle's open for a share ``fee`` of its value.  Candles without a positive open and close are
    left out and missing minutes aren't filled.

    A value is a product of one factor for each candle, so blocks of candles are computed apart, each
    with the last candles before it copied in, and their summaries are joined in order.  A block of
    ``block_size`` candles must be longer than the slowest average by more than one.
    """
    lengths = sorted(lengths)
    pairs = list(combinations(lengths, 2))
    before = lengths[-1] + 1  # the averages of the last two candles decide a candle's move
    usable = closed.where((F.col("open") > 0) & (F.col("close") > 0)).select("symbol", "start_time", "open", "close")
    rows = candle_positions(usable)
    block = F.floor(F.col("pos") / block_size)
    tail = rows.where(F.pmod(F.col("pos"), F.lit(block_size)) >= block_size - before)
    rows = rows.select("*", block.alias("block"), F.lit(False).alias("copied")).unionByName(
        tail.select("*", (block + 1).alias("block"), F.lit(True).alias("copied"))
    )

    in_order = Window.partitionBy("symbol", "block").orderBy("pos")
    total = {n: F.sum(exact_decimal("close", 24)).over(in_order.rowsBetween(1 - n, Window.currentRow)) for n in lengths}
    rows = rows.select("*", F.lag("close").over(in_order).alias("last_close"), *[total[n].alias(f"total_{n}") for n in lengths])
    wants = {
        (fast, slow): (F.col("pos") >= slow - 1) & (F.col(f"total_{fast}") * F.lit(slow) > F.col(f"total_{slow}") * F.lit(fast))
        for fast, slow in pairs
    }
    rows = rows.select("*", *[F.coalesce(w, F.lit(False)).alias(f"wants_{f}_{s}") for (f, s), w in wants.items()])
    held = lambda f, s, back: F.lag(f"wants_{f}_{s}", back, False).over(in_order)
    states = [
        F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), held(f, s, 1).alias("holds"), held(f, s, 2).alias("held")) for f, s in pairs
    ]
    rows = rows.withColumn("states", F.array(*states)).where(~F.col("copied"))
    rows = rows.select("symbol", "block", "pos", "open", "close", "last_close", F.inline("states"))

    opened, closed_at, last = F.col("open"), F.col("close"), F.col("last_close")
    growth = (
        F.when(F.col("holds") & F.col("held"), F.ln(closed_at / last))
        .when(F.col("holds"), F.ln((1 - fee) * closed_at / opened))
        .when(F.col("held"), F.ln((1 - fee) * opened / last))
        .otherwise(0.0)
    )
    strategy = ["symbol", "fast", "slow"]
    so_far = Window.partitionBy(*strategy, "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("growth", growth).withColumn("level", F.sum("growth").over(so_far)).withColumn("top", F.max("level").over(so_far))
    blocks = rows.groupBy(*strategy, "block").agg(
        F.min_by("open", "pos").alias("open"),
        F.max_by("close", "pos").alias("close"),
        F.count_if(F.col("holds") != F.col("held")).alias("moves"),
        F.max_by("level", "pos").alias("growth"),
        F.max("level").alias("top"),
        F.min("level").alias("low"),
        F.max(F.col("top") - F.col("level")).alias("fall"),
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "open", "close", "moves", "growth", "top", "low", "fall")))
    whole = blocks.groupBy(*strategy).agg(parts.alias("parts"))

    def join(done: F.Column, part: F.Column) -> F.Column:
        return F.struct(
            (done["moves"] + part["moves"]).alias("moves"),
            (done["level"] + part["growth"]).alias("level"),
            F.greatest(done["top"], done["level"] + part["top"]).alias("top"),
            F.greatest(done["fall"], part["fall"], done["top"] - done["level"] - part["low"]).alias("fall"),
        )

    start = F.struct(F.lit(0).cast("long").alias("moves"), *[F.lit(0.0).alias(c) for c in ("level", "top", "fall")])
    done = whole.withColumn("done", F.aggregate("parts", start, join))
    return done.select(
        *strategy,
        F.col("done.moves").alias("n_moves"),
        F.exp("done.level").alias("final_value"),
        (F.element_at("parts", -1)["close"] / F.element_at("parts", 1)["open"]).alias("hold_value"),
        (1 - F.exp(-F.col("done.fall"))).alias("max_drawdown"),
    )
