"""Order-book jobs: book rebuild from all depth levels, top levels, latest quotes, sequence gaps, crossed quotes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.feeds import BOOK_TICKER, DEPTH
from marketstream.functions.json import json_value
from marketstream.functions.market import exact_decimal
from marketstream.operators.enrich import enriched_columns
from marketstream.operators.latest import latest_by
from marketstream.operators.normalize import frames_of_channel, normalize
from marketstream.operators.once import with_columns_once
from marketstream.operators.sequence import with_previous

PRICE_TYPE = "decimal(38,18)"


def _side_entries(doc: F.Column, path: str) -> F.Column:
    """Decimal [price, qty] entries of one book side, sorted by price, later entries first per price."""
    entries = F.try_variant_get(doc, path, "array<variant>")
    return _sorted_entries(entries, lambda e, k: json_value(e, f"$[{k}]", "string"))


def _sorted_entries(entries: F.Column, text: Callable[[F.Column, int], F.Column]) -> F.Column:
    """Entries sorted by price; ``text(entry, 0)`` is an entry's price and ``text(entry, 1)`` its quantity."""
    parsed = F.transform(
        entries,
        lambda e, i: F.struct(
            text(e, 0).try_cast(PRICE_TYPE).alias("price"), (-i).alias("neg_pos"), text(e, 1).try_cast(PRICE_TYPE).alias("qty")
        ),
    )
    valid = F.filter(parsed, lambda x: x["price"].isNotNull() & x["qty"].isNotNull())
    return F.coalesce(F.sort_array(valid), F.array().cast(f"array<struct<price:{PRICE_TYPE},neg_pos:int,qty:{PRICE_TYPE}>>"))


def _last_per_price(side: str, sorted_column: str) -> F.Column:
    """The entry that a frame leaves for each price: the last one listed."""
    entries = F.col(sorted_column)
    kept = F.filter(entries, lambda x, i: (i == 0) | (F.element_at(entries, i)["price"] != x["price"]))
    return F.transform(kept, lambda x: F.struct(F.lit(side).alias("side"), x["price"].alias("price"), x["qty"].alias("qty")))


def depth_updates(frames: DataFrame) -> DataFrame:
    """Every depth update with its symbol, update id ``u``, event time and the price levels it leaves.

    Entries whose two strings are not decimal numbers are skipped.  Prices
    are exact decimals, so '137.09000000' and '137.09' are one level; when a
    frame lists a price twice, its later entry is the one it leaves.  This is
    settled inside each frame's row, so no shuffle is needed for it.
    """
    env = frames_of_channel(frames, DEPTH.channel)
    doc = F.col("_doc")
    rows = with_columns_once(
        env,
        {
            "symbol": json_value(doc, "$.data.s", "string"),
            "u": json_value(doc, "$.data.u", "bigint"),
            "event_time": json_value(doc, "$.data.E", "bigint"),
            "_bids": _side_entries(doc, "$.data.b"),
            "_asks": _side_entries(doc, "$.data.a"),
        },
    ).where(F.col("symbol").isNotNull() & F.col("u").isNotNull())
    return rows.select("symbol", "u", "event_time", _both_sides().alias("levels"))


def _both_sides() -> F.Column:
    return F.concat(_last_per_price("bid", "_bids"), _last_per_price("ask", "_asks"))


def depth_levels(frames: DataFrame) -> DataFrame:
    """Every price level a depth update leaves, as (symbol, update id, side, price, qty)."""
    return depth_updates(frames).select("symbol", "u", F.inline("levels"))


def order_book_rebuild(frames: DataFrame) -> DataFrame:
    """Each symbol's book as left by the last update touching each price.

    Per (symbol, side, price) the frame with the greatest update id decides;
    within a frame a later entry beats an earlier one; between frames with
    equal update id the greater quantity wins.  Levels with quantity 0 are
    removed.  One partial aggregate, so no symbol's updates are gathered in
    one task.
    """
    decided = depth_levels(frames).groupBy("symbol", "side", "price").agg(F.max(F.struct("u", "qty")).alias("_d"))
    return decided.where(F.col("_d.qty") > 0).select(
        "symbol",
        "side",
        F.col("price").cast("double").alias("price"),
        F.col("_d.qty").cast("double").alias("qty"),
        F.col("_d.u").alias("last_update_id"),
    )


def book_top_levels(book: DataFrame, depth: int = 10) -> DataFrame:
    """The ``depth`` best levels per symbol and side (bids highest first, asks lowest first).

    ``crossed`` marks every row of a symbol whose best bid is at or above its best ask.
    """
    key = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    ranked = book.withColumn("level", F.row_number().over(Window.partitionBy("symbol", "side").orderBy(key)))
    top = ranked.where(F.col("level") <= depth)
    # The best levels are among the at most 2 * depth rows kept per symbol.
    per_symbol = Window.partitionBy("symbol")
    best_bid = F.max(F.when(F.col("side") == "bid", F.col("price"))).over(per_symbol)
    best_ask = F.min(F.when(F.col("side") == "ask", F.col("price"))).over(per_symbol)
    crossed = F.coalesce(best_bid >= best_ask, F.lit(False))
    return top.select(
        "symbol", "side", F.col("level").cast("int").alias("level"), "price", "qty", crossed.alias("crossed")
    )


def latest_book_quote(book_ticker: DataFrame) -> DataFrame:
    """Most recent best bid/ask of each symbol by update id (case-sensitive symbols)."""
    rows = book_ticker.where(F.col("symbol").isNotNull() & F.col("update_id").isNotNull())
    return latest_by(rows, ["symbol"], ["update_id"], enriched_columns(BOOK_TICKER))


# Update ids per bucket when looking for the previous update of a symbol.
UPDATE_ID_BUCKET = 1 << 22


def depth_sequence_gaps(frames: DataFrame) -> DataFrame:
    """Breaks in each symbol's order-book update sequence.

    Updates (distinct symbol, first and last update id) are ordered by last,
    then first update id; an update whose first id is not the previous last
    id + 1 gives a row with ``missing`` = first - expected (negative for an
    overlap).
    """
    updates = (
        normalize(frames, DEPTH)
        .select("symbol", "first_update_id", "last_update_id")
        .where(F.col("symbol").isNotNull() & F.col("first_update_id").isNotNull() & F.col("last_update_id").isNotNull())
        .distinct()
    )
    bucket = F.floor(F.col("last_update_id") / UPDATE_ID_BUCKET)
    prev = with_previous(updates, ["symbol"], ["last_update_id", "first_update_id"], ["last_update_id"], bucket)
    expected = F.col("prev_last_update_id") + 1
    return prev.where(F.col("prev_last_update_id").isNotNull() & (F.col("first_update_id") != expected)).select(
        "symbol",
        "prev_last_update_id",
        "first_update_id",
        "last_update_id",
        (F.col("first_update_id") - expected).alias("missing"),
    )


def crossed_quotes(decoded: DataFrame) -> DataFrame:
    """Ticker and book-ticker records whose best bid is at or above the best ask.

    ``decoded`` is the shared record layout (see ``records.decode_records``).
    """
    rows = decoded.where(
        F.col("best_bid_price").isNotNull()
        & F.col("best_ask_price").isNotNull()
        & (F.col("best_bid_price") >= F.col("best_ask_price"))
    )
    return rows.select(
        "topic",
        "partition",
        "offset",
        "symbol",
        F.col("best_bid_price").alias("bid"),
        F.col("best_ask_price").alias("ask"),
        (F.col("best_ask_price") - F.col("best_bid_price")).alias("spread"),
    )


def book_imbalance(book: DataFrame, pairs: DataFrame, ticks: int = 10) -> DataFrame:
    """Bid versus ask quantity near the top of each rebuilt book.

    Per listed symbol (exact match with ``pairs``): the best bid and ask, the
    quantity resting within ``ticks`` ticks of each (bids at or above best bid
    - ticks * tick_size, asks at or below best ask + ticks * tick_size), and
    imbalance = (bid_qty - ask_qty) / (bid_qty + ask_qty).  A symbol with an
    empty side has null imbalance.  Prices are compared as exact decimals.
    """
    is_bid = F.col("side") == "bid"
    best = book.groupBy("symbol").agg(
        F.max(F.when(is_bid, F.col("price"))).alias("best_bid"), F.min(F.when(~is_bid, F.col("price"))).alias("best_ask")
    )
    listed = best.join(pairs.select("symbol", "tick_size"), on="symbol")
    price, band = exact_decimal("price"), exact_decimal("tick_size") * F.lit(ticks)
    near_bid = is_bid & (price >= exact_decimal("best_bid") - band)
    near_ask = ~is_bid & (price <= exact_decimal("best_ask") + band)
    agg = (
        book.join(listed, on="symbol")
        .groupBy("symbol", "best_bid", "best_ask")
        .agg(
            F.sum(F.when(near_bid, F.col("qty")).otherwise(F.lit(0.0))).alias("bid_qty"),
            F.sum(F.when(near_ask, F.col("qty")).otherwise(F.lit(0.0))).alias("ask_qty"),
        )
    )
    total = F.col("bid_qty") + F.col("ask_qty")
    both = F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()
    return agg.select(
        "symbol",
        "best_bid",
        "best_ask",
        "bid_qty",
        "ask_qty",
        F.when(both & (total > 0), (F.col("bid_qty") - F.col("ask_qty")) / total).alias("imbalance"),
    )


def _with_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    text = lambda entry, k: F.try_element_at(entry, F.lit(k + 1))
    return with_columns_once(snapshots, {c: _sorted_entries(F.col(s), text) for c, s in (("_bids", "bids"), ("_asks", "asks"))})


def snapshot_levels(snapshots: DataFrame) -> DataFrame:
    """Every snapshot's symbol and last update id, with its price levels in the layout of ``depth_updates``."""
    return _with_snapshot_entries(snapshots).select("symbol", "last_update_id", _both_sides().alias("levels"))


def market_order_cost(snapshots: DataFrame, amounts: Iterable[int] = (1_000, 10_000, 100_000)) -> DataFrame:
    """Average fill price and slippage of market orders against each whole order book.

    A buy takes asks from the lowest price up, a sell takes bids from the highest
    price down, until ``amount`` of the quote asset is filled or the side runs out.
    ``slippage_bps`` is the distance of the average price from the best one.  With an
    empty side nothing is filled and both prices are null.  Each book is one row, so
    nothing is shuffled.
    """
    books = _with_snapshot_entries(snapshots)
    usable = lambda side, column: F.transform(
        F.filter(_last_per_price(side, column), lambda x: (x["price"] > 0) & (x["qty"] > 0)),
        lambda x: F.struct(x["price"].cast("double").alias("price"), x["qty"].cast("double").alias("qty")),
    )
    sides = F.array(
        F.struct(F.lit("buy").alias("order_side"), usable("ask", "_asks").alias("levels")),
        F.struct(F.lit("sell").alias("order_side"), F.reverse(usable("bid", "_bids")).alias("levels")),
    )
    orders = books.select("symbol", "last_update_id", "conn_id", F.inline(sides)).withColumn(
        "amount", F.explode(F.array(*[F.lit(a).cast("long") for a in amounts]))
    )

    def take(done: F.Column, level: F.Column) -> F.Column:
        value = F.least(level["price"] * level["qty"], F.col("amount") - done["filled"])
        return F.struct((done["filled"] + value).alias("filled"), (done["qty"] + value / level["price"]).alias("qty"))

    nothing = F.struct(F.lit(0.0).alias("filled"), F.lit(0.0).alias("qty"))
    best = F.try_element_at("levels", F.lit(1))
    orders = with_columns_once(orders, {"_best": best, "_done": F.aggregate("levels", nothing, take)})
    at_best = F.col("_best.price") * F.col("_best.qty") >= F.col("amount")
    average = F.when(at_best, F.col("_best.price")).otherwise(F.try_divide(F.col("_done.filled"), F.col("_done.qty")))
    return orders.select(
        "symbol", "last_update_id", "order_side", "amount", "conn_id", F.col("_done.filled").alias("filled"), average.alias("avg_price"),
        (10_000 * F.abs(average - F.col("_best.price")) / F.col("_best.price")).alias("slippage_bps"),
    )
