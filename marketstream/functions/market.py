"""Derived market columns added by the enrichment step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread(best_bid: Column | str = "best_bid_price", best_ask: Column | str = "best_ask_price") -> Column:
    """Quoted spread, ask minus bid; not clamped, so a crossed quote gives a negative spread."""
    return _col(best_ask) - _col(best_bid)


def trade_value(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Trade value in the quote asset, price times quantity."""
    return _col(price) * _col(quantity)


def candle_return(open_: Column | str = "open", close: Column | str = "close") -> Column:
    """Candle return as a plain ratio (close - open) / open; null for a zero or null open."""
    o = _col(open_)
    return F.try_divide(_col(close) - o, F.when(o != 0, o))


def candle_range(high: Column | str = "high", low: Column | str = "low") -> Column:
    """Absolute candle range, high minus low (the feed calls it volatility)."""
    return _col(high) - _col(low)


def exact_decimal(value: Column | str, precision: int = 38, scale: int = 12) -> Column:
    """A double as the exact decimal of its shortest round-tripping text.

    Spark converts a double to decimal through its shortest decimal text, so
    0.62 becomes exactly 0.62 rather than its binary approximation.
    """
    return _col(value).try_cast(f"decimal({precision},{scale})")
