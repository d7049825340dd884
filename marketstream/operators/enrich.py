"""Derived columns of each feed, as appended to its index.

trade: ``trade_time_ts``, ``trade_value``; ticker: ``event_time_ts``,
``spread``; depth: ``event_time_ts``; book_ticker: ``spread``; kline:
``price_change_percent`` (a ratio), ``volatility`` (the range) and three UTC
time texts.  One ``select`` per feed, no shuffle, batch or stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from marketstream.feeds import BOOK_TICKER, DEPTH, KLINE, TICKER, TRADE, Feed
from marketstream.functions.market import candle_range, candle_return, spread, trade_value
from marketstream.functions.time import epoch_ms_to_iso
from marketstream.operators.records import decode_feed


def derived_columns(feed: Feed) -> list[Column]:
    if feed is TRADE:
        return [epoch_ms_to_iso("trade_time").alias("trade_time_ts"), trade_value().alias("trade_value")]
    if feed is TICKER:
        return [epoch_ms_to_iso("event_time").alias("event_time_ts"), spread().alias("spread")]
    if feed is DEPTH:
        return [epoch_ms_to_iso("event_time").alias("event_time_ts")]
    if feed is BOOK_TICKER:
        return [spread().alias("spread")]
    if feed is KLINE:
        return [
            candle_return().alias("price_change_percent"),
            candle_range().alias("volatility"),
            epoch_ms_to_iso("event_time").alias("event_time_ts"),
            epoch_ms_to_iso("start_time").alias("start_time_ts"),
            epoch_ms_to_iso("close_time").alias("close_time_ts"),
        ]
    raise KeyError(feed.name)


def enrich(records: DataFrame, feed: Feed, keep: list[str] | None = None) -> DataFrame:
    """Feed columns in order, then the feed's derived columns."""
    extra = keep or []
    return records.select(*extra, *feed.columns, *derived_columns(feed))


def enriched_feed(
    topic_records: DataFrame, feed: Feed, keep: list[str] | None = None, numeric: str = "double"
) -> DataFrame:
    """Records of the feed's topic decoded and enriched: exactly what its index receives.

    With ``numeric="float"`` prices and sizes, and the spread and trade value
    computed from them, are single precision.
    """
    return enrich(decode_feed(topic_records, feed, keep, numeric), feed, keep)


DERIVED_NAMES = {
    "trade": ["trade_time_ts", "trade_value"],
    "ticker": ["event_time_ts", "spread"],
    "depth": ["event_time_ts"],
    "book_ticker": ["spread"],
    "kline": ["price_change_percent", "volatility", "event_time_ts", "start_time_ts", "close_time_ts"],
}


def enriched_columns(feed: Feed) -> list[str]:
    """Column names of the feed's enriched rows, in order."""
    return feed.columns + DERIVED_NAMES[feed.name]
