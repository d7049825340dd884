"""Spark-native market-data engine.

Raw exchange socket frames and message-queue records for five feeds (trades,
24-hour tickers, order-book updates, best bid/ask quotes and one-minute
candles) are decoded into typed DataFrames, enriched, written to checkpointed
sinks and summarised by dashboard and analytics jobs.  Every transformation is
a plain ``DataFrame -> DataFrame`` function that works on batch and streaming
input alike.
"""

from marketstream.feeds import FEEDS, Feed, feed_by_channel, feed_by_name, feed_by_topic

__all__ = ["FEEDS", "Feed", "feed_by_channel", "feed_by_name", "feed_by_topic"]
