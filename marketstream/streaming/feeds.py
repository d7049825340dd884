"""Topic-to-index streams, one per feed, each with its own checkpoint.

Each stream reads its feed's topic, decodes the wire records, adds the feed's
derived columns and appends every record to the feed's index.  The plan is a
single projection (no shuffle, no state); the checkpoint makes a restart
resume exactly where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketstream.feeds import FEEDS, Feed
from marketstream.operators.enrich import enriched_feed
from marketstream.sources.indexes import start_index_stream


def feed_stream(records: DataFrame, feed: Feed) -> DataFrame:
    """The enriched rows of ``feed`` from a stream (or batch) of topic records."""
    return enriched_feed(records, feed)


def start_feed_to_index(
    records: DataFrame,
    feed: Feed,
    checkpoint_root: str,
    index_root: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream of ``feed`` into its index; the checkpoint is ``<checkpoint_root>/<feed>``."""
    return start_index_stream(
        feed_stream(records, feed),
        feed.index,
        f"{checkpoint_root.rstrip('/')}/{feed.name}",
        root=index_root,
        fmt=fmt,
        options=options,
        available_now=available_now,
        processing_time=processing_time,
        query_name=f"{feed.name}_to_{feed.index}",
    )


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query has terminated; on the first failure stop the rest and raise it.

    Only these queries are watched, so others in the session neither end nor disturb the wait.
    """
    pending = list(queries)
    try:
        while pending:
            pending = [q for q in pending if not q.awaitTermination(1)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_feeds_to_indexes(
    spark: SparkSession,
    source: Callable[[Feed], DataFrame],
    checkpoint_root: str,
    index_root: str | None = None,
    feeds: Iterable[Feed] = FEEDS,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = True,
) -> dict[str, StreamingQuery]:
    """Start one stream per feed in this session and wait for all of them.

    ``source(feed)`` returns the stream of that feed's topic records.  With
    ``available_now`` each stream stops once it has consumed what is there;
    otherwise this call lasts until all are stopped.  Any failure stops every stream and is raised.
    """
    queries = {
        f.index: start_feed_to_index(
            source(f), f, checkpoint_root, index_root, fmt=fmt, options=options, available_now=available_now
        )
        for f in feeds
    }
    await_all(spark, list(queries.values()))
    return queries
