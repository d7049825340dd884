"""The live service: raw frames stream into the feed topics, and from there into the indexes.

    python -m marketstream.streaming.live FRAMES TOPICS INDEXES CHECKPOINTS

runs until it is stopped and goes on from its checkpoints when started again.  Frames arrive as
Parquet files in a folder.  ``--topic-format kafka`` with ``--topic-option`` uses a message queue.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstream.feeds import DEFAULT_PAIRS, FEEDS
from marketstream.operators.filters import select_streams, stream_names
from marketstream.operators.records import frame_records
from marketstream.operators.validate import FRAME_COLUMNS, with_validation
from marketstream.sources.frames import stream_frames
from marketstream.sources.topics import RECORD_SCHEMA, read_topics, stream_topics
from marketstream.streaming.feeds import await_all, start_feed_to_index

Options = dict[str, str]


#: The topic of frames that hold no complete record, as JSON with the reason.
REJECTED_TOPIC = "rejected_frames"
REJECTED_COLUMNS = [*FRAME_COLUMNS, "reason", "field"]


def start_frames_to_topics(
    frames: DataFrame,
    topics: str,
    checkpoints: str,
    fmt: str = "parquet",
    options: Options | None = None,
    pairs: Iterable[str] = DEFAULT_PAIRS,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish the record of each good frame of ``pairs`` to its topic, and the bad ones to one of their own.

    Each frame is validated once.  With a file format ``topics`` is a folder with one folder per topic, in
    which a restart neither loses nor repeats a record.
    """
    checked = select_streams(with_validation(frames), stream_names([f.channel for f in FEEDS], pairs))
    topic, value = frame_records()
    good = F.col("reason").isNull()
    rejected = F.to_json(F.struct(*REJECTED_COLUMNS)).cast("binary")
    sent = checked.select(F.when(good, topic).otherwise(REJECTED_TOPIC).alias("topic"), F.when(good, value).otherwise(rejected).alias("value"))
    writer = sent.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", f"{checkpoints}/frames_to_topics")
    writer = writer if fmt == "kafka" else writer.partitionBy("topic").option("path", topics)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_rejected(spark: SparkSession, topics: str) -> DataFrame:
    """The rejected frames of a topic folder, with the reason and, for an incomplete record, the first missing field."""
    fields = "conn_id string, received_at timestamp, value string, reason string, field string"
    values = read_topics(spark, topics, [REJECTED_TOPIC]).select(F.from_json(F.col("value").cast("string"), fields).alias("frame"))
    return values.select("frame.*")


def run_live(
    spark: SparkSession,
    frames: DataFrame,
    topics: str,
    indexes: str,
    checkpoints: str,
    topic_format: str = "parquet",
    topic_options: Options | None = None,
    index_format: str = "parquet",
    index_options: Options | None = None,
    available_now: bool = False,
) -> None:
    """Run all streams until they are stopped; when one fails, the others stop and its error is raised.

    With ``available_now`` every frame that is there is taken through to its index, then this ends.
    A queue's topics are read from their earliest record on, unless ``topic_options`` say otherwise.
    """
    running = [start_frames_to_topics(frames, topics, checkpoints, topic_format, topic_options, available_now=available_now)]
    read_options = topic_options
    if topic_format == "kafka":
        read_options = {"startingOffsets": "earliest", **(topic_options or {})}
    try:
        if available_now:
            await_all(spark, running)
        elif topic_format != "kafka" and not _await_records(spark, running[0], topics, topic_format):
            return
        for f in FEEDS:
            records = stream_topics(spark, topics, [f.topic], fmt=topic_format, options=read_options)
            running.append(start_feed_to_index(records, f, checkpoints, indexes, index_format, index_options, available_now))
    except BaseException:
        _stop(running)
        raise
    await_all(spark, running)


def _await_records(spark: SparkSession, publisher: StreamingQuery, topics: str, fmt: str) -> bool:
    """Wait until the topic folder holds a file; false if the publisher is stopped before.

    Only then can readers tell that the folder is partitioned by topic.
    """
    while not publisher.awaitTermination(1):
        try:
            if spark.read.schema(RECORD_SCHEMA).format(fmt).load(topics).inputFiles():
                return True
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return False


def _stop(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Stream raw frames into the feed topics and on into the indexes, until stopped.")
    for name in ("frames", "topics", "indexes", "checkpoints"):
        parser.add_argument(name)
    for name in ("topic", "index"):
        parser.add_argument(f"--{name}-format", default="parquet")
        parser.add_argument(f"--{name}-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--available-now", action="store_true", help="end once all present frames are indexed")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("marketstream-live").getOrCreate()
    options = [dict(o.split("=", 1) for o in given) for given in (args.topic_option, args.index_option)]
    run_live(
        spark, stream_frames(spark, args.frames), args.topics, args.indexes, args.checkpoints,
        args.topic_format, options[0], args.index_format, options[1], args.available_now,
    )


if __name__ == "__main__":
    main()
