"""The live service as a continuous run: from empty folders, stopped and started again."""

import os
import threading
import time

from pyspark.sql import functions as F

from marketstream import jobs
from marketstream.feeds import DEFAULT_PAIRS, FEEDS
from marketstream.operators.filters import select_streams, stream_names
from marketstream.operators.validate import with_validation
from marketstream.sources.frames import read_frames, stream_frames
from marketstream.streaming.live import read_rejected, run_live


def indexed(spark, folder):
    found = {}
    for f in FEEDS:
        try:
            found[f.name] = spark.read.parquet(f"{folder}/indexes/{f.index}").count()
        except Exception:  # not written yet
            found[f.name] = 0
    return found


def run_until(spark, folder, want):
    """Run the service on empty or earlier folders until the indexes hold ``want`` rows, then stop it."""
    failed = []

    def serve():
        try:
            run_live(spark, stream_frames(spark, f"{folder}/frames"), f"{folder}/topics", f"{folder}/indexes", f"{folder}/checkpoints")
        except Exception as error:
            failed.append(error)

    service = threading.Thread(target=serve)
    service.start()
    end = time.monotonic() + 180
    while service.is_alive() and indexed(spark, folder) != want and time.monotonic() < end:
        time.sleep(1)
    while service.is_alive():
        for query in spark.streams.active:
            query.stop()
        service.join(1)
    assert not failed


def test_a_first_start_on_empty_folders_and_a_restart(spark, tables_root, scratch):
    frames = read_frames(spark, f"{tables_root}/sf0.001/ws_frames.parquet").withColumn("half", F.abs(F.hash("value")) % 2)
    checked = select_streams(with_validation(frames), stream_names([f.channel for f in FEEDS], DEFAULT_PAIRS)).select("half", "reason", "channel")
    rows = checked.groupBy("half", "channel", F.col("reason").isNull().alias("good")).count().collect()
    count = lambda halves, f: sum(r["count"] for r in rows if r.good and r.half in halves and r.channel == f.channel)
    os.mkdir(f"{scratch}/frames")
    for half in (0, 1):
        # The second half arrives while the service is stopped, the first while it waits for frames.
        add = lambda: frames.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(f"{scratch}/frames")
        late = threading.Timer(0 if half else 5, add)
        late.start()
        run_until(spark, scratch, {f.name: count(range(half + 1), f) for f in FEEDS})
        late.join()
        assert indexed(spark, scratch) == {f.name: count(range(half + 1), f) for f in FEEDS}
    rejected = read_rejected(spark, f"{scratch}/topics")
    assert rejected.count() == sum(r["count"] for r in rows if not r.good) and rejected.where("reason is null or value is null").isEmpty()
