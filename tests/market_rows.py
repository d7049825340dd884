"""Small input tables of frames and wire records, built by the tests."""

import datetime as dt


def frames_df(spark, values, received_at=None, conn_id="c1"):
    """A frame table from JSON texts; ``received_at`` may be one timestamp or a list."""
    if not isinstance(received_at, list):
        received_at = [received_at] * len(values)
    rows = [(conn_id, r, v) for v, r in zip(values, received_at)]
    return spark.createDataFrame(rows, "conn_id string, received_at timestamp, value string")


def records_df(spark, rows):
    """A topic-record table from (topic, partition, offset, value text or None) tuples."""
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (t, p, o, ts, 0, None, None if v is None else v.encode("utf-8")) for t, p, o, v in rows
    ]
    return spark.createDataFrame(
        data,
        "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary",
    )
