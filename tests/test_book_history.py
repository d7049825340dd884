"""Order books by minute on small made-up updates and snapshots, and the state of a market by second."""

import datetime as dt
import json

from marketstream.plans.book import depth_updates
from marketstream.plans.book_history import book_imbalance_by_minute
from marketstream.plans.markets import market_state_by_second

FRAMES = "conn_id string, received_at timestamp, value string"
SNAPSHOTS = "conn_id string, symbol string, taken_at timestamp, last_update_id long, bids array<array<string>>, asks array<array<string>>"
MINUTE = 60_000


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def frame(channel, **data):
    return json.dumps({"stream": f"ab@{channel}", "data": {"s": "AB", **data}})


def test_book_by_minute(spark):
    updates = [
        frame("depth", E=10, U=1, u=1, b=[["10", "1"]], a=[]),
        frame("depth", E=MINUTE, U=2, u=5, b=[["10", "0"]], a=[]),  # both sides empty
        frame("depth", E=3 * MINUTE, U=11, u=11, b=[["9", "4"]], a=[["12", "1"], ["12.2", "5"]]),
        frame("depth", E=3 * MINUTE, U=9, u=9, b=[["9.5", "8"]], a=[]),  # part of the snapshot of minute 3
        frame("depth", E=2, U=7, u=25, b=[], a=[["11.9", "3"]]),  # newer than both snapshots, though sent first
        frame("depth", E=5 * MINUTE, U=12, u=12, b=[["8", "7"]], a=[]),  # older than the snapshot of minute 5
        frame("depth", E=7 * MINUTE, U=30, u=30, b=[], a=[["11.9", "0"]]),
        frame("depth", E=8 * MINUTE, U=31, u=31, b=[["x", "1"]], a=[]),  # no level: not an update
        frame("depth", E=None, U=32, u=32, b=[["99", "1"]], a=[]),
    ]
    frames = spark.createDataFrame([("a", None, u) for u in updates + updates[:3]], FRAMES)
    snapshots = spark.createDataFrame(
        [("a", "AB", at(3 * MINUTE + 5), 10, [["9.9", "2"], ["9.8", "1"], ["9.7", "1"]], [["12", "9"]]), ("b", "AB", at(5 * MINUTE), 20, [], [["13", "1"]])],
        SNAPSHOTS,
    )
    pairs = spark.createDataFrame([("AB", 0.01)], "symbol string, tick_size double")
    got = book_imbalance_by_minute(depth_updates(frames), snapshots, pairs).orderBy("minute").collect()
    assert [tuple(r)[1:6] for r in got] == [
        (0, 10.0, 11.9, 1.0, 3.0),
        (MINUTE, None, 11.9, 0.0, 3.0),
        (3 * MINUTE, 9.9, 11.9, 3.0, 4.0),
        (5 * MINUTE, None, 11.9, 0.0, 3.0),
        (7 * MINUTE, None, 13.0, 0.0, 1.0),
    ]
    assert [r.imbalance for r in got] == [-0.5, -1.0, -1 / 7, -1.0, -1.0]


def test_market_state_by_second(spark):
    trade = lambda t, time, price: frame("trade", t=t, p=price, q="1", T=time, m=True)
    day = 86_400_000
    rows = [
        (1_000, trade(5, 900, "10")),
        (1_500, trade(6, 900, "11")),
        (3_200, trade(4, 100, "9")),  # late: the newer trade stays
        (3_999, frame("bookTicker", u=1, b="1", B="1", a="2", A="1")),
        (day + 10, frame("bookTicker", u=2, b="3", B="1", a="4", A="1")),  # a new day knows nothing of the last
        (day + 20, trade(7, None, "9")),
    ]
    frames = spark.createDataFrame([("a", at(ms), v) for ms, v in rows * 2] + [("a", None, trade(9, 5_000, "50"))], FRAMES)
    got = market_state_by_second(frames).orderBy("second_start").collect()
    assert [tuple(r)[1:6] for r in got] == [(1_000, 11.0, 900, None, None), (3_000, 11.0, 900, 1.0, 2.0), (day, None, None, 3.0, 4.0)]
