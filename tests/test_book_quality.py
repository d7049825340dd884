"""Order book, sequence gaps and data-quality reports against brute force."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from market_rows import frames_df
from marketstream.plans import book, quality
from marketstream.session import load_table


def _odd_frames(spark):
    return load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ws_frames")


def _depth(sym, u, bids, asks, first=None):
    import json

    data = {"e": "depthUpdate", "E": 1, "s": sym, "U": first if first is not None else u, "u": u, "b": bids, "a": asks}
    return json.dumps({"stream": sym.lower() + "@depth", "data": data})


def test_order_book_rebuild_rules(spark):
    frames = frames_df(
        spark,
        [
            _depth("S", 10, [["1.00", "5"], ["0.90", "1"]], [["1.10", "2"]]),
            _depth("S", 12, [["1.0000", "0"], ["0.80", "3"], ["0.80", "4"]], [["1.10", "7"], ["x", "1"]]),
            _depth("S", 11, [["0.90", "9"]], [["1.20", "1"]]),
            _depth("S", 13, [["0.70", "1"]], []),
            _depth("S", 13, [["0.70", "2"]], []),
        ],
    )
    got = sorted((r.side, r.price, r.qty, r.last_update_id) for r in book.order_book_rebuild(frames).collect())
    assert got == [
        ("ask", 1.1, 7.0, 12),
        ("ask", 1.2, 1.0, 11),
        ("bid", 0.7, 2.0, 13),
        ("bid", 0.8, 4.0, 12),
        ("bid", 0.9, 9.0, 11),
    ]
    top = sorted((r.side, r.level, r.price, r.crossed) for r in book.book_top_levels(book.order_book_rebuild(frames)).collect())
    assert top == [("ask", 1, 1.1, False), ("ask", 2, 1.2, False), ("bid", 1, 0.9, False), ("bid", 2, 0.8, False), ("bid", 3, 0.7, False)]


def test_order_book_on_odd_frames_matches_brute_force(spark):
    import json

    frames = _odd_frames(spark)
    best = {}
    for i, r in enumerate(frames.collect()):
        try:
            doc = json.loads(r.value)
        except Exception:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("stream"), str) or doc["stream"].rsplit("@", 1)[-1] != "depth":
            continue
        if "@" not in doc["stream"]:
            continue
        data = doc.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("s"), str) or type(data.get("u")) is not int:
            continue
        for side, key in (("bid", "b"), ("ask", "a")):
            levels = data.get(key)
            if not isinstance(levels, list):
                continue
            seen = {}
            for pos, e in enumerate(levels):
                if not isinstance(e, list) or len(e) < 2 or not isinstance(e[0], str) or not isinstance(e[1], str):
                    continue
                try:
                    p, q = Decimal(e[0]), Decimal(e[1])
                except Exception:
                    continue
                if not (p.is_finite() and q.is_finite()):
                    continue
                seen[p] = q
            for p, q in seen.items():
                k = (data["s"], side, p)
                cand = (data["u"], q)
                if k not in best or cand > best[k]:
                    best[k] = cand
    expect = sorted((s, side, float(p), float(q), u) for (s, side, p), (u, q) in best.items() if q > 0)
    got = sorted(tuple(r) for r in book.order_book_rebuild(frames).collect())
    assert got == expect


def test_depth_sequence_gaps(spark):
    frames = frames_df(
        spark,
        [_depth("S", 5, [], [], 1), _depth("S", 9, [], [], 6), _depth("S", 9, [], [], 6), _depth("S", 20, [], [], 12),
         _depth("S", 22, [], [], 18), _depth("T", 3, [], [], 1)],
    )
    got = sorted(tuple(r) for r in book.depth_sequence_gaps(frames).collect())
    assert got == [("S", 9, 12, 20, 2), ("S", 20, 18, 22, -3)]


def test_capture_gaps_match_brute_force(spark):
    frames = _odd_frames(spark)
    per_conn = defaultdict(set)
    for r in frames.collect():
        if r.received_at is not None:
            per_conn[r.conn_id].add(r.received_at)
    expect = []
    for c, ts in per_conn.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            ms = round((b - a).total_seconds() * 1000)
            if ms > 5000:
                expect.append((c, a, b, ms))
    got = sorted(tuple(r) for r in quality.capture_gaps(frames).collect())
    assert got == sorted(expect)


def test_duplicate_frames_and_unlisted(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    frames = frames_df(spark, ["a", "a", "b", "a", '{"stream":"x@trade","data":{"s":"ZZZ"}}'], [t, t, t, None, t])
    dups = [(r.value, r.n_copies) for r in quality.duplicate_frames(frames).collect()]
    assert dups == [("a", 2)]
    pairs = spark.createDataFrame([("ZZZ", "BREAK")], "symbol string, status string")
    got = [tuple(r) for r in quality.unlisted_symbols(frames, pairs).collect()]
    assert got == [("trade", "ZZZ", "not_trading", 1)]


def test_subscription_streams(spark):
    watch = spark.createDataFrame(
        [(" BTCUSDT ", "TRADE", True, None), ("btcusdt", "trade", True, None), ("ＢＴＣUSDT", "trade", True, None),
         ("ethusdt", "kline_1M", True, None), ("ethusdt", "aggTrade", True, None), ("", "trade", True, None),
         ("solusdt", "depth", False, None), ("xrpusdt", "depth", None, None)],
        "symbol string, channel string, active boolean, note string",
    )
    pairs = spark.createDataFrame([("BTCUSDT",), ("ETHUSDT",)], "symbol string")
    got = sorted(tuple(r) for r in quality.subscription_streams(watch, pairs).collect())
    assert got == [("btcusdt@trade", 2, True), ("ethusdt@kline_1m", 1, True), ("ｂｔｃusdt@trade", 1, False)]


def test_distinct_trade_ids_within_error(spark):
    import json

    rnd = random.Random(5)
    ids = [rnd.randint(1, 3000) for _ in range(5000)]
    values = [json.dumps({"stream": "x@trade", "data": {"s": "X", "t": i, "T": 1709251200000}}) for i in ids]
    got = quality.distinct_trade_ids_approx(frames_df(spark, values)).collect()[0]
    exact = len(set(ids))
    assert got.n_frames == 5000 and abs(got.approx_ids - exact) <= 0.05 * exact


def test_book_imbalance(spark):
    book_rows = spark.createDataFrame(
        [("S", "bid", 10.0, 2.0, 1), ("S", "bid", 9.95, 1.0, 1), ("S", "bid", 9.0, 50.0, 1),
         ("S", "ask", 10.05, 1.0, 1), ("S", "ask", 10.2, 7.0, 1), ("T", "bid", 1.0, 1.0, 1), ("U", "ask", 1.0, 1.0, 1)],
        "symbol string, side string, price double, qty double, last_update_id long",
    )
    pairs = spark.createDataFrame([("S", 0.01), ("T", 0.01)], "symbol string, tick_size double")
    got = {r.symbol: tuple(r) for r in book.book_imbalance(book_rows, pairs).collect()}
    assert got["S"] == ("S", 10.0, 10.05, 3.0, 1.0, 0.5)
    assert got["T"] == ("T", 1.0, None, 1.0, 0.0, None)
    assert "U" not in got
