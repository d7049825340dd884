"""Sinks (date store, append-only index, topic folders) and daily captures."""

import datetime as dt
import json
import os

from market_rows import frames_df, records_df
from marketstream.feeds import TRADE
from marketstream.operators.enrich import enriched_feed
from marketstream.plans import capture, quality
from marketstream.sources.indexes import append_to_index, read_index, store_by_date
from marketstream.sources.topics import publish_records, read_published
from marketstream.session import load_table

UTC = dt.timezone.utc


def test_store_by_date_replaces_only_the_dates_it_brings(spark, scratch):
    path = f"{scratch}/trade"
    first = spark.createDataFrame([("a", "2024-03-01"), ("b", "2024-03-01"), ("c", "2024-03-02")], "v string, date string")
    store_by_date(first, path)
    store_by_date(first, path)
    second = spark.createDataFrame([("d", "2024-03-02")], "v string, date string")
    store_by_date(second, path)
    got = sorted((r.v, str(r.date)) for r in spark.read.parquet(path).collect())
    assert got == [("a", "2024-03-01"), ("b", "2024-03-01"), ("d", "2024-03-02")]


def test_index_append_never_replaces(spark, scratch):
    rows = records_df(spark, [("trade_automation", 0, i, '{"symbol": "X", "price": 1, "quantity": 2, "trade_time": 3, "buyer_is_maker": true}') for i in range(3)])
    enriched = enriched_feed(rows, TRADE)
    append_to_index(enriched, TRADE.index, scratch)
    append_to_index(enriched, TRADE.index, scratch)
    assert read_index(spark, TRADE.index, scratch).count() == 6


def test_publish_keeps_copies_and_drops_null_values(spark, scratch):
    rows = records_df(spark, [("trade_automation", 0, 0, "x"), ("trade_automation", 0, 1, "x"), ("ticker_automation", 0, 0, None)])
    publish_records(rows, f"{scratch}/topics")
    got = sorted((r.topic, bytes(r.value)) for r in read_published(spark, f"{scratch}/topics").collect())
    assert got == [("trade_automation", b"x"), ("trade_automation", b"x")]


def _trade(pair, p="1.5", q="2", t=1709251200000):
    return json.dumps({"stream": f"{pair}@trade", "data": {"s": pair.upper(), "p": p, "q": q, "T": t, "m": True}})


def test_trade_capture_routes_and_quarantines(spark, scratch):
    t0 = dt.datetime(2024, 3, 1, 0, 0, 1, tzinfo=UTC)
    late = dt.datetime(2024, 3, 1, 0, 10, tzinfo=UTC)
    # Made-up frames: a good trade, one with a bad price, another pair, one outside the window, cut-off text.
    values = [_trade("btcusdt"), _trade("ethusdt", p="abc"), _trade("dogeusdt"), _trade("solusdt"), _trade("xrpusdt")[:30]]
    frames = frames_df(spark, values, [t0, t0, t0, late, t0])
    target = f"{scratch}/capture"
    capture.run_capture(spark, frames, target, [TRADE])
    records = [tuple(r) for r in capture.captured_records(spark, target, TRADE).collect()]
    assert records == [("BTCUSDT", 1.5, 2.0, 1709251200000, True)]
    rejects = [(r.reason, r.field) for r in capture.read_quarantine(spark, target).collect()]
    assert rejects == [("missing_field", "price")]


def test_capture_coverage_matches_brute_force(spark):
    from test_validation_brute_force import _expected

    frames = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ws_frames")
    rows = frames.collect()
    expect = {}
    for r in rows:
        reason, _, _, _ = _expected(r.value)
        try:
            doc = json.loads(r.value)
        except Exception:
            doc = None
        sym = None
        if isinstance(doc, dict) and isinstance(doc.get("data"), dict) and isinstance(doc["data"].get("s"), str):
            sym = doc["data"]["s"]
        if r.received_at is not None:
            ms = round(r.received_at.timestamp() * 1000)
        elif isinstance(doc, dict) and isinstance(doc.get("data"), dict) and type(doc["data"].get("E")) is int:
            ms = doc["data"]["E"]
        else:
            ms = None
        e = expect.setdefault(r.conn_id, [0, 0, 0, set()])
        e[0] += 1
        e[1] += 1 if ms is not None and ms % 86_400_000 < 600_000 else 0
        e[2] += 1 if reason is not None else 0
        if sym is not None:
            e[3].add(sym)
    got = {r.conn_id: (r.n_frames, r.n_in_window, r.n_rejected, r.n_symbols) for r in quality.capture_coverage(frames).collect()}
    assert got == {c: (a, b, d, len(s)) for c, (a, b, d, s) in expect.items()}


def test_frames_from_a_raw_frame_topic(spark):
    from marketstream.operators import validate
    from marketstream.sources.frames import frames_from_records

    text = _trade("btcusdt")
    recs = records_df(spark, [("raw_frames", 3, 0, text), ("raw_frames", 3, 1, "ping")])
    frames = frames_from_records(recs)
    assert [tuple(r) for r in frames.select("conn_id", "value").collect()] == [("raw_frames-3", text), ("raw_frames-3", "ping")]
    assert validate.drop_bad_frames(frames).count() == 1


def test_command_line_runs_a_job(spark, scratch, tables_root):
    from marketstream.__main__ import job_names, main

    assert "trade_flow" in job_names() and "_frames" not in job_names()
    main(["trade_flow", os.path.join(tables_root, "sf0.001"), f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns[:2] == ["symbol", "bucket_start"]


def test_capture_without_rejects_or_records_reads_empty(spark, scratch):
    from marketstream.feeds import KLINE

    frames = frames_df(spark, [_trade("btcusdt")], [dt.datetime(2024, 3, 1, 0, 0, 1, tzinfo=UTC)])
    target = f"{scratch}/capture"
    capture.run_capture(spark, frames, target, [TRADE])
    assert capture.read_quarantine(spark, target).count() == 0
    assert capture.captured_records(spark, target, KLINE).count() == 0
    empty = f"{scratch}/nothing"
    capture.run_capture(spark, frames.limit(0), empty, [TRADE])
    assert capture.read_all_topics(spark, empty).count() == 0
