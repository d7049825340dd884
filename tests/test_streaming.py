"""Streams equal batches, restarts resume exactly once, and indexes merge idempotently."""

from pyspark.sql import functions as F

from market_rows import records_df
from marketstream.feeds import TRADE
from marketstream.operators.enrich import enriched_feed
from marketstream.plans import dashboards
from marketstream.sources.indexes import merge_into_index, read_index
from marketstream.sources.topics import stream_topics
from marketstream.streaming.dashboards import read_dashboard, start_dashboard_stream, write_changes
from marketstream.streaming.feeds import await_all, start_feed_to_index


def _trades(n, start=0):
    rows = []
    for i in range(start, start + n):
        body = f'{{"symbol": "S{i % 3}", "price": {1 + i % 7}.5, "quantity": {i % 5}, "trade_time": {i * 900_000}, "buyer_is_maker": {"true" if i % 2 else "false"}}}'
        rows.append(("trade_automation", i % 2, i, body))
    rows.append(("trade_automation", 0, 10_000 + start, "not json"))
    return rows


def _sorted(rows):
    return sorted((tuple((v is not None, v if v is not None else 0) for v in r) for r in rows))


def test_stream_restart_delivers_every_record_once(spark, scratch):
    source = f"{scratch}/source"
    records_df(spark, _trades(40)).write.parquet(source)
    ck, idx = f"{scratch}/ck", f"{scratch}/idx"
    await_all(spark, [start_feed_to_index(stream_topics(spark, source, [TRADE.topic]), TRADE, ck, idx, available_now=True)])
    records_df(spark, _trades(25, start=40)).write.mode("append").parquet(source)
    await_all(spark, [start_feed_to_index(stream_topics(spark, source, [TRADE.topic]), TRADE, ck, idx, available_now=True)])
    streamed = read_index(spark, TRADE.index, idx).collect()
    batch = enriched_feed(spark.read.parquet(source), TRADE).collect()
    assert len(streamed) == 67
    assert _sorted(streamed) == _sorted(batch)


def test_streamed_dashboard_equals_batch(spark, scratch):
    source = f"{scratch}/source"
    records_df(spark, _trades(30)).write.parquet(source)
    records_df(spark, _trades(30, start=5)).write.mode("append").parquet(source)
    stream = enriched_feed(stream_topics(spark, source, [TRADE.topic], max_files_per_trigger=1), TRADE)
    agg = dashboards.trade_flow(stream)
    q = start_dashboard_stream(agg, f"{scratch}/dash", f"{scratch}/ck", ["symbol", "bucket_start"], available_now=True)
    q.awaitTermination()
    got = read_dashboard(spark, f"{scratch}/dash", ["symbol", "bucket_start"], agg.columns).collect()
    expect = dashboards.trade_flow(enriched_feed(spark.read.parquet(source), TRADE)).collect()
    assert _sorted(got) == _sorted(expect)


def test_a_changelog_stays_as_small_as_its_keys(spark, scratch):
    """Batches written again change nothing, and what is read doesn't grow with their number."""
    current, sizes = {}, []
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 11, 11, 12]:
        changed = {k: batch_id for k in (batch_id % 7, 3, 100 if batch_id == 1 else 3, None)}
        current |= changed
        write_changes(spark.createDataFrame(list(changed.items()), "k int, v int"), batch_id, f"{scratch}/log", ["k"], fold_every=3)
        assert dict(map(tuple, read_dashboard(spark, f"{scratch}/log", ["k"], ["k", "v"]).collect())) == current
        sizes.append(spark.read.parquet(f"{scratch}/log").count())
    assert max(sizes) <= 2 * len(current) + 3 * 3


def test_merge_into_index_is_idempotent(spark, scratch):
    docs = records_df(spark, _trades(20)).select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        "topic", "partition", "offset",
    )
    path = f"{scratch}/index"
    merge_into_index(spark, docs, path)
    merge_into_index(spark, docs.where(F.col("offset") < 10), path)
    merge_into_index(spark, docs, path)
    stored = spark.read.parquet(path).select("doc_id").collect()
    assert len(stored) == 21 and len({r.doc_id for r in stored}) == 21


def test_all_streamed_dashboards_equal_batch_over_several_batches(spark, scratch):
    import os

    from marketstream.feeds import DEPTH, KLINE, TICKER
    from marketstream.session import load_table

    odd = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "topic_records")
    source = f"{scratch}/records"
    odd.repartition(5).write.parquet(source)
    cases = [
        (TICKER, dashboards.ticker_overview, ["symbol"]),
        (DEPTH, dashboards.depth_profile, ["symbol", "bucket_start"]),
        (KLINE, dashboards.candles, ["symbol", "start_time"]),
        (TRADE, dashboards.trade_flow, ["symbol", "bucket_start"]),
    ]
    for feed, build, keys in cases:
        stream = enriched_feed(stream_topics(spark, source, [feed.topic], max_files_per_trigger=1), feed)
        agg = build(stream)
        out = f"{scratch}/{feed.name}"
        q = start_dashboard_stream(agg, f"{out}/dash", f"{out}/ck", keys, available_now=True, fold_every=2)
        q.awaitTermination()
        got = read_dashboard(spark, f"{out}/dash", keys, agg.columns).collect()
        expect = build(enriched_feed(spark.read.parquet(source), feed)).collect()
        if feed is TRADE or feed is DEPTH:
            # Sums of doubles may differ in the last bits with the batching order.
            g = {tuple(r[k] for k in keys): r for r in got}
            e = {tuple(r[k] for k in keys): r for r in expect}
            assert set(g) == set(e)
            for k in e:
                for a, b in zip(g[k], e[k]):
                    assert a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b)))
        else:
            assert _sorted(got) == _sorted(expect), feed.name


def test_watermarked_dashboards_equal_batch_when_nothing_is_late(spark, scratch):
    from marketstream.feeds import KLINE

    source = f"{scratch}/source"
    records_df(spark, _trades(40)).write.parquet(source)
    kline_rows = []
    for i in range(30):
        start = (i // 3) * 60_000
        body = f'{{"symbol": "K", "event_time": {start + 1000 * (i % 3)}, "start_time": {start}, "close_time": {start + 59_999}, "open": 1, "close": {i}, "high": 2, "low": 0.5, "volume": 1, "num_trades": 1, "taker_buy_quote_volume": 1, "is_closed": {"true" if i % 3 == 2 else "false"}}}'
        kline_rows.append(("kline1m_automation", 0, 100 + i, body))
    records_df(spark, kline_rows).write.mode("append").parquet(source)
    day = 86_400_000
    for feed, build, keys in (
        (TRADE, lambda df: dashboards.trade_flow(df, late_ms=day), ["symbol", "bucket_start"]),
        (KLINE, lambda df: dashboards.candles(df, late_ms=day), ["symbol", "start_time"]),
    ):
        agg = build(enriched_feed(stream_topics(spark, source, [feed.topic]), feed))
        out = f"{scratch}/{feed.name}"
        q = start_dashboard_stream(agg, f"{out}/dash", f"{out}/ck", keys, available_now=True, fold_every=2)
        q.awaitTermination()
        got = read_dashboard(spark, f"{out}/dash", keys, agg.columns).collect()
        plain = dashboards.trade_flow if feed is TRADE else dashboards.candles
        expect = plain(enriched_feed(spark.read.parquet(source), feed)).collect()
        assert _sorted(got) == _sorted(expect), feed.name
