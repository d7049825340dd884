"""Runnable jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``ws_frames``, ``topic_records``, ``pairs``, ``watchlist``, one
Parquet file each) and returns the job's result as a DataFrame.  Jobs that
write (topic folders, indexes, checkpoints) do so in a fresh run folder under
the session's shared checkpoint directory and return what they wrote, read
back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstream.feeds import BOOK_TICKER, DEPTH, FEEDS, KLINE, TICKER, TRADE
from marketstream.functions.market import candle_range as range_of
from marketstream.functions.market import candle_return as return_of
from marketstream.functions.market import spread as spread_of
from marketstream.functions.market import trade_value as value_of
from marketstream.functions.time import epoch_ms, utc_day
from marketstream.functions.time import epoch_ms_to_iso as iso_text
from marketstream.operators import envelope, filters, normalize, records, validate
from marketstream.operators.enrich import enriched_feed
from marketstream.plans import book, book_history, capture, dashboards, forecasts, history, markets, quality, strategies
from marketstream.plans import candles as candle_plans
from marketstream.plans import trades as trade_plans
from marketstream.session import load_table, run_folder, stream_path
from marketstream.sources.frames import stream_frames
from marketstream.sources.indexes import append_to_index, document_id, merge_into_index, read_index, store_by_date
from marketstream.sources.topics import SCAN_COLUMNS, publish_records, read_published, read_topics, stream_topics
from marketstream.streaming.dashboards import read_dashboard, start_dashboard_stream
from marketstream.streaming.feeds import await_all, feed_stream, run_feeds_to_indexes, start_feed_to_index
from marketstream.streaming.live import run_live, start_frames_to_topics


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "ws_frames")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "topic_records")


def _feed(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    return enriched_feed(_records(spark, tables_dir), feed)


# Raw frames: envelope, projections, filters and validation.


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.decode_envelope(_frames(spark, tables_dir))


def normalize_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_frames(spark, tables_dir), TRADE)


def normalize_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_frames(spark, tables_dir), TICKER)


def normalize_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_frames(spark, tables_dir), DEPTH)


def normalize_book_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_frames(spark, tables_dir), BOOK_TICKER)


def normalize_kline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_frames(spark, tables_dir), KLINE)


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.cast_numeric(_frames(spark, tables_dir))


def first_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.first_level(_frames(spark, tables_dir))


def capture_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.capture_window(_frames(spark, tables_dir))


def select_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.select_subscription(_frames(spark, tables_dir), load_table(spark, tables_dir, "watchlist"))


def drop_bad_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.drop_bad_frames(_frames(spark, tables_dir))


def rejected_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rejected_frames(_frames(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = validate.with_validation(_frames(spark, tables_dir))
    return records.encode_records(checked.where(F.col("reason").isNull()))


# Wire records: decoding, derived columns and enrichment.


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_records(_records(spark, tables_dir))


def _decoded_topics(spark: SparkSession, tables_dir: str, *feeds) -> DataFrame:
    recs = _records(spark, tables_dir).where(F.col("topic").isin(*[f.topic for f in feeds]))
    return records.decode_records(recs)


def spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decoded_topics(spark, tables_dir, TICKER, BOOK_TICKER)
    return d.select(*records.POSITION_COLUMNS, "best_bid_price", "best_ask_price", spread_of().alias("spread"))


def trade_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decoded_topics(spark, tables_dir, TRADE)
    return d.select(*records.POSITION_COLUMNS, "price", "quantity", value_of().alias("trade_value"))


def candle_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decoded_topics(spark, tables_dir, KLINE)
    return d.select(*records.POSITION_COLUMNS, "open", "close", return_of().alias("price_change_percent"))


def candle_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decoded_topics(spark, tables_dir, KLINE)
    return d.select(*records.POSITION_COLUMNS, "high", "low", range_of().alias("volatility"))


def epoch_ms_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and epoch-ms time field of its topic, with the UTC text."""
    time_fields = {
        TRADE.topic: ["trade_time"],
        TICKER.topic: ["event_time"],
        DEPTH.topic: ["event_time"],
        KLINE.topic: ["event_time", "start_time", "close_time"],
    }
    d = _decoded_topics(spark, tables_dir, TRADE, TICKER, DEPTH, KLINE)
    per_topic = None
    for topic, fields in time_fields.items():
        arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("ms")) for f in fields])
        cond = F.col("topic") == topic
        per_topic = F.when(cond, arr) if per_topic is None else per_topic.when(cond, arr)
    return (
        d.select(*records.POSITION_COLUMNS, F.inline(per_topic))
        .select(*records.POSITION_COLUMNS, "field", "ms", iso_text("ms").alias("iso"))
    )


def trade_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir, TRADE)


def ticker_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir, TICKER)


def depth_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir, DEPTH)


def book_ticker_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir, BOOK_TICKER)


def kline_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir, KLINE)


# Dashboards.


def ticker_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.ticker_overview(_feed(spark, tables_dir, TICKER))


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.depth_profile(_feed(spark, tables_dir, DEPTH))


def candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.candles(_feed(spark, tables_dir, KLINE))


def closed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.closed_candles(_feed(spark, tables_dir, KLINE))


def trade_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.trade_flow(_feed(spark, tables_dir, TRADE))


def spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.spread_stats(_feed(spark, tables_dir, TICKER))


# Candle, trade, book and quality analytics.


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "pairs")


def _closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.closed_candles(_feed(spark, tables_dir, KLINE))


def candles_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = records.decode_feed(_records(spark, tables_dir), TRADE, keep=["partition", "offset"])
    return candle_plans.candles_from_trades(trades)


def trade_candle_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = records.decode_feed(_records(spark, tables_dir), TRADE, keep=["partition", "offset"])
    return candle_plans.trade_candle_reconciliation(trades, _closed(spark, tables_dir))


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_plans.hourly_candles(_closed(spark, tables_dir))


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_plans.realized_volatility(_closed(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_plans.return_correlation(_closed(spark, tables_dir))


def candle_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_plans.candle_moving_average(_closed(spark, tables_dir))


def candle_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_plans.candle_ema(_closed(spark, tables_dir))


def largest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.largest_trades(_feed(spark, tables_dir, TRADE))


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.volume_profile(_feed(spark, tables_dir, TRADE), _pairs(spark, tables_dir))


def quote_asset_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.quote_asset_turnover(_feed(spark, tables_dir, TRADE), _pairs(spark, tables_dir))


def trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.trade_size_quantiles(_feed(spark, tables_dir, TRADE))


def tick_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.tick_size_check(_feed(spark, tables_dir, TRADE), _pairs(spark, tables_dir))


def trade_quote_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.trade_quote_asof(_feed(spark, tables_dir, TRADE), _feed(spark, tables_dir, TICKER))


def order_book_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.order_book_rebuild(_frames(spark, tables_dir))


def book_top_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.book_top_levels(book.order_book_rebuild(_frames(spark, tables_dir)))


def latest_book_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.latest_book_quote(_feed(spark, tables_dir, BOOK_TICKER))


def depth_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.depth_sequence_gaps(_frames(spark, tables_dir))


def crossed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.crossed_quotes(_decoded_topics(spark, tables_dir, TICKER, BOOK_TICKER))


def book_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.book_imbalance(book.order_book_rebuild(_frames(spark, tables_dir)), _pairs(spark, tables_dir))


def book_imbalance_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order books followed minute by minute; the levels of all updates are stored first."""
    path = f"{run_folder(spark, 'book_history')}/updates"
    book.depth_updates(_frames(spark, tables_dir)).write.parquet(path)
    snapshots, pairs = (load_table(spark, tables_dir, t) for t in ("book_snapshots", "pairs"))
    return book_history.book_imbalance_by_minute(spark.read.parquet(path), snapshots, pairs)


def kline_late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.kline_late_updates(_feed(spark, tables_dir, KLINE))


def unlisted_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unlisted_symbols(_frames(spark, tables_dir), _pairs(spark, tables_dir))


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_latency(_frames(spark, tables_dir))


def capture_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.capture_coverage(_frames(spark, tables_dir))


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.capture_gaps(_frames(spark, tables_dir))


def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_frames(_frames(spark, tables_dir))


def topic_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.topic_replays(_records(spark, tables_dir))


def distinct_trade_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_trade_ids_approx(_frames(spark, tables_dir))


def subscription_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.subscription_streams(load_table(spark, tables_dir, "watchlist"), _pairs(spark, tables_dir))


# Captures: raw frames to topic folders plus quarantine, in a run folder.


def _capture(spark: SparkSession, tables_dir: str, feeds) -> str:

    target = run_folder(spark, "capture")
    capture.run_capture(spark, _frames(spark, tables_dir), target, feeds)
    return target


def _capture_feed(spark: SparkSession, tables_dir: str, feed) -> DataFrame:

    return capture.captured_records(spark, _capture(spark, tables_dir, [feed]), feed)


def trade_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capture_feed(spark, tables_dir, TRADE)


def ticker_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capture_feed(spark, tables_dir, TICKER)


def depth_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capture_feed(spark, tables_dir, DEPTH)


def book_ticker_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capture_feed(spark, tables_dir, BOOK_TICKER)


def kline_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capture_feed(spark, tables_dir, KLINE)


def capture_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _capture(spark, tables_dir, FEEDS)
    return capture.read_all_topics(spark, target).select("topic", F.col("value").cast("string").alias("value"))


def hourly_trade_flow_from_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade frames to hourly buy volume, sell volume and VWAP, through the trade topic."""
    target = _capture(spark, tables_dir, [TRADE])
    trades = capture.read_topic_folder(spark, target, TRADE.topic)
    return dashboards.trade_flow(enriched_feed(trades, TRADE))


# Sources, sinks and streams.


def _stream_records(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:

    return stream_topics(spark, stream_path(tables_dir, "topic_records"), topics=topics)


def frame_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames read as a stream and handed on unchanged into a frame folder."""
    run = run_folder(spark, "frame_scan")
    q = (
        stream_frames(spark, stream_path(tables_dir, "ws_frames"))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/frames")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{run}/frames").select("conn_id", "received_at", "value")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed topics read as a stream, every record handed on with its position."""
    run = run_folder(spark, "topic_scan")
    q = (
        _stream_records(spark, tables_dir, [f.topic for f in FEEDS])
        .select(*SCAN_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/records")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{run}/records").select(*SCAN_COLUMNS)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = run_folder(spark, "topics")
    publish_records(_records(spark, tables_dir), target)
    return read_published(spark, target)


def _stream_job(spark: SparkSession, tables_dir: str, feed) -> DataFrame:

    run = run_folder(spark, f"{feed.name}_stream")
    q = start_feed_to_index(
        _stream_records(spark, tables_dir, [feed.topic]), feed, f"{run}/checkpoints", f"{run}/indexes", available_now=True
    )
    await_all(spark, [q])
    return read_index(spark, feed.index, f"{run}/indexes")


def trade_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_job(spark, tables_dir, TRADE)


def ticker_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_job(spark, tables_dir, TICKER)


def depth_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_job(spark, tables_dir, DEPTH)


def book_ticker_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_job(spark, tables_dir, BOOK_TICKER)


def kline_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_job(spark, tables_dir, KLINE)


def stream_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five topic-to-index streams in one session; one summary row per index."""


    run = run_folder(spark, "all_feeds")
    run_feeds_to_indexes(
        spark, lambda f: _stream_records(spark, tables_dir, [f.topic]), f"{run}/checkpoints", f"{run}/indexes"
    )
    parts = [
        read_index(spark, f.index, f"{run}/indexes").select(
            F.lit(f.index).alias("index_name"), F.col("symbol").isNull().alias("_null")
        )
        for f in FEEDS
    ]
    # An index that received nothing has a row too.
    names = [spark.range(1).select(F.lit(f.index).alias("index_name"), F.lit(None).cast("boolean").alias("_null")) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts + names).groupBy("index_name").agg(
        F.count("_null").alias("n_rows"), F.count(F.when(F.col("_null"), 1)).alias("n_null_symbol")
    )


def index_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of the five feeds appended to their indexes; one summary row per index."""


    root = run_folder(spark, "indexes")
    recs = _records(spark, tables_dir)
    for f in FEEDS:
        append_to_index(enriched_feed(recs, f), f.index, root)
    parts = []
    for f in FEEDS:
        stored = read_index(spark, f.index, root)
        parts.append(
            stored.groupBy().agg(F.count(F.lit(1)).alias("n_docs")).select(
                F.lit(f.index).alias("index_name"), "n_docs", F.lit(len(stored.columns)).alias("n_columns")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def idempotent_index_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record merged into an index under ``<topic>/<partition>/<offset>``."""
    path = f"{run_folder(spark, 'record_index')}/records"
    decoded = records.decode_records(_records(spark, tables_dir))
    docs = decoded.select(document_id().alias("doc_id"), "topic", "partition", "offset", "symbol")
    merge_into_index(spark, docs, path)
    return spark.read.parquet(path).select("doc_id", "topic", "partition", "offset", "symbol")


def feed_store_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five enriched feeds stored by UTC date; one row per stored (feed, date)."""


    root = run_folder(spark, "feed_store")
    recs = _records(spark, tables_dir)
    for f in FEEDS:
        rows = enriched_feed(recs, f, keep=["timestamp"])
        date_ms = F.col(f.date_column) if f.date_column else epoch_ms("timestamp")
        store_by_date(rows.withColumn("date", utc_day(date_ms)).drop("timestamp"), f"{root}/{f.name}")
    parts = [
        spark.read.schema("date string").parquet(f"{root}/{f.name}").select(F.lit(f.name).alias("feed"), "date")
        for f in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "date").agg(F.count(F.lit(1)).alias("n_rows"))


def _dashboard_stream(spark: SparkSession, tables_dir: str, feed, build, keys, job: str) -> DataFrame:

    run = run_folder(spark, job)
    agg = build(enriched_feed(_stream_records(spark, tables_dir, [feed.topic]), feed))
    q = start_dashboard_stream(agg, f"{run}/dashboard", f"{run}/checkpoint", keys, available_now=True)
    q.awaitTermination()
    return read_dashboard(spark, f"{run}/dashboard", keys, agg.columns, agg.schema)


def ticker_overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard_stream(spark, tables_dir, TICKER, dashboards.ticker_overview, ["symbol"], "ticker_overview")


def depth_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard_stream(spark, tables_dir, DEPTH, dashboards.depth_profile, ["symbol", "bucket_start"], "depth_profile")


def candles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard_stream(spark, tables_dir, KLINE, dashboards.candles, ["symbol", "start_time"], "candles")


def trade_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard_stream(spark, tables_dir, TRADE, dashboards.trade_flow, ["symbol", "bucket_start"], "trade_flow")


def price_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows in which a symbol's price moved by 0.3 percent or more, kept current by a stream."""
    ranges = _dashboard_stream(spark, tables_dir, TRADE, trade_plans.price_ranges, ["symbol", "window_start"], "price_ranges")
    return trade_plans.price_alerts(ranges)


# Reports across feeds, and the live service.


def topic_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.topic_schema_drift(_records(spark, tables_dir))


def market_order_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book.market_order_cost(load_table(spark, tables_dir, "book_snapshots"))


def trade_markouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_plans.trade_markouts(_feed(spark, tables_dir, TRADE), _feed(spark, tables_dir, TICKER))


def triangular_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.triangular_arbitrage(_frames(spark, tables_dir), load_table(spark, tables_dir, "pairs"))


def daily_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of each symbol and UTC day, stored by day; a run replaces only the days it brings."""
    recs = _records(spark, tables_dir)
    trades = enriched_feed(recs, TRADE, keep=["partition", "offset"])
    closed = dashboards.closed_candles(enriched_feed(recs, KLINE))
    report = markets.daily_market_report(trades, closed, enriched_feed(recs, TICKER), load_table(spark, tables_dir, "pairs"))
    path = f"{run_folder(spark, 'market_report')}/report"
    store_by_date(report, path, "day")
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored history of all capture runs: first the runs as planned, then the retried ones merged into it."""
    path = f"{run_folder(spark, 'history')}/events"
    frames = _frames(spark, tables_dir)
    retried = F.coalesce(F.regexp_extract("conn_id", r"-try(\d+)-", 1).try_cast("int") > 1, F.lit(False))
    for runs in (~retried, retried):
        history.merge_into_history(spark, frames.where(runs), path)
    return history.read_history(spark, path)


def added_pair_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what the topics lack of pairs that were added later; the published records with their events."""
    run = run_folder(spark, "backfill")
    missing = history.missing_history(history.merged_events(_frames(spark, tables_dir)), _records(spark, tables_dir))
    missing.write.parquet(f"{run}/missing")
    missing = spark.read.parquet(f"{run}/missing")
    publish_records(missing.select("topic", F.col("received_at").alias("timestamp"), F.col("value").cast("binary").alias("value")), f"{run}/topics")
    return missing


def asset_money_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flow of money between assets; each pair's daily turnover is stored first."""
    path = f"{run_folder(spark, 'money_flow')}/turnover"
    markets.pair_turnover(history.merged_events(_frames(spark, tables_dir), (TRADE,))).write.parquet(path)
    return markets.asset_money_flow(spark.read.parquet(path), load_table(spark, tables_dir, "pairs"))


def market_state_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.market_state_by_second(_frames(spark, tables_dir))


def strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strategies.strategy_backtest(dashboards.closed_candles(_feed(spark, tables_dir, KLINE)))


def next_minute_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual price move of each minute; what the model sees of every minute is stored first."""
    path = f"{run_folder(spark, 'forecast')}/moves"
    trades = records.decode_feed(_records(spark, tables_dir), TRADE, keep=["partition", "offset"])
    quotes = records.decode_feed(_records(spark, tables_dir), BOOK_TICKER, keep=["timestamp"])
    forecasts.minute_moves(trades, quotes).write.parquet(path)
    return forecasts.next_minute_forecast(spark.read.parquet(path))


def stream_frames_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw frames validated as a stream and published to their topics; the records read back and decoded."""
    run = run_folder(spark, "live_topics")
    frames = stream_frames(spark, stream_path(tables_dir, "ws_frames"))
    await_all(spark, [start_frames_to_topics(frames, f"{run}/topics", f"{run}/checkpoints", available_now=True)])
    return records.decode_records(read_topics(spark, f"{run}/topics", [f.topic for f in FEEDS])).drop("partition", "offset")


def live_frames_to_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live service over the frames that are there; every indexed document in one layout."""
    run = run_folder(spark, "live")
    run_live(
        spark, stream_frames(spark, stream_path(tables_dir, "ws_frames")), f"{run}/topics", f"{run}/indexes", f"{run}/checkpoints", available_now=True
    )
    parts = []
    for f in FEEDS:
        schema = feed_stream(_records(spark, tables_dir), f).schema
        stored = spark.read.schema(schema).parquet(f"{run}/indexes/{f.index}")
        first = lambda names, kind: F.coalesce(*[F.col(n) for n in names if n in schema.names], F.lit(None)).cast(kind)
        parts.append(
            stored.select(
                F.lit(f.index).alias("index_name"), "symbol", first(["trade_time", "event_time"], "long").alias("time_ms"),
                first(["trade_time_ts", "event_time_ts"], "string").alias("time_text"),
                first(["trade_value", "spread", "volatility"], "double").alias("derived"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
