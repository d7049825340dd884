"""Plan shape: no Python in any job plan, and enrichment stays a single shuffle-free projection."""

import os

import pytest

from marketstream import jobs

# Jobs that write output before returning are exercised elsewhere; every other job is checked here.
WRITING_JOBS = {
    "frame_scan", "topic_scan", "topic_publish", "trade_stream_job", "ticker_stream_job", "depth_stream_job",
    "book_ticker_stream_job", "kline_stream_job", "stream_all_feeds", "index_append", "idempotent_index_append",
    "feed_store_by_date", "ticker_overview_stream", "depth_profile_stream", "candles_stream", "trade_flow_stream",
    "trade_capture", "ticker_capture", "depth_capture", "book_ticker_capture", "kline_capture", "capture_all_feeds",
    "hourly_trade_flow_from_frames",
}
BATCH_JOBS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in WRITING_JOBS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udfs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["trade_enrich", "ticker_enrich", "depth_enrich", "book_ticker_enrich", "kline_enrich", "decode_records"])
def test_enrichment_has_no_shuffle_of_its_own(spark, name):
    from marketstream.operators.enrich import enriched_feed
    from marketstream.feeds import FEEDS

    records = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "topic_records.parquet"))
    for feed in FEEDS:
        assert "Exchange" not in _plan(enriched_feed(records, feed))


def test_topic_filter_and_pruning_reach_the_scan(spark):
    from marketstream.plans.dashboards import trade_flow
    from marketstream.operators.enrich import enriched_feed
    from marketstream.feeds import TRADE

    records = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "topic_records.parquet"))
    plan = _plan(trade_flow(enriched_feed(records, TRADE)))
    assert "EqualTo(topic,trade_automation)]" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan


@pytest.mark.parametrize(
    "name",
    ["trade_flow", "ticker_overview", "candles", "depth_profile", "candles_from_trades", "order_book_rebuild",
     "latest_book_quote", "distinct_trade_ids_approx", "trade_size_quantiles", "feed_latency"],
)
def test_hot_keys_are_combined_before_the_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "partial_" in plan, "aggregates must be partial so a hot key is combined map-side"
