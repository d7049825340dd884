"""Tables stored as folders, feeds without records, failing streams and constant returns."""

import pytest
from pyspark.sql import functions as F

from marketstream import jobs
from marketstream.plans import candles
from marketstream.streaming.feeds import await_all


def test_streams_read_a_folder_as_they_read_a_file(spark, tables_root, scratch):
    for name in ("topic_records", "ws_frames"):
        spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.topic_scan, jobs.frame_scan, jobs.trade_stream_job):
        one, many = job(spark, f"{tables_root}/sf0.001"), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_a_feed_without_records_has_an_empty_result(spark, tables_root, scratch):
    records = spark.read.parquet(f"{tables_root}/sf0.001/topic_records.parquet")
    records.where("topic <> 'trade_automation'").write.parquet(f"{scratch}/topic_records.parquet")
    assert jobs.trade_flow_stream(spark, scratch).count() == 0
    rows = {r.index_name: r.n_rows for r in jobs.stream_all_feeds(spark, scratch).collect()}
    assert len(rows) == 5 and sorted(rows.values())[0] == 0 < sorted(rows.values())[1]
    assert jobs.feed_store_by_date(spark, scratch).select("feed").distinct().count() == 4


def test_a_failing_stream_stops_the_others_and_leaves_the_session_usable(spark, tables_root):
    source = spark.readStream.format("rate").load()
    good = source.writeStream.format("noop").start()
    bad = source.select(F.raise_error(F.lit("broken"))).writeStream.format("noop").start()
    with pytest.raises(Exception, match="broken"):
        await_all(spark, [good, bad])
    assert not good.isActive
    assert jobs.trade_stream_job(spark, f"{tables_root}/sf0.001").count() > 0


def test_constant_returns_have_no_correlation(spark):
    rows = [(s, m * 60_000, r) for m in range(3) for s, r in (("A", 0.0), ("B", 0.1 * m), ("C", 0.2 * m))]
    found = candles.return_correlation(spark.createDataFrame(rows, "symbol string, start_time long, price_change_percent double"))
    corr = {(r.symbol_a, r.symbol_b): r.corr for r in found.collect()}
    assert corr["A", "B"] is None and corr["A", "C"] is None
    assert corr["B", "C"] == pytest.approx(1)


def test_loading_a_table_adds_no_shuffle(spark, tables_root):
    plan = jobs.spread(spark, f"{tables_root}/sf0.001")._jdf.queryExecution().toString()
    assert "Exchange" not in plan
