"""Approximate jobs against exact answers, and the all-feeds capture decoded back."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketstream import jobs
from marketstream.feeds import FEEDS, TRADE
from marketstream.operators.enrich import enriched_feed
from marketstream.functions.time import utc_day
from marketstream.session import load_table


def _tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_trade_size_quantiles_within_rank_bounds(spark):
    got = {(r.symbol, r.day): r for r in jobs.trade_size_quantiles(spark, _tables()).collect()}
    trades = enriched_feed(load_table(spark, _tables(), "topic_records"), TRADE)
    rows = trades.where(F.col("symbol").isNotNull() & F.col("quantity").isNotNull() & F.col("trade_time").isNotNull())
    groups = defaultdict(list)
    for r in rows.select("symbol", utc_day("trade_time").alias("day"), "quantity").collect():
        groups[(r.symbol, r.day)].append(r.quantity)
    assert set(got) == set(groups)
    for key, qs in groups.items():
        n = len(qs)
        assert got[key].n_trades == n
        for q, v in ((0.5, got[key].q50), (0.9, got[key].q90), (0.99, got[key].q99)):
            assert v in qs
            assert sum(x < v for x in qs) <= q * n + 0.01 * n
            assert sum(x <= v for x in qs) >= q * n - 0.01 * n


def test_distinct_trade_ids_within_five_percent(spark):
    got = {(r.symbol, r.day): r for r in jobs.distinct_trade_ids_approx(spark, _tables()).collect()}
    exact = defaultdict(set)
    counts = Counter()
    for r in load_table(spark, _tables(), "ws_frames").select("value").collect():
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("stream"), str) or "@" not in doc["stream"]:
            continue
        data = doc.get("data")
        if doc["stream"].rsplit("@", 1)[1] != "trade" or not isinstance(data, dict):
            continue
        if not isinstance(data.get("s"), str) or type(data.get("t")) is not int or type(data.get("T")) is not int:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=data["T"])).strftime("%Y-%m-%d")
        exact[(data["s"], day)].add(data["t"])
        counts[(data["s"], day)] += 1
    assert set(got) == set(exact)
    within = sum(abs(got[k].approx_ids - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert within >= 0.99 * len(exact)
    assert all(got[k].n_frames == counts[k] for k in exact)


def test_capture_all_feeds_decodes_to_each_capture(spark):
    spark_rows = jobs.capture_all_feeds(spark, _tables()).collect()
    by_topic = defaultdict(Counter)
    for r in spark_rows:
        by_topic[r.topic][json.dumps(json.loads(r.value), sort_keys=True)] += 1
    for feed in FEEDS:
        single = getattr(jobs, f"{feed.name}_capture")(spark, _tables()).collect()
        expect = Counter(json.dumps(dict(zip(feed.columns, list(r))), sort_keys=True) for r in single)
        assert by_topic[feed.topic] == expect, feed.name
