"""Merged history, money flow and strategy back-tests on small made-up rows, against plain computations."""

import datetime as dt
import json
import math
import random
from itertools import combinations

from market_rows import records_df

from marketstream.plans.history import merge_into_history, merged_events, missing_history, read_history
from marketstream.plans.markets import asset_money_flow, pair_turnover
from marketstream.plans.strategies import strategy_backtest
from marketstream.sources.topics import publish_records, read_topics

FRAMES = "conn_id string, received_at timestamp, value string"
NOON = dt.datetime(2024, 3, 2, 12, tzinfo=dt.timezone.utc)


def trade(symbol, trade_id, price="10.0", quantity="1.0", sold=False, time=1_709_337_600_000):
    data = {"s": symbol, "t": trade_id, "p": price, "q": quantity, "T": time, "m": sold}
    return json.dumps({"stream": f"{symbol.lower()}@trade", "data": data})


def quote(symbol, update_id, bid="1.0"):
    data = {"u": update_id, "s": symbol, "b": bid, "B": "1.0", "a": "2.0", "A": "1.0"}
    return json.dumps({"stream": f"{symbol.lower()}@bookTicker", "data": data})


def test_history_is_the_same_in_any_order_of_merging(spark, scratch):
    # Made-up runs: shared events, a quote seen on two dates, ties and an unknown arrival time.
    first = [("a", NOON, trade("AB", 1)), ("a", NOON, quote("AB", 7)), ("a", None, trade("AB", 2)), ("a", NOON, "ping")]
    second = [
        ("b", NOON - dt.timedelta(days=1), quote("AB", 7)),
        ("b", NOON, trade("AB", 1, price="9.0")),
        ("b", NOON, trade("AB", 2)),
        ("b", NOON, trade("AB", None)),
        ("b", NOON, trade("ab", 1)),
    ]
    runs = [spark.createDataFrame(rows, FRAMES) for rows in (first, second)]
    columns = ["channel", "symbol", "event_id", "date", "conn_id", "value"]
    expected = sorted(merged_events(runs[0].union(runs[1])).select(columns).collect())
    assert len(expected) == 4
    assert [r.date for r in expected if r.channel == "bookTicker"] == ["2024-03-01"]
    for name, order in (("forth", [0, 1, 0]), ("back", [1, 0, 1, 1])):
        path = f"{scratch}/{name}"
        for i in order:
            merge_into_history(spark, runs[i], path)
        assert sorted(read_history(spark, path).select(columns).collect()) == expected


def test_merging_a_run_again_stores_nothing(spark, scratch):
    run = spark.createDataFrame([("a", NOON, trade("AB", i)) for i in range(5)] * 2 + [("a", None, quote("AB", 1))], FRAMES)
    for _ in range(3):
        merge_into_history(spark, run, f"{scratch}/events")
    assert spark.read.parquet(f"{scratch}/events").count() == 6


def test_history_of_no_frames_is_empty(spark, scratch):
    merge_into_history(spark, spark.createDataFrame([], FRAMES), f"{scratch}/events")
    assert read_history(spark, f"{scratch}/events").count() == 0


def test_backfill_brings_what_came_before_a_topic_s_first_record(spark, scratch):
    # Made-up frames around the first records of 1 January 2024, 00:00 UTC.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    early, late = start - dt.timedelta(seconds=1), start
    rows = [
        (early, trade("AB", 1)), (early, trade("AB", 1)), (late, trade("AB", 2)), (None, trade("AB", 3)), (early, trade("CD", 1)),
        (early, trade("ab", 1)), (early, quote("AB", 1)), (early, quote("CD", 4)),
    ]
    events = merged_events(spark.createDataFrame([("a", r, v) for r, v in rows], FRAMES))
    held = records_df(
        spark,
        [("trade_automation", 0, 1, '{"symbol": "AB"}'), ("trade_automation", 0, 2, None), ("bookTicker_automation", 0, 1, '{"symbol": "CD"}'),
         ("trade_automation", 0, 3, '{"symbol": "CD'), ("other", 0, 1, '{"symbol": "CD"}')],
    )
    missing = missing_history(events, held)
    got = {(r.topic, r.symbol, r.event_id): json.loads(r.value) for r in missing.collect()}
    assert got == {
        ("trade_automation", "AB", "1"): {"symbol": "AB", "price": 10.0, "quantity": 1.0, "trade_time": 1_709_337_600_000, "buyer_is_maker": False},
        ("bookTicker_automation", "CD", "4"): {
            "update_id": 4, "symbol": "CD", "best_bid_price": 1.0, "best_bid_qty": 1.0, "best_ask_price": 2.0, "best_ask_qty": 1.0,
        },
    }
    publish_records(missing.selectExpr("topic", "received_at as timestamp", "cast(value as binary) as value"), f"{scratch}/topics")
    assert missing_history(events, held.unionByName(read_topics(spark, f"{scratch}/topics"))).count() == 0


def test_money_flow_values_quote_assets_and_adds_up(spark):
    day = 86_400_000
    pairs = [("BTCUSDT", "BTC", "USDT"), ("ETHBTC", "ETH", "BTC"), ("BTCEUR", "BTC", "EUR"), ("ETHEUR", "ETH", "EUR")]
    trades = [
        trade("ETHBTC", 1, "0.05", "2", time=0),  # no price of BTC yet
        trade("BTCUSDT", 1, "100", "1", time=day),
        trade("BTCUSDT", 2, "200", "3", sold=True, time=day),
        trade("BTCEUR", 1, "50", "1", time=day),
        trade("ETHBTC", 2, "0.1", "2", time=2 * day),  # BTC keeps the price of the day before: 175
        trade("ETHEUR", 1, "10", "1", sold=True, time=2 * day),  # a euro is 175 / 50
        trade("ETHEUR", 2, "0", "1", time=2 * day),
        trade("NONE", 1, time=2 * day),
    ]
    frames = spark.createDataFrame([("a", NOON, t) for t in trades], FRAMES)
    flow = asset_money_flow(pair_turnover(merged_events(frames)), spark.createDataFrame(pairs, "symbol string, base_asset string, quote_asset string"))
    got = {(r.day, r.asset): (r.n_trades, round(r.inflow, 9), round(r.outflow, 9), round(r.net_flow, 9)) for r in flow.collect()}
    assert got == {
        ("1970-01-02", "BTC"): (3, 275.0, 600.0, -325.0),
        ("1970-01-02", "USDT"): (2, 600.0, 100.0, 500.0),
        ("1970-01-02", "EUR"): (1, 0.0, 175.0, -175.0),
        ("1970-01-03", "BTC"): (1, 0.0, 35.0, -35.0),
        ("1970-01-03", "ETH"): (2, 35.0, 35.0, 0.0),
        ("1970-01-03", "EUR"): (1, 35.0, 0.0, 35.0),
    }


def simulate(candles, fast, slow, fee=0.001):
    """One strategy, candle by candle."""
    cash, units, moves, peak, worst, wants = 1.0, 0.0, 0, 1.0, 0.0, False
    for i, (opened, closed) in enumerate(candles):
        if wants != (units > 0):
            cash, units, moves = (0.0, cash * (1 - fee) / opened, moves + 1) if wants else (units * opened * (1 - fee), 0.0, moves + 1)
        value = cash + units * closed
        peak = max(peak, value)
        worst = max(worst, 1 - value / peak)
        closes = [round(c * 100) for _, c in candles[: i + 1]]
        wants = i >= slow - 1 and sum(closes[-fast:]) * slow > sum(closes[-slow:]) * fast
    return moves, value, candles[-1][1] / candles[0][0], worst


def test_strategies_equal_a_simulation_across_blocks(spark):
    rng = random.Random(5)
    series = {"UP": 300, "SHORT": 3, "EDGE": 51}
    candles = {s: [(round(rng.uniform(90, 110), 2), round(rng.uniform(90, 110), 2)) for _ in range(n)] for s, n in series.items()}
    candles["FLAT"] = [(100.0, 100.0)] * 80  # equal averages: never wants the asset
    rows = [(s, i * 60_000, o, c) for s, cs in candles.items() for i, (o, c) in enumerate(cs)] + [("UP", -60_000, 0.0, 5.0), ("UP", -1, None, 5.0)]
    closed = spark.createDataFrame(rows, "symbol string, start_time long, open double, close double")
    got = strategy_backtest(closed, block_size=64).collect()
    assert len(got) == 4 * 6
    assert {(r.fast, r.slow) for r in got} == set(combinations((5, 10, 20, 50), 2))
    for r in got:
        moves, value, held, worst = simulate(candles[r.symbol], r.fast, r.slow)
        assert r.n_moves == moves
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in ((r.final_value, value), (r.hold_value, held), (r.max_drawdown, worst)))
