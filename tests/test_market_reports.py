"""Reports across feeds and the live service, against small cases and step-by-step versions."""

import math
from collections import defaultdict

import pytest
from market_rows import frames_df, records_df

from marketstream import jobs
from marketstream.operators import records as wire
from marketstream.operators.envelope import decode_envelope
from marketstream.plans import book, markets, quality, trades

TRADE = "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean"
QUOTE = "symbol string, event_time long, num_trades int, best_bid_price double, best_ask_price double"


def test_text_behind_an_object_is_not_json(spark):
    texts = ['{"stream": "a@trade"}', '{"stream": "a@trade"} x', '{"stream": "a"}{"b": 1}', ' {"stream": "a"} ', "ping"]
    assert [r.is_json for r in decode_envelope(frames_df(spark, texts)).collect()] == [True, False, False, True, False]
    rows = records_df(spark, [("trade_automation", 0, i, t) for i, t in enumerate(['{"symbol": "A"}', '{"symbol": "A"} x'])])
    assert [r.symbol for r in wire.decode_records(rows).orderBy("offset").collect()] == ["A", None]


def test_schema_drift(spark):
    value = '{"symbol": 5, "price": null, "quantity": 1, "buyer_is_maker": true, "Symbol": "A"}'
    rows = records_df(spark, [("trade_automation", 0, 0, value), ("trade_automation", 0, 1, "cut {"), ("trade_automation", 0, 2, None)])
    found = {(r.field, r.problem, r.n_records) for r in quality.topic_schema_drift(rows).collect()}
    assert found == {("symbol", "wrong_type", 1), ("price", "null", 1), ("trade_time", "missing", 1), ("Symbol", "unknown", 1)}


def test_market_order_cost(spark):
    rows = [("A", 1, "c", [["9", "100"], ["10", "50"], ["x", "1"]], [["11", "1000"], ["12", "0"]]), ("B", 2, "c", [], [["1", "10"]])]
    books = spark.createDataFrame(rows, "symbol string, last_update_id long, conn_id string, bids array<array<string>>, asks array<array<string>>")
    got = {(r.symbol, r.order_side, r.amount): (r.filled, r.avg_price, r.slippage_bps) for r in book.market_order_cost(books).collect()}
    assert len(got) == 12 and got["A", "buy", 10_000] == (10_000, 11, 0)
    assert got["A", "sell", 1_000] == pytest.approx((1_000, 1_000 / (50 + 500 / 9), 10_000 * (10 - 1_000 / (50 + 500 / 9)) / 10))
    assert got["A", "sell", 10_000] == pytest.approx((1_400, 1_400 / 150, 10_000 * (10 - 1_400 / 150) / 10))
    assert got["B", "sell", 1_000] == (0, None, None) and got["B", "buy", 1_000] == pytest.approx((10, 1, 0))


def test_markouts_equal_a_search_for_each_trade(spark):
    day = 86_400_000
    sold = [(s, 1.0, float(1 + i % 3), day - 40_000 + 7_777 * i, i % 2 == 0) for i in range(30) for s in "AB"]
    quoted = [("A", day - 50_000 + 13_000 * i, i, 100.0 + i * i % 7, 101.0 + i) for i in range(20)]
    expect = defaultdict(list)
    for symbol, _, qty, t, maker in sold:
        own = [q for q in quoted if q[0] == symbol and q[1] // day == t // day]
        mid = lambda at: next(((q[3] + q[4]) / 2 for q in reversed(own) if q[1] <= at), None)
        for h in (1, 10, 60):
            if mid(t) and own[-1][1] >= t + 1000 * h:
                expect[symbol, "sell" if maker else "buy", h].append((qty, (-1 if maker else 1) * 10_000 * (mid(t + 1000 * h) / mid(t) - 1)))
    got = trades.trade_markouts(spark.createDataFrame(sold, TRADE), spark.createDataFrame(quoted, QUOTE)).collect()
    assert {(r.symbol, r.side, r.horizon_s) for r in got} == set(expect)
    for r in got:
        moves = expect[r.symbol, r.side, r.horizon_s]
        assert r.n_trades == len(moves)
        assert math.isclose(r.avg_move_bps, sum(m for _, m in moves) / len(moves), abs_tol=1e-6)
        assert math.isclose(r.weighted_move_bps, sum(q * m for q, m in moves) / sum(q for q, _ in moves), abs_tol=1e-6)


def test_price_alerts(spark):
    rows = [("A", 1000.0, 1.0, 600_000, True), ("A", 1003.0, 1.0, 610_000, True), ("B", 1000.0, 1.0, 600_000, True), ("B", 1002.9, 1.0, 1, True)]
    got = trades.price_alerts(trades.price_ranges(spark.createDataFrame(rows, TRADE))).collect()
    assert sorted(r.window_start for r in got) == [360_000, 420_000, 480_000, 540_000, 600_000]
    assert {(r.symbol, r.low, r.high, r.direction) for r in got} == {("A", 1000.0, 1003.0, "up")}


def test_triangular_arbitrage(spark):
    import datetime as dt

    quote = lambda s, bid, ask: f'{{"stream": "{s.lower()}@bookTicker", "data": {{"u": 1, "s": "{s}", "b": "{bid}", "B": "1", "a": "{ask}", "A": "1"}}}}'
    frames = frames_df(spark, [quote("ETHBTC", "0.05", "0.05"), quote("BTCUSDT", "100", "100"), quote("ETHUSDT", "6", "6")] * 2, dt.datetime(2024, 3, 1))
    pairs = [("ETHBTC", "ETH", "BTC", "TRADING"), ("BTCUSDT", "BTC", "USDT", "TRADING"), ("ETHUSDT", "ETH", "USDT", "TRADING")]
    (row,) = markets.triangular_arbitrage(frames, spark.createDataFrame(pairs, "symbol string, base_asset string, quote_asset string, status string")).collect()
    assert row[:3] == ("ETHBTC", "BTCUSDT", "ETHUSDT") and row.buy_return == pytest.approx(1.2) and row.sell_return == pytest.approx(5 / 6)


def test_market_shares_add_up(spark, tables_root):
    rows = jobs.daily_market_report(spark, f"{tables_root}/sf0.001").collect()
    shares = defaultdict(float)
    for r in rows:
        if r.market_share is not None:
            shares[r.day, r.quote_asset] += r.market_share
    assert len({(r.symbol, r.day) for r in rows}) == len(rows) and shares
    assert all(math.isclose(s, 1) for s in shares.values())


def test_the_live_service_indexes_every_published_record(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    published = jobs.stream_frames_to_topics(spark, folder)
    good = jobs.drop_bad_frames(spark, folder).where("lower(split(get_json_object(value, '$.stream'), '@')[0]) in ('btcusdt', 'ethusdt', 'bnbusdt', 'solusdt', 'xrpusdt')")
    indexed = jobs.live_frames_to_indexes(spark, folder)
    assert indexed.count() == published.count() == good.count() > 0
    assert indexed.select("index_name").distinct().count() == 5
    assert published.where("symbol is null").isEmpty()


def test_streamed_alerts_equal_those_of_the_batch(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    batch = trades.price_alerts(trades.price_ranges(jobs.trade_enrich(spark, folder)))
    assert sorted(jobs.price_move_alerts(spark, folder).collect()) == sorted(batch.collect())
