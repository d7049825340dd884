"""Dashboards and analytics against brute-force Python on built rows and on the odd tables."""

import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from marketstream.feeds import KLINE, TICKER, TRADE
from marketstream.operators.enrich import enriched_columns, enriched_feed
from marketstream.plans import candles as candle_plans
from marketstream.plans import dashboards, trades
from marketstream.session import load_table


def _odd(spark):
    return load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "topic_records")


def _key(v):
    # Python ordering with None lowest, like Spark struct comparison.
    return tuple((x is not None, x if x is not None else 0) for x in v)


def test_ticker_overview_matches_brute_force(spark):
    rows = [r.asDict() for r in enriched_feed(_odd(spark), TICKER).collect()]
    cols = enriched_columns(TICKER)
    best = {}
    for r in rows:
        if r["symbol"] is None or r["event_time"] is None:
            continue
        order = [r["event_time"], r["num_trades"]] + [r[c] for c in cols if c not in ("symbol", "event_time", "num_trades")]
        if r["symbol"] not in best or _key(order) > _key(best[r["symbol"]][0]):
            best[r["symbol"]] = (order, r)
    got = {r.symbol: r.asDict() for r in dashboards.ticker_overview(enriched_feed(_odd(spark), TICKER)).collect()}
    assert set(got) == set(best)
    for s, (_, r) in best.items():
        assert got[s] == {c: r[c] for c in cols}


def test_candles_pick_latest_update(spark):
    rows = [r.asDict() for r in enriched_feed(_odd(spark), KLINE).collect()]
    got = {(r.symbol, r.start_time): r.asDict() for r in dashboards.candles(enriched_feed(_odd(spark), KLINE)).collect()}
    expect = {}
    cols = enriched_columns(KLINE)
    for r in rows:
        if r["symbol"] is None or r["start_time"] is None:
            continue
        order = [r["event_time"], r["is_closed"]] + [r[c] for c in cols if c not in ("symbol", "start_time", "event_time", "is_closed")]
        k = (r["symbol"], r["start_time"])
        if k not in expect or _key(order) > _key(expect[k][0]):
            expect[k] = (order, r)
    assert set(got) == set(expect)
    assert all(got[k] == {c: v[1][c] for c in cols} for k, v in expect.items())


def test_trade_flow_matches_brute_force(spark):
    trades_rows = [r.asDict() for r in enriched_feed(_odd(spark), TRADE).collect()]
    agg = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for r in trades_rows:
        if any(r[c] is None for c in ("symbol", "price", "quantity", "trade_time", "buyer_is_maker")):
            continue
        a = agg[(r["symbol"], r["trade_time"] - r["trade_time"] % 3_600_000)]
        a[0] += 1
        a[1 if not r["buyer_is_maker"] else 2] += r["quantity"]
        a[3] += r["price"] * r["quantity"]
    got = {(r.symbol, r.bucket_start): r for r in dashboards.trade_flow(enriched_feed(_odd(spark), TRADE)).collect()}
    assert set(got) == set(agg)
    for k, (n, buy, sell, notional) in agg.items():
        g = got[k]
        assert g.n_trades == n
        assert math.isclose(g.buy_qty, buy, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g.sell_qty, sell, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g.notional, notional, rel_tol=1e-9, abs_tol=1e-9)
        total = buy + sell
        assert (g.vwap is None) == (total == 0)


def test_ema_and_sma_match_sequential_definition(spark):
    rnd = random.Random(7)
    rows = []
    for sym in ("AAA", "BBB"):
        t = 0
        for _ in range(2500):
            t += 60_000 * rnd.choice([1, 1, 1, 5, 90, 3000])
            rows.append((sym, t, round(rnd.uniform(90, 110), 2)))
    df = spark.createDataFrame(rows, "symbol string, start_time long, close double")
    ema = {(r.symbol, r.start_time): r.ema_20 for r in candle_plans.candle_ema(df).collect()}
    sma = {(r.symbol, r.start_time): r for r in candle_plans.candle_moving_average(df).collect()}
    alpha = 2 / 21
    for sym in ("AAA", "BBB"):
        series = [r for r in rows if r[0] == sym]
        prev = None
        for i, (_, t, c) in enumerate(series):
            prev = c if prev is None else alpha * c + (1 - alpha) * prev
            assert math.isclose(ema[(sym, t)], prev, rel_tol=1e-12)
            s = sma[(sym, t)]
            assert s.n_before == i
            if i < 19:
                assert s.sma_20 is None
            else:
                assert math.isclose(s.sma_20, sum(x[2] for x in series[i - 19 : i + 1]) / 20, rel_tol=1e-12)


def test_largest_trades_keeps_ties(spark):
    rows = [("X", 1.0, float(q), 1_000 + i, False, f"t{i}") for i, q in enumerate([5, 5, 4, 3, 3, 3, 2, 2, 1, 1, 1, 1, 0.5])]
    df = spark.createDataFrame(rows, "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean, tag string")
    df = df.withColumn("trade_value", F.col("price") * F.col("quantity"))
    got = sorted(r["rank"] for r in trades.largest_trades(df).collect())
    assert got == [1, 1, 3, 4, 4, 4, 7, 7, 9, 9, 9, 9]


def test_volume_profile_levels_are_exact(spark):
    pairs = spark.createDataFrame([("XRPUSDT", "USDT", 0.0001), ("BTCUSDT", "USDT", 0.01)], "symbol string, quote_asset string, tick_size double")
    df = spark.createDataFrame(
        [("XRPUSDT", 0.62, 1.0, 0, False), ("XRPUSDT", 0.6299, 2.0, 0, True), ("BTCUSDT", 68006.24, 1.0, 0, True)],
        "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean",
    )
    got = sorted((r.symbol, r.level, r.qty, r.buy_qty, r.sell_qty) for r in trades.volume_profile(df, pairs).collect())
    assert got == [("BTCUSDT", 68006.0, 1.0, 0.0, 1.0), ("XRPUSDT", 0.62, 3.0, 1.0, 2.0)]


def test_trade_quote_asof_matches_brute_force(spark):
    rnd = random.Random(3)
    quotes = [("S", t, rnd.randint(1, 3), float(rnd.randint(1, 9)), float(rnd.randint(10, 19))) for t in sorted(rnd.sample(range(0, 20_000_000, 1000), 60))]
    quotes += [("S", quotes[5][1], 99, 1.0, 12.0)]
    trade_rows = [("S", 1.0, 1.0, t, True) for t in sorted(rnd.sample(range(0, 20_000_000, 777), 200))]
    qdf = spark.createDataFrame(quotes, "symbol string, event_time long, num_trades int, best_bid_price double, best_ask_price double")
    tdf = spark.createDataFrame(trade_rows, "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean")
    got = sorted((r.trade_time, r.quote_time, r.bid, r.ask) for r in trades.trade_quote_asof(tdf, qdf).collect())
    expect = []
    for _, _, _, t, _ in trade_rows:
        cands = [q for q in quotes if q[1] <= t]
        if not cands:
            expect.append((t, None, None, None))
            continue
        best = max(cands, key=lambda q: (q[1], q[2], q[3], q[4]))
        expect.append((t, best[1], best[3], best[4]))
    assert got == sorted(expect)


def test_return_correlation_matches_numpy(spark):
    import numpy as np

    rnd = random.Random(11)
    rows = []
    for minute in range(30):
        for sym in ("A", "B", "C"):
            if rnd.random() < 0.8:
                rows.append((sym, minute * 60_000, rnd.gauss(0, 0.01)))
    rows.append(("D", 5 * 86_400_000, 0.1))
    df = spark.createDataFrame(rows, "symbol string, start_time long, price_change_percent double")
    got = {(r.day, r.symbol_a, r.symbol_b): (r.n_minutes, r.corr) for r in candle_plans.return_correlation(df).collect()}
    assert set(got) == {("1970-01-01", a, b) for a, b in (("A", "B"), ("A", "C"), ("B", "C"))}
    for (_, a, b), (n, c) in got.items():
        xa = {t: r for s, t, r in rows if s == a}
        xb = {t: r for s, t, r in rows if s == b}
        common = sorted(set(xa) & set(xb))
        assert n == len(common)
        assert math.isclose(c, np.corrcoef([xa[t] for t in common], [xb[t] for t in common])[0, 1], rel_tol=1e-9)


def test_short_ema_crosses_the_banded_join(spark):
    rnd = random.Random(9)
    rows, t = [], 0
    for _ in range(3000):
        t += 60_000 * rnd.choice([1, 1, 2, 61])
        rows.append(("S", t, round(rnd.uniform(1, 1000), 2)))
    df = spark.createDataFrame(rows, "symbol string, start_time long, close double")
    got = {r.start_time: r.ema_2 for r in candle_plans.candle_ema(df, periods=2).collect()}
    alpha, prev = 2 / 3, None
    for _, t, c in rows:
        prev = c if prev is None else alpha * c + (1 - alpha) * prev
        assert math.isclose(got[t], prev, rel_tol=1e-12)


def test_trade_candle_reconciliation(spark):
    trades_rows = spark.createDataFrame(
        [("S", 10.0, 1.0, 60_000, False, 0, 1), ("S", 12.0, 2.0, 60_500, True, 0, 2), ("S", 11.0, 1.0, 61_000, False, 1, 1),
         ("S", 5.0, 1.0, 180_000, True, 0, 3)],
        "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean, partition int, offset long",
    )
    closed = spark.createDataFrame(
        [("S", 60_000, 10.0, 12.5, 9.0, 11.0, 4.0, 3), ("S", 120_000, 1.0, 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, start_time long, open double, high double, low double, close double, volume double, num_trades int",
    )
    got = {r.start_time: tuple(r)[2:] for r in candle_plans.trade_candle_reconciliation(trades_rows, closed).collect()}
    assert got[60_000] == (True, True, 0.0, -0.5, 1.0, 0.0, 0.0, 0)
    assert got[120_000] == (False, True, None, None, None, None, None, None)
    assert got[180_000] == (True, False, None, None, None, None, None, None)


def test_results_do_not_depend_on_order_or_partitioning(spark):
    recs = _odd(spark)
    one = recs.repartition(1)
    many = recs.orderBy(F.rand(3)).repartition(7)
    for feed, build in ((TICKER, dashboards.ticker_overview), (KLINE, dashboards.candles), (TRADE, dashboards.trade_flow)):
        rows_a = build(enriched_feed(one, feed)).collect()
        rows_b = build(enriched_feed(many, feed)).collect()
        if feed is TRADE:
            # Double sums may differ in the last bits with the summation order.
            ka = {(r.symbol, r.bucket_start): r for r in rows_a}
            kb = {(r.symbol, r.bucket_start): r for r in rows_b}
            assert set(ka) == set(kb)
            for k in ka:
                for x, y in zip(ka[k], kb[k]):
                    assert x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
            continue
        assert sorted(map(str, rows_a)) == sorted(map(str, rows_b))
    frames = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ws_frames")
    from marketstream.plans import book

    a = sorted(map(str, book.order_book_rebuild(frames.repartition(1)).collect()))
    b = sorted(map(str, book.order_book_rebuild(frames.orderBy(F.rand(5)).repartition(9)).collect()))
    assert a == b
