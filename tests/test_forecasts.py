"""Price forecasts on small made-up trades and quotes, and their error on the sf0.01 tables."""

import datetime as dt
import math
import os
import random

import pytest

from marketstream import jobs
from marketstream.plans.forecasts import minute_moves, next_minute_forecast

TRADES = "symbol string, price double, quantity double, trade_time long, buyer_is_maker boolean, partition int, offset long"
QUOTES = "symbol string, best_bid_price double, best_ask_price double, update_id long, timestamp timestamp"
MINUTE = 60_000
BEGIN = int(dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def market(minutes, start, seed=3):
    """Trades around a fixed price of 100 that the quotes show exactly."""
    rng = random.Random(seed)
    trades, quotes = [], []
    for m in range(minutes):
        for k in range(3):
            time = start + m * MINUTE + k * 15_000
            trades.append(("AB", 100 * math.exp(rng.gauss(0, 1e-3)), 1.0, time, bool(k % 2), 0, 3 * m + k))
            quotes.append(("AB", 99.99, 100.01, 3 * m + k, at(time)))
    return trades, quotes


def forecasts(spark, trades, quotes):
    moves = minute_moves(spark.createDataFrame(trades, TRADES), spark.createDataFrame(quotes, QUOTES))
    return {(r.symbol, r.start_time): r for r in next_minute_forecast(moves).collect()}


def test_gaps_and_moves_of_a_minute(spark):
    trades = [
        ("AB", 10.0, 3.0, 0, True, 0, 0), ("AB", 12.0, 1.0, 59_999, False, 0, 1), ("AB", 11.0, 1.0, MINUTE, False, 0, 2),
        ("AB", 11.0, 1.0, 3 * MINUTE, False, 0, 3),  # follows a minute without trades
        ("NOQUOTE", 5.0, 0.0, 0, True, 0, 4), ("NOQUOTE", 5.0, 1.0, MINUTE, True, 0, 5),
        ("ZERO", 0.0, 1.0, 0, True, 0, 6), ("ZERO", 5.0, 1.0, MINUTE, True, 0, 7), (None, 5.0, 1.0, 0, True, 0, 8),
    ]
    quotes = [
        ("AB", 10.0, 12.0, 2, at(30_000)), ("AB", 8.0, 10.0, 1, at(30_000)), ("AB", 20.0, 20.0, 3, at(MINUTE)),
        ("AB", 0.0, 9.0, 9, at(40_000)), ("AB", None, 9.0, 9, at(40_000)), (None, 1.0, 1.0, 9, at(0)),
    ]
    moves = minute_moves(spark.createDataFrame(trades, TRADES), spark.createDataFrame(quotes, QUOTES))
    rows = {(r.symbol, r.start_time): r for r in moves.collect()}
    assert set(rows) == {("AB", 0), ("NOQUOTE", 0)}
    got, bps = rows["AB", 0], lambda a, b: 10_000 * math.log(b / a)
    expected = (bps(12, 10.5), bps(12, 11), bps(12, 10), bps(12, 11))
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip((got.trades_gap, got.quote_gap, got.quotes_gap, got.actual_bps), expected))
    got = rows["NOQUOTE", 0]
    assert (got.trades_gap, got.quote_gap, got.quotes_gap, got.actual_bps) == (None, None, None, 0.0)


def test_a_return_to_the_quoted_price_is_learned(spark):
    trades, quotes = market(400, BEGIN - 600 * MINUTE)
    later, later_quotes = market(200, BEGIN, seed=4)
    rows = forecasts(spark, trades + later, quotes + later_quotes).values()
    assert len(rows) == 199
    error, size = sum((r.forecast_bps - r.actual_bps) ** 2 for r in rows), sum(r.actual_bps**2 for r in rows)
    assert error < 0.6 * size  # half of the variance lies in the next minute's own last trade


def test_later_prices_change_no_forecast(spark):
    trades, quotes = market(60, BEGIN - 30 * MINUTE)
    changed = BEGIN + 10 * MINUTE
    other_trades = [(s, 3 * p if t >= changed else p, q, t, *tail) for s, p, q, t, *tail in trades]
    other_quotes = [(s, b * 2, a * 2, u, t) if t >= at(changed) else (s, b, a, u, t) for s, b, a, u, t in quotes]
    before, after = forecasts(spark, trades, quotes), forecasts(spark, other_trades, other_quotes)
    early = [k for k in before if k[1] < changed]
    assert before.keys() == after.keys() and len(early) == 10
    assert all(math.isclose(before[k].forecast_bps, after[k].forecast_bps, abs_tol=1e-9) for k in early)
    assert before["AB", changed - MINUTE].actual_bps != after["AB", changed - MINUTE].actual_bps


def test_without_earlier_days_the_forecast_is_no_move(spark):
    rows = forecasts(spark, *market(5, BEGIN))
    assert len(rows) == 4 and all(r.forecast_bps == 0 for r in rows.values())
    assert forecasts(spark, [], []) == {}


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecasts_beat_no_move(spark, tables):
    rows = jobs.next_minute_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables)).collect()
    assert len(rows) >= 100
    assert sum((r.forecast_bps - r.actual_bps) ** 2 for r in rows) < 0.9 * sum(r.actual_bps**2 for r in rows)
