"""Wire records: decoding rules, enrichment and per-record derived columns."""

from market_rows import records_df
from marketstream.feeds import BOOK_TICKER, KLINE, TICKER, TRADE
from marketstream.operators.enrich import enriched_feed
from marketstream.operators.records import decode_records


def test_decode_records_field_rules(spark):
    # Made-up wire records: a quoted price, a 33-bit num_trades, a fraction for an integer,
    # cut-off text, a lower-case symbol and a stray spread member.
    rows = [
        ("trade_automation", 0, 1, '{"symbol": "BTCUSDT", "price": "1.5", "quantity": 2, "trade_time": 7, "buyer_is_maker": true}'),
        ("ticker_automation", 0, 2, '{"symbol": "ethusdt", "num_trades": 3000000000, "event_time": 1.5, "best_bid_price": 1, "spread": 99}'),
        ("depth_automation", 1, 3, '{"symbol": "SOL'),
        ("kline1m_automation", 1, 4, None),
        ("bookTicker_automation", 2, 5, '[1, 2]'),
        ("trade_automation", 2, 6, '{"symbol": 12, "price": 1.5}'),
    ]
    got = {r.offset: r for r in decode_records(records_df(spark, rows)).collect()}
    t = got[1]
    assert (t.symbol, t.price, t.quantity, t.trade_time, t.buyer_is_maker) == ("BTCUSDT", None, 2.0, 7, True)
    assert t.open is None and t.event_time is None
    k = got[2]
    assert (k.symbol, k.num_trades, k.event_time, k.best_bid_price) == ("ethusdt", None, None, 1.0)
    assert (got[6].symbol, got[6].price) == (None, 1.5)
    for off in (3, 4, 5):
        row = got[off].asDict()
        assert all(row[c] is None for c in row if c not in ("topic", "partition", "offset"))


def test_enriched_feeds_match_golden_values(spark):
    rows = [
        ("trade_automation", 0, 0, '{"symbol": "ETHUSDT", "price": 2300.5, "quantity": 0.25, "trade_time": 1704067201250, "buyer_is_maker": true}'),
        ("ticker_automation", 0, 0, '{"symbol": "BTCUSDT", "open": 40000, "close": 42000, "high": 42500, "low": 39500, "price_change_percent": 5, "volume": 1000.5, "quote_volume": 41020500, "best_bid_price": 41999.75, "best_ask_price": 42000.25, "num_trades": 250000, "event_time": 1704067203000, "spread": 7}'),
        ("bookTicker_automation", 0, 0, '{"update_id": 9001, "symbol": "BTCUSDT", "best_bid_price": 42000.25, "best_bid_qty": 1.5, "best_ask_price": 42000.75, "best_ask_qty": 2}'),
        ("kline1m_automation", 0, 0, '{"symbol": "BNBUSDT", "event_time": 1704067230000, "start_time": 1704067200000, "close_time": 1704067259999, "open": 100, "close": 125, "high": 130, "low": 95, "volume": 10, "num_trades": 7, "taker_buy_quote_volume": 440, "is_closed": false}'),
        ("kline1m_automation", 0, 1, '{"symbol": "BNBUSDT", "open": 0, "close": 1}'),
    ]
    recs = records_df(spark, rows)
    trade = enriched_feed(recs, TRADE).collect()[0]
    assert (trade.trade_time_ts, trade.trade_value) == ("2024-01-01T00:00:01.250Z", 575.125)
    ticker = enriched_feed(recs, TICKER).collect()[0]
    assert (ticker.event_time_ts, ticker.spread) == ("2024-01-01T00:00:03.000Z", 0.5)
    book = enriched_feed(recs, BOOK_TICKER).collect()[0]
    assert book.spread == 0.5 and len(book) == 7
    kl = enriched_feed(recs, KLINE).collect()
    assert list(kl[0])[12:] == [0.25, 35.0, "2024-01-01T00:00:30.000Z", "2024-01-01T00:00:00.000Z", "2024-01-01T00:00:59.999Z"]
    assert kl[1].price_change_percent is None


def test_float_spread_of_sample_quote(spark):
    rows = [("bookTicker_automation", 0, 0, '{"best_bid_price": 87012.43, "best_ask_price": 87012.44}')]
    book = enriched_feed(records_df(spark, rows), BOOK_TICKER).collect()[0]
    assert book.spread == 87012.44 - 87012.43


def test_single_precision_mode(spark):
    rows = [
        ("bookTicker_automation", 0, 0, '{"update_id": 1, "symbol": "X", "best_bid_price": 87012.43, "best_bid_qty": 1, "best_ask_price": 87012.44, "best_ask_qty": 2}'),
        ("kline1m_automation", 0, 1, '{"symbol": "X", "open": 100, "close": 125, "high": 130, "low": 95}'),
    ]
    recs = records_df(spark, rows)
    book = enriched_feed(recs, BOOK_TICKER, numeric="float")
    assert dict(book.dtypes)["best_bid_price"] == "float"
    assert book.collect()[0].spread == 0.0078125
    assert enriched_feed(recs, BOOK_TICKER).collect()[0].spread == 0.010000000009313226
    kline = enriched_feed(recs, KLINE, numeric="float")
    assert dict(kline.dtypes)["price_change_percent"] == "double"
    assert kline.collect()[0].price_change_percent == 0.25


def test_text_fields_must_be_json_strings(spark):
    # Made-up records: symbols that look like numbers, objects or booleans, sent both ways.
    rows = [
        ("trade_automation", 0, 1, '{"symbol": "123", "price": 1}'),
        ("trade_automation", 0, 2, '{"symbol": 123, "price": 1}'),
        ("trade_automation", 0, 3, '{"symbol": "-BTC", "price": 1}'),
        ("trade_automation", 0, 4, '{"symbol": {"a": 1}, "price": 1}'),
        ("trade_automation", 0, 5, '{"symbol": "{x}", "price": 1}'),
        ("trade_automation", 0, 6, '{"symbol": true, "price": 1}'),
        ("trade_automation", 0, 7, '{"symbol": "true", "price": 1}'),
        ("trade_automation", 0, 8, '{"symbol": "BTCUSDT", "price": 1}'),
    ]
    got = {r.offset: r.symbol for r in decode_records(records_df(spark, rows)).collect()}
    assert got == {1: "123", 2: None, 3: "-BTC", 4: None, 5: "{x}", 6: None, 7: "true", 8: "BTCUSDT"}
