"""Raw frames: envelope, normalizers, validation, capture window and subscriptions."""

import datetime as dt

from pyspark.sql import functions as F

from market_rows import frames_df
from marketstream.feeds import BOOK_TICKER, DEPTH, KLINE, TICKER, TRADE
from marketstream.operators import envelope, filters, normalize, validate
from marketstream.operators.records import encode_records

TRADE_FRAME = (
    '{"stream":"ethusdt@trade","data":{"e":"trade","E":1704067201251,"s":"ETHUSDT","t":501,'
    '"p":"2300.50000000","q":"0.25000000","T":1704067201250,"m":true,"M":true}}'
)
TICKER_FRAME = (
    '{"stream":"btcusdt@ticker","data":{"e":"24hrTicker","E":1704067203000,"s":"BTCUSDT","p":"2000.00",'
    '"P":"5.000","o":"40000.00","c":"42000.00","h":"42500.00","l":"39500.00","v":"1000.50","q":"41020500.00",'
    '"Q":"0.50","b":"41999.75","B":"1.00","a":"42000.25","A":"2.00","O":1703980803000,"C":1704067203000,'
    '"L":777,"n":250000}}'
)
DEPTH_FRAME = (
    '{"stream":"solusdt@depth","data":{"e":"depthUpdate","E":1704067202000,"s":"SOLUSDT","U":100,"u":107,'
    '"b":[["101.50","12.00"],["101.25","3.00"]],"a":[["101.50","0.00"],["101.75","8.00"]]}}'
)
BOOK_FRAME = (
    '{"stream":"btcusdt@bookTicker","data":{"u":9001,"s":"BTCUSDT","b":"42000.25","B":"1.50",'
    '"a":"42000.75","A":"2.00"}}'
)
KLINE_FRAME = (
    '{"stream":"bnbusdt@kline_1m","data":{"e":"kline","E":1704067230000,"s":"BNBUSDT","k":{"t":1704067200000,'
    '"T":1704067259999,"s":"BNBUSDT","i":"1m","L":607,"o":"100.00","c":"125.00","h":"130.00","l":"95.00",'
    '"v":"10.00","n":7,"x":false,"q":"1100.00","V":"4.00","Q":"440.00"}}}'
)

UTC = dt.timezone.utc


def _one(spark, frame, feed):
    rows = normalize.normalize(frames_df(spark, [frame]), feed).collect()
    assert len(rows) == 1
    return list(rows[0])


def test_golden_rows_of_the_five_feeds(spark):
    assert _one(spark, TRADE_FRAME, TRADE) == ["ETHUSDT", 2300.5, 0.25, 1704067201250, True]
    assert _one(spark, TICKER_FRAME, TICKER) == [
        "BTCUSDT", 40000.0, 42000.0, 42500.0, 39500.0, 5.0, 1000.5, 41020500.0, 41999.75, 42000.25, 250000,
        1704067203000,
    ]
    assert _one(spark, DEPTH_FRAME, DEPTH) == ["SOLUSDT", 1704067202000, 100, 107, 101.5, 12.0, 101.5, 0.0]
    assert _one(spark, BOOK_FRAME, BOOK_TICKER) == [9001, "BTCUSDT", 42000.25, 1.5, 42000.75, 2.0]
    assert _one(spark, KLINE_FRAME, KLINE) == [
        "BNBUSDT", 1704067230000, 1704067200000, 1704067259999, 100.0, 125.0, 130.0, 95.0, 10.0, 7, 440.0, False,
    ]


def test_envelope_fields(spark):
    values = [TRADE_FRAME, "ping", '{"stream":"a@b@trade","data":[1]}', "[1,2]", '{"stream":5}', '{"stream":"nochannel"}']
    rows = envelope.decode_envelope(frames_df(spark, values)).collect()
    got = [(r.is_json, r.stream, r.channel, r.stream_symbol, r.has_data, r.data_symbol) for r in rows]
    assert got == [
        (True, "ethusdt@trade", "trade", "ethusdt", True, "ETHUSDT"),
        (False, None, None, None, False, None),
        (True, "a@b@trade", "trade", "a@b", False, None),
        (False, None, None, None, False, None),
        (True, None, None, None, False, None),
        (True, "nochannel", None, None, False, None),
    ]


def test_validation_reasons_and_law(spark):
    # Made-up dirty frames for the test: cut-off text, missing data, unknown channel, bad fields.
    values = [
        TRADE_FRAME,
        TRADE_FRAME[:40],
        '{"result":null,"id":1}',
        '{"stream":"btcusdt@aggTrade","data":{"s":"BTCUSDT"}}',
        TRADE_FRAME.replace('"2300.50000000"', '"abc"'),
        TRADE_FRAME.replace('"p":"2300.50000000"', '"p":null'),
        TRADE_FRAME.replace('"T":1704067201250', '"T":null'),
        DEPTH_FRAME.replace('"a":[["101.50","0.00"],["101.75","8.00"]]', '"a":[]'),
        DEPTH_FRAME,
        BOOK_FRAME.replace('"s":"BTCUSDT",', ""),
        KLINE_FRAME.replace('"o":"100.00"', '"o":"0.00000000"'),
    ]
    frames = frames_df(spark, values)
    good = validate.drop_bad_frames(frames).collect()
    bad = validate.rejected_frames(frames).collect()
    assert len(good) + len(bad) == len(values)
    assert [r.value for r in good] == [values[0], values[8], values[10]]
    reasons = [(r.reason, r.field) for r in bad]
    assert reasons == [
        ("not_json", None),
        ("no_data", None),
        ("unknown_channel", None),
        ("missing_field", "price"),
        ("missing_field", "price"),
        ("missing_field", "trade_time"),
        ("missing_field", "best_ask_price"),
        ("missing_field", "symbol"),
    ]


def test_capture_window_boundaries(spark):
    def at(*a):
        return dt.datetime(*a, tzinfo=UTC)

    values = [TRADE_FRAME] * 4 + ['{"data":{"E":1704067201000}}', '{"data":{"E":"1704067201000"}}']
    times = [at(2024, 1, 1, 0, 9, 59, 999000), at(2024, 1, 1, 0, 10), at(2024, 1, 1, 23, 59, 59, 998000),
             at(2024, 1, 2, 0, 0), None, None]
    kept = filters.capture_window(frames_df(spark, values, times)).collect()
    assert [(r.received_at is None, r.value) for r in kept] == [
        (False, TRADE_FRAME), (False, TRADE_FRAME), (True, values[4])
    ]


def test_select_subscription_ignores_case_and_repeats(spark):
    watch = spark.createDataFrame(
        [(" BTCUSDT ", "Trade", True, None), ("btcusdt", "trade", True, "twice"), ("ETHUSDT", "trade", None, None),
         ("ＢＴＣUSDT", "trade", True, "full width"), ("", "trade", True, None)],
        "symbol string, channel string, active boolean, note string",
    )
    frames = frames_df(spark, [TRADE_FRAME.replace("ethusdt", "btcusdt"), TRADE_FRAME, "ping"])
    kept = filters.select_subscription(frames, watch).collect()
    assert len(kept) == 1 and "btcusdt@trade" in kept[0].value


def test_encode_then_decode_gives_the_record_back(spark):
    from marketstream.operators.records import decode_feed

    frames = frames_df(spark, [TRADE_FRAME, TICKER_FRAME, DEPTH_FRAME, BOOK_FRAME, KLINE_FRAME])
    checked = validate.with_validation(frames).where(F.col("reason").isNull())
    encoded = encode_records(checked).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long"))
    for feed in (TRADE, TICKER, DEPTH, BOOK_TICKER, KLINE):
        back = [list(r) for r in decode_feed(encoded, feed).collect()]
        assert back == [list(r) for r in normalize.normalize(frames, feed).collect()]


def test_first_level_keeps_listed_order_and_zero_qty(spark):
    frames = frames_df(spark, [DEPTH_FRAME, DEPTH_FRAME.replace('"b":[["101.50","12.00"],["101.25","3.00"]]', '"b":[]')])
    rows = normalize.first_level(frames).collect()
    assert tuple(rows[0]) == ("SOLUSDT", 107, 101.5, 12.0, 101.5, 0.0, 2, 2)
    assert tuple(rows[1]) == ("SOLUSDT", 107, None, None, 101.5, 0.0, 0, 2)


def test_cast_numeric_texts(spark):
    frames = frames_df(spark, [TRADE_FRAME, TRADE_FRAME.replace('"2300.50000000"', '2300.5').replace('"0.25000000"', '""')])
    rows = normalize.cast_numeric(frames).collect()
    assert tuple(rows[0]) == ("2300.50000000", "0.25000000", 2300.5, 0.25)
    assert tuple(rows[1]) == ("2300.5", "", 2300.5, None)


def test_golden_rows_hold_in_single_precision(spark):
    # The golden values are exact in binary, so both numeric modes give them.
    for frame, feed in ((TRADE_FRAME, TRADE), (TICKER_FRAME, TICKER), (DEPTH_FRAME, DEPTH), (BOOK_FRAME, BOOK_TICKER), (KLINE_FRAME, KLINE)):
        single = normalize.normalize(frames_df(spark, [frame]), feed, numeric="float")
        double = normalize.normalize(frames_df(spark, [frame]), feed)
        assert [list(r) for r in single.collect()] == [list(r) for r in double.collect()]
        assert all(t != "double" for _, t in single.dtypes)
