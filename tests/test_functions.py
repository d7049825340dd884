from marketstream.functions.json import json_value, parse_frame
from marketstream.functions.market import candle_range, candle_return, spread, trade_value
from marketstream.functions.time import bucket_start, epoch_ms_to_iso, utc_day


def test_iso_text_is_utc_in_any_session_zone(spark):
    # The session zone is America/New_York: the text must still be UTC, also across DST changes.
    df = spark.createDataFrame(
        [(1704067201250,), (1710037800000,), (1730615400000,), (None,), (-62135596800000,), (253402300799999,),
         (253402300800000,), (-62135596800001,), (-1,)],
        "ms long",
    )
    got = [r[0] for r in df.select(epoch_ms_to_iso("ms")).collect()]
    assert got == [
        "2024-01-01T00:00:01.250Z",
        "2024-03-10T02:30:00.000Z",
        "2024-11-03T06:30:00.000Z",
        None,
        "0001-01-01T00:00:00.000Z",
        "9999-12-31T23:59:59.999Z",
        None,
        None,
        "1969-12-31T23:59:59.999Z",
    ]


def test_utc_day_and_buckets(spark):
    df = spark.createDataFrame([(1709251199999,), (1709251200000,), (-1,)], "ms long")
    rows = df.select(utc_day("ms"), bucket_start("ms", 3_600_000)).collect()
    assert [r[0] for r in rows] == ["2024-02-29", "2024-03-01", "1969-12-31"]
    assert [r[1] for r in rows] == [1709247600000, 1709251200000, -3600000]


def test_derived_market_columns(spark):
    df = spark.createDataFrame(
        [(10.5, 10.25, 2300.5, 0.25, 100.0, 125.0, 130.0, 95.0), (None, 1.0, None, 1.0, 0.0, 1.0, None, 1.0)],
        "bid double, ask double, p double, q double, o double, c double, h double, l double",
    )
    rows = df.select(
        spread("bid", "ask"), trade_value("p", "q"), candle_return("o", "c"), candle_range("h", "l")
    ).collect()
    assert tuple(rows[0]) == (-0.25, 575.125, 0.25, 35.0)
    assert tuple(rows[1]) == (None, None, None, None)


def test_json_kinds_are_strict(spark):
    text = (
        '{"d":"2300.50000000","n":5,"f":1.5,"b":true,"sb":"true","e":"","z":null,"big":3000000000,'
        '"abc":"abc","num_s":12,"s":"X","B":"upper"}'
    )
    df = spark.createDataFrame([(text,), ("not json",)], "value string")
    doc = parse_frame("value")
    cols = [
        json_value(doc, "$.d", "decimal"),
        json_value(doc, "$.n", "decimal"),
        json_value(doc, "$.d", "double"),
        json_value(doc, "$.n", "bigint"),
        json_value(doc, "$.f", "bigint"),
        json_value(doc, "$.b", "boolean"),
        json_value(doc, "$.sb", "boolean"),
        json_value(doc, "$.e", "decimal"),
        json_value(doc, "$.z", "decimal"),
        json_value(doc, "$.big", "int"),
        json_value(doc, "$.big", "bigint"),
        json_value(doc, "$.abc", "decimal"),
        json_value(doc, "$.num_s", "string"),
        json_value(doc, "$.s", "string"),
        json_value(doc, "$.b", "string"),
        json_value(doc, "$.missing", "string"),
        json_value(doc, "$.B", "string"),
    ]
    good, bad = df.select(*cols).collect()
    assert tuple(good) == (
        2300.5, 5.0, None, 5, None, True, None, None, None, None, 3000000000, None, None, "X", None, None, "upper"
    )
    assert all(v is None for v in bad)
