"""Definitions of the five market-data feeds.

One table drives every decoder, encoder and sink: for each feed it names the
socket channel, the topic its wire records go to, the index the enriched rows
are appended to, the flat record (column, raw path inside the frame, kind) and
the time column used for date partitioning.

Kinds describe how a raw JSON value becomes a column:

* ``string``  - a JSON string, taken as is
* ``bigint``  - a JSON integer
* ``int``     - a JSON integer within 32 bits
* ``boolean`` - a JSON boolean
* ``decimal`` - a decimal string or a JSON number, converted to double
* ``double``  - a JSON number (used by wire records, where strings are wrong)

Anything of another kind decodes to null in that column only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Spark type of each column kind; raw decimal strings become doubles.
KIND_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "decimal": DoubleType(),
    "double": DoubleType(),
}

# Trading pairs captured by default, as written in lower case in stream names.
DEFAULT_PAIRS = ("btcusdt", "ethusdt", "bnbusdt", "solusdt", "xrpusdt")


@dataclass(frozen=True)
class Field:
    name: str
    path: str  # JSON path inside the raw frame
    kind: str

    @property
    def wire_kind(self) -> str:
        """Kind in the wire record: numbers travel as JSON numbers there."""
        return "double" if self.kind == "decimal" else self.kind

    @property
    def spark_type(self) -> DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Feed:
    name: str  # short feed name, also the stored table name
    channel: str  # socket channel, the part of the stream name after '@'
    topic: str  # message-queue topic of its wire records
    index: str  # index its enriched rows are appended to
    fields: tuple[Field, ...]
    date_column: str | None  # epoch-ms column that dates a record; None uses the record timestamp

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def wire_schema(self) -> StructType:
        return StructType([StructField(f.name, f.spark_type, True) for f in self.fields])


def _fields(*spec: tuple[str, str, str]) -> tuple[Field, ...]:
    return tuple(Field(n, p, k) for n, p, k in spec)


TRADE = Feed(
    "trade",
    "trade",
    "trade_automation",
    "trade_index",
    _fields(
        ("symbol", "$.data.s", "string"),
        ("price", "$.data.p", "decimal"),
        ("quantity", "$.data.q", "decimal"),
        ("trade_time", "$.data.T", "bigint"),
        ("buyer_is_maker", "$.data.m", "boolean"),
    ),
    "trade_time",
)

TICKER = Feed(
    "ticker",
    "ticker",
    "ticker_automation",
    "ticker_index",
    _fields(
        ("symbol", "$.data.s", "string"),
        ("open", "$.data.o", "decimal"),
        ("close", "$.data.c", "decimal"),
        ("high", "$.data.h", "decimal"),
        ("low", "$.data.l", "decimal"),
        ("price_change_percent", "$.data.P", "decimal"),
        ("volume", "$.data.v", "decimal"),
        ("quote_volume", "$.data.q", "decimal"),
        ("best_bid_price", "$.data.b", "decimal"),
        ("best_ask_price", "$.data.a", "decimal"),
        ("num_trades", "$.data.n", "int"),
        ("event_time", "$.data.E", "bigint"),
    ),
    "event_time",
)

DEPTH = Feed(
    "depth",
    "depth",
    "depth_automation",
    "depth_index",
    _fields(
        ("symbol", "$.data.s", "string"),
        ("event_time", "$.data.E", "bigint"),
        ("first_update_id", "$.data.U", "bigint"),
        ("last_update_id", "$.data.u", "bigint"),
        ("best_bid_price", "$.data.b[0][0]", "decimal"),
        ("best_bid_qty", "$.data.b[0][1]", "decimal"),
        ("best_ask_price", "$.data.a[0][0]", "decimal"),
        ("best_ask_qty", "$.data.a[0][1]", "decimal"),
    ),
    "event_time",
)

BOOK_TICKER = Feed(
    "book_ticker",
    "bookTicker",
    "bookTicker_automation",
    "bookticker_index",
    _fields(
        ("update_id", "$.data.u", "bigint"),
        ("symbol", "$.data.s", "string"),
        ("best_bid_price", "$.data.b", "decimal"),
        ("best_bid_qty", "$.data.B", "decimal"),
        ("best_ask_price", "$.data.a", "decimal"),
        ("best_ask_qty", "$.data.A", "decimal"),
    ),
    None,
)

KLINE = Feed(
    "kline",
    "kline_1m",
    "kline1m_automation",
    "kline1m_index",
    _fields(
        ("symbol", "$.data.s", "string"),
        ("event_time", "$.data.E", "bigint"),
        ("start_time", "$.data.k.t", "bigint"),
        ("close_time", "$.data.k.T", "bigint"),
        ("open", "$.data.k.o", "decimal"),
        ("close", "$.data.k.c", "decimal"),
        ("high", "$.data.k.h", "decimal"),
        ("low", "$.data.k.l", "decimal"),
        ("volume", "$.data.k.v", "decimal"),
        ("num_trades", "$.data.k.n", "int"),
        ("taker_buy_quote_volume", "$.data.k.Q", "decimal"),
        ("is_closed", "$.data.k.x", "boolean"),
    ),
    "start_time",
)

FEEDS: tuple[Feed, ...] = (TRADE, TICKER, DEPTH, BOOK_TICKER, KLINE)


def feed_by_name(name: str) -> Feed:
    for f in FEEDS:
        if f.name == name:
            return f
    raise KeyError(name)


def feed_by_channel(channel: str) -> Feed:
    for f in FEEDS:
        if f.channel == channel:
            return f
    raise KeyError(channel)


def feed_by_topic(topic: str) -> Feed:
    for f in FEEDS:
        if f.topic == topic:
            return f
    raise KeyError(topic)


def record_fields() -> list[tuple[str, DataType]]:
    """Every wire field of every feed once, in the column order of the shared decoded record layout."""
    order = [
        "symbol", "price", "quantity", "trade_time", "buyer_is_maker", "open", "close", "high",
        "low", "price_change_percent", "volume", "quote_volume", "best_bid_price",
        "best_ask_price", "best_bid_qty", "best_ask_qty", "num_trades", "event_time",
        "first_update_id", "last_update_id", "update_id", "start_time", "close_time",
        "taker_buy_quote_volume", "is_closed",
    ]
    types: dict[str, DataType] = {}
    for feed in FEEDS:
        for f in feed.fields:
            types.setdefault(f.name, KIND_TYPES[f.wire_kind])
    assert set(order) == set(types), "record layout must list every wire field"
    return [(n, types[n]) for n in order]
