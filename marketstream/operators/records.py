"""Wire records: the flat UTF-8 JSON messages of the five feed topics.

Decoding follows the feed's fixed schema with ``from_json`` in permissive
mode: a field that is missing, JSON null or of the wrong kind (a number sent
as a string, a fraction for an integer, ``num_trades`` beyond 32 bits) is null
while the other fields are kept; a value that is not a JSON object gives a row
of nulls.  Field names match exactly and extra members are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketstream.feeds import FEEDS, Feed, record_fields
from marketstream.functions.json import is_single_value
from marketstream.operators.once import with_columns_once

POSITION_COLUMNS = ["topic", "partition", "offset"]


def _record_schema() -> StructType:
    return StructType([StructField(n, t, True) for n, t in record_fields()])


# First characters with which a JSON number, object or array is spelled.
_NON_STRING_START = ["-", "{", "["] + [str(d) for d in range(10)]


def _strict_text(parsed: Column, text: Column, name: str) -> Column:
    """A text field that is null unless the record sent it as a JSON string.

    The permissive reader gives a number, boolean, object or array as its JSON
    spelling.  Text that cannot be such a spelling is taken as it is; the rare
    text that could be one is checked against the record parsed as a variant.
    """
    ambiguous = F.substring(parsed, 1, 1).isin(*_NON_STRING_START) | parsed.isin("true", "false")
    node = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    checked = F.when(F.to_json(node).startswith('"'), F.try_variant_get(node, "$", "string"))
    return F.when(parsed.isNull() | ~ambiguous, parsed).otherwise(checked)


def with_record(records: DataFrame, schema: StructType) -> DataFrame:
    """``records`` with their UTF-8 JSON ``value`` decoded, field by field, as the struct ``_record``.

    Text fields must be JSON strings; numbers must be JSON numbers (integers
    within range for integer fields); booleans must be JSON booleans.
    """
    text = F.col("value").cast("string")
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    parsed = with_columns_once(records, {"_json": F.from_json(text, schema, options), "_single": is_single_value(text)})
    fields = []
    for f in schema:
        c = F.col("_json")[f.name]
        if isinstance(f.dataType, StringType):
            c = _strict_text(c, text, f.name)
        fields.append(c.alias(f.name))
    return parsed.withColumn("_record", F.when(F.col("_json").isNotNull() & F.col("_single"), F.struct(*fields)))


def decode_records(records: DataFrame) -> DataFrame:
    """Every topic record decoded by its topic's field list into the shared record layout.

    One JSON parse per record; fields outside the topic's list are null.
    """
    records = with_record(records, _record_schema())
    rec = F.col("_record")
    cols = []
    for name, _ in record_fields():
        topics = [f.topic for f in FEEDS if name in f.columns]
        cols.append(F.when(F.col("topic").isin(*topics), rec[name]).alias(name))
    return records.select(*POSITION_COLUMNS, *cols)


def numeric_columns(feed: Feed, columns: list[Column], numeric: str = "double") -> list[Column]:
    """Feed columns with prices and quantities as ``double`` (default) or 32-bit ``float``.

    ``float`` reproduces single-precision feed types, where for example
    87012.44 - 87012.43 is 0.0078125 rather than 0.01.
    """
    if numeric == "double":
        return columns
    if numeric != "float":
        raise ValueError(f"numeric must be 'double' or 'float', not {numeric!r}")
    kinds = {f.name: f.wire_kind for f in feed.fields}
    return [c.cast("float").alias(n) if kinds[n] == "double" else c for n, c in zip(feed.columns, columns)]


def decode_feed(records: DataFrame, feed: Feed, keep: list[str] | None = None, numeric: str = "double") -> DataFrame:
    """Records of ``feed``'s topic decoded into the feed's columns, in the feed's order.

    ``keep`` names extra input columns (such as the record position) to carry
    along; ``numeric`` picks double or single precision for prices and sizes.
    """
    own = with_record(records.where(F.col("topic") == feed.topic), feed.wire_schema())
    extra = [F.col(c) for c in (keep or [])]
    cols = numeric_columns(feed, [F.col("_record")[name].alias(name) for name in feed.columns], numeric)
    return own.select(*extra, *cols)


def encode_record(feed: Feed) -> Column:
    """UTF-8 JSON bytes of the feed's record columns: long names, column order, nulls as null."""
    return F.to_json(F.struct(*[F.col(c) for c in feed.columns]), {"ignoreNullFields": "false"}).cast("binary")


def frame_records() -> tuple[Column, Column]:
    """Topic and UTF-8 JSON value of a validated frame's record, from the per-feed structs of ``validate.with_validation``."""
    from marketstream.operators.validate import record_struct_column

    topic = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for f in FEEDS:
        is_feed = F.col("channel") == f.channel
        topic = F.when(is_feed, F.lit(f.topic)).otherwise(topic)
        value = F.when(is_feed, F.to_json(F.col(record_struct_column(f)), {"ignoreNullFields": "false"})).otherwise(value)
    return topic, value.cast("binary")


def encode_records(good_frames: DataFrame) -> DataFrame:
    """``topic`` and UTF-8 JSON ``value`` for every good frame (see ``validate.with_validation``)."""
    topic, value = frame_records()
    return good_frames.select(topic.alias("topic"), value.alias("value"))
