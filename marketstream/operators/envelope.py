"""Envelope of a raw socket frame: ``{"stream": "<symbol>@<channel>", "data": {...}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.functions.json import first_value, is_object, is_single, json_value, parse_with_end
from marketstream.operators.once import with_columns_once

ENVELOPE_COLUMNS = ["is_json", "stream", "channel", "stream_symbol", "has_data", "data_symbol"]


def envelope_columns(value: Column, doc: Column, single: Column) -> dict[str, Column]:
    """Envelope fields of one frame, given its text, its first JSON value and whether that is all of it.

    ``is_json`` is true only for one JSON object (cut-off text, ``ping``, arrays
    and an object with text behind it are false); every other field is null then and ``has_data`` false.
    The channel is the part of the stream name after its last ``@``.
    """
    is_json = doc.isNotNull() & value.rlike(r"^\s*\{") & single
    stream = F.when(is_json, json_value(doc, "$.stream", "string"))
    has_at = F.instr(stream, "@") > 0
    channel = F.when(has_at, F.substring_index(stream, "@", -1))
    stream_symbol = F.when(has_at, F.regexp_extract(stream, r"^([\s\S]*)@", 1))
    has_data = F.coalesce(is_json & is_object(doc, "$.data"), F.lit(False))
    data_symbol = F.when(is_json, json_value(doc, "$.data.s", "string"))
    return {
        "is_json": F.coalesce(is_json, F.lit(False)),
        "stream": stream,
        "channel": channel,
        "stream_symbol": stream_symbol,
        "has_data": has_data,
        "data_symbol": data_symbol,
    }


def with_envelope(frames: DataFrame, doc_column: str = "_doc") -> DataFrame:
    """Frames with the parsed document (``doc_column``) and the envelope fields added."""
    parsed = with_columns_once(frames, {"_parsed": parse_with_end(F.col("value"))})
    parsed = with_columns_once(parsed, {doc_column: first_value(F.col("_parsed")), "_single": is_single(F.col("_parsed"))}).drop("_parsed")
    env = envelope_columns(F.col("value"), F.col(doc_column), F.col("_single"))
    return with_columns_once(parsed, env).drop("_single")


def decode_envelope(frames: DataFrame) -> DataFrame:
    """One row per frame, repeats kept: ``conn_id``, ``received_at`` and the envelope fields."""
    return with_envelope(frames).select("conn_id", "received_at", *ENVELOPE_COLUMNS)
