"""Projection of raw frames onto the flat record of each feed.

Each feed is one ``select`` of typed variant paths driven by the feed table in
``marketstream.feeds``: the frame is parsed once and every column is a path
lookup, so the plan has no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.feeds import DEPTH, TRADE, Feed
from marketstream.functions.json import array_length, decimal_number, json_text, json_value
from marketstream.operators.envelope import with_envelope
from marketstream.operators.once import with_columns_once

# How each kind is read by the JSON reader: integers and booleans must be JSON
# integers and booleans; decimals are read as text (a string or a number) and
# converted afterwards, so "abc", "" and null become null.
_READ_AS = {"decimal": "string", "bigint": "bigint", "int": "int", "boolean": "boolean", "string": "string"}


def _parse_path(path: str) -> tuple[list[str], int]:
    """Segments of ``$.a.b[0][1]`` as (["a", "b"], depth of indexing)."""
    body = path[2:]
    depth = body.count("[")
    name = body.split("[", 1)[0]
    return name.split("."), depth


def _raw_layout(feed: Feed) -> tuple[str, str, dict[str, tuple[list[str], list[int]]]]:
    """JSON schema of the feed's frames, the same schema with unique field names, and leaf locations.

    Keys that differ only in case (``b``/``B``) are distinct fields of the
    JSON reader; the second schema renames every field by position so each
    can be selected without ambiguity.
    """
    tree: dict = {}
    leaves: dict[str, tuple[list[str], list[int]]] = {}
    for f in feed.fields:
        if f.name == "symbol" or "[" in f.path:
            continue
        segments, depth = _parse_path(f.path)
        node = tree
        for seg in segments[:-1]:
            node = node.setdefault(seg, {})
        leaf_type = _READ_AS[f.kind]
        for _ in range(depth):
            leaf_type = f"array<{leaf_type}>"
        node.setdefault(segments[-1], leaf_type)
        indexes = [int(i.rstrip("]")) for i in f.path.split("[")[1:]]
        leaves[f.name] = (segments, indexes)

    renames: dict[tuple[str, ...], str] = {}

    def ddl(node: dict, prefix: tuple[str, ...], rename: bool) -> str:
        parts = []
        for i, (name, child) in enumerate(node.items()):
            out = f"{name}_{i}" if rename else name
            renames[prefix + (name,)] = out
            inner = ddl(child, prefix + (name,), rename) if isinstance(child, dict) else child
            parts.append(f"`{out}`: {inner}")
        return "struct<" + ", ".join(parts) + ">"

    original = ddl(tree, (), False)
    renamed = ddl(tree, (), True)
    located = {
        name: ([renames[tuple(segs[: i + 1])] for i in range(len(segs))], idx) for name, (segs, idx) in leaves.items()
    }
    return original, renamed, located


def raw_record(value: Column, feed: Feed) -> Column:
    """The feed's fields of a frame as one struct, parsed once (see ``record_columns``)."""
    original, renamed, _ = _raw_layout(feed)
    return F.from_json(value, original, {"mode": "PERMISSIVE"}).cast(renamed)


def record_columns(raw: Column, doc: Column, data_symbol: Column, feed: Feed) -> list[Column]:
    """The feed's flat record from its parsed struct (``raw_record``), in the feed's column order.

    ``symbol`` is ``data.s`` taken strictly as a JSON string from the frame's
    envelope, and book levels (``b[0][0]`` and the like) are read by variant
    path from ``doc``, so one odd entry further down a side does not blank the
    first one.  Missing members, JSON null and values of the wrong kind are
    null in that column only; a number too large for ``int`` is null.
    """
    _, _, located = _raw_layout(feed)
    cols = []
    for f in feed.fields:
        if f.name == "symbol":
            cols.append(data_symbol.alias("symbol"))
            continue
        if "[" in f.path:
            cols.append(json_value(doc, f.path, f.kind).alias(f.name))
            continue
        names, _ = located[f.name]
        c = raw
        for n in names:
            c = c[n]
        if f.kind == "decimal":
            c = decimal_number(c)
        cols.append(c.alias(f.name))
    return cols


def frames_of_channel(frames: DataFrame, channel: str) -> DataFrame:
    """Frames that are JSON objects whose stream names ``channel`` (exact case), with ``_doc``."""
    env = with_envelope(frames)
    return env.where(F.col("is_json") & (F.col("channel") == channel))


def normalize(frames: DataFrame, feed: Feed, numeric: str = "double") -> DataFrame:
    """One flat record per frame of the feed's channel, repeats kept.

    A missing key, a JSON null or a value of the wrong kind gives null in that
    column only; the frame is not dropped here (see ``validate``).  ``numeric``
    picks double or single precision for prices and sizes.
    """
    from marketstream.operators.records import numeric_columns

    env = frames_of_channel(frames, feed.channel)
    parsed = with_columns_once(env, {"_raw": raw_record(F.col("value"), feed)})
    cols = record_columns(F.col("_raw"), F.col("_doc"), F.col("data_symbol"), feed)
    return parsed.select(*numeric_columns(feed, cols, numeric))


def cast_numeric(frames: DataFrame) -> DataFrame:
    """Price and quantity of trade frames as numbers, next to their JSON text.

    A decimal string or a JSON number gives the nearest double; null, a missing
    key, an empty string or text such as ``abc`` gives null.
    """
    doc = F.col("_doc")
    return frames_of_channel(frames, TRADE.channel).select(
        json_text(doc, "$.data.p").alias("p_text"),
        json_text(doc, "$.data.q").alias("q_text"),
        json_value(doc, "$.data.p", "decimal").alias("price"),
        json_value(doc, "$.data.q", "decimal").alias("quantity"),
    )


def first_level(frames: DataFrame) -> DataFrame:
    """First listed level on each side of every depth update.

    Levels are taken as listed, not sorted, and a zero quantity is kept; an
    empty, missing or non-array side gives nulls for that side only.
    """
    doc = F.col("_doc")
    return frames_of_channel(frames, DEPTH.channel).select(
        json_value(doc, "$.data.s", "string").alias("symbol"),
        json_value(doc, "$.data.u", "bigint").alias("last_update_id"),
        json_value(doc, "$.data.b[0][0]", "decimal").alias("bid_price"),
        json_value(doc, "$.data.b[0][1]", "decimal").alias("bid_qty"),
        json_value(doc, "$.data.a[0][0]", "decimal").alias("ask_price"),
        json_value(doc, "$.data.a[0][1]", "decimal").alias("ask_qty"),
        array_length(doc, "$.data.b").alias("n_bid_levels"),
        array_length(doc, "$.data.a").alias("n_ask_levels"),
    )
