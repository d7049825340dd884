"""Validation and normalization of the odd frames against a plain-Python reading of the rules."""

import json
import math
import os

from marketstream.feeds import FEEDS
from marketstream.operators import normalize, validate
from marketstream.session import load_table

CHANNELS = {f.channel: f for f in FEEDS}


def _strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(text):
    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(text, object_pairs_hook=_strict_pairs, parse_constant=no_constants)
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def _at(doc, path):
    node = doc
    body = path[2:]
    name, *idx = body.split("[")
    for seg in name.split("."):
        if not isinstance(node, dict) or seg not in node:
            return None
        node = node[seg]
    for i in idx:
        k = int(i.rstrip("]"))
        if not isinstance(node, list) or k >= len(node):
            return None
        node = node[k]
    return node


def _value(node, kind):
    if kind == "string":
        return node if isinstance(node, str) else None
    if kind in ("bigint", "int"):
        if type(node) is not int:
            return None
        if kind == "int" and not -(2**31) <= node < 2**31:
            return None
        return node
    if kind == "boolean":
        return node if isinstance(node, bool) else None
    if kind == "decimal":
        if isinstance(node, bool) or node is None:
            return None
        if isinstance(node, (int, float)):
            return float(node)
        if isinstance(node, str):
            try:
                return float(node.strip())
            except ValueError:
                return None
    return None


def _expected(value):
    doc = _parse(value)
    if doc is None:
        return "not_json", None, None, None
    stream = doc.get("stream") if isinstance(doc.get("stream"), str) else None
    channel = stream.rsplit("@", 1)[1] if stream is not None and "@" in stream else None
    if not isinstance(doc.get("data"), dict):
        return "no_data", None, channel, None
    if channel not in CHANNELS:
        return "unknown_channel", None, channel, None
    feed = CHANNELS[channel]
    record = [_value(_at(doc, f.path), f.kind) for f in feed.fields]
    for f, v in zip(feed.fields, record):
        if v is None:
            return "missing_field", f.name, channel, record
    return None, None, channel, record


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_odd_frames_validate_like_the_rules(spark):
    frames = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ws_frames")
    checked = validate.with_validation(frames).select("value", "reason", "field", "channel").collect()
    assert checked, "odd frames are empty"
    for row in checked:
        reason, field, channel, _ = _expected(row.value)
        assert (row.reason, row.field) == (reason, field), row.value[:200]


def test_odd_frames_normalize_like_the_rules(spark):
    frames = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ws_frames")
    values = [r.value for r in frames.select("value").collect()]
    for feed in FEEDS:
        expect = []
        for v in values:
            reason, _, channel, record = _expected(v)
            doc = _parse(v)
            if doc is None or channel != feed.channel:
                continue
            expect.append([_value(_at(doc, f.path), f.kind) for f in feed.fields])
        got = [list(r) for r in normalize.normalize(frames, feed).collect()]
        assert len(got) == len(expect), feed.name
        def key(r):
            return [(x is None, str(x)) for x in r]

        for g, e in zip(sorted(got, key=key), sorted(expect, key=key)):
            assert all(_same(a, b) for a, b in zip(g, e)), (feed.name, g, e)
