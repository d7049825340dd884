"""Typed access to JSON text through Spark's variant type.

Frames are parsed once with ``try_parse_json`` (null for text that is not
JSON) and fields are read with variant paths.  Variant paths are
case-sensitive, so keys that differ only in case (``b``/``B``, ``u``/``U``,
``t``/``T``) stay apart without touching ``spark.sql.caseSensitive``.
A value of the wrong JSON kind gives null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def parse_frame(text: Column | str) -> Column:
    """Variant of a JSON text, or null when the text is not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


#: A number that no text is expected to hold; put behind a text, it is found there only if the text is one JSON value.
_BEHIND = 7_261_803_495


def parse_with_end(text: Column) -> Column:
    """Variant array of the JSON values in a text and a mark behind them, in one parse; null for other text.

    The JSON readers ignore what follows the first value.  ``is_single`` tells whether anything does.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_BEHIND}]")))


def first_value(parsed: Column) -> Column:
    """The first value of ``parse_with_end``."""
    return F.try_variant_get(parsed, "$[0]", "variant")


def is_single(parsed: Column) -> Column:
    """Whether the text given to ``parse_with_end`` is one JSON value and nothing else."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "bigint") == _BEHIND, F.lit(False))


def is_single_value(text: Column) -> Column:
    """False when more text follows the JSON value that ``text`` begins with.

    An object whose first closing brace is the text's last character needs no parse.
    """
    flat = F.instr(text, "}") == F.length(F.rtrim(text))
    return F.coalesce((flat & (F.instr(text, "}") > 0)) | is_single(parse_with_end(text)), F.lit(False))


def _is_number(kind_name: Column) -> Column:
    return kind_name.isin(*_NUMERIC_TYPES) | kind_name.startswith("DECIMAL")


def json_value(doc: Column, path: str, kind: str) -> Column:
    """Value at ``path`` of the variant ``doc`` as a typed column.

    ``kind`` is one of ``string``, ``bigint``, ``int``, ``boolean``,
    ``double`` (a JSON number) or ``decimal`` (a decimal string or a JSON
    number, read as the nearest double).  Missing members, JSON null and
    values of another kind give null; ``int`` is also null beyond 32 bits.
    """
    node = F.try_variant_get(doc, path, "variant")
    node_type = F.schema_of_variant(node)
    if kind == "string":
        ok = node_type == "STRING"
        target = "string"
    elif kind == "bigint":
        ok = node_type == "BIGINT"
        target = "bigint"
    elif kind == "int":
        ok = node_type == "BIGINT"
        target = "int"
    elif kind == "boolean":
        ok = node_type == "BOOLEAN"
        target = "boolean"
    elif kind == "double":
        ok = _is_number(node_type)
        target = "double"
    elif kind == "decimal":
        ok = _is_number(node_type) | (node_type == "STRING")
        target = "double"
    else:
        raise ValueError(f"unknown kind {kind!r}")
    value = F.try_variant_get(node, "$", target)
    if kind == "decimal":
        value = F.when(node_type == "STRING", decimal_number(F.try_variant_get(node, "$", "string"))).otherwise(value)
    return F.when(ok, value)


def decimal_number(text: Column) -> Column:
    """The decimal number that ``text`` spells; null for other text, also for names and suffixes that casts accept."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def json_text(doc: Column, path: str) -> Column:
    """The member at ``path`` as JSON text; strings come without quotes, JSON null gives null."""
    node = F.try_variant_get(doc, path, "variant")
    node_type = F.schema_of_variant(node)
    return F.when(node_type == "STRING", F.try_variant_get(node, "$", "string")).when(
        node_type != "VOID", F.to_json(node)
    )


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the member at ``path`` is a JSON object.

    Casting to an empty-ish struct reads no members, so this stays cheap even
    for order-book frames with hundreds of levels.
    """
    return F.try_variant_get(doc, path, "struct<_:variant>").isNotNull()


def array_length(doc: Column, path: str) -> Column:
    """Number of entries of the JSON array at ``path``; null when it is not an array."""
    return F.array_size(F.try_variant_get(doc, path, "array<variant>"))
