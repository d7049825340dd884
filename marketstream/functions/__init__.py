"""Column functions: JSON typing, UTC time text and the derived market columns."""

from marketstream.functions.json import json_value, parse_frame
from marketstream.functions.market import candle_range, candle_return, exact_decimal, spread, trade_value
from marketstream.functions.time import bucket_start, epoch_ms, epoch_ms_to_iso, utc_day

__all__ = [
    "bucket_start",
    "candle_range",
    "candle_return",
    "epoch_ms",
    "epoch_ms_to_iso",
    "exact_decimal",
    "json_value",
    "parse_frame",
    "spread",
    "trade_value",
    "utc_day",
]
