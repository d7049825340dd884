"""Words and word windows of whole Arrow text columns, as numpy arrays.

A word is a run of bytes outside a set of ASCII separators, so UTF-8 texts are
cut correctly without decoding them.  Words and windows are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Texts are worked on in chunks of about this many bytes.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of a text column in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            made.append(np.cumprod(table, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def spans_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span ``values[start:end]``; equal spans have equal hashes wherever they lie."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_chunks(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of its column ``text``, one row at least."""
    sizes = np.cumsum(np.diff(text_bytes(batch.column("text"))[1]))
    at = 0
    while at < batch.num_rows:
        limit = (sizes[at - 1] if at else 0) + size
        to = max(at + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Cut every text at the separators; ``lower`` first turns A to Z into a to z."""
    data, offsets = text_bytes(column)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, offsets), start, end, spans_hash(data.astype(np.uint64) + np.uint64(1), start, end), data)


def windows(words: Words, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words inside one text: (first[], starting word, hash).

    ``short`` also gives a text of fewer words, but not none, one window of all its words.
    """
    counts = np.diff(words.first)
    each = np.maximum(counts - length + 1, (counts > 0) if short else 0)
    first = np.concatenate([[0], np.cumsum(each)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], each)
    end = start + np.repeat(np.minimum(counts, length), each)
    return first, start, spans_hash(words.hash, start, end)
