"""Removal of long passages that an earlier document has too.

Repeats are found level by level.  Short windows (half the passage length) are
compared first, at places picked by content: inside every passage-long window
the short window with the smallest hash stands for it, so equal passages pick
equal short windows.  A repeated short window is extended to the run of all windows
of twice its length that it stands for.  Runs that are equal as a whole are settled by
one row each, whatever the number of their copies; only of runs that differ are the
windows themselves compared, for one document of each run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.llm.text import WHITE_SPACE, Words, find_words, mix, spans_hash, text_chunks, windows

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a ``length``-word window that also starts in a document of smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words joined by one
    space), ``n_words`` and ``n_removed``.  Windows are judged on the input, not on what
    is left.  A null or empty text has no words and gives an empty text.  Rows of one
    ``doc_id`` never remove words from each other.  A row without ``doc_id`` is compared
    with nothing and keeps its words.  Ids may be of any type that has an order.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where("doc_id is not null")
    runs = saved(known.mapInArrow(_run_hashes(length), f"doc_id {kind}, short array<long>, run array<long>"), "passage-runs")
    each = runs.select("doc_id", F.inline(F.arrays_zip("short", "run")))
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    short = each.groupBy("short").agg(*ends, (F.min("run") < F.max("run")).alias("differ")).where("first < last")
    short = saved(short.select("short", "first", "differ"), "repeated-short-windows")
    found = saved(each.join(sized(short), "short").select("doc_id", "run", "first", "differ"), "repeated-runs")
    one_of_each = saved(found.where("differ").groupBy("run").agg(F.min("doc_id").alias("first")), "different-runs")

    extended = one_of_each.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("run").alias("run"))
    extended = saved(extended, "extended-runs")
    of_run = known.join(sized(extended, F.size("run") + 1), "doc_id").mapInArrow(_window_hashes(length), f"doc_id {kind}, windows array<long>")
    window = saved(of_run, "long-windows").select("doc_id", F.explode("windows").alias("hash"))
    again = saved(window.groupBy("hash").agg(*ends).where("first < last").select("hash", "first"), "repeated-long-windows")

    covered = found.where("not differ and doc_id > first").select("doc_id", F.col("run").alias("hash"))
    covered = covered.unionAll(found.where("differ").select("doc_id", "run").join(sized(one_of_each), "run").where("doc_id > first").select("doc_id", "run"))
    covered = covered.unionAll(window.join(sized(again), "hash").where("doc_id > first").select("doc_id", "hash"))
    covered = saved(covered.groupBy("doc_id").agg(F.collect_set("hash").alias("covered")), "repeated-passages")
    return docs.join(sized(covered, F.size("covered") + 1), "doc_id", "left").mapInArrow(
        _kept_words(length), f"doc_id {kind}, text string, n_words long, n_removed long"
    )


class Runs(NamedTuple):
    """Runs of neighbouring windows that one short window stands for.

    Window ``i`` begins at word ``start[i]``; run ``k`` has windows ``begins[k]`` to ``begins[k + 1]``
    of text ``text[k]``.
    """

    start: np.ndarray
    hash: np.ndarray
    begins: np.ndarray
    text: np.ndarray
    short: np.ndarray
    whole: np.ndarray


def _runs(words: Words, length: int) -> Runs:
    half = (length + 1) // 2
    _, at, short = windows(words, half)
    least = np.full(len(words.hash) + length, np.iinfo(np.uint64).max)
    least[at] = short
    need, width = length - half + 1, 1
    while width < need:  # the smallest of ever more neighbours
        step = min(width, need - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    first, start, hashes = windows(words, length)
    stands = least[start]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins = np.flatnonzero(np.r_[True, (stands[1:] != stands[:-1]) | (text[1:] != text[:-1])]) if len(start) else np.empty(0, np.int64)
    ends = np.append(begins, len(start))
    return Runs(start, hashes, ends, text[begins], stands[begins], spans_hash(hashes, ends[:-1], ends[1:]))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _held(lists: pa.Array, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the list of each hash's text holds it."""
    lists = lists.fill_null([])
    owner = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
    own = lambda row, value: mix(value + mix(row.astype(np.uint64)))
    return np.isin(own(text, hashes), own(owner, lists.flatten().to_numpy().view(np.uint64)))


def _run_hashes(length: int) -> Callable[[Batches], Batches]:
    def read(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                runs = _runs(find_words(rows.column("text"), WHITE_SPACE), length)
                first = np.searchsorted(runs.text, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _lists(runs.short, first), _lists(runs.whole, first)], ["doc_id", "short", "run"])

    return read


def _window_hashes(length: int) -> Callable[[Batches], Batches]:
    """The windows of the runs that each row names."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                runs = _runs(find_words(rows.column("text"), WHITE_SPACE), length)
                size = np.diff(runs.begins)
                named = np.repeat(_held(rows.column("run"), runs.text, runs.whole), size)
                first = np.searchsorted(np.repeat(runs.text, size)[named], np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _lists(runs.hash[named], first)], ["doc_id", "windows"])

    return read


def _kept_words(length: int) -> Callable[[Batches], Batches]:
    """The texts without the words of covered runs and windows."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                words = find_words(rows.column("text"), WHITE_SPACE)
                runs = _runs(words, length)
                size = np.diff(runs.begins)
                gone = np.repeat(_held(rows.column("covered"), runs.text, runs.whole), size)
                gone |= _held(rows.column("covered"), np.repeat(runs.text, size), runs.hash)
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, runs.start[gone], 1)
                np.add.at(change, runs.start[gone] + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                total = np.concatenate([[0], np.cumsum(kept)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), _joined(words, kept, total), pa.array(np.diff(words.first)), pa.array(np.diff(words.first) - np.diff(total))],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return cut


def _joined(words: Words, kept: np.ndarray, total: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space; ``total``: kept words before each text."""
    start, end = words.start[kept], words.end[kept]
    last = np.zeros(len(start), bool)
    last[total[1:][np.diff(total) > 0] - 1] = True
    size = end - start + ~last  # a word that isn't the last has a separator behind it
    data = words.data.copy()
    data[end[~last]] = 0x20
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[start + size] -= 1
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(size)])[total]
    return pa.StringArray.from_buffers(len(total) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))
