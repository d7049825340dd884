"""Packing of tokenized documents into sequences of fixed capacity.

How documents are packed depends on their lengths alone, so the plan is made from
the count of each length, which never holds more rows than a sequence has tokens.
Documents then find their places by their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.llm.text import text_chunks
from marketstream.llm.tokens import default_ranks, encoder


class Places(NamedTuple):
    """``n`` pieces of one length, by rank: ``each`` in a sequence, one behind the other from ``offset`` on."""

    length: int
    first_rank: int
    n: int
    first_sequence: int
    each: int
    offset: int


def pack_documents(docs: DataFrame, ranks: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null text is an empty one.  Only a
    longer document is cut, into pieces of ``capacity`` tokens, of which the first may be
    shorter.  ``ranks`` is the vocabulary's rank file, readable on every executor.
    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids before it),
    ``length``, ``ids`` (32-bit little-endian), ``sequence_id`` and ``offset``.  Sequences
    have no gaps.  Repeated rows are packed each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = saved(
        docs.mapInArrow(
            _pieces(ranks or default_ranks(), capacity, end_id),
            f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long",
        ),
        "token-pieces",
    )
    counts = saved(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        best_fit(lengths, capacity), "length long, first_rank long, n long, first_sequence long, each long, first_offset long"
    )
    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(sized(before), ["length", "part"]).withColumn("rank", rank)
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first_rank and rank < first_rank + n")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids",
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def best_fit(lengths: dict[int, int], capacity: int) -> list[Places]:
    """Where pieces go, given how many there are of each length.

    At most two pieces above a third of the capacity fit a sequence: each, from the
    longest on, is matched with the longest that fits beside it.  The others, from the
    longest on, fill the smallest gap that takes them; sequences are opened only when no
    gap does.
    """
    left, ranks, made, sequences = dict(lengths), defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: first sequence and number of sequences
    sizes: list[int] = []

    def place(length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        made.append(Places(length, ranks[length], bins * each, sequence, each, offset))
        ranks[length] += bins * each
        left[length] -= bins * each

    def leave(gap: int, sequence: int, bins: int) -> None:
        if gap and bins:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((sequence, bins))

    large = sorted(x for x in left if 3 * x > capacity)
    for a in reversed(large):
        while left[a]:
            fits = bisect_left(large, min(a, capacity - a) + 1) - 1
            while fits >= 0 and (not left[large[fits]] or large[fits] == a and left[a] < 2):
                fits -= 1
            b = large[fits] if fits >= 0 else 0
            bins = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            if a == b:
                place(a, bins, 2, sequences, 0)
            else:
                place(a, bins, 1, sequences, 0)
                if b:
                    place(b, bins, 1, sequences, a)
            leave(capacity - a - b, sequences, bins)
            sequences += bins
    for a in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[a]:
            at = bisect_left(sizes, a)
            if at == len(sizes):  # no gap takes it
                bins = max(1, left[a] // (capacity // a))
                leave(capacity, sequences, bins)
                sequences += bins
                continue
            gap = sizes[at]
            sequence, bins = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            each = min(gap // a, left[a])
            used = min(bins, left[a] // each)
            place(a, used, each, sequence, capacity - gap)
            leave(gap - each * a, sequence, used)
            leave(gap, sequence + used, bins - used)
    return made


def _pieces(ranks: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in text_chunks(batch):
                ids, first = encoder(ranks).encode(rows.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                size = np.diff(first)
                times = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), times)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(times) - times, times)
                end = size[doc] - (times[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                length = end - start
                order = np.argsort(length, kind="stable")
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order]) + counts[length[order]]
                counts += np.bincount(length, minlength=capacity + 1)
                places = np.append(first[doc] + start, len(ids)).astype(np.int32) * 4
                held = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held, pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    return cut
