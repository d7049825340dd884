"""Removal of training documents that repeat passages of evaluation sets.

Each shard of the training texts gets a suffix array, and every suffix of the
evaluation items is looked up in it by binary search.  Neighbouring hits join to
the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved
from marketstream.llm.text import NOT_ALPHANUMERIC, find_words, spans_hash, text_chunks, windows

#: Evaluation texts are searched for in blocks of about this many bytes, each by a step of its own.
BLOCK_BYTES = 8 << 20

MATCHES = "array<struct<item_id string, item_word int, doc_word int, length int>>"
_FLAG_BITS = 22

Batches = Iterator[pa.RecordBatch]


class Suffixes(NamedTuple):
    """The different windows of evaluation items, with the bounds that their words have in a suffix array.

    Window ``i`` begins at word ``place[k]`` of ``item[k]``, for each k from ``first[i]`` to ``first[i + 1]``;
    windows of the same items have the same number ``held``.
    """

    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    held: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    flags: np.ndarray
    ids: list[str | None]


def find_matches(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The longest verbatim matches of each document with the items of ``benchmark``.

    Words are runs of ASCII letters (case ignored), digits and characters outside ASCII.
    A match is a stretch of the document in which at every word but the last ones ``length`` words of an item
    begin, or a whole item of fewer words.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any match) and ``matches``, with the places where they begin counted in words.  Null and empty texts, of documents or of
    items, match nothing.  Only ``doc_id``, ``text`` and ``item_id`` are read.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for n, block in enumerate(_blocks(benchmark, length)):
        found = (saved(found, "matches") if n else found).mapInArrow(_matcher(block, length), found.schema)
    return found.select("doc_id", "n_words", _covered("matches").alias("n_hit"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs``, with all their columns, but for the documents that ``find_matches`` finds a match in."""
    for n, block in enumerate(_blocks(benchmark, length)):
        docs = (saved(docs, "clean-documents") if n else docs).mapInArrow(_remover(block, length), docs.schema)
    return docs


def _covered(matches: str) -> Column:
    """Words inside any of the matches; overlapping ones count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.length).alias("b"))))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(sum_: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span.b - F.greatest(span.a, sum_.upto))
        return F.struct((sum_.n + new).alias("n"), F.greatest(sum_.upto, span.b).alias("upto"))

    return F.aggregate(spans, none, add, lambda s: s.n.cast("long"))


def _blocks(benchmark: DataFrame, length: int) -> Iterator[Suffixes]:
    """The evaluation items in blocks of bounded size, ready for the search; one block at least.

    Only one is held at a time, if the search of each is done before the next is asked for.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    n = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for k in range(n):
        yield _suffixes(items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect(), length)


def _suffixes(items: list, length: int) -> Suffixes:
    words = find_words(pa.array([x.text for x in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
    first, start, _ = windows(words, length, short=True)
    item = np.repeat(np.arange(len(items)), np.diff(first))
    size = np.minimum(words.first[item + 1] - start, length)
    beginnings = _beginnings(words.hash, start, start + size, length)
    flags = np.zeros(1 << _FLAG_BITS, bool)
    if len(size) and size.min() == 1:
        flags[:] = True  # an item of one word: any word may begin a match
    else:
        inside = np.setdiff1d(np.arange(len(words.hash)), words.first[1:] - 1)
        flags[_pair_flag(words.hash, inside)] = True
    low, one, window = np.unique(_keys(beginnings, 0), return_index=True, return_inverse=True)
    high = _keys(beginnings[one], np.iinfo(np.uint64).max, size[one])
    # Each window's items, by the first place in each.
    _, own = np.unique(window * (len(items) + 1) + item, return_index=True)
    first = np.searchsorted(window[own], np.arange(len(low) + 1))
    held = np.unique(spans_hash(item[own].astype(np.uint64) + np.uint64(1), first[:-1], first[1:]), return_inverse=True)[1]
    return Suffixes(first, item[own], (start - words.first[item])[own], held, size[one], low, high, flags, [x.item_id for x in items])


def _pair_flag(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A small number for each word and the word behind it."""
    return ((hashes[at] * np.uint64(3) + hashes[at + 1]) >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)


def _beginnings(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words of each suffix, as a row of hashes; 0 behind its end."""
    at = start[:, None] + np.arange(length)
    return np.where(at < end[:, None], hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else np.zeros((0, length), np.uint64)


def _keys(rows: np.ndarray, fill: int, size: np.ndarray | None = None) -> np.ndarray:
    """Rows of hashes as byte strings, which sort as the rows do; ``fill`` stands behind ``size`` words."""
    if size is not None:
        rows = np.where(np.arange(rows.shape[1]) < size[:, None], rows, np.uint64(fill))
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * rows.shape[1]}").ravel()


def _search(column: pa.Array, tests: Suffixes, length: int) -> tuple[np.ndarray, ...]:
    """Longest matches in a column of texts: (text, item, its word, word, length), and each text's number of words.

    Only places whose next two words stand together in an item can begin a match, so
    the suffix array holds no others.
    """
    words = find_words(column, NOT_ALPHANUMERIC, lower=True)
    counts = np.diff(words.first)
    n = len(words.hash)
    if not n or not len(tests.size):
        return *(np.empty(0, np.int64),) * 5, counts
    least = int(tests.size.min())
    flagged = np.zeros(n + length, bool)
    flagged[: n - 1] = tests.flags[_pair_flag(words.hash, np.arange(n - 1))]
    if least == 1:
        flagged[:n] = True
    run = np.concatenate([[0], np.cumsum(flagged)])
    need = max(least - 1, 1)
    suffix = np.flatnonzero(run[need : need + n] - run[:n] == need)
    text = np.searchsorted(words.first, suffix, "right") - 1
    keys = _keys(_beginnings(words.hash, suffix, words.first[text + 1], length), 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    times = high - low
    window = np.repeat(np.arange(len(times)), times)
    hit = order[np.arange(times.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times)]
    # Neighbouring places of windows with the same items are joined first, and only then dealt to those items.
    text, word = text[hit], suffix[hit] - words.first[text[hit]]
    at, last = _joined(text, tests.held[window], word, word)
    text, word, upto, window, size = text[at], word[at], word[last], window[at], tests.size[window[at]]
    each = tests.first[window + 1] - tests.first[window]
    own = np.arange(each.sum()) + np.repeat(tests.first[window] - np.concatenate([[0], np.cumsum(each)[:-1]]), each)
    text, word, upto, size = (np.repeat(x, each) for x in (text, word, upto, size))
    item, place = tests.item[own], tests.place[own]
    at, last = _joined(text, item, word, upto)
    return text[at], item[at], place[at], word[at], upto[last] - word[at] + size[at], counts


def _joined(text: np.ndarray, kind: np.ndarray, start: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last rows of runs in which each place follows the one before, in order of text, kind and start."""
    by = np.lexsort((start, kind, text))
    text, kind, start, last = text[by], kind[by], start[by], last[by]
    begins = np.ones(len(by), bool)
    begins[1:] = (text[1:] != text[:-1]) | (kind[1:] != kind[:-1]) | (start[1:] != last[:-1] + 1)
    at = np.flatnonzero(begins)
    return by[at], by[np.append(at[1:], len(by)) - 1] if len(at) else by[at]


def _matcher(tests: Suffixes, length: int) -> Callable[[Batches], Batches]:
    def match(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                text, *found, counts = _search(rows.column("text"), tests, length)
                added = [[] for _ in range(rows.num_rows)]
                for t, item, place, word, size in zip(text.tolist(), *(x.tolist() for x in found)):
                    added[t].append({"item_id": tests.ids[item], "item_word": place, "doc_word": word, "length": size})
                before = rows.column("matches")
                if len(before.flatten()):
                    added = [a + b for a, b in zip(before.to_pylist(), added)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(counts), pa.array(added, before.type)], rows.schema.names)

    return match


def _remover(tests: Suffixes, length: int) -> Callable[[Batches], Batches]:
    def remove(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                clean = np.ones(rows.num_rows, bool)
                clean[_search(rows.column("text"), tests, length)[0]] = False
                yield rows.filter(pa.array(clean))

    return remove
