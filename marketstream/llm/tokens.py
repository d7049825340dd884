"""Token ids of whole Arrow text columns, by a byte-level BPE vocabulary.

Texts repeat their words, so the ids of words met before are copied from a table
of fixed size.  The vocabulary never joins bytes across a single space that
stands between two other characters, so texts may be cut there.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken

from marketstream.llm.text import WHITE_SPACE, spans_hash, text_bytes

#: How byte-level BPE splits a text before it joins bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
# Runs of white space too long for the pattern's look ahead.  All but the last character belong together,
# which is how the pattern takes a run at a text's end.
_LONG_RUN = re.compile(r"(?<![{0}])[{0}]{{4096,}}+(?!$)".format(r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
#: A process remembers up to this many words, of up to so many ids each.
REMEMBERED, LONGEST = 1 << 19, 8

_WHITE = np.zeros(256, bool)
_WHITE[list(WHITE_SPACE)] = True


def default_ranks() -> str:
    """The byte-level vocabulary of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def encoder(ranks: str, special: str = "<|endoftext|>") -> Encoder:
    """The encoder of a rank file; a process makes it once."""
    return Encoder(ranks, special)


class Encoder:
    """Encodes text columns.  The special token's string is encoded as that token, numbered behind the ranks."""

    def __init__(self, ranks: str, special: str) -> None:
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={special: len(table)})
        self._bytes = np.zeros(len(table) + 1, np.int64)
        self._bytes[list(table.values())] = [len(token) for token in table]
        self._special = special.encode()
        self._word = np.zeros(REMEMBERED, np.uint64)
        self._size = np.zeros(REMEMBERED, np.int64)
        self._ids = np.zeros((REMEMBERED, LONGEST), np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (with the end appended)."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        white = _WHITE[data]
        # No cut behind characters that may be wide white space, with which a space would join.
        wide = np.zeros(len(data) + 3, bool)
        wide[2:-1] = data == 0xC2
        wide[3:] |= (data >= 0xE1) & (data <= 0xE3)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & ~white[:-2] & ~white[2:] & ~wide[1 : len(data) - 1]
        filled = offsets[:-1] < offsets[1:]
        cut[offsets[1:][filled] - 1] = False  # a last space stays with its word
        cut[offsets[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        words = spans_hash(data.astype(np.uint64) + np.uint64(1), start, end)
        slot = (words & np.uint64(REMEMBERED - 1)).astype(np.int64)
        known = self._word[slot] == words
        size = self._size[slot]
        new_ids, size[~known] = self._words(data, start[~known], end[~known])
        ids = np.empty(size.sum(), np.uint32)
        copied = np.repeat(known, size)
        ids[copied] = self._ids[slot[known]][np.arange(LONGEST) < size[known][:, None]]
        ids[~copied] = new_ids
        ends = np.concatenate([[0], np.cumsum(size)])
        new = np.flatnonzero(~known & (size <= LONGEST))
        _, one = np.unique(slot[new], return_index=True)  # one word for each place in the table
        new = new[one]
        self._word[slot[new]], self._size[slot[new]] = words[new], size[new]
        at = np.minimum(ends[new][:, None] + np.arange(LONGEST), max(len(ids) - 1, 0))
        self._ids[slot[new]] = ids[at]
        return ids, ends[np.searchsorted(start, offsets)]

    def _words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each word; words that are a space and then no other are encoded as one text."""
        held = np.concatenate([[0], np.cumsum(_WHITE[data] | (data >= 0xE1) & (data <= 0xE3) | (data == 0xC2))])
        plain = (data[start] == 0x20) & (held[end] - held[start] == 1)
        raw = data.tobytes()
        text = b"".join([raw[a:b] for a, b in zip(start[plain].tolist(), end[plain].tolist())])
        if self._special in text:
            plain[:], text = False, b""
        ids = self._bpe.encode_to_numpy(text.decode(), disallowed_special=())
        rest = [self._text(raw[a:b].decode()) for a, b in zip(start[~plain].tolist(), end[~plain].tolist())]
        size = np.zeros(len(start), np.int64)
        size[plain] = np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum((end - start)[plain])) + 1, prepend=0)
        size[~plain] = [len(x) for x in rest]
        made = np.empty(size.sum(), np.uint32)
        together = np.repeat(plain, size)
        made[together], made[~together] = ids, [i for x in rest for i in x]
        return made, size

    def _text(self, text: str) -> list[int]:
        cuts = [0, *(run.end() - 1 for run in _LONG_RUN.finditer(text)), len(text)]
        return [i for a, b in zip(cuts, cuts[1:]) for i in self._bpe.encode(text[a:b], allowed_special="all")]
