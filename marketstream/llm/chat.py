"""Chat conversations as training text, with the spans that count for the loss.

Turns are put together by columns: the lengths of all segments give their places in
one buffer, and headers and contents are copied there in bulk.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.text import text_bytes, text_chunks

START, AFTER_ROLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: A conversation of more turns or bytes than this is given in several parts.
PART_TURNS, PART_BYTES = 4096, 16 << 20

FORMATTED = "part long, n_turns long, text string, loss array<struct<start: int, length: int>>"
_SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32())])
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format conversations of rows ``conv_id``, ``turn``, ``role``, ``text``.

    A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
    Inside texts and roles a backslash is put between ``<`` and a following ``|`` or
    backslash, so they hold no control strings; ``unescape`` takes it out.  Returns
    ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss``: the spans, in bytes of
    ``text``, of what ``trained_role`` says.  A conversation is one row unless it is very
    long; its parts are in order of ``part``.

    Turns are in order of ``turn`` (null first), equal ones by role and text; repeated rows
    are turns of their own.  A null role or text is an empty one.  Other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.select("conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("block"), "turn", "role", "text")
    return (
        turns.repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .mapInArrow(lambda batches: _formatted(batches, trained_role), f"conv_id {kind}, {FORMATTED}")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from what their texts and loss spans say.

    Returns for each ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line break, text and
    line break of every turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    spans) and ``formatted_chars``.  Conversations are read as a stream, whatever their length.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return re.sub(r"<\\([\\|n])", lambda m: "\n" if m[1] == "n" else "<" + m[1], text)


def _escaped(column: pa.Array, line: bool = False) -> pa.Array:
    """Without control strings; ``line``: also without line breaks."""
    column = pc.replace_substring_regex(column.fill_null(""), r"<([\\|])", r"<\\\1")
    # "<\n" spelled with a backslash can't come from the step above.
    return pc.replace_substring(column, "\n", "<\\n") if line else column


def _formatted(batches: Iterator[pa.RecordBatch], trained_role: str) -> Iterator[pa.RecordBatch]:
    held, part, last = None, 0, None
    for batch in batches:
        for rows in text_chunks(batch):
            rows = rows if held is None else pa.concat_batches([held, rows])
            keys = list(zip(rows.column("conv_id").to_pylist(), rows.column("block").to_pylist()))
            upto = len(keys)
            while upto and keys[upto - 1] == keys[-1]:
                upto -= 1
            if upto == 0 and rows.nbytes > PART_BYTES:
                upto = len(keys)
            held = rows.slice(upto)
            if upto:
                out, part, last = _assembled(rows.slice(0, upto), keys[:upto], trained_role, part, last)
                yield out
    if held is not None and held.num_rows:
        keys = list(zip(held.column("conv_id").to_pylist(), held.column("block").to_pylist()))
        yield _assembled(held, keys, trained_role, part, last)[0]


def _assembled(rows: pa.RecordBatch, keys: list[tuple], trained_role: str, part: int, last: tuple | None) -> tuple[pa.RecordBatch, int, tuple]:
    """One text for each run of equal keys.  ``part`` counts those of the key ``last``."""
    n = rows.num_rows
    contents = [text_bytes(_escaped(rows.column("role"), line=True)), text_bytes(_escaped(rows.column("text")))]
    size = np.empty((n, 5), np.int64)
    size[:, 0], size[:, 2], size[:, 4] = len(START), len(AFTER_ROLE), len(END)
    size[:, 1], size[:, 3] = (np.diff(offsets) for _, offsets in contents)
    ends = np.cumsum(size).reshape(n, 5)
    place = ends - size
    out = np.empty(ends[-1, -1], np.uint8)
    for k, mark in ((0, START), (2, AFTER_ROLE), (4, END)):
        out[place[:, k, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for k, (data, offsets) in zip((1, 3), contents):
        out[np.arange(len(data)) + np.repeat(place[:, k] - offsets[:-1], size[:, k])] = data
    begins = np.array([i for i in range(n) if not i or keys[i] != keys[i - 1]])
    edges = np.append(place[begins, 0], len(out))
    trained = pc.fill_null(pc.equal(rows.column("role"), trained_role), False).to_numpy(zero_copy_only=False)
    conversation = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, n)))[trained]
    spans = pa.StructArray.from_arrays(
        [pa.array(place[trained, 3] - edges[conversation], pa.int32()), pa.array(size[trained, 3], pa.int32())], fields=list(_SPAN)
    )
    first = np.searchsorted(conversation, np.arange(len(begins) + 1))
    number = [part + 1 if i == 0 and keys[0] == last else 0 for i in range(len(begins))]
    batch = pa.RecordBatch.from_arrays(
        [
            rows.column("conv_id").take(pa.array(begins)),
            pa.array([(keys[i][1] << 32) + k for i, k in zip(begins, number)], pa.int64()),
            pa.array(np.diff(np.append(begins, n))),
            pa.StringArray.from_buffers(len(begins), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(out)),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans),
        ],
        ["conv_id", "part", "n_turns", "text", "loss"],
    )
    return batch, number[-1], keys[-1]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, n, chars, total, turns, loss = None, 0, 0, 0, None, None
    types = None
    for batch in batches:
        done, types = [], batch.schema.field("conv_id").type
        for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
            if turns is None or conv != current:
                if turns is not None:
                    done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), total))
                current, n, chars, total, turns, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, said in _TURN.findall(text):
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n += 1
            raw = text.encode()
            for span in spans:
                said = unescape(raw[span["start"] : span["start"] + span["length"]].decode())
                loss.update(said.encode())
                chars += len(said)
            total += len(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, types if not i else None) for i, c in enumerate(zip(*done))], names)
    if turns is not None:
        last = (current, n, turns.hexdigest(), chars, loss.hexdigest(), total)
        yield pa.RecordBatch.from_arrays([pa.array([x], types if not i else None) for i, x in enumerate(last)], names)
