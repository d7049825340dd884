"""Repair of conversations whose turns got lost, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant in turns.  The
cheapest edits that lead there are found by aligning the turns with that pattern at each
length it can have, by the Wagner-Fischer method.  The cheapest alignment so far bounds how
far a further one may stray from the diagonal, and which lengths are worth a look.

Long conversations are cut into segments of bounded length.  A segment is aligned for every
state that the pattern can be in at its begin, and the cheapest way through all segments is chosen last.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized

#: A segment has at most so many turns.
SEGMENT = 24
SPACE = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The states of the pattern: at its begin, and behind each role, known by its initial.  The values are
#: the initials that may follow, and what it costs to end there by inserting turns.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
CLOSING = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
NAMES = {"u": "user", "a": "assistant"}

_TURNS = "array<struct<role: string, text: string>>"
_WAYS = "array<struct<begin: string, end: string, cost: int, audit: string>>"
SEGMENTS = f"part long, first_turn long, last_turn long, n_turns long, initials string, faults string, turns {_TURNS}, ways {_WAYS}"
REPAIRED = f"part long, first_turn long, last_turn long, n_turns long, initials string, faults string, cost long, audit string, repaired {_TURNS}"
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

Batches = Iterator[pa.RecordBatch]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of rows ``conv_id``, ``turn``, ``role``, ``text``.

    A turn without text is blank, one whose role and text came earlier in the conversation is a
    duplicate, and one that doesn't end in ``.``, ``!`` or ``?`` is truncated.  The first two
    must be deleted.  Edits are Keep (free), Rerole (2), Delete (3) and Insert of an empty
    turn (2); a truncated turn that stays adds 1.  Among equally cheap repairs the one whose ``audit``, the
    initials of all edits in order, comes first is taken.

    Returns a row for each segment of a conversation, in order of ``part``: ``faults`` and
    role ``initials`` of its turns, the range and number of turn numbers, ``cost``, ``audit`` and the
    ``repaired`` turns.  Turns are in order of ``turn`` (null first), equal ones by role and text; repeated rows
    are duplicates.  A null role or text is an empty one.  Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.xxhash64("role", "text"))
    often = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    often = saved(often.select("conv_id", "said", "first.turn"), "repeated-turns").alias("o")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    later = F.col("o.said").isNotNull() & ~F.col("r.turn").eqNullSafe(F.col("o.turn"))
    fault = F.when(last == "", "b").when(later, "d").when(~last.isin(*".!?"), "t").otherwise("-")
    marked = rows.alias("r").join(sized(often), F.expr("r.conv_id <=> o.conv_id and r.said = o.said"), "left")
    marked = marked.select("r.conv_id", F.coalesce(F.floor(F.col("r.turn") / SEGMENT), F.lit(-(1 << 31))).alias("block"), "r.turn", "role", "text", fault.alias("fault"))
    segments = (
        marked.repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )
    segments = saved(_by_rows(segments, _segments, SEGMENTS), "conversation-segments")
    chosen = segments.select("conv_id", "part", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    chosen = saved(_by_rows(chosen, _cheapest, "part long, begin string, cost long, audit string"), "conversation-audits")
    both = segments.drop("ways").alias("s").join(sized(chosen).alias("c"), F.expr("s.conv_id <=> c.conv_id and s.part = c.part"))
    return _by_rows(both.select("s.*", "c.begin", "c.cost", "c.audit"), _repaired, REPAIRED)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` gives.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring
    turns whose roles can't follow each other; ``repaired_sha256`` is of the repaired turns as
    ``role:text``, joined by line breaks.  Conversations are read as a stream, whatever their length.
    """
    return _by_rows(repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _summaries, SUMMARY)


class Way(NamedTuple):
    """The cheapest edits of a segment between two states of the pattern."""

    begin: str
    end: str
    cost: int
    audit: str


@lru_cache(1 << 16)
def ways(turns: str) -> list[Way]:
    """The cheapest ways through a segment, for each state before and behind it.

    ``turns`` has each turn's initial, as a capital if it is truncated, or ``-`` if it must be deleted.
    Turns are inserted only before others: those behind the last one belong to the next segment.
    """
    found = []
    for begin, heads in FOLLOWING.items():
        best: dict[str, Way] = {}
        for head in ["", *heads]:
            # A pattern of one role or more; the longest useful one has an inserted turn before each other.
            lengths = range(1, 2 * len(turns) + 2) if head else [0]
            for length in sorted(lengths, key=lambda m: abs(m - len(turns))):
                pattern = (head + ("ua" if head in "sa" else "au") * length)[:length]
                end = pattern[-1:] or begin
                limit = best[end].cost if end in best else math.inf
                if _stray(length - len(turns)) <= limit and (aligned := align(turns, pattern, limit)):
                    best[end] = min(best.get(end, Way(begin, end, *aligned)), Way(begin, end, *aligned), key=lambda w: (w.cost, w.audit))
        found += best.values()
    return found


def _stray(diagonal: int) -> int:
    """The least cost of getting so many places ahead in the pattern (or behind, if negative)."""
    return INSERT * diagonal if diagonal > 0 else -DELETE * diagonal


def align(turns: str, pattern: str, limit: float) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that turn ``turns`` into ``pattern``, unless they cost more than ``limit``."""
    n, m = len(turns), len(pattern)
    near = {d for d in range(-n, m + 1) if _stray(d) + _stray(m - n - d) <= limit}
    rest: dict[tuple[int, int], tuple[float, str]] = {(n, m): (0, "")}  # the cheapest cost from a place on, and its first edit
    nowhere = (math.inf, "")
    for i in range(n - 1, -1, -1):
        for j in range(m, -1, -1):
            if j - i not in near:
                continue
            moves = [(DELETE + rest.get((i + 1, j), nowhere)[0], "D")]
            if j < m:
                named = pattern[j] != "s"
                if named:
                    moves.append((INSERT + rest.get((i, j + 1), nowhere)[0], "I"))
                if turns[i] != "-":
                    stays = rest.get((i + 1, j + 1), nowhere)[0] + TRUNCATED * turns[i].isupper()
                    if turns[i].lower() == pattern[j]:
                        moves.append((stays, "K"))
                    elif named:
                        moves.append((RENAME + stays, "R"))
            rest[i, j] = min(moves)
    cost = rest.get((0, 0), nowhere)[0]
    if cost > limit or cost == math.inf:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        edit = rest[i, j][1]
        audit.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return int(cost), "".join(audit)


def cheapest(segments: list[list[Way]]) -> list[Way]:
    """One way for each segment, so that each begins where the last one ends and all together cost least."""
    onward = [CLOSING]
    for found in reversed(segments):
        after, before = onward[-1], {}
        for way in found:
            before[way.begin] = min(before.get(way.begin, math.inf), way.cost + after.get(way.end, math.inf))
        onward.append(before)
    chosen, state = [], ""
    for found, after in zip(segments, onward[-2::-1]):
        chosen.append(min((w for w in found if w.begin == state), key=lambda w: (w.cost + after[w.end], w.audit)))
        state = chosen[-1].end
    if chosen:
        chosen[-1] = chosen[-1]._replace(cost=chosen[-1].cost + CLOSING[state], audit=chosen[-1].audit + "I" * (CLOSING[state] // INSERT))
    return chosen


def _by_rows(turns: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """``turns`` through a function of rows, in Arrow batches of bounded size; ``conv_id`` keeps its type."""
    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {fields}"
    schema = turns.sparkSession.createDataFrame([], fields).toArrow().schema

    def read(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))

    def mapped(batches: Batches) -> Batches:
        for rows in batched(function(read(batches)), 1024):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return turns.mapInArrow(mapped, fields)


def _segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows ``conv_id``, ``block``, ``turn``, ``role``, ``text`` and ``fault``, in this order, as segments."""
    for (conv, block), own in groupby(rows, key=lambda r: r[:2]):
        before = None
        for part, held in enumerate(batched((r[2:] for r in own), SEGMENT)):
            numbers, faults, turns = [], [], []
            for turn, role, text, fault in held:
                faults.append("d" if (turn, role, text) == before and fault != "b" else fault)
                if turn is not None and (before is None or turn != before[0]):
                    numbers.append(turn)
                before = turn, role, text
                turns.append((role, text))
            initials = "".join(role[:1] or " " for role, _ in turns)
            marks = "".join("-" if f in "bd" else (i if i in "sua" else "x") for i, f in zip(initials, faults))
            marks = "".join(m.upper() if f == "t" else m for m, f in zip(marks, faults))
            yield conv, (block << 32) + part, min(numbers, default=None), max(numbers, default=None), len(numbers), initials, "".join(faults), turns, ways(marks)


def _cheapest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(rows, key=lambda r: r[0]):
        _, parts, found = zip(*own)
        for part, way in zip(parts, cheapest([[Way(**w) for w in segment] for segment in found])):
            yield conv, part, way.begin, way.cost, way.audit


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *kept, turns, state, cost, audit in rows:
        left, made = iter(turns), []
        for edit in audit:
            turn = None if edit == "I" else next(left)
            if edit == "D":
                continue
            if edit == "K":
                made.append((turn["role"], turn["text"]))
                state = turn["role"][0]
            else:
                state = FOLLOWING[state][-1]
                made.append((NAMES[state], turn["text"] if turn else ""))
        yield *kept, cost, audit, made


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(rows, key=lambda r: r[0]):
        first, last, numbers, cost, illegal, before = [], [], 0, 0, 0, ""
        faults, audits, digest, between = Counter(), [], hashlib.sha256(), b""
        for _, _, lowest, highest, n, initials, found, price, audit, turns in own:
            if n:
                first, last, numbers = [*first, lowest][:1], [highest], numbers + n
            faults.update(found)
            spoken = before + initials
            illegal += sum(spoken[k : k + 2] not in ("su", "ua", "au") for k in range(len(spoken) - 1))
            before = spoken[-1:]
            cost += price
            audits.append(audit)
            for turn in turns:
                digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                between = b"\n"
        gaps = last[0] - first[0] + 1 - numbers if numbers else 0
        yield conv, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, "".join(audits), digest.hexdigest()
