"""Groups of documents whose word shingles overlap strongly, found by an exact similarity join.

Two similar sets must share a token among the first few of each, in any order of all
tokens.  Rare shingles come first here, so passages that many documents have in common
seldom count.  A document without enough rare ones is also indexed by pairs of its
frequent shingles: the frequent ones fall into classes, and the prefix is extended until
similar documents must share two of one class.  Documents that meet are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.llm.text import WHITE_SPACE, find_words, mix, spans_hash, text_chunks, windows

#: A shingle is frequent if it occurs more often than this.  The cut-off is raised until the
#: list of frequent shingles has at most ``MOST_FREQUENT`` entries; results don't depend on it.
FREQUENT, MOST_FREQUENT = 5, 4_000_000
#: Shingles are counted in parts, each about as large as those of so many bytes of text.
PART_BYTES = 4 << 20
#: Groups of sets with more shingles than this are compared in blocks.  A set counts as
#: ``LEAST_SHINGLES`` at least, so a block also has few enough sets for a table of all its pairs.
BLOCK_SHINGLES, LEAST_SHINGLES = 400_000, 400
#: So many sets of a large group, at most, are compared with all others of it.
SHARED_SETS = 32
#: Sets that a task remembers, to index copies once.
REMEMBERED = 200_000

Batches = Iterator[pa.RecordBatch]


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents by Jaccard similarity of their ``width``-word shingles.

    Words are runs of characters other than ASCII white space; A to Z count as a to z.  A
    text of fewer words is one shingle.  Documents link when their similarity is at least
    ``percent`` percent, and a group is all that links reach.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its group.
    A null or empty text has no shingles and is a group of its own.  Rows of equal text are
    similar, also under one ``doc_id``.  Other columns are ignored.
    """
    marked = _grouped(docs, percent, width)
    # Written first, so that Spark can split the rows of a large group among tasks as it joins them.
    first = marked.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    first = saved(first.drop("n"), "group-names")
    return marked.join(sized(first), "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs``, with all their columns, but only one row of each group of near duplicates.

    That is the row with the smallest ``doc_id``; one without an id stays only if no other has one.  Of
    rows with equal id and text one stays, and of different texts under one id only those go
    that have a near duplicate.  Rows without words stay.
    """
    marked = saved(_grouped(docs, percent, width).where("group is not null").select("group", F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version"), "grouped-rows")
    key = F.struct("unnamed", "doc_id", "version")
    groups = marked.groupBy("group").agg(F.min(key).alias("kept"), F.count("*").alias("n")).where("n > 1")
    rows = saved(marked.join(sized(saved(groups, "kept-rows")), "group").select("doc_id", "version", (key == F.col("kept")).alias("kept")), "duplicate-rows")
    dropped = saved(rows.where("not kept").select("doc_id", "version").distinct(), "near-duplicates")
    repeated = saved(rows.where("kept").groupBy("doc_id", "version").count().where("count > 1").select("doc_id", "version"), "repeated-rows")

    same = F.expr("d.version = x.version and d.doc_id <=> x.doc_id")
    found = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version")).alias("d").join(sized(dropped).alias("x"), same, "left_anti")
    once = found.alias("d").join(sized(repeated).alias("x"), same, "left_semi").dropDuplicates(["doc_id", "version"])
    return found.alias("d").join(sized(repeated).alias("x"), same, "left_anti").unionAll(once).select("doc.*")


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``group`` of each row, null for one without shingles, with ``doc_id``, a hash of its text (``version``) and ``n_shingles``."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, version long, n_shingles long, set long, signatures array<long>"
    indexed = saved(docs.mapInArrow(_signatures(_frequent(docs, width), percent, width), fields), "shingle-signatures")
    met = (
        indexed.select("set", F.col("n_shingles").cast("int").alias("size"), F.explode("signatures").alias("signature"))
        .repartition("signature")
        .sortWithinPartitions("signature", "size", "set")
        .mapInArrow(_leaders(percent), "leader long, set long")
    )
    groups = saved(met.distinct(), "shingle-groups")
    # One row for each set, however many copies it has, before anything is joined by it.
    sets = indexed.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    owners = saved(sets.join(sized(saved(groups.select("set").distinct(), "grouped-sets")), "set", "left_semi"), "shingle-owners")
    labels = _linked(docs.select("doc_id", "text"), owners, groups, percent, width)
    marked = indexed.select("doc_id", "version", "n_shingles", "set").join(sized(labels), F.col("set") == F.col("vertex"), "left")
    return marked.select("doc_id", "version", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set")).alias("group"))


def _linked(docs: DataFrame, owners: DataFrame, groups: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare the sets of each group; returns the components of their links.

    A large group is cut into blocks.  Each block is compared within itself and with a few
    sets that all blocks of the group share, which joins near copies of one text in time
    linear in their number.  What is then still apart from the group's largest component is
    compared with all of the group; pairs within that component can add nothing.
    """
    members = groups.join(owners, "set").select("leader", "set", F.greatest("n", F.lit(LEAST_SHINGLES)).alias("n"))
    members = saved(members, "shingle-members")
    large = members.groupBy("leader").agg(_blocks(F.sum("n")).alias("blocks")).where("blocks > 1")
    large = saved(large, "large-groups")
    own = F.pmod("set", F.coalesce("blocks", F.lit(1)))
    each = members.join(sized(large), "leader", "left").select("leader", "set", own.alias("a"), own.alias("b"))
    shared = members.join(sized(large), "leader").groupBy("leader", "blocks", F.pmod(F.shiftright("set", 32), F.lit(SHARED_SETS))).agg(F.min("set").alias("set"))
    shared = shared.withColumn("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where(F.col("a") != own)
    links = saved(_compared(docs, owners, each.unionAll(shared.select("leader", "set", "a", F.col("a").alias("b"))), percent, width), "block-links")
    labels = connected(links)

    found = members.join(sized(large), "leader").join(labels, F.col("set") == F.col("vertex"), "left").select("leader", "set", "n", F.coalesce("label", "set").alias("label"))
    parts = found.groupBy("leader", "label").agg(F.sum("n").alias("n")).groupBy("leader")
    parts = parts.agg(F.max_by("label", F.struct("n", "label")).alias("main"), _blocks(F.max("n")).alias("inner"), _blocks(F.sum("n") - F.max("n")).alias("outer"))
    parts = saved(parts.where("outer > 0"), "parted-groups")
    if parts.isEmpty():
        return labels
    # Blocks of the largest component have numbers below 0; two of those are never compared.
    inside = F.col("label") == F.col("main")
    own = F.when(inside, -1 - F.pmod("set", "inner")).otherwise(F.pmod("set", "outer"))
    other = F.explode(F.sequence(F.when(inside, F.lit(0).cast("long")).otherwise(-F.col("inner")), F.col("outer") - 1))
    pairs = found.join(sized(parts), "leader").select("leader", "set", own.alias("own"), other.alias("other"))
    pairs = pairs.select("leader", "set", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    return connected(links.unionAll(_compared(docs, owners, pairs, percent, width)))


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES)


def _compared(docs: DataFrame, owners: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The links among the sets that ``pairs`` puts under one ``leader``, ``a`` and ``b``."""
    pairs = saved(pairs, "shingle-blocks")
    owners = saved(owners.join(pairs.select("set").distinct(), "set", "left_semi").select("doc_id", "set"), "compared-sets")
    sets = docs.join(sized(owners), "doc_id").mapInArrow(_contents(width), "set long, shingles binary")
    met = sets.join(sized(pairs), "set").repartition("leader", "a", "b").sortWithinPartitions("leader", "a", "b")
    return met.mapInArrow(_links(percent), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each ``vertex`` with the smallest one it reaches as ``label``."""
    both = saved(links.unionAll(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("vertex")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.vertex).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, labels.vertex == near.a).select("vertex", F.least("label", "near").alias("label"), F.col("label").alias("before"))
        onward = labels.select(F.col("vertex").alias("label"), F.col("label").alias("onward"))
        labels = saved(nearer.join(onward, "label").select("vertex", F.least("label", "onward").alias("label"), "before"), "labels")
        if labels.where("label <> before").isEmpty():
            return labels.select("vertex", "label")
        labels = labels.select("vertex", "label")


def _batch(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else pa.array(c) for c in columns], names.split())


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """The upper halves of the hashes of frequent shingles, sorted."""
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def dealt(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch, 4 << 20):
                halves = np.concatenate([(windows(find_words(r.column("text"), WHITE_SPACE, lower=True), width, short=True)[2] >> np.uint64(32)).astype(np.uint32) for r in text_chunks(rows)])
                halves.sort()
                part = (halves.astype(np.uint64) * np.uint64(parts)) >> np.uint64(32)
                own, first = np.unique(part, return_index=True)
                yield _batch("part halves", own, pa.array([_packed(p) for p in np.split(halves, first[1:])] if len(own) else [], pa.binary()))

    def counted(batches: Batches) -> Batches:
        rows = ((part, x) for batch in batches for part, x in zip(batch.column("part").to_pylist(), batch.column("halves").to_pylist()))
        for _, own in groupby(rows, key=lambda r: r[0]):  # one part at a time
            halves, n = np.unique(np.concatenate([_unpacked(x) for _, x in own]), return_counts=True)
            level = np.where(n > FREQUENT, np.log2(n / FREQUENT).astype(np.int64), -1)
            levels = np.unique(level[level >= 0])
            found = [halves[level == k] for k in levels]
            yield _batch("level n halves", levels, np.array([len(h) for h in found], np.int64), pa.array([h.tobytes() for h in found], pa.binary()))

    counts = saved(docs.mapInArrow(dealt, "part long, halves binary").repartition("part").sortWithinPartitions("part").mapInArrow(counted, "level long, n long, halves binary"), "frequent-shingles")
    total, least = 0, 0
    for row in counts.groupBy("level").agg(F.sum("n").alias("n")).orderBy(F.desc("level")).collect():
        total += row.n
        if total > MOST_FREQUENT:
            least = row.level + 1
            break
    rows = counts.where(F.col("level") >= least).select("halves").collect()
    return np.sort(np.concatenate([np.frombuffer(r.halves, np.uint32) for r in rows] or [np.empty(0, np.uint32)]))


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers by their differences, high bytes apart: those are mostly zero, which shuffles compress."""
    return np.diff(numbers, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _sets(rows: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """The sorted distinct shingles of each text, and a hash of them all."""
    first, _, hashes = windows(find_words(rows.column("text"), WHITE_SPACE, lower=True), width, short=True)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first.tolist(), first[1:].tolist())]
    ends = np.cumsum([len(s) for s in sets])
    whole = spans_hash(np.concatenate(sets), ends - [len(s) for s in sets], ends).view(np.int64)
    return zip(sets, whole.tolist())


def _signatures(frequent: np.ndarray, percent: int, width: int) -> Callable[[Batches], Batches]:
    def sign(batches: Batches) -> Batches:
        met: set[int] = set()
        for batch in batches:
            for rows in text_chunks(batch):
                size, whole, signatures = [], [], []
                for shingles, key in _sets(rows, width):
                    size.append(len(shingles))
                    whole.append(key)
                    signatures.append(np.empty(0, np.uint64) if key in met else prefix_signatures(shingles, frequent, percent))
                    met.add(key)
                if len(met) > REMEMBERED:
                    met.clear()
                first = np.concatenate([[0], np.cumsum([len(s) for s in signatures])])
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.concatenate(signatures).view(np.int64)))
                yield _batch("doc_id version n_shingles set signatures", *rows.select(["doc_id", "version"]).columns, np.array(size), np.array(whole), lists)

    return sign


def prefix_signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a sorted set is indexed by; sets that are similar enough, but not equal, share a signature."""
    n = len(shingles)
    differ = n - -(-percent * n // 100)  # a similar set lacks at most so many of these shingles
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    at = np.searchsorted(frequent, half)
    common = frequent[np.minimum(at, len(frequent) - 1)] == half if len(frequent) else np.zeros(n, bool)
    rare = shingles[~common][: differ + 1]
    if len(rare) > differ or n < 2:
        return rare
    found, common = [rare], shingles[common]
    # The number of classes follows the size of the set; a similar set may be of the next step.
    for classes in {1 << max(0, (size // 8).bit_length() - 1) for size in (n, 100 * n // percent)}:
        kind = (mix(common) & np.uint64(classes - 1)).astype(np.int64)
        order = np.argsort(kind, kind="stable")
        seen = np.empty(len(common), np.int64)  # earlier shingles of its class
        seen[order] = np.arange(len(common)) - np.searchsorted(kind[order], kind[order])
        upto = int(np.searchsorted(np.cumsum(seen > 0), differ + 1 - len(rare))) + 1
        order = order[order < upto]
        for gap in range(1, int(seen[:upto].max(initial=0)) + 1):
            a, b = order[:-gap], order[gap:]
            same = kind[a] == kind[b]
            found.append(mix(common[a[same]] * np.uint64(3) + common[b[same]] + np.uint64(classes)))
    return np.unique(np.concatenate(found))


def _leaders(percent: int) -> Callable[[Batches], Batches]:
    """Groups of sets that share a signature and are of similar size, each named by its first set.

    Rows come by signature, size and set.  A group ends where sets get too large for its first
    one; those still small enough for its last one belong to it as well as to the next.
    """

    def lead(batches: Batches) -> Batches:
        signature = None
        for batch in batches:
            signatures, sizes, sets = (batch.column(c).to_numpy() for c in ("signature", "size", "set"))
            if not len(sets):
                continue
            same = np.r_[signatures[0] == signature, signatures[1:] == signatures[:-1]]
            shared = np.flatnonzero(same | np.r_[same[1:], True])
            found: set[tuple[int, int]] = set()
            for begins, size, own in zip((~same[shared]).tolist(), sizes[shared].tolist(), sets[shared].tolist()):
                if begins:
                    before, before_last, leader, first = None, 0, own, size
                elif 100 * first < percent * size:
                    before, before_last, leader, first = leader, last, own, size
                elif own != leader:
                    found |= {(leader, own), (leader, leader)}
                if before is not None and 100 * before_last >= percent * size:
                    found |= {(before, own), (before, before)}
                last = size
            signature = signatures[-1]
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield _batch("leader set", pairs[:, 0], pairs[:, 1])

    return lead


def _contents(width: int) -> Callable[[Batches], Batches]:
    def read(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch):
                found = [(key, s.tobytes()) for (s, key), own in zip(_sets(rows, width), rows.column("set").to_pylist()) if key == own]
                yield _batch("set shingles", np.array([k for k, _ in found], np.int64), pa.array([s for _, s in found], pa.binary()))

    return read


def _links(percent: int) -> Callable[[Batches], Batches]:
    """Compare all sets of a group; gives every linked set the smallest that links reach within the group."""

    def compare(keys: list[int], held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys, sets = np.array(keys)[order], [np.frombuffer(held[i], np.uint64) for i in order]
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, token, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(n > 1) - 1
        owner, token = owner[n[token] > 1], number[token[n[token] > 1]]
        by = np.argsort(token, kind="stable")
        owner, token = owner[by], token[by]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
            a, b = np.searchsorted(token, (low, low + 4096))
            has = np.zeros((len(sets), min(4096, int(token[-1]) + 1 - low)), np.float32)
            has[owner[a:b], token[a:b] - low] = 1
            shared += has @ has.T
        linked = 100 * shared.astype(np.int64) >= percent * (size[:, None] + size - shared.astype(np.int64))
        label = np.arange(len(sets))
        while True:
            lower = np.where(linked, label, len(sets)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        other = label < np.arange(len(sets))
        return keys[other], keys[label[other]]

    def link(batches: Batches) -> Batches:
        group, keys, held = None, [], []
        for batch in batches:
            found = []
            for key, content, *own in zip(*(batch.column(c).to_pylist() for c in ("set", "shingles", "leader", "a", "b"))):
                if own != group:
                    if len(keys) > 1:
                        found.append(compare(keys, held))
                    group, keys, held = own, [], []
                keys.append(key)
                held.append(content)
            if found:
                yield _batch("a b", *map(np.concatenate, zip(*found)))
        if len(keys) > 1:
            yield _batch("a b", *compare(keys, held))

    return link
