"""A Merkle manifest: one digest for a whole dataset, and a short proof for each of its rows.

The rows of a group, such as a source, are the leaves of a tree in which every three
neighbouring digests become one; the groups' roots are the leaves of the tree above.
Only every fourth level is written.  To extract proofs, the levels between are made anew
from the stored one below, a subtree of at most 81 nodes at a time, and dropped again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstream.llm.tables import saved, sized
from marketstream.operators.once import with_columns_once

#: So many digests become one, and so many levels lie between two stored ones.
RUN, LEVELS = 3, 4
#: Nodes of a stored level under one node of the next.
SPAN = RUN**LEVELS
_PART_BITS = 33  # monotonically_increasing_id has the partition above these bits


def digest(*values: Column | str) -> Column:
    """The SHA-256 of all values, each as its length in UTF-8 bytes, a colon and its text; ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove(leaves: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """The manifest's roots, and the proof of every row.

    ``leaves`` has each row's digest in the column ``leaf``.  The digests of a group are ordered by
    ``order``, equal ones by digest, and the groups by their name, nulls first.  Returns one row per
    input row: ``row``, a struct of its columns, ``subroot`` (its group's root), ``root`` (the
    dataset's) and ``path``: for each level from the leaf up, the digests ``before`` and ``after`` it in its run.

    A null ``group`` is a group too, and repeated rows are leaves of their own.  An empty table has
    no root.  All columns travel with the digests, so ``leaves`` shouldn't hold whole texts.
    """
    kept = leaves.select(F.col(group).alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    trees = _stored_levels(_numbered(saved(kept, "leaves")))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("top").alias("digest"), F.struct("tree").alias("row"))
    above = _stored_levels(_numbered(subroots))
    root = above[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(_PATH).alias("path"), F.struct(F.col("top").alias("root")).alias("roots"))
    groups = _paths(above, root).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots")
    )
    return _paths(trees, saved(groups, "group-paths")).select("row", "roots.subroot", "roots.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its proof; the dataset's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run.before, own, run.after), 256))


_PATH = "array<struct<before: string, after: string>>"


def _numbered(leaves: DataFrame) -> DataFrame:
    """Each leaf with its ``place`` in its tree and the tree's ``total``.

    Rows are sorted in ranges, so that a large tree is spread over many tasks; only the
    ranges' counts are added up by tree.
    """
    order = ["tree", "rank", "digest"]
    rows = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("id", _PART_BITS)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = saved(parts.select("tree", "part", (F.col("first") - before).alias("offset"), F.sum("n").over(tree).alias("total")), "tree-parts")
    same = rows["tree"].eqNullSafe(parts["tree"]) & (part == parts["part"])
    return rows.join(sized(parts), same).select(rows["tree"], (F.col("id") - F.col("offset")).alias("place"), "total", "digest", "row")


def _stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """Every fourth level from the leaves up, as rows of one subtree each, with the subtree's ``top``."""
    levels = []
    while True:
        each = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
        subtrees = nodes.groupBy("tree", "total", F.floor(F.col("place") / SPAN).alias("subtree")).agg(each.alias("nodes"))
        top = F.coalesce(*[F.col(f"level{k}") for k in range(LEVELS, -1, -1)])[0]
        levels.append(saved(_regenerated(subtrees).select(*subtrees.columns, top.alias("top")), "tree-level"))
        if levels[-1].where(F.col("total") > SPAN).isEmpty():
            return levels
        total = F.ceil(F.col("total") / SPAN)
        nodes = levels[-1].select("tree", F.col("subtree").alias("place"), total.alias("total"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("row"))


def _regenerated(subtrees: DataFrame) -> DataFrame:
    """The levels inside each subtree, as ``level0`` and so on; null above the tree's root."""
    subtrees = subtrees.withColumn("level0", F.col("nodes.digest"))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        level = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, RUN * i + 1, F.lit(RUN)), ""), 256))
        subtrees = with_columns_once(subtrees, {f"level{k + 1}": F.when(F.col("total") > RUN**k, level)})
    return subtrees


def _paths(levels: list[DataFrame], path: DataFrame) -> DataFrame:
    """The path of every leaf, given those of the trees' roots: from the top down, each level adds its own part."""

    def run(level: int, place: Column) -> Column:
        nodes, at = F.col(f"level{level}"), F.floor(place / RUN**level).cast("int")
        nth = at % RUN
        before, after = F.slice(nodes, at - nth + 1, nth), F.slice(nodes, at + 2, RUN - 1 - nth)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    for k, subtrees in reversed(list(enumerate(levels))):
        inside = _regenerated(subtrees).alias("s").join(path.alias("p"), F.expr("s.tree <=> p.tree and s.subtree = p.place"))
        steps = sum(F.when(F.col("total") > RUN**level, 1).otherwise(0) for level in range(LEVELS))
        own = lambda place: F.slice(F.array(*[run(level, place) for level in range(LEVELS)]), F.lit(1), steps)
        each = F.transform("nodes", lambda n, i: F.struct(n.place.alias("place"), n.digest.alias("digest"), n.row.alias("row"), F.concat(own(i), "p.path").alias("path")))
        path = inside.select("s.tree", "roots", F.inline(each))
        if k:
            path = saved(path, "level-paths")
    return path
