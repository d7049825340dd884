"""The Merkle manifest against a plain version of it, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketstream.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over a list of digests and each one's path to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 3
            paths[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[leaf] = place // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [2], [3], [81, 0, 4], [1, 82, 27, 28, 9, 10], [1000, 1, 0, 5, *[2] * 100]])
def test_roots_and_proofs(spark, sizes):
    rng = random.Random(1)
    names = [None, "", "É", "a", "Z", *(f"s{k}" for k in range(200))]
    rows = [(i, names[s], None if i % 5 == 0 else f"text\n{i}") for s, n in enumerate(sizes) for i in range(1000 * s, 1000 * s + n)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    proofs = merkle.prove(docs.select("doc_id", "source", merkle.digest(*FIELDS).alias("leaf"), F.lit(1).alias("place"), F.lit("x").alias("path")))
    proofs = proofs.withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("path"))).withColumn("other", merkle.folded(F.lit("x"), F.col("path")))

    groups = {s: sorted(r for r in rows if r[1] == s) if s is not None else sorted((r[0], "", r[2]) for r in rows if r[1] is None) for s in {r[1] for r in rows}}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([h(*map(encoded, (i, s, text))) for i, _, text in groups[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    want = {doc[0]: (trees[s][0], path + above[k]) for k, s in enumerate(order) for doc, path in zip(groups[s], trees[s][1])}

    got = proofs.collect()
    assert {r.row.doc_id: (r.subroot, [(p.before, p.after) for p in r.path]) for r in got} == want and len(got) == len(rows)
    assert all(r.root == r.folded == root and (len(rows) == 1 or r.other != root) for r in got)


def test_repeated_and_missing_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, None, None)], "doc_id int, source string, leaf string")
    got = merkle.prove(leaves.withColumn("leaf", F.coalesce("leaf", merkle.digest("doc_id")))).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 2
    assert merkle.prove(leaves.limit(0)).count() == 0
