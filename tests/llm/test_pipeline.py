"""The whole corpus pipeline on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline
from marketstream.llm import near_duplicates, tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    page = lambda: "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(12)) for _ in range(12))
    return [page() for _ in range(12)]


def tables_of(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_one_row_stays_of_each_group(spark, texts):
    a, b, *_ = texts
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, None), (3, ""), (3, "")]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, None), (3, ""), (3, "")], key=str)


def test_clean_rows_reach_the_sequences(spark, texts, scratch, monkeypatch):
    """Repeated rows, shared and missing ids, boilerplate, a benchmark passage and short texts."""
    footer = "all rights reserved by the owners of this site"
    rows = [(i, f"{t}\n{footer}", "en", "site", 1) for i, t in enumerate(texts[:8])]
    rows += [rows[1], rows[2], (2, texts[8], "en", "other", 1), (None, texts[9], None, None, None), (None, texts[0], None, None, None)]
    rows += [(20, "too short", "en", "site", 1), (21, None, "en", "site", 1), (22, texts[10], "en", "other", 1)]
    tables_of(spark, scratch, rows, [("q", " ".join(texts[10].split()[20:60])), (None, None)])
    written = {}
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, name: written.setdefault(name, tables.saved(df, name)))
    packed = corpus_pipeline.run(spark, scratch)

    clean = [(i, texts[i]) for i in range(8)] + [(2, texts[8]), (None, texts[9])]
    left = written["decontamination"]
    assert left.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(clean, key=str)
    assert packed.where("piece = 0").count() == len(clean) and packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").isEmpty()


def test_empty_tables(spark, scratch):
    tables_of(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
