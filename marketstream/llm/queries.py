"""Corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstream.llm import decontaminate, licenses, line_dedup, near_duplicates, packing, page_text, passages, quality_model, quality_rules


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats evaluation items, and which."""
    found = decontaminate.find_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id), lambda i: i.isNotNull())))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"), licenses.notice_templates(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, tables_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    model = quality_model.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc.doc_id", *judged.columns[1:])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate_lines(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in long passages, and a digest of the others."""
    kept = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return page_text.extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
