"""A training corpus from raw documents: filtered, cleaned, deduplicated, decontaminated and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstream.llm.decontaminate import remove_contaminated
from marketstream.llm.line_dedup import drop_boilerplate_lines
from marketstream.llm.near_duplicates import keep_one_of_each_group
from marketstream.llm.packing import pack_documents
from marketstream.llm.quality_rules import keep_good_documents
from marketstream.llm.tables import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents that the quality rules keep; null and empty texts go, repeated rows stay or go together."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the boilerplate lines of their source; rows without a source are one source's."""
    return drop_boilerplate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: of the smallest id, and a single one of equal rows."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents that repeat no passage of the evaluation items; null texts and items match nothing."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the documents, and their places in training sequences; each row has its own."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
