"""From raw documents to token ids: keep clean, distinct, uncontaminated texts and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelspark.llm import benchmark_overlap, block_naming, language_id, near_duplicates, piece_encoding
from funnelspark.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.in_a_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return block_naming.without_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return benchmark_overlap.without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return piece_encoding.encode_and_decode(docs, piece_encoding.default_model())


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("benchmark passages", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one reads what the one before has written.

    Missing and empty texts go with the first stage, since they have no language. Of repeated texts the row with the largest
    ``doc_id`` stays, of near copies the one with the smallest. Texts of any length are read whole, and an empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
