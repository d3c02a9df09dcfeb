"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one reads.
All but the last return the documents they keep, with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrid.llm import exact_duplicates, language_id, near_duplicates, packing
from callgrid.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go."""
    return language_id.with_known_language(docs, language_id.trained_on(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.without_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens and pack them into sequences."""
    return packing.pack_with_checksums(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
