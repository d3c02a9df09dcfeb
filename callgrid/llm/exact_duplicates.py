"""Exact duplicates: group by a 128-bit content hash, then compare bytes.

Rows are grouped by the MD5 digest of their text together with the text
itself, so equality inside a digest is decided by the bytes. Copies collapse
before the shuffle; only one text per group and task travels. Documents find
their group again by the digest and the text's SHA-256, both fixed-size, so a
text with very many copies costs a few bytes for each of them and its join
partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _content(docs: DataFrame, text: str):
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     digest=F.md5) -> DataFrame:
    """One row per document: its id, ``keep_id`` (largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty. A null id is never the one that stays unless
    its group has no other (``keep_id`` is then null and the rows are kept).
    Rows repeating both id and text are all marked alike.
    ``digest`` maps a text column to its content hash.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), _content(docs, text).alias("text"))
    rows = rows.withColumn("digest", digest("text"))
    groups = (rows.groupBy("digest", "text")
                  .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    return (members.join(groups, ["digest", "text_sha256"])
                   .select("doc_id", "keep_id", "group_size",
                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    All columns are kept as they are; a null text equals an empty one.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    newest = F.struct(docs[id_column].isNotNull(), docs[id_column])
    return (docs.groupBy(F.md5(_content(docs, text)).alias("digest"), _content(docs, text).alias("content"))
                .agg(F.max_by(row, newest).alias("row"))
                .select("row.*"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
