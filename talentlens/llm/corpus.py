"""Shared text and document key helpers for operators on document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from talentlens.operators.ranking import first_per_group
from talentlens.operators.skew import broadcast_if_fits

DOCUMENT_KEY_DDL = "doc_key struct<id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def decodable_text() -> Column:
    """Return ``text`` with nulls and invalid UTF-8 replaced, so it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc_key")


def min_document_key(column: str = "doc_key") -> Column:
    """Aggregate to the document key with the lowest id, ordering null ids last."""
    return F.min(struct(col(column)["id"].isNull(), col(column).alias("key")))["key"]


def wrap_with_document_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``doc_key`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), document_key(), *columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, assumed to be sized for its largest table."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns.

    ``marks`` must be materialized, with one ``doc_key`` and ``kept`` flag for each document in a
    multi-row group. Documents absent from ``marks`` pass through unchanged.
    """
    rows = wrap_with_document_key(docs)
    marks = broadcast_if_fits(marks)
    unmarked = rows.join(marks, "doc_key", "left_anti")
    survivors = rows.join(marks.filter("kept"), "doc_key", "left_semi")
    deduped = first_per_group(
        survivors, ["doc_key"], [xxhash64(col("row").cast("string"))]
    )
    return unmarked.unionByName(deduped).select("row.*")
