"""Run each operator on a full table in a data directory, using the production settings.

Results are reports: texts and token ids appear as digests, which suffice to audit or compare runs.
"""

from __future__ import annotations

import zlib
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2
from pyspark.sql.types import LongType

from talentlens import scratch
from talentlens.llm import (
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    sharding,
    token_files,
    toxicity,
)
from talentlens.llm.corpus import text_or_empty
from talentlens.llm.tokenizing import read_definition
from talentlens.operators.sizing import ensure_min_partitions

TOXICITY_THRESHOLD = 0.7
DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _ids_crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of a token id array, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, LongType())(ids_col).alias("ids_crc32")


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 16, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and report what was written.

    ``slot`` is the document's position in its shard and ``law`` is the balancing metric.
    ``grown_shard`` is null because balancing depends on the corpus, so the shard assignment after
    growth can't be derived from the id.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = sharding.write_shards(
        docs, output_dir or scratch.new_scratch_path(spark, "shards"), shards
    )
    return sharded_df.select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def write_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to Parquet and report what was written."""
    token_dir = output_dir or scratch.new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    token_files.write_tokens(
        docs, token_dir, read_definition("word_bpe_49k.json"), 2, metadata_cols
    )
    tokens_df = token_files.read_tokens(spark, token_dir)
    return tokens_df.select("doc_id", "start", "n_tokens", _ids_crc32("ids"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mix the size of the corpus."""
    return mixing.plan_mix(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        DEFAULT_MIX_CONFIG,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece's position."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    tokenizer = read_definition(PACKING_TOKENIZER)
    pieces = packing.split_documents(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(digests, SEQUENCE_TOKENS)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and summarise each cleaned document."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    cleaned_df = line_dedup.drop_common_lines(
        docs, min_documents=10, min_length=1, keep_first=False
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among documents with identical text."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def dedup_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their three-word shingles."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return near_dedup.mark_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.98."""
    return embedding_dedup.mark_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98
    )


def _is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    score = toxicity.toxicity_score(train_toxicity(spark, data_dir))
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
