"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result
is materialized as Parquet, so losing an executor recomputes at most part of one stage. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as
empty, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from talentlens.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from talentlens.llm.tokenizing import read_definition
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.scratch import materialize_and_clean_up
from talentlens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on ``sf_dir``. Empty texts are kept."""
    model = queries.train_toxicity(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the highest id, even if that row is repeated."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    mixed = mixing.mix_documents(docs, queries.DEFAULT_MIX_CONFIG)
    if "n_chars" not in docs.columns:
        return mixed
    # Recompute the length, since the document that exhausts a source's word budget is truncated.
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token id chunks with their checksums and sequence positions."""
    tokenizer = read_definition(queries.PACKING_TOKENIZER)
    chunks = packing.pack_documents(
        ensure_min_partitions(docs),
        tokenizer,
        queries.PACKING_END_ID,
        queries.SEQUENCE_TOKENS,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the padded sequences to a new directory."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    chunks = run(build_session(), args.data_dir)
    sequences = packing.assemble_sequences(
        chunks, queries.SEQUENCE_TOKENS, queries.PACKING_END_ID
    )
    sequences.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
