"""Store token ids in Parquet list columns that support selective reads.

A token directory has two tables. ``documents`` holds one row per document in ``doc_id`` order, in
small row groups and pages with page indexes, so a reader decodes little more than the requested
rows and columns. ``parts`` holds each file's start offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from talentlens.llm.batches import iter_text_chunks, to_list_array
from talentlens.llm.corpus import decodable_text
from talentlens.llm.tokenizing import broadcast_encoder
from talentlens.operators.skew import broadcast_if_fits

_TOKEN_SCHEMA = "part_offset bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet storage settings for token ids.

    Dictionary encoding suits any vocabulary; delta encoding suits ids that are close in value.
    Row groups are small because Spark may decode a whole one at once, to about ten times its size.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers by default."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs: DataFrame,
    token_dir: str,
    tokenizer: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Encode every document with the given tokenizer definition and write a new token directory.

    Texts are shuffled once, before tokenization increases their size. Each document ends with
    ``end_id``, which is the only token for a null or empty text. Duplicate rows are preserved; ties
    on ``doc_id`` are broken by a hash of the text, and null ids sort last. The ``metadata`` columns
    are nested in a struct of that name to avoid name collisions. Empty input produces an empty but
    readable dataset.
    """
    spark = docs.sparkSession
    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    texts = docs.select(col("doc_id").cast("bigint"), *metadata_cols, decodable_text())
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
    )
    get_encoder = broadcast_encoder(spark, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_offset = 0
        for batch in iter_text_chunks(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            token_cols = [
                part_offset + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *token_cols], schema.names
            )
            part_offset += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = (
        sorted_df.mapInArrow(encode_partition, schema)
        .withColumn("part", spark_partition_id())
        .write
    )
    writer.options(**layout.writer_options()).parquet(f"{token_dir}/documents")

    # The unpartitioned window is safe because it has only one row per file.
    part_sizes = (
        spark.read.parquet(f"{token_dir}/documents").groupBy("part").sum("n_tokens")
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    parts = part_sizes.toDF("part", "part_tokens").withColumn("part_start", part_start)
    parts.write.parquet(f"{token_dir}/parts")


def _with_start_offset(documents: DataFrame, parts: DataFrame) -> DataFrame:
    start = (col("part_start") + col("part_offset")).alias("start")
    other_cols = documents.drop("doc_id", "part", "part_offset").columns
    return documents.join(broadcast_if_fits(parts), "part").select(
        "doc_id", start, *other_cols
    )


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` in the token stream, any ``metadata``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` skip files, row groups and pages. ``ids`` is decoded only if selected.
    """
    documents, parts = (
        spark.read.parquet(f"{token_dir}/{name}") for name in ("documents", "parts")
    )
    return _with_start_offset(documents, parts)


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, end: int
) -> DataFrame:
    """Read the range ``[start, end)`` of the token stream as ``doc_id, start, ids`` rows.

    Only the pages containing the range are decoded.
    """
    documents, parts = (
        spark.read.parquet(f"{token_dir}/{name}") for name in ("documents", "parts")
    )
    overlaps = (
        (col("start") < end) & (col("start") + col("n_tokens") > start) & (start < end)
    )
    offsets_df = documents.select("part", "part_offset", "n_tokens").join(
        broadcast_if_fits(parts), "part"
    )
    position = struct("part", "part_offset")
    low, high = (
        offsets_df.withColumn("start", col("part_start") + col("part_offset"))
        .filter(overlaps)
        .agg(F.min(position), F.max(position))
        .first()
    )
    range_filter = lit(False)
    if low is not None:
        part, offset = col("part"), col("part_offset")
        lower_filter = (part > low.part) | (part == low.part) & (
            offset >= low.part_offset
        )
        upper_filter = (part < high.part) | (part == high.part) & (
            offset <= high.part_offset
        )
        range_filter = lower_filter & upper_filter
    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    matched_df = _with_start_offset(documents.filter(range_filter), parts)
    return matched_df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))
