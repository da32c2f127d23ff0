"""Remove lines duplicated across documents, such as menus, footers and licences.

Most lines are unique, and shuffling them just to count them would cost as much as shuffling the
corpus. Line hashes are therefore prefiltered with two Bloom filters: a hash already in the *seen*
filter is added to the *duplicate* filter. Only lines matching the duplicate filter are shuffled.
They are counted by full text, so false positives and hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    transform,
    when,
)

from talentlens.llm import corpus
from talentlens.llm.batches import (
    from_bytes,
    hash_texts,
    lengths_to_offsets,
    iter_text_chunks,
    to_list_array,
)
from talentlens.llm.filters import BloomFilter, bloom_cells
from talentlens.operators.skew import broadcast_if_fits, join_groups
from talentlens.scratch import materialize

# The Bloom filters are hash-partitioned into segments, each built by one task.
_MAX_SEGMENTS = 8192
_HASHES_PER_FLUSH = 1 << 21


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Return the row index, normalized key and line numbers of each distinct line in each text."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    row_indices = lines.value_parent_indices().to_numpy()
    line_numbers = (
        np.arange(len(keys), dtype=np.int32) - lines.offsets.to_numpy()[row_indices]
    )
    codes = row_indices * len(keys) + keys.dictionary_encode().indices.to_numpy()
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    order = eligible_indices[np.argsort(codes[eligible_indices], kind="stable")]
    group_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    lines_by_key = to_list_array(
        line_numbers[order], np.append(group_starts, len(order))
    )
    return (
        row_indices[order[group_starts]],
        keys.take(order[group_starts]),
        lines_by_key,
    )


def _pack_by_segment(hashes: list[np.ndarray], num_segments: int) -> pa.RecordBatch:
    """Pack hashes into one row per segment. Two copies of a hash suffice to detect a duplicate."""
    values, counts = np.unique(np.concatenate(hashes), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    segment_ids = (values % np.uint64(num_segments)).astype(np.int32)
    unique_segments, sizes = np.unique(segment_ids, return_counts=True)
    data = values[np.argsort(segment_ids, kind="stable")].view(np.uint8)
    packed = from_bytes(data, 8 * lengths_to_offsets(sizes), pa.large_binary()).cast(
        pa.binary()
    )
    return pa.record_batch({"segment": unique_segments, "hashes": packed})


def _broadcast_duplicate_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> Broadcast:
    """Build both filters on executors and broadcast the duplicate filter with segment offsets."""
    spark = texts.sparkSession
    num_segments = min(corpus.get_shuffle_partitions(spark), _MAX_SEGMENTS)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_buffer = []
        for batch in iter_text_chunks(batches):
            hash_buffer.append(
                hash_texts(_extract_line_keys(batch["text"], min_length)[1])
            )
            if sum(map(len, hash_buffer)) >= _HASHES_PER_FLUSH:
                yield _pack_by_segment(hash_buffer, num_segments)
                hash_buffer = []
        if hash_buffer:
            yield _pack_by_segment(hash_buffer, num_segments)

    def build_segment_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_filter = duplicate_filter = None
        for batch in batches:
            if seen_filter is None:
                segment = batch["segment"][:1]
                capacity = batch["capacity"][0].as_py()
                seen_filter = BloomFilter(capacity)
                duplicate_filter = BloomFilter(capacity)
            batch_hashes = np.frombuffer(
                b"".join(batch["hashes"].to_pylist()), np.uint64
            )
            hashes, counts = np.unique(batch_hashes, return_counts=True)
            duplicate_filter.add(
                hashes[(counts > 1) | seen_filter.might_contain(hashes)]
            )
            seen_filter.add(hashes)
        duplicate_filter.shrink(max_bytes // num_segments)
        yield pa.record_batch(
            {"segment": segment, "words": [duplicate_filter.words.tobytes()]}
        )

    capacity = F.sum(shiftright(length("hashes"), 3)).over(
        Window.partitionBy("segment")
    )
    segment_filters = dict(
        texts.select("text")
        .mapInArrow(hash_lines, "segment int, hashes binary")
        .withColumn("capacity", capacity)
        .groupBy("segment")
        .applyInArrow(build_segment_filter, "segment int, words binary")
        .collect()
    )
    words = [
        np.frombuffer(segment_filters.get(i, bytes(8)), np.uint64)
        for i in range(num_segments)
    ]
    return spark.sparkContext.broadcast(
        (np.concatenate(words), lengths_to_offsets(list(map(len, words))))
    )


def find_candidate_lines(
    docs: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return each candidate duplicate's ``key``, ``doc_key`` and line numbers (``lines``)."""
    texts = docs.select(corpus.document_key(), corpus.text_or_empty().alias("text"))
    duplicate_filter = _broadcast_duplicate_filter(texts, min_length, max_filter_bytes)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words, offsets = duplicate_filter.value
        for batch in iter_text_chunks(batches):
            row_indices, keys, lines = _extract_line_keys(batch["text"], min_length)
            hashes = hash_texts(keys)
            segment_ids = (hashes % np.uint64(len(offsets) - 1)).astype(np.int64)
            word_indices, bits = bloom_cells(hashes, np.diff(offsets)[segment_ids])
            columns = {
                "key": keys,
                "doc_key": batch["doc_key"].take(row_indices),
                "lines": lines,
            }
            yield pa.record_batch(columns).filter(
                words[offsets[segment_ids] + word_indices] & bits == bits
            )

    return texts.mapInArrow(
        filter_candidates, f"key string, {corpus.DOCUMENT_KEY_DDL}, lines array<int>"
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    first_doc_agg = [corpus.min_document_key().alias("first")] if keep_first else []
    line_counts = candidates.groupBy("key").agg(
        count("*").alias("members"), *first_doc_agg
    )
    common_lines = materialize(line_counts.filter(col("members") >= min_documents))
    lines = col("lines")
    if keep_first:
        later_occurrences = F.slice(lines, 2, size(lines))
        lines = when(col("doc_key") == col("first"), later_occurrences).otherwise(lines)
    duplicates = join_groups(candidates, common_lines, "key", "doc_key")
    return duplicates.groupBy("doc_key").agg(
        flatten(collect_set(lines)).alias("dropped")
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Remove the lines found in at least ``min_documents`` rows; add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z; those with fewer than ``min_length`` code points after normalization are always kept.
    ``keep_first`` keeps the first occurrence in the document with the lowest id. Null or empty text
    counts as one empty line and is returned as an empty string. Duplicate rows are counted
    separately and get the same result. All columns are preserved.

    The broadcast Bloom filter is shrunk to ``max_filter_bytes``; the default fits about 150 million
    distinct duplicated lines. Exceeding that shuffles more lines but does not change the result.
    """
    if min_documents < 2:
        raise ValueError("A common line is one in at least two documents")
    candidates = materialize(find_candidate_lines(docs, min_length, max_filter_bytes))
    lines_to_drop = materialize(
        _find_lines_to_drop(candidates, min_documents, keep_first)
    )

    text = corpus.text_or_empty("row.text")
    rows = corpus.wrap_with_document_key(docs).join(
        broadcast_if_fits(lines_to_drop), "doc_key", "left"
    )
    rows = rows.withColumn("lines", split(text, "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    cleaned_row = (
        col("row")
        .withField("text", when(isnull("dropped"), text).otherwise(deduped_text))
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("bigint"))
    )
    return rows.select(inline(array(cleaned_row)))
