"""Pack token sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing problem is solved on the length histogram, whose size depends on the sequence length
rather than the corpus size. The solution is a list of patterns with their counts. Each piece is
then assigned a slot in a pattern based on its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
)

from talentlens.llm.batches import from_bytes, lengths_to_offsets, iter_text_chunks
from talentlens.llm.corpus import decodable_text
from talentlens.llm.tokenizing import broadcast_encoder
from talentlens.operators.sequences import with_running_total
from talentlens.operators.sizing import create_local_dataframe
from talentlens.operators.skew import broadcast_if_fits
from talentlens.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_pack bigint, "
    "first_sequence bigint, first_offset bigint"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``used`` tokens in ``(length, count)`` pieces."""

    used: int
    pieces: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> PackingPattern:
        """Return a pattern for ``num_packs`` of these packs, each with one more piece appended.

        ``length`` must not exceed the length of any existing piece.
        """
        *head, (last_length, count) = self.pieces
        tail = (
            [(length, count + 1)]
            if length == last_length
            else [self.pieces[-1], (length, 1)]
        )
        return PackingPattern(self.used + length, (*head, *tail), num_packs)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest packs, creating packs only when none has room.

    Each length adds at most three patterns, regardless of its count.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens can't be packed into {capacity}"
            )
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, num_placed))
            if num_placed < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_placed)
                )
            remaining -= num_placed
        per_pack = capacity // length
        for count, num_packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if count and num_packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(count * length, ((length, count),), num_packs),
                )
    return sorted(patterns, reverse=True)


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length that maps a range of ranks to sequences and offsets."""
    ranks: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces:
            first_rank = ranks[length]
            ranks[length] += count * pattern.packs
            yield length, first_rank, ranks[length], count, sequence_id, offset
            offset += count * length
        sequence_id += pattern.packs


def split_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split each into full-length pieces and at most one shorter piece.

    A piece has ``doc_id``, its ``start`` in the document, its ``length``, the ``doc_tokens`` and
    its ``ids`` as little-endian unsigned 32-bit integers. Each document ends with ``eos_id``; null
    or empty text yields only that token. Duplicate rows, such as the epochs of a mix, are all kept.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            ids, offsets = get_encoder().encode(batch["text"], eos_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            ) * capacity
            bounds = np.append(offsets[row_indices] + starts, len(ids))
            packed = from_bytes(
                ids.astype("<u4").view(np.uint8), 4 * bounds, pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": token_counts[row_indices],
                    "ids": packed.cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), decodable_text())
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Pieces of equal
    length are ranked by document and start, so the result is deterministic regardless of
    partitioning. Ranking uses a range-partitioned sort of narrow rows, which avoids skew by
    spreading the many full-length pieces across all tasks.
    """
    spark = pieces.sparkSession
    indexed_pieces = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("piece")
        )
    )
    piece_keys = indexed_pieces.select(
        "row.length", "row.doc_id", "row.start", "piece", lit(1).alias("one")
    )
    # Bound the collect: any capacity + 1 distinct lengths include one that fails validation.
    histogram = dict(piece_keys.groupBy("length").count().limit(capacity + 1).collect())
    placements = create_local_dataframe(
        spark,
        _iter_placements(shortest_pack_first(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )

    ranked = with_running_total(
        piece_keys, ["length"], ["doc_id", "start", "piece"], "one"
    )
    slot = col("before") - col("first_rank")
    assignments = (
        ranked.join(broadcast_if_fits(placements), "length")
        .filter((slot >= 0) & (col("before") < col("end_rank")))
        .select(
            "piece",
            (col("first_sequence") + call_function("div", slot, col("per_pack"))).alias(
                "id"
            ),
            (col("first_offset") + slot % col("per_pack") * col("length")).alias(
                "offset"
            ),
        )
    )
    row = (
        col("row")
        .withField("sequence_id", col("id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_pieces.join(assignments, "piece")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Split documents into pieces and assign the pieces to sequences.

    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    return place_pieces(split_documents(docs, tokenizer, eos_id, capacity), capacity)


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate placed pieces into padded training sequences.

    Each row has ``sequence_id``, ``n_tokens`` excluding padding, ``capacity`` packed ``ids``, and
    the ``segments`` that a trainer uses to mask cross-document attention.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    token_ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("segments"),
    )
