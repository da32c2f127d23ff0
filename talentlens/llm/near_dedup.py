"""Detect near-duplicate texts with bottom-k MinHash sketches.

1. Hash each text's word shingles with one hash function and keep the k lowest as its sketch.
2. Build an inverted index on those hashes to find overlapping sketches. Similar sketches share most
   of their hashes, so each is indexed only under its rarest ones (prefix filtering). Common phrases
   and boilerplate therefore produce no posting lists, and no list needs a size cap.
3. Estimate the similarity of each pair in a posting list from the sketch of their union, and merge
   pairs that could meet the threshold into candidate clusters.
4. Reread only the candidate texts and link them by the Jaccard similarity of their full shingle
   sets. Oversized clusters are first split by prefix filtering on those sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from talentlens.llm import corpus
from talentlens.llm.batches import (
    hash_texts,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    iter_text_chunks,
    to_list_array,
)
from talentlens.llm.tiles import (
    components_to_groups,
    compute_group_sizes,
    link_components,
    filter_shared_postings,
)
from talentlens.operators.graphs import connected_components
from talentlens.operators.skew import broadcast_if_fits, join_groups
from talentlens.scratch import materialize_and_clean_up, materialize, materialize_narrow

_SHINGLE_SET_SCHEMA = f"{corpus.DOCUMENT_KEY_DDL}, set_digest binary, n_shingles bigint, payload array<bigint>"
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    ``miss_chance`` bounds the false negative probability for a pair exactly at ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )
        if not self.least_overlap:
            raise ValueError(
                "The sketches are too small for this threshold and miss chance"
            )

    @property
    def least_overlap(self) -> int:
        """Minimum number of hashes that a candidate pair must share in the sketch of its union.

        Near duplicates fall below this overlap with probability at most ``miss_chance``.
        """
        size = self.sketch_size
        p = Fraction(self.threshold)
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    bounds = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]

    # Zero-pad each text so shingles never span two texts and a short text yields one shingle.
    pad_positions = np.repeat(bounds[1:], width - 1)
    hashes = np.insert(hash_texts(words.dictionary)[codes[is_word]], pad_positions, 0)
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        shingles = mix64(shingles) + hashes[offset : offset + len(shingles)]
    shingles = mix64(shingles).view(np.int64)

    lengths = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(texts)) * (width - 1)
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def _shingle_documents(texts: DataFrame, width: int, keep: int | None) -> DataFrame:
    """Compute the digest, size and ``payload`` of each text's shingle set.

    ``payload`` holds the ``keep`` lowest hashes, or all of them if ``keep`` is None.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            sets = build_shingle_sets(batch["text"], width)
            payloads = [hashes[:keep] for hashes in sets]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "set_digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "n_shingles": _set_sizes(sets),
                    "payload": to_list_array(
                        np.concatenate(payloads),
                        lengths_to_offsets(_set_sizes(payloads)),
                    ),
                }
            )

    return texts.mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes for pairs of different sets by multiplying indicator matrices."""
    sets = left if left is right else left + right
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    rows = np.repeat(np.arange(len(sets)), _set_sizes(sets))[is_shared]
    columns = lengths_to_offsets(counts > 1)
    num_columns = columns[-1]
    columns = columns[codes[is_shared]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    block_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        matrix = np.zeros((len(sets), min(block_size, num_columns - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrix[: len(left)] @ matrix[-len(right) :].T).astype(np.int64)
    return overlaps


def _match_sketches(
    left: list[np.ndarray], right: list[np.ndarray], size: int, least: int
) -> np.ndarray:
    """Return a mask of the pairs whose estimated Jaccard similarity is at least ``least / size``.

    The estimate uses the union's hashes up to the highest one for which both sketches are complete.
    """

    def count_sampled_hashes(
        sketches: list[np.ndarray], others: list[np.ndarray]
    ) -> np.ndarray:
        cutoffs = np.array(
            [other[-1] if len(other) == size else 2**63 - 1 for other in others]
        )
        return np.array(
            [np.searchsorted(sketch, cutoffs, "right") for sketch in sketches]
        )

    intersection = _intersection_sizes(left, right)
    union = (
        count_sampled_hashes(left, right)
        + count_sampled_hashes(right, left).T
        - intersection
    )
    return intersection * size >= least * union


def _match_by_jaccard(
    left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    intersection = _intersection_sizes(left, right)
    union = _set_sizes(left)[:, None] + _set_sizes(right) - intersection
    return intersection * threshold.denominator >= threshold.numerator * union


def _build_prefix_index(sets: DataFrame, min_overlap_ratio: Fraction) -> DataFrame:
    """Build a prefix-filtered inverted index over the sets.

    Each set is indexed under just enough values to find all sets sharing ``min_overlap_ratio`` of
    its values. If two sets share n values, the rarest is outside the n - 1 most frequent of either.
    """
    weight = F.size("payload").cast("bigint").alias("weight")
    postings = sets.select("node", weight, explode("payload").alias("value"))
    posting_lists = sort_array(collect_list(struct("members", "group")))["group"].alias(
        "lists"
    )
    min_overlap = ceil(
        col("weight") * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    )
    prefix_length = greatest(F.size("lists") - min_overlap + 1, lit(0)).cast("int")
    group = explode(array_distinct(F.slice("lists", 1, prefix_length))).alias("group")
    lists_by_node = (
        filter_shared_postings(postings).groupBy("node", "weight").agg(posting_lists)
    )
    return lists_by_node.select(group, "node", "weight")


def _find_candidate_clusters(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` whose sketch matches another, with its cluster id as ``group``."""
    size = similarity.sketch_size
    min_overlap = similarity.least_overlap
    match_fn = partial(_match_sketches, size=size, least=min_overlap)
    prefix_index = _build_prefix_index(sketches, Fraction(min_overlap, size))
    return components_to_groups(link_components(prefix_index, sketches, match_fn))


def _split_oversized_clusters(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split oversized clusters by prefix filtering on full shingle sets, without losing matches.

    Sketches can't distinguish pages that share a template from near duplicates. Prefix filtering
    does so without pairwise comparisons: a page whose rarest shingles are all unique is removed
    from its cluster.
    """
    oversized_clusters = materialize_narrow(
        compute_group_sizes(members).filter("crowded")
    )
    if oversized_clusters.isEmpty():
        return members
    flagged = materialize(
        join_groups(members, oversized_clusters, "group", "node", "left")
    )
    nodes_to_split = flagged.filter("crowded").select("node", "weight")
    sets_to_index = sets.join(broadcast_if_fits(nodes_to_split), "node", "left_semi")
    prefix_index = materialize_narrow(_build_prefix_index(sets_to_index, threshold))
    hubs = prefix_index.groupBy("group").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    edges = join_groups(prefix_index, materialize_narrow(hubs), "group", "node").select(
        "node", "hub"
    )
    subclusters = components_to_groups(connected_components(edges)).join(
        nodes_to_split, "node"
    )
    return (
        flagged.filter(isnull("crowded"))
        .select(*members.columns)
        .unionByName(subclusters)
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reread candidate texts and link those whose exact Jaccard similarity meets the threshold."""
    nodes = broadcast_if_fits(candidates.select("doc_key", "node"))
    candidate_texts = texts.join(nodes, "doc_key", "left_semi").dropDuplicates(
        ["doc_key"]
    )
    sets = _shingle_documents(candidate_texts, similarity.shingle_words, None).join(
        nodes, "doc_key"
    )
    sets = materialize(sets.select("node", "payload"))
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    clusters = candidates.select("group", "node", col("n_shingles").alias("weight"))
    members = _split_oversized_clusters(clusters, sets, threshold)
    return link_components(
        members, sets, partial(_match_by_jaccard, threshold=threshold)
    )


def _group_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and, if duplicated, canonical ``keeper``."""
    texts = docs.select(corpus.document_key(), corpus.text_or_empty().alias("text"))
    sketched = _shingle_documents(
        texts, similarity.shingle_words, similarity.sketch_size
    )
    rows = materialize(sketched.withColumn("node", monotonically_increasing_id()))

    # Deduplicate identical shingle sets, keeping one representative row for each.
    non_empty_rows = rows.filter("n_shingles > 0")
    distinct_sets = materialize_narrow(
        non_empty_rows.groupBy("set_digest", "n_shingles").agg(
            corpus.min_document_key().alias("doc_key"),
            count("*").alias("members"),
            F.min("node").alias("node"),
        )
    )
    duplicate_sets = distinct_sets.filter("members > 1").select(
        "set_digest", "members", col("node").alias("first")
    )
    sketches = join_groups(non_empty_rows, duplicate_sets, "set_digest", "node", "left")
    sketches = sketches.filter("first IS NULL OR first = node").select(
        "node", "payload"
    )

    candidates = materialize_narrow(
        _find_candidate_clusters(sketches, similarity).join(distinct_sets, "node")
    )
    labelled = distinct_sets.join(
        _verify_candidates(texts, candidates, similarity), "node", "left"
    )
    labelled = materialize_narrow(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    groups = labelled.groupBy("component").agg(
        corpus.min_document_key().alias("keeper"), F.sum("members").alias("members")
    )
    set_counts = labelled.withColumnRenamed("members", "copies")
    groups = materialize_narrow(groups.filter("members > 1"))
    canonical_keys = join_groups(set_counts, groups, "component", "node")
    canonical_keys = canonical_keys.select(
        "set_digest", "keeper", col("copies").alias("members")
    )
    grouped = join_groups(
        rows, materialize(canonical_keys), "set_digest", "node", "left"
    )
    return grouped.select("doc_key", "n_shingles", "keeper")


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle yields a single shingle; a text that is null or has no words yields none and never
    matches. ``component_id`` is the lowest document id in the component, and that document is kept.
    Duplicate rows get the same result, and other columns are ignored.
    """
    canonical_key = coalesce("keeper", "doc_key")
    grouped = materialize_and_clean_up(
        docs.sparkSession, partial(_group_documents, docs, similarity)
    )
    return grouped.select(
        col("doc_key.id").alias("doc_id"),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == col("doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, preserving all columns. Rows without words are always kept."""
    grouped = materialize_and_clean_up(
        docs.sparkSession, partial(_group_documents, docs, similarity)
    )
    marks = grouped.dropna().select(
        "doc_key", (col("keeper") == col("doc_key")).alias("kept")
    )
    return corpus.deduplicate_by_marks(docs, materialize(marks.distinct()))
