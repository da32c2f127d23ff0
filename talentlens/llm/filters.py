"""Approximate membership filters for unsigned 64-bit hashes, with no false negatives."""

from __future__ import annotations

import itertools
import math
import struct

import numpy as np

from talentlens.llm.batches import mix64, sorted_distinct

_BLOOM_BITS_PER_KEY = 16
# Offsets of six-bit fields in the hash. Each field selects one bit within the same word.
_BLOOM_HASH_SHIFTS = (34, 40, 46, 52, 58)
# Fold the filter in half as long as the resulting fill ratio is at most about one third.
_FOLD_FILL_THRESHOLD = 0.18

_FUSE_HEADER = "<QQQ"


def bloom_cells(
    hashes: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash. ``num_words`` must be a power of two."""
    mixed = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for shift in _BLOOM_HASH_SHIFTS:
        masks |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return mixed.view(np.int64) & (num_words - 1), masks


class BloomFilter:
    """A word-blocked Bloom filter that can be folded in half once its fill ratio is known."""

    def __init__(self, capacity: int) -> None:
        self.words = np.zeros(
            1 << (capacity * _BLOOM_BITS_PER_KEY // 64).bit_length(), np.uint64
        )

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes into the filter."""
        np.bitwise_or.at(self.words, *bloom_cells(hashes, len(self.words)))

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        word_indices, masks = bloom_cells(hashes, len(self.words))
        return self.words[word_indices] & masks == masks

    def shrink(self, max_bytes: int) -> None:
        """Repeatedly halve the filter while it is sparse or larger than ``max_bytes``."""
        while len(self.words) > 1 and (
            self.words.nbytes > max_bytes or self._is_sparse()
        ):
            self.words = np.bitwise_or(*np.split(self.words, 2))

    def _is_sparse(self) -> bool:
        return np.bitwise_count(self.words).mean() < 64 * _FOLD_FILL_THRESHOLD


class FuseFilter:
    """A static binary fuse filter (Graf and Lemire, 2022).

    Uses about 9 bits per key, with a false positive rate of about 0.4%. Each key maps to one cell
    in each of three consecutive segments, and the XOR of those cells equals its fingerprint.
    """

    def __init__(
        self, seed: int, segment_length: int, segments: int, cells: np.ndarray
    ) -> None:
        self.seed = seed
        self.segment_length = segment_length
        self.segments = segments
        self.cells = cells

    @classmethod
    def build(cls, hashes: np.ndarray) -> FuseFilter:
        """Build a filter from the hashes, retrying with new seeds until peeling succeeds."""
        keys = sorted_distinct(hashes)
        # Sizing formulas from the paper for 3-wise filters.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(18, int(log_size / math.log(3.33) + 2.25))
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        segments = max(1, math.ceil(capacity / segment_length) - 2)
        attempts = (
            cls(
                seed,
                segment_length,
                segments,
                np.zeros((segments + 2) * segment_length, np.uint8),
            )
            for seed in itertools.count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        """Deserialize a filter produced by ``to_bytes``."""
        cells = np.frombuffer(data, np.uint8, offset=struct.calcsize(_FUSE_HEADER))
        return cls(*struct.unpack_from(_FUSE_HEADER, data), cells)

    def to_bytes(self) -> bytes:
        """Serialize the filter."""
        header = struct.pack(
            _FUSE_HEADER, self.seed, self.segment_length, self.segments
        )
        return header + self.cells.tobytes()

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        cell_indices, fingerprints = self._locate(hashes)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(mix64(hashes) + np.uint64(self.seed))
        first_segment = ((mixed >> np.uint64(8)) % np.uint64(self.segments)).astype(
            np.int64
        )
        steps = np.arange(3)
        offsets = (
            mix64(mixed).view(np.int64)[:, None] >> 20 * steps & self.segment_length - 1
        )
        cell_indices = (first_segment[:, None] + steps) * self.segment_length + offsets
        return cell_indices, mixed.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign the cells in reverse order."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )
        rounds = []
        singleton_cells = np.flatnonzero(key_counts == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_cells], return_index=True
            )
            rounds.append((peeled, singleton_cells[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.repeat(peeled, 3))
            singleton_cells = affected_cells[key_counts[affected_cells] == 1]
        for peeled, assigned_cells in reversed(rounds):
            partial_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ partial_xor
        return not key_counts.any()
