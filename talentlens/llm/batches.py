"""Moving between Arrow batches and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels need some tens of bytes of working memory for each byte of text.
_CHUNK_BYTES = 2 << 20


def chunk_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(first row, row count)`` of runs that exceed two megabytes by at most one row."""
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    yield from zip(
        firsts.tolist(), np.diff(firsts, append=len(sizes)).tolist(), strict=True
    )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of non-null texts into slices of bounded size. No text is split."""
    for first, count in chunk_bounds(pc.binary_length(texts).to_numpy()):
        yield texts.slice(first, count)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a non-null ``text`` into batches of bounded size. No text is split."""
    for batch in batches:
        for first, count in chunk_bounds(pc.binary_length(batch["text"]).to_numpy()):
            yield batch.slice(first, count)
        # Workers outlive their tasks, and shouldn't sit on the memory of their largest batch.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return where each of some consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View non-null texts as one run of UTF-8 bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """View a run of bytes as texts, or as another ``kind`` with 64-bit offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind or pa.large_string(), len(offsets) - 1, buffers)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before each marked byte, so that work can be done once per distinct piece.

    Returns all pieces, and the offsets of each text's pieces among them.
    """
    starts = np.append(cut_before, True)
    starts[offsets] = True
    cuts = np.flatnonzero(starts)
    return from_bytes(data, cuts).dictionary_encode(), np.searchsorted(cuts, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Give each non-null text an unsigned 64-bit hash."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, with the constants of SplitMix64's finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
