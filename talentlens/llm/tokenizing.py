"""Encode text using a ``tokenizers`` definition, caching token ids per distinct word.

A BPE tokenizer pre-tokenizes text into words and never merges across them. Splitting at a subset
of those boundaries therefore gives the same ids, and lets a task call the tokenizer only for
uncached words. Tokenizers with an unrecognised pre-tokenizer fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from talentlens.llm.batches import (
    split_texts,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
    to_list_array,
)

# The split pattern and normalisers known not to operate across word boundaries.
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# A space followed by letters whose UTF-8 byte length is unchanged by those normalisers.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÿ]+$"
_WORDS_PER_LINE = 100
_CACHE_BYTES = 24 << 20


def read_definition(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The definition is shipped with the tasks, so executors don't need a copy of the file.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _splits_at_word_ends(config: dict) -> bool:
    """Check for a byte-level BPE tokenizer with one of the two common pre-tokenization rules."""
    model = config["model"]
    pre_tokenizers = _component_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        [step["type"] for step in pre_tokenizers]
        in (["ByteLevel"], ["Split", "ByteLevel"])
        and (
            pre_tokenizers[0].get("use_regex", False)
            or pre_tokenizers[0].get("pattern") == _WORD_SPLIT_PATTERN
        )
        and not pre_tokenizers[-1]["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        )
        and not any(
            t["normalized"] or t["content"].strip().isalpha()
            for t in config["added_tokens"]
        )
    )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark ASCII non-letters after an ASCII letter, and spaces after a visible character."""
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_visible = (data > ord(" ")) & (data < 0x7F)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    word_ends = np.zeros(len(data), bool)
    word_ends[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | is_visible[
        :-1
    ] & (data[1:] == ord(" "))
    return word_ends


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return token byte lengths, indexed by id. Byte-level tokens have one character per byte."""
    vocabulary = config["model"]["vocab"]
    suffix = config["model"]["end_of_word_suffix"] or ""
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [
        len(token.removesuffix(suffix)) for token in vocabulary
    ]
    return lengths


class Encoder:
    """Batch encoder producing the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        config = json.loads(definition)
        self.works_by_word = _splits_at_word_ends(config)
        if self.works_by_word:
            self._added_tokens = [token["content"] for token in config["added_tokens"]]
            self._widths = _token_byte_lengths(config)
            self._dropped_spaces = (
                2 - self._widths[self._ask([" a"]).flatten().to_numpy()].sum()
            )
            self._known_words = pa.array([], pa.large_string())
            self._known_ids = self._ask([])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and each text's offset into it.

        ``end_id`` is appended to every text, including empty ones.
        """
        if self.works_by_word:
            words, word_offsets = self._cut(texts)
            encoded = self._look_up(words.dictionary).take(words.indices)
        else:
            encoded = self._ask(texts.to_pylist())
            word_offsets = np.arange(len(texts) + 1)
        ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[word_offsets].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array([encode([text])[0].ids for text in texts], pa.list_(pa.int32()))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = to_bytes(texts)
        split_mask = _mark_word_ends(data)
        raw_bytes = data.tobytes()
        for token in (
            token for token in self._added_tokens if token.encode() in raw_bytes
        ):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                split_mask[offsets[row] : offsets[row + 1]] = False
        return split_texts(data, offsets, split_mask)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        new_indices = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[new_indices] = len(self._known_words) + np.arange(
            len(new_indices)
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, plain_words, other_words]
        )
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._ask_in_lines(plain_words),
                self._ask(other_words.to_pylist()),
            ]
        )
        return self._known_ids.take(cache_indices)

    def _ask_in_lines(self, plain: pa.Array) -> pa.ListArray:
        """Encode plain words in batches to halve the cost, then split the ids by byte length."""
        data, offsets = to_bytes(plain)
        lines = from_bytes(data, np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1]))
        ids = self._ask(lines.to_pylist()).flatten().to_numpy()
        word_bounds = offsets - self._dropped_spaces * np.arange(len(offsets))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), word_bounds)
        )


def broadcast_encoder(
    spark: SparkSession, definition: str, plain_specials: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the definition and return a getter for a lazily created, per-worker encoder.

    A worker retains a broadcast value while its tasks use it, so they reuse the word cache too.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], plain_specials)
        return state["encoder"]

    return get_encoder
