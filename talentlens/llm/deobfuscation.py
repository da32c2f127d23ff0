"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

The *source* is a character 4-gram model of words, fitted on the whole corpus. The *channel* assigns
a cost to each candidate for an observed character: keeping it, substituting a letter it resembles,
or deleting it. The candidates form a lattice, and Viterbi decoding finds the path with the lowest
combined source and channel cost. All costs are negative natural log probabilities.

Each distinct word in a batch is decoded once, vectorized across words with NumPy.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.batches import (
    split_texts,
    from_bytes,
    lengths_to_offsets,
    iter_text_chunks,
    to_bytes,
)
from talentlens.llm.corpus import decodable_text

# Maps each character to the letters it commonly replaces. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "#": "h",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between letters to evade word blocklists.
SEPARATOR_CHARS = (
    string.whitespace + ".-_*,/~'\N{NO-BREAK SPACE}\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
)

_KEEP_SYMBOL_COST = 2.0
_HOMOGLYPH_COST = 3.0
_SPACER_COST = 5.0
_SPACER_BETWEEN_SINGLES_COST = 0.125
_DOUBLED_COST, _STRETCHED_COST = 7.0, 0.25

# Symbol 0 is the word boundary, 1 to 26 are a to z, and all other letters share the rest.
_ALPHABET_SIZE = 40
_NUM_CONTEXTS = _ALPHABET_SIZE**3
_DELETION = -1
# Longer spans are decoded in chunks of this length.
_MAX_LATTICE_LENGTH = 256


def _build_symbol_table() -> np.ndarray:
    codepoints = np.arange(0x10000)
    is_letter = np.array([chr(codepoint).isalpha() for codepoint in codepoints])
    table = np.where(is_letter, 27 + codepoints % (_ALPHABET_SIZE - 27), 0).astype(
        np.uint8
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def _build_char_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(0x10000), [ord(character) for character in characters])


_SYMBOL_TABLE = _build_symbol_table()
_IS_SPACE = _build_char_mask(string.whitespace)
_IS_SPACER = _build_char_mask(SEPARATOR_CHARS)
_IS_LOOKALIKE = _build_char_mask("".join(HOMOGLYPHS))
_IS_PUNCTUATION = _build_char_mask(string.punctuation)


def _look_up(table: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
    return table.take(codepoints, mode="clip")


class _Spans(NamedTuple):
    """Strings stored as a flat array of code points with per-string offsets."""

    points: np.ndarray
    offsets: np.ndarray

    def shifted(
        self, values: np.ndarray, step: int, fill_value: int | bool
    ) -> np.ndarray:
        """Lag (1) or lead (-1) per-character values in each span, padding with ``fill_value``."""
        result = np.roll(values, step)
        result[self.offsets[:-1] if step > 0 else self.offsets[1:] - 1] = fill_value
        return result


def _to_spans(strings: pa.Array) -> _Spans:
    utf32 = to_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return _Spans(
        np.frombuffer(utf32, "<i4"),
        lengths_to_offsets(pc.utf8_length(strings).to_numpy()),
    )


def _to_strings(codepoints: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_widths = np.searchsorted([0, 0x80, 0x800, 0x10000], codepoints, "right")
    data = (
        codepoints[codepoints != _DELETION]
        .astype("<i4")
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )
    return from_bytes(
        np.frombuffer(data, np.uint8), lengths_to_offsets(byte_widths)[offsets]
    )


def _split_into_spans(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase texts and split after whitespace, except in runs of 3+ single-character tokens."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    is_space = _IS_SPACE[data]
    split_mask = np.append(True, is_space)
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    starts = bounds[:-1]
    ends = bounds[1:] - 1 - is_space[bounds[1:] - 1]

    extra_bytes = (
        ends - starts - np.searchsorted([0xC0, 0xE0, 0xF0], data[starts], "right")
    )
    has_punctuation = _IS_PUNCTUATION[data[starts]] | _IS_PUNCTUATION[data[ends]]
    is_single_char = (extra_bytes <= 0) | (extra_bytes == 1) & has_punctuation
    triples = np.flatnonzero(
        is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
    )
    split_mask[starts[triples + 1]] = split_mask[starts[triples + 2]] = False
    return split_texts(data, offsets, split_mask[:-1])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE, np.int64)
    for batch in iter_text_chunks(batches):
        encoded, _ = _split_into_spans(batch["text"])
        spans = _to_spans(encoded.dictionary)
        ngrams = prev_symbols = _look_up(_SYMBOL_TABLE, spans.points).astype(np.int32)
        in_word = np.ones(len(ngrams), bool)
        for lag in (1, 2, 3):
            prev_symbols = spans.shifted(prev_symbols, 1, 0)
            in_word &= prev_symbols > 0
            ngrams = ngrams + in_word * prev_symbols * _ALPHABET_SIZE**lag
        span_counts = np.bincount(
            encoded.indices.to_numpy(), minlength=len(encoded.dictionary)
        )
        np.add.at(counts, ngrams, np.repeat(span_counts, np.diff(spans.offsets)))
    # Skip n-gram 0: it represents consecutive boundaries, which are not part of any word.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model with Witten-Bell smoothing and return each 4-gram's cost.

    The alphabet is fixed, so the model takes about 10 MB regardless of corpus size.
    """
    partials = docs.select(decodable_text()).mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    totals = partials.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape((_ALPHABET_SIZE,) * 4)

    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for num_summed_axes in (3, 2, 1, 0):
        marginals = counts.sum(axis=tuple(range(num_summed_axes)))
        num_types = np.maximum(np.count_nonzero(marginals, axis=-1, keepdims=True), 1)
        probs = (marginals + num_types * probs) / (
            marginals.sum(axis=-1, keepdims=True) + num_types
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def _deletion_costs(spans: _Spans) -> np.ndarray:
    """Return the channel cost of deleting each character, or infinity if it cannot be deleted."""
    codepoints = spans.points
    is_sep = _look_up(_IS_SPACER, codepoints)
    in_word = (_look_up(_SYMBOL_TABLE, codepoints) > 0) | _look_up(
        _IS_LOOKALIKE, codepoints
    ) & ~is_sep
    costs = np.full(len(codepoints), np.inf, np.float32)

    is_repeat = (in_word | is_sep) & (
        codepoints == spans.shifted(codepoints, 1, _DELETION)
    )
    costs[is_repeat] = _DOUBLED_COST
    is_elongated = (
        is_sep
        | spans.shifted(is_repeat, 1, False)
        | spans.shifted(is_repeat, -1, False)
    )
    costs[is_repeat & is_elongated] = _STRETCHED_COST

    prev_in_word = spans.shifted(in_word, 1, False)
    next_in_word = spans.shifted(in_word, -1, False)
    costs[is_sep & prev_in_word & next_in_word] = _SPACER_COST
    is_isolated = in_word & ~prev_in_word & ~next_in_word
    is_spaced = spans.shifted(is_isolated, 1, False) & spans.shifted(
        is_isolated | is_repeat, -1, False
    )
    costs[is_sep & is_spaced] = _SPACER_BETWEEN_SINGLES_COST
    return costs


def _build_lattice(
    codepoints: np.ndarray, deletion_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of candidates (keep, delete, substitute) and a row of costs per character."""
    shape = (len(codepoints), 2 + max(map(len, HOMOGLYPHS.values())))
    candidates = np.full(shape, _DELETION, np.int32)
    costs = np.full(shape, np.inf, np.float32)
    is_symbol = (_look_up(_SYMBOL_TABLE, codepoints) == 0) & ~_look_up(
        _IS_SPACE, codepoints
    )
    is_penalized = is_symbol | (deletion_costs == _SPACER_BETWEEN_SINGLES_COST)
    candidates[:, 0], costs[:, 0], costs[:, 1] = (
        codepoints,
        _KEEP_SYMBOL_COST * is_penalized,
        deletion_costs,
    )
    glyph_indices = np.flatnonzero(_look_up(_IS_LOOKALIKE, codepoints))
    for glyph, letters in HOMOGLYPHS.items():
        cells = glyph_indices[codepoints[glyph_indices] == ord(glyph)], slice(
            2, 2 + len(letters)
        )
        candidates[cells] = [ord(letter) for letter in letters]
        costs[cells] = _HOMOGLYPH_COST + math.log(len(letters))
    return candidates, costs


def _argmin_per_state(state: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost hypothesis per state, taking the first on ties."""
    order = np.argsort(state, kind="stable")
    starts = np.flatnonzero(np.diff(state[order], prepend=-1))
    min_costs = np.minimum.reduceat(cost[order], starts)
    best = order[
        cost[order] == np.repeat(min_costs, np.diff(starts, append=len(order)))
    ]
    return best[np.diff(state[best], prepend=-1) > 0]


def viterbi(
    candidates: np.ndarray,
    channel_costs: np.ndarray,
    offsets: np.ndarray,
    model: np.ndarray,
) -> np.ndarray:
    """Find the lowest-cost path through each lattice and return one candidate per position.

    A hypothesis consists of a position, a three-symbol context and a cost. Each step extends all
    hypotheses by one position and keeps the lowest-cost one per (position, context) state.
    """
    is_last = np.zeros(len(candidates), bool)
    is_last[offsets[1:] - 1] = True
    position = offsets[:-1]
    active = np.arange(len(position))
    context = 0 * position
    cost = np.zeros(len(position))
    backpointers = []
    while len(position):
        parent, arc = np.nonzero(np.isfinite(channel_costs[position]))
        position = position[parent]
        context = context[parent]
        candidate = candidates[position, arc]
        symbol = _look_up(_SYMBOL_TABLE, candidate)
        is_deletion = candidate == _DELETION
        ngram = context * _ALPHABET_SIZE + symbol
        cost = (
            cost[parent]
            + channel_costs[position, arc]
            + np.where(is_deletion, 0, model[ngram])
        )
        context = np.where(is_deletion, context, ngram % _NUM_CONTEXTS * (symbol > 0))
        is_final = is_last[position]
        cost[is_final] += model[context[is_final] * _ALPHABET_SIZE]
        context[is_final] = 0

        best = _argmin_per_state(position * _NUM_CONTEXTS + context, cost)
        backpointers.append((active[parent[best]], position[best], candidate[best]))
        active = np.flatnonzero(~is_final[best])
        position = position[best][active] + 1
        context = context[best][active]
        cost = cost[best][active]

    decoded = np.empty(len(candidates), np.int32)
    path_indices = np.empty(0, np.int64)
    for parent, position, candidate in reversed(backpointers):
        path_indices = np.append(path_indices, np.flatnonzero(is_last[position]))
        decoded[position[path_indices]] = candidate[path_indices]
        path_indices = parent[path_indices]
    return decoded


def _decode(strings: pa.Array, model: np.ndarray) -> pa.Array:
    """Decode ambiguous spans that contain a letter, leaving other spans unchanged."""
    spans = codepoints, offsets = _to_spans(strings)
    deletion_costs = _deletion_costs(spans)

    def any_in_span(mask: np.ndarray) -> np.ndarray:
        return np.repeat(np.logical_or.reduceat(mask, offsets[:-1]), np.diff(offsets))

    is_ambiguous = np.isfinite(deletion_costs) | _look_up(_IS_LOOKALIKE, codepoints)
    is_letter = _look_up(_SYMBOL_TABLE, codepoints) > 0
    indices = np.flatnonzero(any_in_span(is_ambiguous) & any_in_span(is_letter))
    pos_in_span = indices - np.repeat(offsets[:-1], np.diff(offsets))[indices]
    lattice_offsets = np.append(
        np.flatnonzero(pos_in_span % _MAX_LATTICE_LENGTH == 0), len(indices)
    )
    decoded = codepoints.copy()
    decoded[indices] = viterbi(
        *_build_lattice(codepoints[indices], deletion_costs[indices]),
        lattice_offsets,
        model,
    )
    return _to_strings(decoded, offsets)


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely original form of each non-null text, in lowercase."""
    encoded, span_offsets = _split_into_spans(texts)
    data, offsets = to_bytes(_decode(encoded.dictionary, model).take(encoded.indices))
    return from_bytes(data, offsets[span_offsets]).cast(pa.string())
