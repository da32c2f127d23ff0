"""Toxicity scoring on deobfuscated text.

A few abusive words make a text toxic regardless of its length, so the classifier is a noisy-OR:
each *cue*, a word or word prefix, independently makes a text toxic with its own probability.
Fitting explains away harmless words that merely co-occur with real cues, for example in duplicate
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, desc, xxhash64, zeroifnull
from pyspark.sql.types import DoubleType, StringType

from talentlens.llm import deobfuscation
from talentlens.llm.batches import (
    lengths_to_offsets,
    sorted_distinct,
    iter_text_chunks,
    iter_text_slices,
    to_list_array,
)
from talentlens.llm.corpus import decodable_text
from talentlens.operators.skew import broadcast_if_fits
from talentlens.scratch import materialize, workspace

_STEM_LENGTHS = range(4, 9)
# Prior odds against a feature being a cue, and the lower bound on the posterior odds.
_PRIOR_DOUBT, _LEAST_DOUBT = 1000.0, 0.002
_EM_STEPS = 300
# Scale down cue activation probabilities during fitting so that co-occurring cues are all learned.
_FITTING_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR classifier.

    ``characters`` is the broadcast character model, ``chances`` holds the activation probabilities
    of the ``cues``, and ``leak`` is the probability that a text with no cues is toxic.
    """

    characters: Broadcast
    cues: list[str]
    chances: np.ndarray
    leak: float


def _extract_features(
    texts: pa.Array, cues: pa.Array | None = None
) -> tuple[pa.ListArray, pa.Array]:
    """Encode each deobfuscated text's distinct words and stems as indices into a vocabulary.

    The vocabulary is ``cues`` if given, otherwise all observed features, and is also returned.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(encoded_tokens.dictionary, r"[^\pL\pM]+")
    words = token_words.flatten()
    token_indices = token_words.value_parent_indices().to_numpy()

    # Append a space to distinguish a whole word from the stem of a longer one.
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    forms = [
        terminated_words,
        *(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _STEM_LENGTHS
        ),
    ]
    if cues is None:
        cues = pa.concat_arrays(forms).unique()
    codes = pc.index_in(pa.concat_arrays(forms), cues).fill_null(-1).to_numpy()
    codes = codes.reshape(len(forms), len(words)).T
    is_valid = (codes >= 0) & (pc.binary_length(words).to_numpy() > 0)[:, None]
    feature_counts = np.bincount(
        token_indices[is_valid.nonzero()[0]], minlength=len(token_words)
    )

    token_features = to_list_array(
        codes[is_valid], lengths_to_offsets(feature_counts)
    ).take(encoded_tokens.indices)
    rows = tokens.value_parent_indices().to_numpy()[
        token_features.value_parent_indices().to_numpy()
    ]
    stride = len(cues) + 1
    rows, codes = np.divmod(
        sorted_distinct(rows * stride + token_features.flatten().to_numpy()), stride
    )
    return (
        to_list_array(
            codes, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
        cues,
    )


def deobfuscated_text(char_model: Broadcast) -> Column:
    """Return the most likely lowercase original of ``text`` under a broadcast character model."""

    def restore(texts: pa.Array) -> pa.Array:
        chunks = [
            deobfuscation.deobfuscate(chunk, char_model.value)
            for chunk in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return arrow_udf(restore, StringType())(decodable_text())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        code_lists, features = _extract_features(batch["text"])
        codes = code_lists.flatten().to_numpy()
        rows = code_lists.value_parent_indices().to_numpy()
        is_toxic = batch["toxic"].to_numpy()[rows] > 0
        yield pa.record_batch(
            {
                "cue": features,
                "toxic": np.bincount(codes[is_toxic], minlength=len(features)),
                "uses": np.bincount(codes, minlength=len(features)),
            }
        )


def _find_candidate_cues(
    examples: DataFrame, base_rate: float, max_cues: int
) -> pa.Table:
    """Select features found in multiple toxic texts, with a toxic rate well above the base rate."""
    return (
        examples.mapInArrow(_count_features, "cue string, toxic bigint, uses bigint")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .filter(
            (col("toxic") > 1) & (col("toxic") >= col("uses") * (1 + base_rate) / 2)
        )
        .orderBy(desc("toxic"), "cue")
        .limit(max_cues)
        .toArrow()
    )


def _collect_cue_lists(examples: DataFrame, cues: pa.Array) -> pa.ListArray:
    def extract_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            yield pa.record_batch({"cues": _extract_features(batch["text"], cues)[0]})

    cues_df = examples.select("text").mapInArrow(extract_cues, "cues array<bigint>")
    return cues_df.toArrow()["cues"].combine_chunks()


def _spurious_cue_odds(
    toxic_counts: np.ndarray, doc_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate the odds that a feature occurs in toxic texts by chance, as some rare words do."""
    clean_counts = doc_counts - toxic_counts
    toxic_rate = toxic_counts / doc_counts
    log_likelihood_ratio = toxic_counts * np.log(toxic_rate / base_rate)
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / doc_counts / (1 - base_rate)
    )
    return _LEAST_DOUBT + _PRIOR_DOUBT * np.exp(-log_likelihood_ratio)


def _fit_noisy_or(
    toxic_cue_lists: pa.ListArray, doc_counts: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation-maximisation, using spurious-cue odds as non-toxic pseudo-counts.

    Non-toxic examples contribute only through ``doc_counts``, since no cue activated in them.
    """
    rows = toxic_cue_lists.value_parent_indices().to_numpy()
    codes = toxic_cue_lists.flatten().to_numpy()
    toxic_counts = np.bincount(codes, minlength=len(doc_counts))
    trials = doc_counts + _spurious_cue_odds(
        toxic_counts, doc_counts, len(toxic_cue_lists) / (num_examples + 1)
    )
    cue_probs = np.full(len(doc_counts), 1e-3)
    leak = 1e-3
    for _ in range(_EM_STEPS):
        scores = _noisy_or_scores(
            rows,
            np.log1p(-_FITTING_STRENGTH * cue_probs)[codes],
            leak,
            len(toxic_cue_lists),
        )
        expected_activations = cue_probs * np.bincount(
            codes, (1 / scores)[rows], len(doc_counts)
        )
        cue_probs = np.minimum(expected_activations, toxic_counts) / trials
        leak = leak * (1 / scores).sum() / (num_examples + 1)
    return cue_probs, float(leak)


def _noisy_or_scores(
    rows: np.ndarray, log_miss_probs: np.ndarray, leak: float, num_rows: int
) -> np.ndarray:
    return np.abs(
        np.expm1(np.bincount(rows, log_miss_probs, num_rows) + np.log1p(-leak))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_cues: int = 100_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and learn cues from ``doc_id, toxic`` labels.

    The classifier trains on at most ``max_examples`` labels, sampled by a hash of the id, and has
    at most ``max_cues`` parameters. Null labels and ids are ignored, and conflicting labels resolve
    to toxic. If there are no toxic examples, every text scores 0.
    """
    char_model = docs.sparkSession.sparkContext.broadcast(
        deobfuscation.fit_character_model(docs)
    )
    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with workspace(docs.sparkSession):
        labelled_df = docs.select("doc_id", "text").join(
            broadcast_if_fits(materialize(sampled_labels)), "doc_id"
        )
        examples = materialize(
            labelled_df.select(deobfuscated_text(char_model).alias("text"), "toxic")
        )
        num_examples, base_rate = examples.agg(
            count("*"), zeroifnull(avg("toxic"))
        ).first()
        candidates = _find_candidate_cues(examples, base_rate, max_cues)
        cues = candidates["cue"].combine_chunks()
        toxic_cue_lists = _collect_cue_lists(examples.filter("toxic > 0"), cues)

    cue_probs, leak = _fit_noisy_or(
        toxic_cue_lists, candidates["uses"].to_numpy(), num_examples
    )
    # Round to remove nondeterminism caused by floating-point summation order.
    cue_probs = cue_probs.round(6).clip(max=1 - 1e-6)
    is_nonzero = cue_probs > 0
    return ToxicityModel(
        char_model,
        cues.filter(is_nonzero).to_pylist(),
        cue_probs[is_nonzero],
        round(leak, 9),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the full ``text`` is toxic, using no other column.

    A text with no cues, including a null or empty one, scores the model's leak probability.
    """

    def score(texts: pa.Array) -> pa.Array:
        cues = pa.array(model.cues, pa.string())
        log_miss_probs = np.log1p(-model.chances)
        scores = []
        for chunk in iter_text_slices(texts):
            code_lists, _ = _extract_features(
                deobfuscation.deobfuscate(chunk, model.characters.value), cues
            )
            rows = code_lists.value_parent_indices().to_numpy()
            codes = code_lists.flatten().to_numpy()
            scores.append(
                _noisy_or_scores(rows, log_miss_probs[codes], model.leak, len(chunk))
            )
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return arrow_udf(score, DoubleType())(decodable_text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(toxicity_score(model) < threshold)
