"""Fuzzy matching by edit distance, using equi-joins to avoid all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substring,
)

from talentlens.operators.sizing import overall


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Build edges connecting the distinct, non-empty values of ``word`` that are one edit apart.

    Words that differ by a substitution are equal after deleting that position from both. Each is
    linked to the smallest word in its group, which connects them without enumerating all pairs. A
    word that differs from a shorter one by an insertion equals it after deleting that position.
    """
    word, position = col("word"), col("place")
    deletion_variant = concat(
        left(word, position - 1), right(word, F.length(word) - position)
    )
    deletions = words.withColumn("place", _explode_range(1, F.length(word))).withColumn(
        "rest", deletion_variant
    )
    # Each window partition is bounded by the alphabet size.
    substitutions = (
        deletions.repartition("rest")
        .withColumn("lowest", F.min(word).over(Window.partitionBy("rest", "place")))
        .filter(word != col("lowest"))
    )
    insertions = deletions.join(words.toDF("rest"), "rest", "left_semi")
    return substitutions.select("word", "lowest").union(
        insertions.select("word", "rest")
    )


def join_within_edit_distance(
    values: DataFrame, words: DataFrame, max_distance: int
) -> DataFrame:
    """Join each ``value`` to every ``word`` within ``max_distance`` edits, adding ``distance``.

    Other columns of both sides are kept, and pairs may be duplicated. When a word is split into
    ``max_distance + 1`` segments, at least one appears unchanged in a matching value at nearly the
    same position (Li et al., 2011). Levenshtein distance is computed only for pairs that share one.
    """
    num_segments = max_distance + 1
    length = col("_length")
    segment = col("_piece")
    shift = col("_shift")
    start, end = (
        floor(length * index / num_segments).cast("int")
        for index in (segment, segment + 1)
    )

    def explode_segments(df: DataFrame, text_column: str, max_edits: int) -> DataFrame:
        text_length = F.length(text_column)
        return (
            df.withColumn(
                "_length",
                _explode_range(
                    greatest(text_length - max_edits, lit(0)), text_length + max_edits
                ),
            )
            .withColumn("_piece", _explode_range(0, max_distance))
            .withColumn("_shift", _explode_range(-max_edits, max_edits))
            # Edits before the segment shift it; later edits explain the remaining length difference.
            .filter(
                (F.abs(shift) + F.abs(text_length - length - shift) <= max_edits)
                & (start + shift >= 0)
            )
            .withColumn("_text", substring(text_column, start + shift + 1, end - start))
        )

    max_word_length = overall(words, F.max(F.length("word")))
    candidates = values.filter(F.length("value") <= max_word_length + max_distance)
    return (
        explode_segments(candidates, "value", max_distance)
        .join(explode_segments(words, "word", 0), ["_length", "_piece", "_text"])
        .withColumn("distance", levenshtein("value", "word"))
        .filter(col("distance") <= max_distance)
        .select(*values.columns, *words.columns, "distance")
    )
