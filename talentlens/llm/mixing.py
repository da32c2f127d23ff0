"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each source's documents are ordered by a seeded hash. Its word budget is filled with as many full
epochs as fit, followed by a partial epoch. Prefix sums over a range-partitioned sort give each
document its word offset within the source, so no source has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from talentlens.llm.corpus import document_key, wrap_with_document_key, text_or_empty
from talentlens.operators.sequences import with_running_total
from talentlens.operators.sizing import create_local_dataframe, overall
from talentlens.operators.skew import join_groups
from talentlens.scratch import materialize

_SAMPLING_KEY = ["origin", "doc_key"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources get zero weight, or a
    list cycled over the sources in code point order, nulls last. The word budget is ``share`` times
    the corpus word count. Each source is capped at ``max_epochs`` epochs, and its excess budget is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("bigint")


def _first_words(text: Column, count: Column) -> Column:
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), "")


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts null sources last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "origin"
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sources.join(
            lookup.select(_source_key(), "weight"), "origin", "left"
        )
        return weighted.fillna({"weight": 0})
    ranked = with_running_total(
        sources.withColumn("one", lit(1)), [], ["origin"], "one"
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight = get(weight_array, (col("before") % len(weights)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, allocating the budget by weighted water-filling.

    The fill level is the words per unit of weight at which the capped targets sum to the budget.
    Sources saturate in order of cap / weight. Assuming that exactly the sources before a given one
    are capped never overestimates the level and is exact for one source, so the maximum is used.
    """
    cap = col("source_size") * float(config.max_epochs)
    sources = materialize(_with_weights(sources, config.weights).withColumn("cap", cap))
    sort_cols = ["full_at", "origin"]
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    cumulative_caps = with_running_total(active_sources, [], sort_cols, "cap")
    cumulative_caps = cumulative_caps.select(
        *sort_cols, "weight", col("before").alias("capped")
    )
    budget = overall(sources, F.sum("source_size")) * float(config.share)
    level = try_divide(budget - col("capped"), col("total") - col("before"))
    levels = with_running_total(cumulative_caps, [], sort_cols, "weight").select(
        level.alias("level")
    )
    target = col("weight") * overall(levels, coalesce(F.max("level"), lit(0.0)))
    return materialize(sources.withColumn("target", least("cap", target)).drop("cap"))


def _measure_documents(docs: DataFrame) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    return materialize(docs.select(_source_key(), document_key(), size))


def _cut(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the words to sample per row (``taken``) for each distinct document in a source."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    distinct_docs = doc_sizes.groupBy(*_SAMPLING_KEY, "size").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    hashed_docs = distinct_docs.withColumn(
        "draw", xxhash64(lit(config.seed), "doc_key")
    )
    doc_offsets = with_running_total(
        hashed_docs, ["origin"], ["draw", "doc_key"], "words"
    )

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        greatest(budget % epoch_size - col("before"), lit(0)), "words"
    )
    total_words = (
        call_function("div", budget, epoch_size) * col("words") + partial_epoch_words
    )
    words_per_row = call_function("div", total_words, col("rows")).alias("taken")
    plan = join_groups(doc_offsets, _with_targets(sources, config), "origin", "draw")
    return plan.select(
        *_SAMPLING_KEY, "size", "source_size", "weight", "target", words_per_row
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row. ``docs`` must have a ``source`` column.

    Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken`` across all epochs, ``source`` and ``weight``. Per source, ``taken`` sums to the
    rounded target. Null is treated as a separate source, and texts without words are never sampled.
    Duplicate rows are counted separately and split their document's allocation equally, rounded
    down. The result is deterministic.
    """
    doc_sizes = _measure_documents(docs)
    return doc_sizes.join(_cut(doc_sizes, config), [*_SAMPLING_KEY, "size"]).select(
        col("doc_key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
        "weight",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply ``plan_mix``: emit each row once per epoch it is sampled in, preserving all columns.

    The document that exhausts a source's budget is truncated after the last sampled word.
    """
    plan = (
        _cut(_measure_documents(docs), config)
        .filter("taken > 0")
        .select(*_SAMPLING_KEY, "size", "taken")
    )
    rows = wrap_with_document_key(docs, _source_key()).join(plan, _SAMPLING_KEY)
    remaining_words = explode(sequence("taken", lit(1), -col("size"))).alias("left")
    text = when(col("left") >= col("size"), col("row.text")).otherwise(
        _first_words(col("row.text"), col("left"))
    )
    epochs = rows.select("row", "size", remaining_words)
    return epochs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
