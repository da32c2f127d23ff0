"""Format chosen and rejected conversations for preference training.

The common prefix of both conversations is rendered and tokenized once, as the prompt. The remaining
turns on each side form its completion, which has a per-token loss mask.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from talentlens.llm.batches import chunk_bounds, to_list_array
from talentlens.llm.tokenizing import Encoder, broadcast_encoder

_PAIR_FIELDS = ("prompt", "chosen", "rejected")
_TOKEN_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, line feed, text, ``closing``, line feed.

    The two special tokens use the first two ids after the tokenizer's vocabulary. They are inserted
    by id, so text that contains one literally can't end its turn or impersonate another role.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            opening = lit(self.opening)
            closing = lit(f"{self.closing}\n")
            return concat(opening, turn["role"], lit("\n"), turn["text"], closing)

        return array_join(transform(turns, render_turn), "")


def collect_turns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one ``turns`` array per conversation.

    Rows are deduplicated and sorted by turn number, nulls last, with ties broken by role and text.
    A conversation is one training example, so it must fit in a single row.
    """
    sorted_turns = sort_array(
        collect_set(struct(isnull("turn"), "turn", "role", "text"))
    )
    turns = transform(
        sorted_turns, lambda t: struct(t["role"].alias("role"), t["text"].alias("text"))
    )
    return df.groupBy(*keys).agg(turns.alias("turns"))


def _fill_turn_defaults(turns_col: str, template: ChatTemplate) -> Column:
    def normalize_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        text = coalesce(turn["text"], lit(""))
        return struct(
            make_valid_utf8(role).alias("role"), make_valid_utf8(text).alias("text")
        )

    return coalesce(transform(turns_col, normalize_turn), array()).alias(turns_col)


def _split_common_prefix(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Split each pair into a prompt (the longest common prefix of turns) and two completions."""
    normalized = pairs.select(
        "pair_id",
        _fill_turn_defaults("chosen", template),
        _fill_turn_defaults("rejected", template),
    )
    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (array_position(array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    n_prompt_turns = col("n_prompt_turns")
    return normalized.withColumn("n_prompt_turns", prefix_length).select(
        "pair_id",
        n_prompt_turns,
        F.slice("chosen", 1, n_prompt_turns).alias("prompt_turns"),
        *(
            F.slice(side, n_prompt_turns + 1, size(side)).alias(f"{side}_turns")
            for side in _PAIR_FIELDS[1:]
        ),
    )


def _pair_status(template: ChatTemplate) -> Column:
    chosen = col("chosen_turns.role")
    rejected = col("rejected_turns.role")
    role = template.trained_role
    return (
        when(size(chosen) + size(rejected) == 0, "identical")
        .when(
            ~array_contains(chosen, role) | ~array_contains(rejected, role),
            "missing_answer",
        )
        .when(
            (get(chosen, 0) != role) | (get(rejected, 0) != role), "different_context"
        )
        .otherwise("ok")
    )


def _tokenize(
    conversations: pa.ListArray, encoder: Encoder, trained_role: str
) -> list[pa.Array]:
    """Return each conversation's token ids and loss mask.

    The mask is true for the text and closing token of each ``trained_role`` turn.
    """
    turns = conversations.flatten()
    roles, num_turns = turns.field("role"), len(turns)
    special_ids = encoder.vocabulary_size + np.arange(2, dtype=np.int32)
    segments = pa.concat_arrays(
        [
            to_list_array(
                *encoder.encode(pc.binary_join_element_wise(roles, "", "\n"))
            ),
            to_list_array(*encoder.encode(turns.field("text"))),
            to_list_array(special_ids, np.arange(3)),
            to_list_array(*encoder.encode(pa.array(["\n"]))),
        ]
    )
    header = np.arange(num_turns)
    text = num_turns + np.arange(num_turns)
    opening, closing, line_feed = (
        np.full(num_turns, 2 * num_turns + i) for i in range(3)
    )
    segment_indices = np.column_stack([opening, header, text, closing, line_feed])
    is_trained_role = pc.equal(roles, trained_role).to_numpy(zero_copy_only=False)
    segment_mask = is_trained_role[:, None] & np.array(
        [False, False, True, True, False]
    )

    ordered_segments = segments.take(segment_indices.ravel())
    bounds = ordered_segments.offsets.to_numpy()
    turn_offsets = conversations.offsets.to_numpy()
    offsets = bounds[segment_indices.shape[1] * (turn_offsets - turn_offsets[0])]
    loss_mask = np.repeat(segment_mask.ravel(), np.diff(bounds))
    return [
        to_list_array(ordered_segments.flatten(), offsets),
        to_list_array(loss_mask, offsets),
    ]


def format_preferences(
    pairs: DataFrame, tokenizer: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render and tokenize preference pairs without a shuffle.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of role and text structs.
    Returns ``pair_id``, ``status``, ``n_prompt_turns``, the texts ``prompt``, ``chosen`` and
    ``rejected``, their ``*_ids``, and a loss mask (``*_mask``) for each completion.

    Each input row, including duplicates, produces one output row. Other columns are ignored.
    ``status`` is ``ok`` if both completions begin with a ``trained_role`` turn. Otherwise it is
    ``identical``, ``missing_answer`` if either has no such turn, or ``different_context``. Null
    conversations and texts are treated as empty, and null roles default to the template's
    ``missing_role``. Text is never truncated.
    """
    split_pairs = _split_common_prefix(pairs, template)
    text_cols = [
        template.render(f"{field}_turns").alias(field) for field in _PAIR_FIELDS
    ]
    turn_cols = [f"{field}_turns" for field in _PAIR_FIELDS]
    rendered = split_pairs.select(
        "pair_id",
        _pair_status(template).alias("status"),
        "n_prompt_turns",
        *text_cols,
        *turn_cols,
    )
    schema = StructType(
        [*rendered.drop(*turn_cols).schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
    )
    get_encoder = broadcast_encoder(pairs.sparkSession, tokenizer, plain_specials=True)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[field]).to_numpy() for field in _PAIR_FIELDS
            )
            for chunk in (batch.slice(*bounds) for bounds in chunk_bounds(sizes)):
                prompt, chosen, rejected = (
                    _tokenize(chunk[name], get_encoder(), template.trained_role)
                    for name in turn_cols
                )
                columns = [
                    *chunk.drop_columns(turn_cols).columns,
                    prompt[0],
                    *chosen,
                    *rejected,
                ]
                yield pa.record_batch(columns, schema.names)

    return rendered.mapInArrow(tokenize_batches, schema)
