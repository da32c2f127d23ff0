"""Skill extraction from multi-valued survey answers.

Each row counts as one respondent, including duplicates. Normalised tokens must equal an alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from talentlens.functions.numbers import finite_number
from talentlens.functions.text import normalized_items, text_join_condition
from talentlens.operators.sizing import is_small
from talentlens.operators.skew import join_lookup
from talentlens.schemas import ALL_QUESTIONS, answer_column


def annual_salary_usd() -> Column:
    """Return the respondent's annual salary in USD if the answer is a finite number."""
    return finite_number("converted_comp_yearly")


def with_matched_skill(tokens: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the ``skill`` whose alias equals the normalised ``token``, or null if none does."""
    lookup = aliases.select("alias", col("canonical").alias("skill"))
    join_condition = text_join_condition("token", "alias")
    return join_lookup(
        tokens, lookup, join_condition, struct("*"), "left", is_small(aliases)
    ).drop("alias")


def all_answer_tokens(questions: Sequence[str] = ALL_QUESTIONS) -> Column:
    """Return a respondent's normalised tokens, with duplicates, or null if all answers are null."""
    answer_columns = [answer_column(question) for question in questions]
    return when(
        coalesce(*answer_columns).isNotNull(),
        normalized_items(concat_ws(";", *answer_columns)),
    )


def explode_answers(
    responses: DataFrame,
    keep_columns: Sequence[str],
    questions: Sequence[str] = ALL_QUESTIONS,
) -> DataFrame:
    """Explode non-null answers into rows of ``keep_columns``, ``question``, ``pos`` and ``token``.

    Empty and duplicate tokens are preserved.
    """
    answer_columns = [
        col(answer_column(question)).alias(question) for question in questions
    ]
    return (
        responses.select(*keep_columns, *answer_columns)
        .unpivot(list(keep_columns), list(questions), "question", "cell")
        .select(
            *keep_columns,
            "question",
            posexplode(normalized_items("cell")).alias("pos", "token"),
        )
    )


def count_token_mentions(responses: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each distinct ``token`` over all skill questions."""
    tokens = responses.select(explode(all_answer_tokens()).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias("mentions"))


def match_answers_to_skills(
    responses: DataFrame,
    aliases: DataFrame,
    keep_columns: Sequence[str],
    questions: Sequence[str] = ALL_QUESTIONS,
) -> DataFrame:
    """Return one row per ``skill`` mention, along with ``keep_columns``.

    ``is_first`` flags one mention per respondent and skill: the first occurrence of the
    alphabetically first alias used. It is computed from the respondent's own row, so counting
    respondents needs neither a respondent id nor a distinct.
    """
    preceding_aliases = (
        Window.partitionBy("canonical")
        .orderBy("alias")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookup = aliases.select(
        "alias",
        col("canonical").alias("skill"),
        collect_list("alias").over(preceding_aliases).alias("_synonyms"),
    )
    is_first_occurrence = array_position("_items", col("alias")) == col("_place") + 1
    is_first = is_first_occurrence & ~arrays_overlap("_items", "_synonyms")
    tokens = responses.select(
        *keep_columns, all_answer_tokens(questions).alias("_items")
    ).select("*", posexplode_outer("_items").alias("_place", "_item"))
    matched = join_lookup(
        tokens,
        lookup,
        text_join_condition("_item", "alias"),
        "_items",
        small=is_small(aliases),
    )
    return matched.select(*keep_columns, "skill", is_first.alias("is_first"))


def get_respondent_skills(
    responses: DataFrame,
    aliases: DataFrame,
    keep_columns: Sequence[str],
    questions: Sequence[str] = ALL_QUESTIONS,
) -> DataFrame:
    """Return one row per respondent and distinct ``skill``, along with ``keep_columns``."""
    return (
        match_answers_to_skills(responses, aliases, keep_columns, questions)
        .filter("is_first")
        .drop("is_first")
    )


def build_respondent_profiles(
    responses: DataFrame, aliases: DataFrame, *keep_columns: str
) -> DataFrame:
    """Collect distinct skills per ``row_id`` into the sorted, possibly empty array ``skills``."""
    tokens = responses.select(
        "row_id", *keep_columns, explode_outer(all_answer_tokens()).alias("token")
    )
    skills = sort_array(collect_set("skill")).alias("skills")
    return (
        with_matched_skill(tokens, aliases).groupBy("row_id", *keep_columns).agg(skills)
    )
