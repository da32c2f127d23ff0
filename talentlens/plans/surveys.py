"""Load developer surveys into yearly statistics per skill.

The latest survey counts respondents and the archive counts mentions. Both write the same column,
so years from different loads aren't strictly comparable; ``survey_share_trend`` reports both.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bround,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    lit,
    try_divide,
)

from talentlens.functions.numbers import decimal_mean
from talentlens.jobs import job
from talentlens.operators.links import select_skill_names
from talentlens.operators.mentions import (
    all_answer_tokens,
    explode_answers,
    get_respondent_skills,
    annual_salary_usd,
    with_matched_skill,
)
from talentlens.plans.context import Counts, PreparedLoad, Run, materialize_counting
from talentlens.schemas import (
    ALL_QUESTIONS,
    LATEST_SURVEY_QUESTIONS,
    LOADED_SURVEY_FILES,
    SKILL_QUESTIONS,
    SKILLS,
    SURVEY_STATS,
)
from talentlens.scratch import materialize
from talentlens.sources.inputs import MissingInput
from talentlens.sources.surveys import ARCHIVE, LATEST, PAY_HEADER, nullify_no_answers
from talentlens.threads import concurrently
from talentlens.warehouse.changes import (
    append_to_log,
    log_unmatched,
    register_skills,
    upsert_rows,
)
from talentlens.warehouse.store import Transaction

log = logging.getLogger(__name__)

_MEASURES = ("usage_count", "avg_salary_usd")


def usage_by_respondent(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count respondents per skill and year, once each, with mean salary rounded to 2 decimals."""
    responses = nullify_no_answers(records).withColumn("pay", annual_salary_usd())
    return (
        get_respondent_skills(
            responses, aliases, ["survey_year", "pay"], LATEST_SURVEY_QUESTIONS
        )
        .groupBy("skill", col("survey_year").alias("year"))
        .agg(
            count("*").alias("usage_count"),
            bround(decimal_mean(col("pay")), 2).alias("avg_salary_usd"),
        )
    )


def tally_answers(records: DataFrame) -> DataFrame:
    """Pre-aggregate mentions and salaries by year and ``token``, the grain the archive needs."""
    return (
        records.select(
            "survey_year",
            annual_salary_usd().alias("pay"),
            all_answer_tokens().alias("items"),
        )
        .withColumn("token", explode("items"))
        .groupBy("survey_year", "token")
        .agg(
            count("*").alias("mentions"),
            F.sum("pay").alias("pay"),
            count("pay").alias("paid"),
        )
    )


def usage_by_mention(tally: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count mentions per skill and year, with the mean salary over those mentions."""
    avg_salary = try_divide(F.sum("pay"), F.sum("paid"))
    return (
        with_matched_skill(tally, aliases)
        .filter(col("skill").isNotNull())
        .groupBy("skill", col("survey_year").alias("year"))
        .agg(F.sum("mentions").alias("usage_count"), avg_salary.alias("avg_salary_usd"))
    )


def unknown_by_question(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct unmatched answers, each with the header of its first question as context."""
    questions = lit(list(LATEST_SURVEY_QUESTIONS))
    headers = lit([SKILL_QUESTIONS[question] for question in LATEST_SURVEY_QUESTIONS])
    first_question = F.min(array_position(questions, col("question"))).cast("int")
    answers = explode_answers(nullify_no_answers(records), [], LATEST_SURVEY_QUESTIONS)
    distinct_tokens = answers.groupBy("token").agg(
        element_at(headers, first_question).alias("context")
    )
    unmatched = with_matched_skill(distinct_tokens, aliases).filter(
        col("skill").isNull() & (col("token") != "")
    )
    return unmatched.select(col("token").alias("value"), "context")


def unknown_by_year(tally: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct unmatched answers per year, including 'na' and '', with year as context."""
    unmatched = with_matched_skill(tally, aliases).filter(col("skill").isNull())
    return unmatched.select(col("survey_year").cast("string"), "token").toDF(
        "context", "value"
    )


@dataclass(frozen=True)
class SurveySource:
    """Aggregation strategy for one kind of survey file.

    ``usage`` and ``unknown`` take the records (pre-aggregated by ``tally`` if set) and the aliases.
    """

    kind: str
    questions: Sequence[str]
    usage: Callable[[DataFrame, DataFrame], DataFrame]
    unknown: Callable[[DataFrame, DataFrame], DataFrame]
    tally: Callable[[DataFrame], DataFrame] | None = None

    def answers(self, records: DataFrame) -> DataFrame:
        """Return the shared input for ``usage`` and ``unknown``."""
        return materialize(self.tally(records)) if self.tally else records


LATEST_SOURCE = SurveySource(
    LATEST, LATEST_SURVEY_QUESTIONS, usage_by_respondent, unknown_by_question
)
ARCHIVE_SOURCE = SurveySource(
    ARCHIVE, ALL_QUESTIONS, usage_by_mention, unknown_by_year, tally_answers
)


def build_file_inventory(
    headers: DataFrame, records: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Return each file's ``respondents`` count and its missing columns as ``absent_columns``."""
    expected = lit([*(SKILL_QUESTIONS[question] for question in questions), PAY_HEADER])
    return headers.join(records.groupBy("path").count(), "path", "left").select(
        "path",
        "survey_year",
        "readable",
        coalesce("count", lit(0)).alias("respondents"),
        coalesce(array_except(expected, "header"), expected).alias("absent_columns"),
    )


def check_files(inventory: DataFrame, kind: str) -> Counts:
    """Warn about skipped files and missing columns, and return respondent and year counts.

    Warnings are grouped by year and problem to limit log volume regardless of the file count.
    Raises ``MissingInput`` if no file is usable or a file of the latest survey is unreadable.
    """
    groups = (
        inventory.groupBy("survey_year", "readable", "absent_columns")
        .agg(
            count("*").alias("files"),
            F.min("path").alias("example"),
            F.sum("respondents"),
        )
        .collect()
    )
    years, total_respondents = set(), 0
    for year, readable, missing_columns, file_count, example, respondents in groups:
        if year is None:
            log.warning(
                "Skipped %d file(s) without a year in the name, such as %s",
                file_count,
                example,
            )
            continue
        if not readable:
            if kind == LATEST:
                raise MissingInput(
                    f"The latest survey would be incomplete: {example} can't be read"
                )
            log.warning(
                "Skipped %d file(s) that can't be read, such as %s", file_count, example
            )
            continue
        if missing_columns:
            log.warning(
                "%d file(s), such as %s, lack %s",
                file_count,
                example,
                ", ".join(missing_columns),
            )
        years.add(year)
        total_respondents += respondents
    if not years:
        raise MissingInput(f"There is no usable {kind} file")
    return {"respondents": total_respondents, "years": len(years)}


def merge_statistics(txn: Transaction, usage: DataFrame, now: datetime) -> None:
    """Register new skills and upsert the batch's statistics by skill and year."""
    batch = usage.join(register_skills(txn, usage.coalesce(1), now), "skill").drop(
        "skill"
    )
    upsert_rows(txn, SURVEY_STATS, batch, _MEASURES, now)


def _prepare_survey(run: Run, source: SurveySource) -> PreparedLoad:
    export = run.inputs.survey(source.kind)
    kind = source.kind
    records = materialize(export.records)
    answers = source.answers(records)
    row_count = count("*")

    def build_validated_inventory() -> tuple[DataFrame, Counts]:
        inventory = materialize(
            build_file_inventory(export.headers, records, source.questions)
        )
        return inventory.filter("readable"), check_files(inventory, kind)

    (inventory, counts), (usage, usage_counts), (unmatched, unmatched_counts) = (
        concurrently(
            run.spark,
            build_validated_inventory,
            lambda: materialize_counting(
                source.usage(answers, run.aliases), skill_years=row_count
            ),
            lambda: materialize_counting(
                source.unknown(answers, run.aliases), unmatched=row_count
            ),
        )
    )
    writes = (
        lambda txn: merge_statistics(txn, usage, run.now),
        lambda txn: log_unmatched(txn, kind, unmatched, run.now),
        lambda txn: append_to_log(txn, LOADED_SURVEY_FILES, kind, inventory, run.now),
    )
    counts |= usage_counts | unmatched_counts
    return PreparedLoad(kind, run.warehouse.market, usage, counts, writes)


def prepare_latest_survey(run: Run) -> PreparedLoad:
    """Prepare an upsert of the statistics for each skill in the latest survey."""
    load = _prepare_survey(run, LATEST_SOURCE)
    top_skills = load.batch.orderBy(desc("usage_count"), "skill").take(5)
    log.info("Most used skills: %s", {row.skill: row.usage_count for row in top_skills})
    # The batch covers a single year, so the row count equals the skill count.
    counts = {name: load.counts[name] for name in ("respondents", "unmatched")}
    return replace(load, counts=counts | {"skills": load.counts["skill_years"]})


def prepare_survey_archive(run: Run) -> PreparedLoad:
    """Prepare an upsert of the statistics for each skill and year in the archive."""
    return _prepare_survey(run, ARCHIVE_SOURCE)


def _commit_and_read_stats(load: PreparedLoad) -> DataFrame:
    snapshot = load.commit()
    loaded_keys = load.batch.select("skill", "year", lit(True).alias("loaded"))
    return (
        snapshot.read(SURVEY_STATS)
        .join(select_skill_names(snapshot.read(SKILLS)), "skill_id")
        .join(loaded_keys, ["skill", "year"], "left")
        .select("skill", "year", *_MEASURES, col("loaded").isNotNull().alias("loaded"))
    )


@job
def load_latest_survey(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load respondent counts per skill from the latest survey and return all yearly statistics.

    ``loaded`` flags the rows written by this run.
    """
    return _commit_and_read_stats(
        prepare_latest_survey(Run.on_tables(spark, data_dir, warehouse_dir))
    )


@job
def load_survey_archive(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load mention counts per skill and year from the archive and return all yearly statistics.

    ``loaded`` flags the rows written by this run.
    """
    return _commit_and_read_stats(
        prepare_survey_archive(Run.on_tables(spark, data_dir, warehouse_dir))
    )
