"""Schemas, keys and constraints of every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    ``key`` is the natural key. ``parents`` maps each foreign key to the table whose ``id`` it
    references. ``max_lengths`` holds the serving database's string length limits, in code points.

    ``cluster_by`` is a SQL expression that clusters rows that change together into their own files.
    A table with ``versioned_by`` is append-only: among rows with the same values in those columns,
    the ones with the highest ``version`` are current.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    versioned_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra: str) -> DataFrame:
        """Select and cast the declared columns in order, followed by any ``extra`` expressions."""
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra)


# Survey skill questions, in order, mapped to their CSV headers.
SKILL_QUESTIONS = {
    "language": "LanguageHaveWorkedWith",
    "database": "DatabaseHaveWorkedWith",
    "platform": "PlatformHaveWorkedWith",
    "webframe": "WebframeHaveWorkedWith",
    "misc_tech": "MiscTechHaveWorkedWith",
    "tools_tech": "ToolsTechHaveWorkedWith",
}
ALL_QUESTIONS = tuple(SKILL_QUESTIONS)
LATEST_SURVEY_QUESTIONS = tuple(
    name for name in SKILL_QUESTIONS if name != "tools_tech"
)
LATEST_SURVEY_YEAR = 2025

# Default category for unclassified skills.
UNKNOWN_CATEGORY = "unknown"


def answer_column(question: str) -> str:
    """Return the column name for a skill question in the parsed survey responses."""
    return f"{question}_have_worked_with"


# Raw inputs

LANDED_FILES = Table(
    "landed_files", {"path": "string", "kind": "string", "content": "string"}
)

RAW_OFFERS = Table(
    "raw_offers",
    {
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
        "keyword": "string",
        "id": "string",
        "intitule": "string",
        "description": "string",
        "entreprise": "struct<nom:string>",
        "lieu_travail": "struct<libelle:string,commune:string>",
        "salaire": "struct<libelle:string>",
        "type_contrat": "string",
        "date_creation": "string",
    },
)

SURVEY_RESPONSES = Table(
    "survey_responses",
    {
        "row_id": "bigint",
        "survey_year": "int",
        "response_id": "string",
        "country": "string",
        "dev_type": "string",
        "years_code": "string",
        "org_size": "string",
        **{answer_column(question): "string" for question in SKILL_QUESTIONS},
        "converted_comp_yearly": "string",
    },
)

COURSE_PAGES = Table(
    "course_pages",
    {"path": "string", "kind": "string", "slug": "string", "html": "string"},
)

SKILL_ALIASES = Table(
    "skill_aliases", {"alias": "string", "canonical": "string"}, key=("alias",)
)

# Population store

DEPARTMENTS = Table(
    "departments",
    {
        "dep": "string",
        "nom": "string",
        "population": "int",
        "created_at": "timestamp_ntz",
    },
    key=("dep",),
    required=("nom",),
    max_lengths={"dep": 10, "nom": 100},
)

# Market store

SKILLS = Table(
    "skills",
    {
        "id": "bigint",
        "name": "string",
        "category": "string",
        "created_at": "timestamp_ntz",
    },
    key=("name",),
    required=("name",),
    max_lengths={"name": 100, "category": 50},
)

# Cluster offers and links by month: loads mostly touch recent offers, and purges touch old ones.
OFFER_MONTH = "coalesce(substring_index(string(date(published_at)), '-', 2), 'undated')"

JOB_OFFERS = Table(
    "job_offers",
    {
        "id": "bigint",
        "external_id": "string",
        "title": "string",
        "company": "string",
        "location": "string",
        "dept_code": "string",
        "dept_population": "int",
        "salary_min": "int",
        "salary_max": "int",
        "contract_type": "string",
        "source": "string",
        "published_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    key=("external_id",),
    max_lengths={
        "external_id": 50,
        "title": 255,
        "company": 255,
        "location": 255,
        "dept_code": 10,
        "contract_type": 50,
        "source": 50,
    },
    cluster_by=OFFER_MONTH,
)

JOB_OFFER_SKILLS = Table(
    "job_offer_skills",
    {"job_offer_id": "bigint", "skill_id": "bigint"},
    key=("job_offer_id", "skill_id"),
    parents={"job_offer_id": JOB_OFFERS, "skill_id": SKILLS},
)

SURVEY_STATS = Table(
    "survey_stats",
    {
        "id": "bigint",
        "skill_id": "bigint",
        "year": "int",
        "usage_count": "bigint",
        "avg_salary_usd": "double",
        "created_at": "timestamp_ntz",
    },
    key=("skill_id", "year"),
    required=("year",),
    parents={"skill_id": SKILLS},
)

TRAININGS = Table(
    "trainings",
    {
        "id": "bigint",
        "title": "string",
        "domain": "string",
        "level": "string",
        "duration_months": "int",
        "provider": "string",
        "url": "string",
        "created_at": "timestamp_ntz",
    },
    key=("url",),
    max_lengths={
        "title": 255,
        "domain": 100,
        "level": 100,
        "provider": 100,
        "url": 500,
    },
)

TRAINING_SKILLS = Table(
    "training_skills",
    {"training_id": "bigint", "skill_id": "bigint"},
    key=("training_id", "skill_id"),
    parents={"training_id": TRAININGS, "skill_id": SKILLS},
)

MARKET_SUMMARY = Table(
    "market_summary",
    {
        "skill_id": "bigint",
        "job_offer_count": "bigint",
        "developer_usage_count": "bigint",
        "avg_salary_eur": "double",
        "training_count": "bigint",
        "top_dept": "string",
        "top_dept_name": "string",
        "top_dept_population": "int",
        "computed_at": "timestamp_ntz",
    },
    key=("skill_id",),
    parents={"skill_id": SKILLS},
    max_lengths={"top_dept": 10, "top_dept_name": 100},
)

UNMATCHED_VALUES = Table(
    "unmatched_values",
    {
        "source": "string",
        "context": "string",
        "value": "string",
        "logged_at": "timestamp_ntz",
    },
    partition_by=("source",),
)

LOADED_SURVEY_FILES = Table(
    "loaded_survey_files",
    {
        "source": "string",
        "path": "string",
        "survey_year": "int",
        "respondents": "bigint",
        "absent_columns": "array<string>",
        "logged_at": "timestamp_ntz",
    },
)

# Tables populated by the loads, in dependency order (parents before children).
LOADED_TABLES = (
    SKILLS,
    JOB_OFFERS,
    JOB_OFFER_SKILLS,
    SURVEY_STATS,
    TRAININGS,
    TRAINING_SKILLS,
)
MARKET_TABLES = (*LOADED_TABLES, MARKET_SUMMARY)

# Public offer and training columns: everything except the surrogate key and audit timestamp.
OFFER_COLUMNS = tuple(
    name for name in JOB_OFFERS.columns if name not in ("id", "created_at")
)
TRAINING_COLUMNS = tuple(
    name for name in TRAININGS.columns if name not in ("id", "created_at")
)
