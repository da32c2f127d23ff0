"""Load the course catalog from a crawl, and diff a crawl against the stored catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from talentlens.functions.courses import url_slug
from talentlens.jobs import job
from talentlens.operators.ranking import first_per_group
from talentlens.plans.context import PreparedLoad, Run, materialize_counting
from talentlens.schemas import TRAINING_COLUMNS, TRAINING_SKILLS
from talentlens.scratch import materialize
from talentlens.sources.pages import DEFAULT_SITE, CourseSite, course_cards, course_tags
from talentlens.sources.tables import Tables
from talentlens.threads import concurrently
from talentlens.warehouse.changes import log_unmatched, merge_with_skills
from talentlens.warehouse.views import with_skill_count

# Columns that a course card updates on an existing training. The provider is preserved.
CARD_COLUMNS = ("title", "domain", "level", "duration_months")


def _has_title() -> Column:
    return col("title") != ""


def _is_allowed_domain(site: CourseSite) -> Column:
    return coalesce(col("domain").isin(*site.domains), lit(False))


def filter_and_deduplicate_cards(
    cards: DataFrame, site: CourseSite = DEFAULT_SITE
) -> DataFrame:
    """Filter to cards with a title and an allowed domain, then keep the first card per URL."""
    return first_per_group(
        cards.filter(_has_title() & _is_allowed_domain(site)), ["url"], ["path", "pos"]
    )


def aggregate_tags_by_slug(tags: DataFrame) -> DataFrame:
    """Aggregate each detail page's tags into distinct ``skills`` and a list of ``unknown_tags``."""
    return tags.groupBy("slug").agg(
        collect_set("skill").alias("skills"),
        collect_list(when(col("skill").isNull(), col("tag"))).alias("unknown_tags"),
    )


def build_catalog_batch(
    cards: DataFrame, tags_by_slug: DataFrame, site: CourseSite = DEFAULT_SITE
) -> DataFrame:
    """Enrich valid, deduplicated cards with the provider and ``aggregate_tags_by_slug`` output.

    Cards without tags are kept, with an empty ``skills`` array.
    """
    return (
        filter_and_deduplicate_cards(cards, site)
        .withColumns({"slug": url_slug("url"), "provider": lit(site.provider)})
        .join(tags_by_slug, "slug", "left")
        .withColumn("skills", coalesce("skills", array()))
        .select(*TRAINING_COLUMNS, "slug", "skills", "unknown_tags")
    )


def build_unknown_tag_entries(batch: DataFrame) -> DataFrame:
    """Build one unmatched-value log entry per unknown tag in the batch, keeping its raw text."""
    return batch.select(
        col("slug").alias("context"), explode("unknown_tags").alias("value")
    )


def prepare_catalog(run: Run) -> PreparedLoad:
    """Prepare a load that merges crawled trainings and their skills and logs unknown tags."""
    pages, site = run.inputs.pages(), run.site
    skipped_count = count_if(_has_title() & ~_is_allowed_domain(site))
    (cards, card_counts), tags_by_slug = concurrently(
        run.spark,
        lambda: materialize_counting(course_cards(pages, site), skipped=skipped_count),
        lambda: materialize(
            aggregate_tags_by_slug(course_tags(pages, run.aliases, site))
        ),
    )
    batch, counts = materialize_counting(
        build_catalog_batch(cards, tags_by_slug, site),
        kept=count("*"),
        with_skills=count_if(size("skills") > 0),
        without_skills=count_if(size("skills") == 0),
        links=F.sum(size("skills")),
    )
    trainings = batch.select(*TRAINING_COLUMNS, "skills")
    writes = (
        lambda txn: merge_with_skills(
            txn, TRAINING_SKILLS, trainings, CARD_COLUMNS, run.now
        ),
        lambda txn: log_unmatched(
            txn, "trainings", build_unknown_tag_entries(batch), run.now
        ),
    )
    return PreparedLoad(
        "trainings", run.warehouse.market, trainings, counts | card_counts, writes
    )


def diff_catalog(crawled: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per 'new', 'unlisted' or 'changed' URL, listing any changed fields."""
    old, new = col("old"), col("new")
    changed_fields = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in CARD_COLUMNS)
    )
    change_type = (
        when(old.isNull(), "new")
        .when(new.isNull(), "unlisted")
        .when(changed_fields != "", "changed")
    )
    return (
        stored.select("url", struct(*CARD_COLUMNS).alias("old"))
        .join(crawled.select("url", struct(*CARD_COLUMNS).alias("new")), "url", "full")
        .filter(change_type.isNotNull())
        .select(
            "url",
            change_type.alias("change"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
            old["title"].alias("old_title"),
            new["title"].alias("new_title"),
        )
    )


@job
def load_training_catalog(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load crawled catalog pages and return all stored trainings with their skill counts."""
    snapshot = prepare_catalog(Run.on_tables(spark, data_dir, warehouse_dir)).commit()
    return with_skill_count(snapshot, TRAINING_SKILLS)


@job
def training_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trainings that are new, changed or no longer listed in a fresh crawl."""
    tables = Tables(spark, data_dir)
    return diff_catalog(
        filter_and_deduplicate_cards(course_cards(tables.course_pages)),
        tables.trainings,
    )
