"""Geographic analytics: skill specialization by department and offer counts by town."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from talentlens.functions.offers import department_code
from talentlens.jobs import job
from talentlens.operators.links import select_skill_names
from talentlens.operators.ranking import most_frequent, top_per_group
from talentlens.operators.sizing import overall
from talentlens.plans.summary import links_per_department
from talentlens.scratch import materialize
from talentlens.sources.offers import get_first_sightings
from talentlens.sources.tables import Tables


def _with_department_name(df: DataFrame, departments: DataFrame) -> DataFrame:
    dept_names = departments.select("dep", "nom").toDF("dept_code", "dept_name")
    return df.join(dept_names, "dept_code", "left")


def compute_location_quotients(
    department_links: DataFrame, skills: DataFrame, min_offers: int, limit: int
) -> DataFrame:
    """Rank each department's skills by location quotient (local share / national share)."""

    def total_links_by(column: str) -> Column:
        return F.sum("offer_count").over(Window.partitionBy(column))

    counts = materialize(
        department_links.join(select_skill_names(skills), "skill_id").withColumnRenamed(
            "links", "offer_count"
        )
    )
    count = col("offer_count")
    skill_total = col("of_skill")
    dept_total = col("of_department")
    grand_total = overall(counts, F.sum("offer_count").cast("double"))
    quotients = (
        counts.withColumn("of_skill", total_links_by("skill_id"))
        .withColumn("of_department", total_links_by("dept_code"))
        .filter(count >= min_offers)
        .withColumn(
            "quotient", count * grand_total / (dept_total.cast("double") * skill_total)
        )
    )
    # Only this ratio varies within a department. 25 decimal places prevent ties from rounding.
    ratio = count.cast("decimal(38,25)") / skill_total.cast("decimal(13,0)")
    return top_per_group(
        quotients, ["dept_code"], [ratio.desc(), count.desc(), "skill"], limit
    )


def count_offers_by_town(offers: DataFrame) -> DataFrame:
    """Count raw offers by town code, with each town's most frequent label and department share."""
    towns = (
        offers.select(
            "lieu_travail.commune", col("lieu_travail.libelle").alias("label")
        )
        .filter(col("commune") != "")
        .groupBy("commune", "label")
        .count()
        .groupBy("commune")
        .agg(
            most_frequent("label", "count").alias("label"),
            F.count("label").alias("label_count"),
            F.sum("count").alias("offer_count"),
        )
        .withColumn("dept_code", department_code("commune"))
    )
    towns = materialize(towns)
    dept_totals = towns.groupBy("dept_code").agg(F.sum("offer_count").alias("total"))
    share = col("offer_count") / col("total")
    return (
        towns.join(dept_totals, "dept_code")
        .withColumn("dept_share", share)
        .drop("total")
    )


@job
def department_skill_specialization(
    spark: SparkSession, data_dir: str, *, min_offers: int = 3, limit: int = 5
) -> DataFrame:
    """Find each department's most overrepresented skills relative to national demand."""
    tables = Tables(spark, data_dir)
    department_links = links_per_department(tables.job_offer_skills, tables.job_offers)
    ranked = compute_location_quotients(
        department_links, tables.skills, min_offers, limit
    )
    return _with_department_name(ranked, tables.departments).select(
        "dept_code", "dept_name", "rank", "skill", "offer_count", "quotient"
    )


@job
def offers_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by town code, merging spelling variants of each town's label."""
    tables = Tables(spark, data_dir)
    towns = count_offers_by_town(get_first_sightings(tables.raw_offers))
    return _with_department_name(towns, tables.departments).select(
        "commune",
        "label",
        "label_count",
        "dept_code",
        "dept_name",
        "offer_count",
        "dept_share",
    )
