"""Extract course cards from saved listing pages and skill tags from saved detail pages.

Python only extracts raw text from the HTML, in Arrow batches. All other steps use native Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower, posexplode, size, transform

from talentlens.functions import courses
from talentlens.operators.mentions import with_matched_skill
from talentlens.operators.ranking import first_per_group
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.sources.markup import Page, Selector


@dataclass(frozen=True)
class CourseSite:
    """Scraping configuration for a course provider: domains to include and field selectors."""

    provider: str = "Example Courses"
    origin: str = "https://courses.example"
    domains: tuple[str, ...] = (
        "Data",
        "Développement",
        "Systèmes & Réseaux",
        "Cybersécurité",
    )
    course_path: str = "/fr/paths/"
    title: Selector = Selector("h3", "class", "MuiTypography-h6")
    domain: Selector = Selector("span", "class", "MuiTypography-overline")
    level_icon: Selector = Selector(None, "data-testid", "SchoolIcon")
    duration_icon: Selector = Selector(None, "data-testid", "TodayIcon")
    icon_caption: Selector = Selector("span", "class", "MuiTypography-bodySmall")
    skills_box: Selector = Selector("aside", "data-claire-semantic", "warning")


DEFAULT_SITE = CourseSite()

_Fields = tuple[str | None, ...]


def _extract_card_fields(site: CourseSite, page: Page) -> Iterator[_Fields]:
    for link in page.all(Selector("a")):
        href = link.attributes.get("href") or ""
        if site.course_path in href:
            elements = (
                page.first(site.title, link),
                page.first(site.domain, link),
                page.following(site.icon_caption, page.first(site.level_icon, link)),
                page.following(site.icon_caption, page.first(site.duration_icon, link)),
            )
            yield href, *map(page.text, elements)


def _extract_paragraph_fields(site: CourseSite, page: Page) -> Iterator[_Fields]:
    skills_box = page.first(site.skills_box)
    for paragraph in page.all(Selector("p"), skills_box) if skills_box else ():
        yield page.text(paragraph, " "), page.text(
            page.first(Selector("strong"), paragraph)
        )


def _scrape(
    pages: DataFrame, extractor: Callable[[Page], Iterator[_Fields]], *field_names: str
) -> DataFrame:
    """Replace each page's ``html`` with ``found``, an array of structs of the extracted fields."""
    result_type = pa.list_(pa.struct([(name, pa.string()) for name in field_names]))

    def scrape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                list(extractor(Page(html.as_py() or ""))) for html in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "found", pa.array(results, result_type)
            )

    fields_ddl = ",".join(f"{name}:string" for name in field_names)
    schema = f"{pages.drop('html').schema.toDDL()}, found array<struct<{fields_ddl}>>"
    return ensure_min_partitions(pages).mapInArrow(scrape_batches, schema)


def course_cards(pages: DataFrame, site: CourseSite = DEFAULT_SITE) -> DataFrame:
    """Return one row per course link on the listing pages, without filtering or deduplication.

    If a card's icon has no caption, the next caption on the page is used, even from a later card.
    """
    listings = pages.filter(col("kind") == "listing").select("path", "html")
    return (
        _scrape(
            listings,
            partial(_extract_card_fields, site),
            "href",
            "title",
            "domain",
            "level",
            "length",
        )
        .select("path", posexplode("found").alias("pos", "card"))
        .select(
            "path",
            "pos",
            courses.absolute_url(col("card.href"), site.origin).alias("url"),
            "card.title",
            "card.domain",
            courses.level_label("card.level").alias("level"),
            courses.duration_months("card.length").alias("duration_months"),
        )
    )


def course_tags(
    pages: DataFrame, aliases: DataFrame, site: CourseSite = DEFAULT_SITE
) -> DataFrame:
    """Return ``slug``, ``pos``, ``tag`` and the matched ``skill`` for each tag on a detail page.

    Tags come from the first paragraph in the skills box that contains a comma or at least two tags.
    Pages are deduplicated by slug, keeping the one whose path sorts first.
    """
    details = pages.filter((col("kind") == "detail") & col("slug").isNotNull())
    paragraphs = _scrape(
        details.select("slug", "path", "html"),
        partial(_extract_paragraph_fields, site),
        "text",
        "bold",
    )
    texts = transform("found", lambda x: courses.strip_intro(x["text"], x["bold"]))
    tag_lists = F.filter(
        texts, lambda text: text.contains(",") | (size(courses.split_tags(text)) > 1)
    )
    page_tags = paragraphs.select(
        "slug", "path", courses.split_tags(get(tag_lists, 0)).alias("tags")
    )
    tags = (
        first_per_group(page_tags, ["slug"], ["path"])
        .select("slug", posexplode("tags").alias("pos", "tag"))
        .withColumn("token", lower("tag"))
    )
    return with_matched_skill(tags, aliases).select("slug", "pos", "tag", "skill")
