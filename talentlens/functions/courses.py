"""Column expressions for cleaning fields from course catalogue pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from talentlens.functions.text import WHITE_SPACE, empty_as_null, extract, strip

# 'You will master / discover / learn', with the spellings found on the course site.
_INTRO_PATTERN = (
    rf"vous{WHITE_SPACE}+(?:ma[îi]trisere[zs]|d[ée]couvrirez|apprendrez){WHITE_SPACE}*"
)
_MIN_TAG_LENGTH = 2


def absolute_url(href: Column, base_url: str) -> Column:
    """Prefix a root-relative link with the site's base URL."""
    return when(href.startswith("/"), concat(lit(base_url), href)).otherwise(href)


def url_slug(url: Column | str) -> Column:
    """Return the last segment of a URL, ignoring trailing slashes and keeping any query string."""
    return substring_index(regexp_replace(url, r"/+\z", ""), "/", -1)


def level_label(text: Column | str) -> Column:
    """Replace non-breaking spaces with regular spaces in a course card's level label."""
    return translate(text, "\u00a0", " ")


def duration_months(text: Column | str) -> Column:
    """Extract the first duration in months from the text, or null if there is none."""
    return extract(text, rf"(\d+){WHITE_SPACE}*mois").try_cast("int")


def strip_intro(text: Column, bold_text: Column) -> Column:
    """Remove a paragraph's bold introduction, keeping any skill included in the bold text.

    That skill follows the first colon or, if there is none, the 'you will learn' phrase.
    """
    first_skill = regexp_extract(
        bold_text, rf"(?isu)\A(?:[^:]*+:|{_INTRO_PATTERN})(.*)", 1
    )
    remainder = replace(text, bold_text, lit(""))
    parts = [btrim(first_skill, lit(" ,")), btrim(remainder, lit(" :,"))]
    return when(bold_text.isNull(), text).otherwise(
        concat_ws(",", *map(empty_as_null, parts))
    )


def split_tags(text: Column | str) -> Column:
    """Split on commas and semicolons, keeping stripped tags of at least two characters."""
    tags = transform(split(text, "[,;]"), lambda tag: strip(tag))
    return F.filter(tags, lambda tag: length(tag) >= _MIN_TAG_LENGTH)
