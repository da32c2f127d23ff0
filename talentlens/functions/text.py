"""Column expressions for cleaning, tokenizing and matching text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    to_json,
    unhex,
    xxhash64,
)

# Unicode whitespace, for use inside a character class. Java's \s and Spark's trim both miss
# the non-breaking spaces that are common in French text.
WHITE_SPACE_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}"
WHITE_SPACE = f"[{WHITE_SPACE_CLASS}]"

# Token delimiters for free text. Excludes + # : ' and &, which occur in names such as C++ or C#.
TOKEN_SEPARATOR = rf"[\-/;,.()\[\]{WHITE_SPACE_CLASS}]"

# Captures the text between leading and trailing whitespace without testing interior characters.
_STRIP_PATTERN = rf"(?s)\A{WHITE_SPACE}*+(.*[^{WHITE_SPACE_CLASS}])"

# Leading or trailing whitespace of an item in a semicolon-separated cell. The lookbehinds anchor
# each match to the start of a whitespace run, which keeps matching linear on long runs.
_ITEM_PADDING_PATTERN = (
    rf"{WHITE_SPACE}(?:(?<![^;]{WHITE_SPACE}){WHITE_SPACE}*+"
    rf"|(?<!{WHITE_SPACE}{{2}}){WHITE_SPACE}*+(?![^;]))"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, _STRIP_PATTERN, 1)


def normalize(text: Column | str) -> Column:
    """Strip and lowercase text for matching against aliases."""
    return lower(strip(text))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. No match returns null, which casts far faster than ''."""
    return empty_as_null(regexp_extract(text, pattern, group))


def tokenize(text: Column | str) -> Column:
    """Split text into tokens. Consecutive delimiters produce empty tokens."""
    return split(text, TOKEN_SEPARATOR)


def normalized_items(cell: Column | str) -> Column:
    """Split a ``;``-separated cell into stripped, lowercased items, keeping empty ones."""
    return split(lower(regexp_replace(cell, _ITEM_PADDING_PATTERN, "")), ";")


def text_join_condition(left: str, right: str) -> Column:
    """Build an equality condition on two string columns, using an integer hash as the join key.

    Spark probes a broadcast table several times faster with integer keys than with strings, which
    matters when looking up every token in a corpus. The ``between`` check filters out hash
    collisions and, unlike ``==``, doesn't become part of the join key.
    """
    return (xxhash64(left) == xxhash64(right)) & col(left).between(
        col(right), col(right)
    )


def digest(values: Column) -> Column:
    """Hash a struct or array to a 32-byte SHA-256 key to avoid shuffling its contents."""
    return unhex(sha2(to_json(values), 256))


def name_matches(name: Column, pattern: str) -> Column:
    """Match a whole name against a LIKE pattern (case-insensitive, accent-sensitive).

    ``%`` matches any sequence of characters and ``_`` matches one character. A backslash escapes
    the next character.
    """

    def normalize_escape(match: re.Match) -> str:
        character = match[1] or "\\"
        return f"\\{character}" if character in "%_\\" else character

    return name.ilike(re.sub(r"\\(.?)", normalize_escape, pattern, flags=re.DOTALL))
