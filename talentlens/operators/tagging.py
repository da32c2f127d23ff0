"""Dictionary-based alias matching in free text.

An alias without a space is a *word* and must equal a token. An alias with a space is a *phrase* and
matches as a substring, ignoring word boundaries. All matches count, including overlapping ones.

Both are found with equi-joins in one pass over the tokens. A phrase can only occur where one token
ends with the phrase's first token and the next starts with its second. Tokens and phrases are
joined on that *token boundary*, and the text is searched only for the few candidate phrases. The
cost scales with text length rather than text length times dictionary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    get,
    inline_outer,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from talentlens.functions.text import TOKEN_SEPARATOR, text_join_condition, tokenize
from talentlens.operators.sizing import is_small
from talentlens.operators.skew import join_lookup

# Number of hash buckets (byte classes) for the byte on each side of a token boundary.
_BYTE_CLASSES = 64


def is_phrase(alias: Column) -> Column:
    """Return whether an alias is matched as a substring rather than as a token."""
    return alias.contains(" ")


def is_matchable(alias: Column) -> Column:
    """Return whether an alias can match free text. A word containing a separator never does."""
    return is_phrase(alias) | ~alias.rlike(TOKEN_SEPARATOR)


def _byte_class(token_column: str, position: int) -> Column:
    byte = substring(col(token_column).cast("binary"), position, 1)
    return pmod(F.hash(byte), lit(_BYTE_CLASSES))


def _index_phrases_by_boundary(aliases: DataFrame) -> DataFrame:
    """Index phrases by their first token boundary. An empty token matches every byte class."""

    def explode_byte_classes(token_column: str, position: int) -> Column:
        all_classes = sequence(lit(0), lit(_BYTE_CLASSES - 1))
        token_class = array(_byte_class(token_column, position))
        return explode(
            when(col(token_column) == "", all_classes).otherwise(token_class)
        )

    tokens = tokenize("alias")
    return (
        aliases.filter(is_phrase(col("alias")))
        .select(
            struct("*").alias("_phrase"),
            tokens[0].alias("_head"),
            tokens[1].alias("_tail"),
        )
        .withColumn("_head_class", explode_byte_classes("_head", -1))
        .withColumn("_tail_class", explode_byte_classes("_tail", 1))
    )


def _phrase_search_window(aliases: DataFrame) -> Column:
    """Return a substring that starts at the current token and can hold the longest phrase."""
    max_tokens = aliases.agg(F.max(size(tokenize("alias")))).first()[0] or 0
    return array_join(F.slice("_pieces", col("_place") + 1, max_tokens), "")


def find_aliases(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join documents to the dictionary rows whose ``alias`` occurs in their lowercase ``text``.

    The result has the documents' other columns and the dictionary's. It may contain duplicate
    pairs, and includes rows with a null ``alias`` so that unmatched documents are preserved.

    A small dictionary is broadcast to avoid a shuffle. With a larger one, each token is shuffled
    with only its context window, and salted to avoid skew from common tokens. ``documents`` may be
    a streaming DataFrame.
    """
    keep_columns = [name for name in documents.columns if name != "text"]
    can_broadcast = is_small(aliases)
    token_columns = {
        "_tokens": tokenize("text"),
        "_pieces": split("text", f"(?<={TOKEN_SEPARATOR})"),
    }
    tokens = (
        documents.withColumns(token_columns | {"_document": xxhash64("text")})
        .select("*", posexplode_outer("_tokens").alias("_place", "_token"))
        .withColumn("_following", get("_tokens", col("_place") + 1))
        .withColumn(
            "text", col("text") if can_broadcast else _phrase_search_window(aliases)
        )
    )

    matches_boundary = (
        (_byte_class("_token", -1) == col("_head_class"))
        & (_byte_class("_following", 1) == col("_tail_class"))
        & col("_token").endswith(col("_head"))
        & col("_following").startswith(col("_tail"))
    )
    words = aliases.select(struct("*").alias("_word"))
    salt_source = struct("_document", "_place")
    tokens = join_lookup(
        tokens,
        words,
        text_join_condition("_token", "_word.alias"),
        salt_source,
        "left",
        can_broadcast,
    )
    tokens = join_lookup(
        tokens,
        _index_phrases_by_boundary(aliases),
        matches_boundary,
        salt_source,
        "left",
        can_broadcast,
    )

    candidates = tokens.filter("_word IS NOT NULL OR _phrase IS NOT NULL OR _place = 0")
    matched_phrase = when(col("text").contains(col("_phrase.alias")), col("_phrase"))
    matches = candidates.select(
        *keep_columns, "_place", inline_outer(array("_word", matched_phrase))
    )
    return matches.filter(col("alias").isNotNull() | (col("_place") == 0)).drop(
        "_place"
    )


def tag_documents(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``skill`` mentioned in its text."""
    keep_columns = [name for name in documents.columns if name != "text"]
    matches = find_aliases(documents, aliases).dropna(subset="canonical")
    return matches.select(*keep_columns, col("canonical").alias("skill")).distinct()


def with_skills(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each document's text with a ``skills`` array of the distinct skills it mentions."""
    keep_columns = [name for name in documents.columns if name != "text"]
    matches = find_aliases(documents, aliases)
    return matches.groupBy(*keep_columns).agg(collect_set("canonical").alias("skills"))
