"""Strict parsing for strings that must contain exactly one valid JSON document.

Spark stops parsing JSON after the first value and ignores trailing content. Once wrapped in an
envelope, any other input either causes an error or fails to reach the ``closed`` sentinel field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rlike, size

OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def wrap_in_envelope(text: Column | str) -> Column:
    """Wrap a JSON string in the validation envelope."""
    return concat(lit('{"documents":['), text, lit('],"closed":true}'))


def envelope_schema(document_schema: str) -> str:
    """Return the envelope schema for the given document schema."""
    return f"struct<documents:array<{document_schema}>,closed:boolean,rejected:string>"


def is_single_document(envelope: Column) -> Column:
    """Return whether a parsed envelope contains exactly one document."""
    return coalesce(envelope["closed"] & (size(envelope["documents"]) == 1), lit(False))


def starts_with_object(text: Column | str) -> Column:
    """Return whether a string starts with an opening brace, ignoring leading whitespace."""
    return rlike(text, lit(r"\A[ \t\r\n]*+\{"))
