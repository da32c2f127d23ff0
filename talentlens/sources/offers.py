"""Parse landed job search responses and deduplicate the resulting offer sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
)

from talentlens.functions import strict_json
from talentlens.functions.offers import has_offer_id, offer_text
from talentlens.operators.ranking import first_per_group
from talentlens.operators.sizing import ensure_min_partitions
from talentlens.schemas import RAW_OFFERS

# Maps the job board's JSON keys to raw offer column names.
_OFFER_KEYS = {
    "id": "id",
    "intitule": "intitule",
    "description": "description",
    "entreprise": "entreprise",
    "lieuTravail": "lieu_travail",
    "salaire": "salaire",
    "typeContrat": "type_contrat",
    "dateCreation": "date_creation",
}
OFFER_FIELDS = tuple(_OFFER_KEYS.values())
_OFFER_FIELDS_DDL = ",".join(
    f"{key}:{RAW_OFFERS.columns[name]}" for key, name in _OFFER_KEYS.items()
)
RESPONSE_SCHEMA = f"struct<resultats:array<struct<{_OFFER_FIELDS_DDL}>>>"
_ENVELOPE_SCHEMA = strict_json.envelope_schema(RESPONSE_SCHEMA)


def decode_responses(files: DataFrame) -> DataFrame:
    """Parse response files (``path``, ``content``) into raw offers with ``path`` and ``pos``.

    A file without offers produces one row with a null ``pos``. ``readable`` is false on that row if
    the file is malformed JSON, in which case even its complete offers are discarded.
    """
    envelope = strict_json.wrap_in_envelope("content")
    # A single type mismatch makes from_json reject the whole array. Fall back to parsing such
    # files as a variant, so that only the mismatched value is lost.
    fallback = try_variant_get(try_parse_json(envelope), "$", _ENVELOPE_SCHEMA)
    typed, parsed = col("typed"), col("parsed")
    is_readable = strict_json.is_single_document(parsed)
    offers = when(is_readable, get(parsed["documents"], 0)["resultats"])
    return (
        ensure_min_partitions(files.select("path", "content"))
        .withColumn("typed", from_json(envelope, _ENVELOPE_SCHEMA, strict_json.OPTIONS))
        .withColumn(
            "parsed", when(typed["rejected"].isNull(), typed).otherwise(fallback)
        )
        .select("path", is_readable.alias("readable"), offers.alias("offers"))
        .select("path", "readable", posexplode_outer("offers").alias("pos", "offer"))
        .select(
            "path",
            "readable",
            "pos",
            *(col("offer")[key].alias(name) for key, name in _OFFER_KEYS.items()),
        )
    )


def get_first_sightings(raw_offers: DataFrame) -> DataFrame:
    """Return the earliest sighting of each offer that has an id."""
    return first_per_group(raw_offers.filter(has_offer_id()), ["id"], ["seq"])


def extract_offer_texts(raw_offers: DataFrame) -> DataFrame:
    """Return each offer's ``external_id`` and the lowercase ``text`` of its earliest sighting."""
    return get_first_sightings(raw_offers).select(
        col("id").alias("external_id"), offer_text().alias("text")
    )
