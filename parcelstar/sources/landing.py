"""Landed JSON Lines: parse each line into a typed property record or quarantine it.

The body is parsed once against a declared schema (never inferred). Scalar fields of the wrong
JSON type become null on their own, without losing the rest of the record. Texts and numbers are
read as variants first, since a number read as text would pass for text, and ``"NaN"`` for a number.
Year maps are read as year → raw entry text, so a year whose entry is not an object is left
out while the other years stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.features import mark_numbers, sorted_json, unmark_numbers

_BODY_SCHEMA = (
    "id variant, formattedAddress variant, addressLine1 variant, addressLine2 variant, city variant, "
    "state variant, zipCode variant, county variant, latitude number, longitude number, "
    "propertyType variant, bedrooms number, bathrooms number, squareFootage number, lotSize number, "
    "yearBuilt int, assessorID variant, legalDescription variant, subdivision variant, zoning variant, "
    "lastSaleDate variant, lastSalePrice number, owner struct<names: array<variant>>, ownerOccupied boolean, "
    "taxAssessment map<string, string>, propertyTaxes map<string, string>"
)


_TEXT_FIELDS = [field.split()[0] for field in _BODY_SCHEMA.split(", ") if field.endswith(" variant")]
_NUMBER_FIELDS = [field.split()[0] for field in _BODY_SCHEMA.split(", ") if field.endswith(" number")]


def _number(value: str | F.Column) -> F.Column:
    """A variant's value as a double, null unless it is a JSON number."""
    kind = F.schema_of_variant(value)
    return F.when((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))


def _text(value: str | F.Column) -> F.Column:
    """A variant's text, null unless it is a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _year_map(raw, field: str):
    """year → ``entry.field`` for the years whose entry is a JSON object."""
    objects = F.map_filter(raw, lambda k, v: F.ltrim(v).startswith("{"))
    return F.transform_values(objects, lambda k, v: _number(F.from_json(v, f"struct<{field}: variant>")[field]))


def is_json_object(body) -> F.Column:
    v = F.try_parse_json(body)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_landed(lines: DataFrame) -> DataFrame:
    """Lines with ``is_object`` and the parsed record fields (null for non-objects)."""
    parsed = lines.withColumn("is_object", is_json_object(F.col("body"))) \
        .withColumn("_r", F.when(F.col("is_object"), F.from_json("body", _BODY_SCHEMA.replace(" number", " variant"))))
    features_text = F.get_json_object(mark_numbers(F.col("body")), "$.features")
    features = F.when(F.ltrim(features_text).startswith("{"), unmark_numbers(sorted_json(features_text)))
    return parsed.select(
        "line_id", "file_name", "line_no", "landed_at", "is_object", "body", "_r.*",
        F.when(F.col("is_object"), features).alias("features")) \
        .withColumns({field: _text(field) for field in _TEXT_FIELDS} | {field: _number(field) for field in _NUMBER_FIELDS}) \
        .withColumn("owner", F.when(F.col("owner").isNotNull(), F.struct(F.transform("owner.names", _text).alias("names")))) \
        .withColumn("taxAssessment", _year_map(F.col("taxAssessment"), "value")) \
        .withColumn("propertyTaxes", _year_map(F.col("propertyTaxes"), "total"))


def as_property_records(parsed: DataFrame) -> DataFrame:
    """Parsed objects shaped like the ``property_records`` feed (year maps of structs)."""
    return parsed.where(F.col("is_object")).withColumns({
        "taxAssessment": F.transform_values("taxAssessment", lambda k, v: F.struct(v.alias("value"))),
        "propertyTaxes": F.transform_values("propertyTaxes", lambda k, v: F.struct(v.alias("total"))),
    })
