"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred: a batch that lacks a year in the tax maps or a field in
the owner struct must still produce the same column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelstar.session import ensure_utc

TAX_ASSESSMENT_TYPE = T.MapType(T.StringType(), T.StructType([T.StructField("value", T.DoubleType())]))
PROPERTY_TAXES_TYPE = T.MapType(T.StringType(), T.StructType([T.StructField("total", T.DoubleType())]))
OWNER_TYPE = T.StructType([T.StructField("names", T.ArrayType(T.StringType()))])

# Fields of one delivered property record, in feed order.
RECORD_FIELDS = [
    ("id", T.StringType()),
    ("formattedAddress", T.StringType()),
    ("addressLine1", T.StringType()),
    ("addressLine2", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zipCode", T.StringType()),
    ("county", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("propertyType", T.StringType()),
    ("bedrooms", T.DoubleType()),
    ("bathrooms", T.DoubleType()),
    ("squareFootage", T.DoubleType()),
    ("lotSize", T.DoubleType()),
    ("yearBuilt", T.IntegerType()),
    ("assessorID", T.StringType()),
    ("legalDescription", T.StringType()),
    ("subdivision", T.StringType()),
    ("zoning", T.StringType()),
    ("lastSaleDate", T.StringType()),
    ("lastSalePrice", T.DoubleType()),
    ("features", T.StringType()),
    ("owner", OWNER_TYPE),
    ("ownerOccupied", T.BooleanType()),
    ("taxAssessment", TAX_ASSESSMENT_TYPE),
    ("propertyTaxes", PROPERTY_TAXES_TYPE),
]

# Landing columns added by the extract: fetch run start, landing time, page and position.
LANDING_FIELDS = [
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("page_no", T.LongType()),
    ("page_pos", T.IntegerType()),
]

PROPERTY_RECORDS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS + LANDING_FIELDS])

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

RETRACTIONS_SCHEMA = T.StructType([
    T.StructField("retraction_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("retracted_at", T.TimestampType()),
])

SCHEMAS = {
    "property_records": PROPERTY_RECORDS_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "retractions": RETRACTIONS_SCHEMA,
}

# Source order of the feed: rows equal in these columns are identical deliveries.
SOURCE_ORDER = ["fetched_at", "page_no", "page_pos"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (parquet; column pruning and filter
    pushdown still apply because the schema only fixes types). Days and sale instants are those
    of UTC, so the session's clock is set to it."""
    ensure_utc(spark)
    reader = spark.read
    if name == "landed_lines":
        # An object may repeat a key; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def property_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "property_records")
