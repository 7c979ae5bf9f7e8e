"""Current cleaned record per property.

The feed re-delivers the same property many times (later days, repeated pages). The current
record of a property is its last delivery in source order ``(fetched_at, page_no, page_pos)``.
``src_ord`` is the rank of that record among all current records in the same order; dimension
keys are assigned in ``src_ord`` order, so they are stable for a given input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions import canonical_features, first_owner, parse_sale_ts
from parcelstar.operators import dense_index, latest_per_key
from parcelstar.sources.tables import SOURCE_ORDER, property_records

# Null fills of the cleaned record: measures become 0, categories 'Unknown', and legal and
# county text 'Not available'.
FILL_VALUES = {
    "bedrooms": 0.0,
    "bathrooms": 0.0,
    "squareFootage": 0.0,
    "lotSize": 0.0,
    "lastSalePrice": 0.0,
    "zoning": "Unknown",
    "propertyType": "Unknown",
    "county": "Not available",
    "legalDescription": "Not available",
    "subdivision": "Not available",
}

SNAPSHOT_COLUMNS = [
    "id", "src_ord", "sale_ts", "ownerName", "ownerOccupied", "features", "propertyType", "zoning",
    "county", "zipCode", "formattedAddress", "state", "city", "legalDescription", "subdivision",
    "bedrooms", "bathrooms", "squareFootage", "lotSize", "lastSalePrice", "longitude", "latitude",
    "taxAssessment", "propertyTaxes",
]


def current_records(records: DataFrame, order: list[str] = SOURCE_ORDER, with_src_ord: bool = True) -> DataFrame:
    """Latest delivery per id with its ``src_ord`` (all raw columns kept, nothing cleaned).
    ``order`` is the source order; it must be unique per distinct row. Reports that never
    assign keys skip the global numbering (``with_src_ord=False``)."""
    latest = latest_per_key(records, "id", order)
    if not with_src_ord:
        return latest
    # Only the id and the order columns are read for the numbering. It is joined back on id, by
    # which the wide rows are already partitioned and sorted after the aggregate.
    narrow = latest_per_key(records.select("id", *order), "id", order)
    ords = dense_index(narrow, order, "src_ord", carry=["id"]).select("id", "src_ord")
    return latest.join(ords, "id")


def clean(current: DataFrame) -> DataFrame:
    """Cleaned columns of current records. Raw ``lastSaleDate``, ``owner`` and the landing
    columns are kept next to the cleaned ones for reports that need them. Only the columns
    present are cleaned, so a job may project the feed to what it reads before the shuffle."""
    have = set(current.columns)
    derived = {
        "sale_ts": ("lastSaleDate", lambda: parse_sale_ts("lastSaleDate")),
        "ownerName": ("owner", lambda: first_owner("owner")),
        "ownerOccupied": ("ownerOccupied", lambda: F.coalesce(F.col("ownerOccupied"), F.lit(False))),
        "features": ("features", lambda: canonical_features("features")),
        **{c: (c, (lambda c=c, v=v: F.coalesce(F.col(c), F.lit(v)))) for c, v in FILL_VALUES.items()},
    }
    return current.withColumns({name: make() for name, (source, make) in derived.items() if source in have})


def cleaned_records(records: DataFrame, order: list[str] = SOURCE_ORDER, with_src_ord: bool = True) -> DataFrame:
    return clean(current_records(records, order, with_src_ord))


def snapshot_from_records(records: DataFrame) -> DataFrame:
    return cleaned_records(records).select(*SNAPSHOT_COLUMNS)


def clean_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cleaned record per property id (one row per distinct id)."""
    return snapshot_from_records(property_records(spark, tables_dir))


# DuckDB statement of the current cleaned records, used to test the Spark job: a CTE list that
# ends with ``clean_snapshot`` (all raw columns kept, cleaned columns replaced).
CLEAN_SNAPSHOT_CTES = r"""
WITH _latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) AS _rn
    FROM property_records) WHERE _rn = 1
), _parsed AS (
  SELECT *,
    row_number() OVER (ORDER BY fetched_at, page_no, page_pos) AS src_ord,
    CASE WHEN regexp_full_match(lastSaleDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}(Z|[+-]\d{2}:?\d{2})')
      THEN timezone('UTC', try_strptime(
        substr(lastSaleDate, 1, 19) || '.' || rpad(left(regexp_extract(lastSaleDate, '\.(\d+)', 1), 6), 6, '0')
        || CASE WHEN lastSaleDate LIKE '%Z' THEN '+00:00'
                ELSE regexp_replace(regexp_extract(lastSaleDate, '[+-]\d{2}:?\d{2}$'), '^([+-]\d{2}):?(\d{2})$', '\1:\2') END,
        '%Y-%m-%dT%H:%M:%S.%f%z')) END AS sale_ts
  FROM _latest
), clean_snapshot AS (
  SELECT * REPLACE (
    coalesce(ownerOccupied, false) AS ownerOccupied,
    CASE WHEN features IS NULL THEN 'None'
      ELSE '{' || array_to_string(list_transform(list_sort(json_keys(features)),
        lambda k: to_json(k) || ':' || json_extract(features, '$."' || k || '"')::varchar), ',') || '}' END AS features,
    coalesce(bedrooms, 0) AS bedrooms, coalesce(bathrooms, 0) AS bathrooms,
    coalesce(squareFootage, 0) AS squareFootage, coalesce(lotSize, 0) AS lotSize,
    coalesce(lastSalePrice, 0) AS lastSalePrice,
    coalesce(zoning, 'Unknown') AS zoning, coalesce(propertyType, 'Unknown') AS propertyType,
    coalesce(county, 'Not available') AS county,
    coalesce(legalDescription, 'Not available') AS legalDescription,
    coalesce(subdivision, 'Not available') AS subdivision),
    owner.names[1] AS ownerName
  FROM _parsed
)
"""

CLEAN_SNAPSHOT_SQL = CLEAN_SNAPSHOT_CTES + """
SELECT id, src_ord, sale_ts, ownerName, ownerOccupied, features, propertyType, zoning, county, zipCode,
  formattedAddress, state, city, legalDescription, subdivision, bedrooms, bathrooms, squareFootage,
  lotSize, lastSalePrice, longitude, latitude, taxAssessment, propertyTaxes
FROM clean_snapshot
"""
