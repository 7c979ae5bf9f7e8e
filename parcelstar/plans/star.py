"""The property star: five dimensions with dense first-seen keys and one fact.

Full profile: records without a usable sale instant are dropped before any dimension is
built; the fact carries keys to the features, legal, location, date and owner dimensions,
five property measures, six tax measures (2021-2023), coordinates and ``legal_id`` last.

Compact profile: every current record is kept; the date dimension gets one all-null member
for undated records; the fact has twelve columns and names the features key ``feature_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions import calendar_parts, md5_key, year_field
from parcelstar.llm.tables import save
from parcelstar.operators import attach_key, build_dimension, latest_per_key
from parcelstar.plans.snapshot import CLEAN_SNAPSHOT_CTES, clean, cleaned_records
from parcelstar.sources.tables import SOURCE_ORDER, property_records
from parcelstar.sources.warehouse import Warehouse

# Longest texts, in characters, that the warehouse's columns take.
FULL_WIDTHS = {"location_dim": {"county": 300, "state": 200, "city": 200}}
COMPACT_WIDTHS = {
    "location_dim": {"county": 300, "formattedAddress": 300, "state": 200, "city": 200},
    "date_dim": {"monthName": 100},
}

TAX_YEARS = ("2021", "2022", "2023")

# Natural key and surrogate key name of each dimension of the full star.
FULL_DIMENSIONS = {
    "features_dim": (["features", "propertyType", "zoning"], "features_id"),
    "legal_dim": (["legalDescription", "subdivision"], "legal_id"),
    "location_dim": (["county", "zipCode", "formattedAddress", "state", "city"], "location_id"),
    "date_dim": (["sale_ts"], "date_id"),
    "owners_dim": (["ownerName", "ownerOccupied"], "owner_id"),
}

COMPACT_DIMENSIONS = {
    "location_dim": (["county", "zipCode", "formattedAddress", "state", "city"], "location_id"),
    "features_dim": (["features", "propertyType", "zoning"], "feature_id"),
    "date_dim": (["sale_ts"], "date_id"),
}

FULL_FACT_COLUMNS = [
    "id", "date_id", "owner_id", "features_id", "location_id", "bedrooms", "squareFootage",
    "taxAssessment2021_Values", "propertyTaxes2021_Total", "taxAssessment2022_Values",
    "propertyTaxes2022_Total", "taxAssessment2023_Values", "propertyTaxes2023_Total",
    "bathrooms", "lotSize", "lastSalePrice", "longitude", "latitude", "legal_id",
]

COMPACT_FACT_COLUMNS = [
    "id", "date_id", "feature_id", "location_id", "bedrooms", "squareFootage", "bathrooms",
    "lotSize", "lastSalePrice", "lastSaleDate", "longitude", "latitude",
]

DIMENSION_OUTPUT = {
    "features_dim": ["features", "propertyType", "zoning"],
    "legal_dim": ["legalDescription", "subdivision"],
    "location_dim": ["county", "zipCode", "formattedAddress", "state", "city"],
    "date_dim": ["lastSaleDate", "year", "month", "monthName", "quarter"],
    "owners_dim": ["ownerName", "ownerOccupied"],
}


def tax_measures(year_cols=TAX_YEARS) -> dict:
    out = {}
    for y in year_cols:
        out[f"taxAssessment{y}_Values"] = year_field("taxAssessment", y, "value")
        out[f"propertyTaxes{y}_Total"] = year_field("propertyTaxes", y, "total")
    return out


def dimension_output(name: str, keyed: DataFrame, key: str) -> DataFrame:
    """Shape an internally keyed dimension (natural key + key) as its published table."""
    if name == "date_dim":
        parts = calendar_parts("sale_ts")
        return keyed.select(*[parts[c].alias(c) for c in DIMENSION_OUTPUT[name]], key)
    if name == "owners_dim":
        return keyed.select("ownerName", F.col("ownerOccupied").cast("double").alias("ownerOccupied"), key)
    return keyed.select(*DIMENSION_OUTPUT[name], key)


@dataclass
class Star:
    """Internally keyed dimensions (natural key + surrogate key) and the fact. ``fact`` may be
    given as a function of (rows, keyed dimensions, spec), built when first read."""

    keyed_dims: dict[str, DataFrame]
    spec: dict[str, tuple[list[str], str]]
    fact_source: object
    rows: DataFrame
    extra: dict = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        if callable(self.fact_source):
            self.fact_source = self.fact_source(self.rows, self.keyed_dims, self.spec)
        return self.fact_source

    def dimension(self, name: str) -> DataFrame:
        return dimension_output(name, self.keyed_dims[name], self.spec[name][1])

    def tables(self) -> dict[str, DataFrame]:
        out = {name: self.dimension(name) for name in self.spec}
        out["fact_table"] = self.fact
        return out


class KeyedDimensions(dict):
    """Dimensions built on first use, so a job that needs one dimension builds only that one."""

    def __init__(self, rows: DataFrame, spec):
        super().__init__()
        self._rows, self._spec = rows, spec

    def __missing__(self, name: str) -> DataFrame:
        nk, key = self._spec[name]
        self[name] = build_dimension(self._rows, nk, key)
        return self[name]

    def items(self):
        return [(name, self[name]) for name in self._spec]


def keyed_dimensions(rows: DataFrame, spec) -> dict[str, DataFrame]:
    return KeyedDimensions(rows, spec)


def attach_all(rows: DataFrame, keyed: dict[str, DataFrame], spec) -> DataFrame:
    out = rows
    for name, (nk, key) in spec.items():
        out = attach_key(out, keyed[name].select(*nk, key), nk, key)
    return out


def dated_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("sale_ts").isNotNull())


def _materialise(rows: DataFrame) -> DataFrame:
    """Write the cleaned rows once: every dimension and the fact read their columns of them, and
    re-deriving them would repeat the latest-delivery shuffle of the whole feed for each reader."""
    return save(rows, "star-rows")


def build_full_star(cleaned: DataFrame) -> Star:
    """Full star over cleaned current records (undated records are dropped first)."""
    rows = _materialise(dated_rows(cleaned))
    keyed = keyed_dimensions(rows, FULL_DIMENSIONS)
    return Star(keyed, FULL_DIMENSIONS, _full_fact, rows, {"fact_builder": _full_fact, "profile": "full"})


def build_compact_star(cleaned: DataFrame) -> Star:
    """Compact star over all cleaned current records, dated or not."""
    cleaned = _materialise(cleaned)
    keyed = keyed_dimensions(cleaned, COMPACT_DIMENSIONS)
    return Star(keyed, COMPACT_DIMENSIONS, _compact_fact, cleaned, {"fact_builder": _compact_fact, "profile": "compact"})


def over_width(star: Star) -> DataFrame:
    """``table``, ``key``, ``column`` and ``length`` of every text too long for its column."""
    found = [star.dimension(name).select(F.lit(name).alias("table"), F.col(star.spec[name][1]).alias("key"), F.lit(c).alias("column"),
                                         F.length(c).alias("length")).where(F.col("length") > width)
             for name, limits in FULL_WIDTHS.items() if name in star.spec for c, width in limits.items()]
    return reduce(DataFrame.unionByName, found)


def star_records(records: DataFrame) -> DataFrame:
    """Delivered ``records`` without what no star reads, so that it isn't shuffled to find the latest ones:
    other columns, and tax years that the fact has no measure for."""
    measured = {c: F.map_filter(c, lambda year, _: year.isin(*TAX_YEARS)) for c in ("taxAssessment", "propertyTaxes")}
    return records.drop("addressLine1", "addressLine2", "yearBuilt", "assessorID", "landed_at").withColumns(measured)


def star_columns(records: DataFrame) -> DataFrame:
    """Delivered ``records``, cleaned, with their place in the source order and the columns of the full star alone."""
    taxes = tax_measures()
    natural = [c for columns, _ in FULL_DIMENSIONS.values() for c in columns]
    measures = [c for c in FULL_FACT_COLUMNS if c in records.columns and c != "id"]
    return clean(star_records(records)).withColumns(taxes).select("id", *SOURCE_ORDER, *natural, *measures, *taxes)


def star_rows(records: DataFrame) -> DataFrame:
    """Latest cleaned record of each id, with the columns of the full star alone.

    Records are cleaned before the latest are found, since what is read of them is far smaller than what
    was delivered. Keys are only numbered by the order of the rows, so the source order itself
    stands for their rank, which would take two more shuffles."""
    return latest_per_key(star_columns(records.where("id IS NOT NULL")), "id", SOURCE_ORDER).withColumn("src_ord", F.struct(*SOURCE_ORDER)).drop(*SOURCE_ORDER)


def full_star(spark: SparkSession, tables_dir: str) -> Star:
    return build_full_star(star_rows(property_records(spark, tables_dir)))


def compact_star(spark: SparkSession, tables_dir: str) -> Star:
    return build_compact_star(cleaned_records(property_records(spark, tables_dir)))


# ---------------------------------------------------------------- dimension queries

def dim_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features dimension: distinct canonical amenities, property type and zoning."""
    return full_star(spark, tables_dir).dimension("features_dim")


def dim_legal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal dimension: distinct legal description and subdivision."""
    return full_star(spark, tables_dir).dimension("legal_dim")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension at street-address grain; ZIP text kept as sent."""
    return full_star(spark, tables_dir).dimension("location_dim")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of observed sale instants with calendar parts."""
    return full_star(spark, tables_dir).dimension("date_dim")


def dim_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner dimension: first owner name and occupancy flag (1.0 / 0.0)."""
    return full_star(spark, tables_dir).dimension("owners_dim")


def lookup_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner key of every dated current record, by null-safe match on name and flag."""
    star = full_star(spark, tables_dir)
    nk, key = FULL_DIMENSIONS["owners_dim"]
    return attach_key(star.rows.select("id", *nk), star.keyed_dims["owners_dim"].select(*nk, key),
                      nk, key).select("id", key)


# ---------------------------------------------------------------- builds

def within_widths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows whose texts all fit; null texts do."""
    return df.where(reduce(and_, [F.coalesce(F.length(c) <= w, F.lit(True)) for c, w in limits.items()], F.lit(True)))


def publish_compact_star(star: Star, warehouse: Warehouse, label: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Build the compact star's tables and publish what their columns take: members with a longer text are
    left out, and so are the facts that point at them. Keys stay as built. Returns the complete tables
    and the published ones."""
    from parcelstar.plans.integrity import assert_star_valid

    release = warehouse.begin()
    keyed = {name: warehouse.write(release, f"_keyed/{name}", df) for name, df in star.keyed_dims.items()}
    complete = Star(keyed, star.spec, _compact_fact, star.rows, star.extra)
    built = {name: complete.dimension(name) for name in star.spec}
    built["fact_table"] = complete.fact_source = warehouse.write(release, "_built/fact_table", complete.fact)
    assert_star_valid(complete)
    published, fact = {}, built["fact_table"]
    for name, (_, key) in star.spec.items():
        published[name] = warehouse.write(release, name, within_widths(built[name], COMPACT_WIDTHS.get(name, {})))
        fact = fact.join(published[name].select(key), key, "left_semi")
    published["fact_table"] = warehouse.write(release, "fact_table", fact.select(*COMPACT_FACT_COLUMNS))
    warehouse.commit(release, label, list(published))
    return built, published


def publish_star(star: Star, warehouse: Warehouse, label: str, check: bool = True) -> str:
    """Write, validate and commit the star as one release.

    Keyed dimensions are written first and read back, so the fact's lookups read stored
    dimensions instead of recomputing them; the cleaned rows were written once when the star
    was set up. Keys are checked before the commit, so
    an invalid build is never visible to readers. Texts that are longer than a warehouse column
    don't stop a release; they are listed in its table ``over_width``.
    """
    from parcelstar.plans.integrity import assert_star_valid

    rows = star.rows
    release = warehouse.begin()
    stored = {name: warehouse.write(release, f"_keyed/{name}", df)
              for name, df in star.keyed_dims.items()}
    stored_star = Star(stored, star.spec, star.extra.get("fact_builder", _full_fact), rows, star.extra)
    for name in star.spec:
        warehouse.write(release, name, stored_star.dimension(name))
    fact = warehouse.write(release, "fact_table", stored_star.fact)
    if check:
        assert_star_valid(Star(stored, star.spec, fact, rows, star.extra))
        warehouse.write(release, "over_width", over_width(stored_star))
    return warehouse.commit(release, label, [*star.spec, "fact_table"])


def _full_fact(rows: DataFrame, keyed: dict[str, DataFrame], spec) -> DataFrame:
    # Keys and measures are narrower than the texts and maps behind them, and every lookup may shuffle the rows.
    taxes = {name: column for name, column in tax_measures().items() if name not in rows.columns}
    return attach_all(rows.withColumns({"id": md5_key("id"), **taxes}), keyed, spec).select(*FULL_FACT_COLUMNS)


def _compact_fact(rows: DataFrame, keyed: dict[str, DataFrame], spec) -> DataFrame:
    looked_up = attach_all(rows, keyed, spec)
    return looked_up.withColumns({"id": md5_key("id"), "lastSaleDate": F.to_date("sale_ts")}) \
        .select(*COMPACT_FACT_COLUMNS)


def star_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily full build: write five dimensions and the fact as one release and return the
    published fact."""
    star = full_star(spark, tables_dir)
    wh = Warehouse.default(spark, "star_full")
    release = publish_star(star, wh, label="star_full")
    return wh.read("fact_table", release)


def star_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact build: location, features and date dimensions and the twelve-column fact,
    keeping undated records (they share the all-null date member). The complete fact is returned;
    the published tables lack what is too long for their columns."""
    built, _ = publish_compact_star(compact_star(spark, tables_dir), Warehouse.default(spark, "star_compact"), "star_compact")
    return built["fact_table"]


# ---------------------------------------------------------------- DuckDB statements (tests)

_DATED_CTES = CLEAN_SNAPSHOT_CTES + """, _dated AS (SELECT * FROM clean_snapshot WHERE sale_ts IS NOT NULL)
, features_dim AS (SELECT features, propertyType, zoning, row_number() OVER (ORDER BY min(src_ord))::INT AS features_id FROM _dated GROUP BY ALL)
, legal_dim AS (SELECT legalDescription, subdivision, row_number() OVER (ORDER BY min(src_ord))::INT AS legal_id FROM _dated GROUP BY ALL)
, location_dim AS (SELECT county, zipCode, formattedAddress, state, city, row_number() OVER (ORDER BY min(src_ord))::INT AS location_id FROM _dated GROUP BY ALL)
, date_keys AS (SELECT sale_ts, row_number() OVER (ORDER BY min(src_ord))::INT AS date_id FROM _dated GROUP BY ALL)
, owner_keys AS (SELECT ownerName, ownerOccupied, row_number() OVER (ORDER BY min(src_ord))::INT AS owner_id FROM _dated GROUP BY ALL)
"""

DIM_FEATURES_SQL = _DATED_CTES + "SELECT * FROM features_dim"
DIM_LEGAL_SQL = _DATED_CTES + "SELECT * FROM legal_dim"
DIM_LOCATION_SQL = _DATED_CTES + "SELECT * FROM location_dim"
DIM_DATE_SQL = _DATED_CTES + """SELECT CAST(sale_ts AS DATE) AS lastSaleDate, year(sale_ts)::INT AS year,
  month(sale_ts)::INT AS month, monthname(sale_ts) AS monthName, quarter(sale_ts)::INT AS quarter, date_id FROM date_keys"""
DIM_OWNER_SQL = _DATED_CTES + """SELECT ownerName, CASE WHEN ownerOccupied THEN 1.0 ELSE 0.0 END AS ownerOccupied, owner_id
  FROM owner_keys"""
LOOKUP_OWNER_SQL = _DATED_CTES + """SELECT d.id, o.owner_id FROM _dated d JOIN owner_keys o
  ON d.ownerName IS NOT DISTINCT FROM o.ownerName AND d.ownerOccupied = o.ownerOccupied"""
STAR_FULL_FACT_SQL = _DATED_CTES + """SELECT ('0x' || substr(md5(d.id), 1, 15))::BIGINT AS id, dk.date_id, o.owner_id,
  f.features_id, l.location_id, d.bedrooms, d.squareFootage,
  d.taxAssessment['2021'].value AS taxAssessment2021_Values, d.propertyTaxes['2021'].total AS propertyTaxes2021_Total,
  d.taxAssessment['2022'].value AS taxAssessment2022_Values, d.propertyTaxes['2022'].total AS propertyTaxes2022_Total,
  d.taxAssessment['2023'].value AS taxAssessment2023_Values, d.propertyTaxes['2023'].total AS propertyTaxes2023_Total,
  d.bathrooms, d.lotSize, d.lastSalePrice, d.longitude, d.latitude, lg.legal_id
FROM _dated d
JOIN date_keys dk ON d.sale_ts = dk.sale_ts
JOIN owner_keys o ON d.ownerName IS NOT DISTINCT FROM o.ownerName AND d.ownerOccupied = o.ownerOccupied
JOIN features_dim f ON d.features = f.features AND d.propertyType = f.propertyType AND d.zoning = f.zoning
JOIN location_dim l ON d.county = l.county AND d.zipCode IS NOT DISTINCT FROM l.zipCode
  AND d.formattedAddress = l.formattedAddress AND d.state = l.state AND d.city = l.city
JOIN legal_dim lg ON d.legalDescription = lg.legalDescription AND d.subdivision = lg.subdivision"""

_ALL_CTES = CLEAN_SNAPSHOT_CTES + """
, c_features AS (SELECT features, propertyType, zoning, row_number() OVER (ORDER BY min(src_ord))::INT AS feature_id FROM clean_snapshot GROUP BY ALL)
, c_location AS (SELECT county, zipCode, formattedAddress, state, city, row_number() OVER (ORDER BY min(src_ord))::INT AS location_id FROM clean_snapshot GROUP BY ALL)
, c_date AS (SELECT sale_ts, row_number() OVER (ORDER BY min(src_ord))::INT AS date_id FROM clean_snapshot GROUP BY ALL)
"""
STAR_COMPACT_FACT_SQL = _ALL_CTES + """SELECT ('0x' || substr(md5(d.id), 1, 15))::BIGINT AS id, dk.date_id, f.feature_id,
  l.location_id, d.bedrooms, d.squareFootage, d.bathrooms, d.lotSize, d.lastSalePrice,
  CAST(d.sale_ts AS DATE) AS lastSaleDate, d.longitude, d.latitude
FROM clean_snapshot d
JOIN c_date dk ON d.sale_ts IS NOT DISTINCT FROM dk.sale_ts
JOIN c_features f ON d.features = f.features AND d.propertyType = f.propertyType AND d.zoning = f.zoning
JOIN c_location l ON d.county = l.county AND d.zipCode IS NOT DISTINCT FROM l.zipCode
  AND d.formattedAddress = l.formattedAddress AND d.state = l.state AND d.city = l.city"""
