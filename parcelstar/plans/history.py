"""Current state, version history and incremental keys over the daily deliveries, and
withdrawal of retracted properties."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.functions import md5_key
from parcelstar.operators import attach_key, dense_index, latest_per_key, null_safe_condition
from parcelstar.plans.snapshot import clean, cleaned_records
from parcelstar.plans.star import FULL_DIMENSIONS, Star, build_full_star, full_star, publish_star
from parcelstar.session import checkpoint_root, input_tag, warehouse_root
from parcelstar.sources.keyed_table import KeyedTable
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA, SOURCE_ORDER, property_records, read_table
from parcelstar.sources.warehouse import Warehouse

STATE_COLUMNS = ["id", "formattedAddress", "zipCode", "lastSaleDate", "lastSalePrice", "fetched_at",
                 "page_no", "page_pos"]


# ---------------------------------------------------------------- current state (upsert)

def page_summaries(rows: DataFrame) -> DataFrame:
    """Per (fetch day, page, id): deliveries, first fetch and the last row."""
    return _combined(rows.select(*STATE_COLUMNS, F.to_date("fetched_at").alias("fetch_day"), F.col("fetched_at").alias("first_fetched_at"),
                                 F.lit(1).cast("bigint").alias("deliveries")), F.sum)


def _combined(rows: DataFrame, count: Callable[[str], Column]) -> DataFrame:
    others = [c for c in STATE_COLUMNS if c not in ("id", "page_no")]
    return rows.groupBy("fetch_day", "page_no", "id").agg(
        count("deliveries").alias("deliveries"), F.min("first_fetched_at").alias("first_fetched_at"),
        F.max_by(F.struct(*others), F.struct(*SOURCE_ORDER)).alias("_row")).select(
        "fetch_day", "page_no", "id", "deliveries", "first_fetched_at", *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_days(state_path: str, rows: DataFrame) -> None:
    """Upsert ``rows`` into the keyed state table at ``state_path``.

    The table is partitioned by fetch day. Only the days of ``rows`` are read and written again,
    with their stored entries merged in. An entry stands for a property on one page, so merging
    a page twice changes nothing, and a day may arrive in parts and in any order."""
    spark = rows.sparkSession
    new = page_summaries(rows)
    try:
        stored = spark.read.schema(new.schema).parquet(state_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        touched = rows.select(F.to_date("fetched_at").alias("fetch_day")).distinct()
        new = _combined(new.unionByName(stored.join(touched, "fetch_day", "left_semi")), F.max)
    checkpoint_root(spark)
    # The checkpoint parts what is read from the folder from what replaces it.
    new.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fetch_day").parquet(state_path)


def read_current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest row per id over all merged days, with delivery count and first fetch."""
    return current_state(spark.read.parquet(state_path))


def current_state(days: DataFrame) -> DataFrame:
    """Page summaries → one row per id."""
    totals = days.groupBy("id").agg(F.sum("deliveries").cast("bigint").alias("deliveries"),
                                    F.min("first_fetched_at").alias("first_fetched_at"))
    latest = latest_per_key(days.drop("deliveries", "first_fetched_at", "fetch_day"), "id", SOURCE_ORDER)
    return latest.join(totals, "id").select(*STATE_COLUMNS, "deliveries", "first_fetched_at")


def latest_property_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the keyed current-state table and return the table."""
    path = f"{warehouse_root(spark)}/current_state/{input_tag(tables_dir)}/by_page"
    merge_days(path, property_records(spark, tables_dir))
    return read_current_state(spark, path)


# ---------------------------------------------------------------- version history

def _canonical_map(c: str):
    return F.to_json(F.array_sort(F.map_entries(F.col(c))))


TRACKED = ["lastSaleDate", "lastSalePrice", "owner", "ownerOccupied", "taxAssessment", "propertyTaxes"]


_DELIVERY_SCHEMA = T.StructType([PROPERTY_RECORDS_SCHEMA[c] for c in ["id", *SOURCE_ORDER, *TRACKED]])
_HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()), PROPERTY_RECORDS_SCHEMA["lastSaleDate"],
    PROPERTY_RECORDS_SCHEMA["lastSalePrice"], T.StructField("ownerNames", T.ArrayType(T.StringType())), PROPERTY_RECORDS_SCHEMA["ownerOccupied"]])


def distinct_deliveries(records: DataFrame) -> DataFrame:
    """Copies of a page once."""
    return records.dropDuplicates(["page_no", "page_pos"])


def history_versions(records: DataFrame) -> DataFrame:
    """One row per version of each property: a new version starts when any tracked value
    differs from the previous distinct delivery (nulls equal)."""
    distinct_rows = distinct_deliveries(records).select(
        "id", *SOURCE_ORDER, *TRACKED,
        F.to_json("owner").alias("_owner_k"), _canonical_map("taxAssessment").alias("_ta_k"),
        _canonical_map("propertyTaxes").alias("_pt_k"))
    keys = ["lastSaleDate", "lastSalePrice", "_owner_k", "ownerOccupied", "_ta_k", "_pt_k"]
    w = Window.partitionBy("id").orderBy(*SOURCE_ORDER)
    same = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.lag(k).over(w))
        same = cond if same is None else same & cond
    starts = distinct_rows.withColumns({"_first": F.row_number().over(w) == 1, "_same": same}) \
        .where(F.col("_first") | ~F.col("_same"))
    wv = Window.partitionBy("id").orderBy(*SOURCE_ORDER)
    versions = starts.select(
        "id", F.row_number().over(wv).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        "lastSaleDate", "lastSalePrice", F.col("owner.names").alias("ownerNames"), "ownerOccupied")
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*_HISTORY_SCHEMA.names)


class HistoryTable:
    """Versions of every property, kept below ``path`` and extended by merging deliveries.

    A late delivery can open a version in the middle of one that is stored, or move its start. So the
    tracked values of all deliveries are kept next to the versions, and a merge makes the versions of
    the buckets that it touches anew. Deliveries may come in parts, in any order and again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._deliveries = KeyedTable(spark, f"{path}/deliveries", _DELIVERY_SCHEMA)
        self._versions = KeyedTable(spark, f"{path}/versions", _HISTORY_SCHEMA)

    def merge(self, records: DataFrame) -> None:
        """Append the versions that ``records`` open and close those that they end."""
        number = self._deliveries.next_version()
        touched = self._deliveries.merge(number, records, distinct_deliveries)
        self._versions.replace(number, touched, history_versions(self._deliveries.read(buckets=touched)))

    def read(self) -> DataFrame:
        return self._versions.read()


def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the stored history and return it: one row for each version of a property, with
    the interval in which it held."""
    table = HistoryTable(spark, f"{warehouse_root(spark)}/history/{input_tag(tables_dir)}")
    table.merge(property_records(spark, tables_dir))
    return table.read()


# The investor whose acquisitions are tracked separately.
LARGEST_INVESTOR = "Harborline Residential Holdings LLC"


def owner_turnover_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, month) of a version's start: versions whose first owner differs from the
    previous version's, and how many of those went to the largest investor."""
    v = history_versions(property_records(spark, tables_dir)).withColumn("_first_name", F.get("ownerNames", 0))
    w = Window.partitionBy("id").orderBy("version")
    turns = v.withColumn("_prev", F.lag("_first_name").over(w)) \
        .where((F.col("version") > 1) & ~F.col("_first_name").eqNullSafe(F.col("_prev")))
    return turns.groupBy(F.year("valid_from").alias("year"), F.month("valid_from").alias("month")).agg(
        F.count(F.lit(1)).alias("turnovers"),
        F.count(F.when(F.col("_first_name") == LARGEST_INVESTOR, 1)).alias("to_investor"))


# ---------------------------------------------------------------- incremental owner keys

def _day_clean(rows: DataFrame) -> DataFrame:
    """Rows of each fetch day reduced to the day's latest row per id and cleaned."""
    with_day = rows.withColumn("fetch_day", F.to_date("fetched_at"))
    latest = latest_per_key(with_day, ["fetch_day", "id"], SOURCE_ORDER)
    return clean(latest)


def first_owner_dimension(records: DataFrame) -> DataFrame:
    """Owner dimension of ``records``: natural key, ``owner_id`` and ``first_day``, the fetch day of the member's first row."""
    nk, key = FULL_DIMENSIONS["owners_dim"]
    star = build_full_star(cleaned_records(records))
    first_rows = star.rows.select(F.col("src_ord").alias("_first_ord"), F.to_date("fetched_at").alias("first_day"))
    return star.keyed_dims["owners_dim"].join(first_rows, "_first_ord").select(*nk, key, "first_day")


def extend_owner_dimension(known: DataFrame, days: DataFrame) -> DataFrame:
    """``known`` with the new members of cleaned later ``days``, numbered on from its largest key.

    Appending day by day numbers a new member after all members of earlier days, in order of
    its first row within its first day; computing each member's first day directly gives the
    same keys in one pass, without a loop over days."""
    nk, key = FULL_DIMENSIONS["owners_dim"]
    firsts = days.groupBy(*nk).agg(F.min(F.struct("fetch_day", *SOURCE_ORDER)).alias("_first"))
    renamed = known.select(*[F.col(c).alias(f"_b_{c}") for c in nk])
    new = firsts.join(renamed, null_safe_condition(firsts, renamed, [(c, f"_b_{c}") for c in nk]), "left_anti") \
        .select(*nk, F.col("_first.fetch_day").alias("first_day"), *[F.col(f"_first.{c}").alias(c) for c in SOURCE_ORDER])
    last = known.agg(F.max(key)).first()[0] or 0
    numbered = dense_index(new, ["first_day", *SOURCE_ORDER], "_n", carry=nk)
    return known.unionByName(numbered.select(*nk, (F.col("_n") + last).cast("int").alias(key), "first_day"))


def incremental_dimension_append(spark: SparkSession, tables_dir: str,
                                 cut_day: dt.date | None = None) -> DataFrame:
    """Store the owner dimension as of ``cut_day`` (default: the middle fetch day), extend the stored one by
    every later day without renumbering it, and key the facts of those days: ``fetch_day``, ``id``, ``owner_id``."""
    nk, key = FULL_DIMENSIONS["owners_dim"]
    records = property_records(spark, tables_dir)
    if cut_day is None:
        bounds = records.agg(F.min(F.to_date("fetched_at")).alias("lo"), F.max(F.to_date("fetched_at")).alias("hi")).first()
        cut_day = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    earlier = F.to_date("fetched_at") < F.lit(cut_day)
    stored = Warehouse.default(spark, "owner_dimension")
    first = stored.publish({"owners_dim": first_owner_dimension(records.where(earlier))}, label=f"before {cut_day}")
    days = _day_clean(records.where(~earlier)).where(F.col("sale_ts").isNotNull())
    release = stored.begin()
    members = stored.write(release, "owners_dim", extend_owner_dimension(stored.read("owners_dim", first), days))
    facts = attach_key(days, members.select(*nk, key), nk, key).select("fetch_day", md5_key("id").alias("id"), key)
    stored.write(release, "fact_owners", facts)
    stored.commit(release, f"from {cut_day}", ["owners_dim", "fact_owners"])
    return members.select("ownerName", F.col("ownerOccupied").cast("double").alias("ownerOccupied"), key, "first_day")


# ---------------------------------------------------------------- retractions

def retraction_flags(records: DataFrame, notices: DataFrame) -> DataFrame:
    """Per distinct id: whether a notice issued after its latest delivery withdraws it (by id
    or by ZIP code), and the applying notice with the latest issue time."""
    latest = latest_per_key(records.select("id", "zipCode", *SOURCE_ORDER), "id", SOURCE_ORDER)
    by_id = notices.where(F.col("scope") == "property").select(
        F.col("value").alias("id"), "retraction_id", "retracted_at")
    by_zip = notices.where(F.col("scope") == "zipCode").select(
        F.col("value").alias("zipCode"), "retraction_id", "retracted_at")
    hits = latest.join(by_id, "id").select("id", "fetched_at", "retraction_id", "retracted_at").unionByName(
        latest.join(by_zip, "zipCode").select("id", "fetched_at", "retraction_id", "retracted_at"))
    best = hits.where(F.col("retracted_at") > F.col("fetched_at")).groupBy("id").agg(
        F.max_by("retraction_id", F.struct("retracted_at", "retraction_id")).alias("retraction_id"))
    return latest.select("id").join(best, "id", "left").select(
        "id", F.col("retraction_id").isNotNull().alias("retracted"), "retraction_id")


def apply_retractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retraction status of every property and, as a side effect, a current-state table and
    star without the withdrawn properties."""
    records = property_records(spark, tables_dir)
    flags = retraction_flags(records, read_table(spark, tables_dir, "retractions"))
    kept_ids = flags.where(~F.col("retracted")).select("id")
    kept = records.join(kept_ids, "id", "left_semi")
    star = build_full_star(cleaned_records(kept))
    publish_star(star, Warehouse.default(spark, "star_without_retracted"), label="apply_retractions")
    Warehouse.default(spark, "state_without_retracted").publish({"current_state": current_state(page_summaries(kept))}, label="apply_retractions")
    return flags


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove location members of retracted ZIP codes and every fact row pointing at them,
    publishing new snapshots of the location dimension and the fact. Keys are unchanged."""
    star = full_star(spark, tables_dir)
    zips = read_table(spark, tables_dir, "retractions").where(F.col("scope") == "zipCode") \
        .select(F.col("value").alias("zipCode")).distinct()
    loc = star.keyed_dims["location_dim"]
    deleted = loc.join(zips, "zipCode", "left_semi").select("location_id")
    kept_loc = loc.join(deleted, "location_id", "left_anti")
    fact = star.fact.join(deleted, "location_id", "left_anti")
    dims = {n: star.keyed_dims[n] for n in star.spec}
    pruned = Star({**dims, "location_dim": kept_loc}, star.spec, fact, star.rows, star.extra)
    wh = Warehouse.default(spark, "star_cascade")
    release = wh.begin()
    wh.write(release, "location_dim", pruned.dimension("location_dim"))
    out = wh.write(release, "fact_table", fact)
    wh.commit(release, "cascade_delete", ["location_dim", "fact_table"])
    return out.select("id", "location_id", "date_id", "owner_id")
