"""Owner analytics over all deliveries: distinct owners, heavy hitters, co-ownership entities
and spelling variants of one owner."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.functions import first_owner
from parcelstar.operators.graph import connected_components
from parcelstar.operators.sketches import frequent_items
from parcelstar.sources.tables import property_records


def approx_distinct_owners_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first-owner names per state from a theta sketch: one pass, bounded memory per
    state, and exact up to the sketch's 16,384 entries."""
    rows = property_records(spark, tables_dir).select("state", first_owner("owner").alias("name")) \
        .where(F.col("name").isNotNull())
    return rows.groupBy("state").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("name", 14)).cast("bigint").alias("owners_estimate"))


def heavy_hitter_owners(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Owners holding at least ``support`` of all delivered records (repeats included).

    A Misra-Gries summary with ``k = 20 / support`` counters underestimates each count by at
    most ``1 / (k + 1)`` of all rows (under ``support / 20``). The cut at ``support`` minus
    that bound keeps every owner at ``support`` and none below ``0.9 · support``."""
    k = int(round(20 / support))
    names = property_records(spark, tables_dir).select(first_owner("owner").alias("owner"))
    items = frequent_items(names, "owner", k)
    cut = F.col("total") * F.lit(support) - F.col("total") / F.lit(k + 1)
    return items.where(F.col("count_estimate") >= cut).select(
        F.col("item").alias("owner"), F.col("count_estimate").cast("bigint").alias("count_estimate"))


def owner_entity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names grouped into entities linked by co-ownership of one record, to closure.

    Each record links all of its names to its smallest name (a star, not all pairs), which
    preserves connectivity with edges linear in the number of names."""
    names = property_records(spark, tables_dir).select(
        F.array_distinct(F.array_compact(F.col("owner.names"))).alias("names")) \
        .where(F.size("names") > 0)
    nodes = names.select(F.explode("names").alias("node")).distinct()
    edges = names.where(F.size("names") > 1).select(
        F.array_min("names").alias("src"), F.explode("names").alias("dst")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("name"), "component", "component_size")


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFC form, lower case, white-space runs collapsed to one space, trimmed."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def owner_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-owner names that differ only in case, accent encoding or spacing.

    Rows are counted per exact name first (combined map-side), so the Python normaliser
    runs once per distinct name rather than once per record."""
    per_name = property_records(spark, tables_dir).select(first_owner("owner").alias("name")) \
        .where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    normed = per_name.withColumn("norm", normalise_name("name"))
    grouped = normed.groupBy("norm").agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_n"))
    return grouped.where(F.col("_n") >= 2).select("norm", "variants", "rows")
