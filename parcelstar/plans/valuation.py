"""What properties are worth: comparable sales, a price index of repeat sales, and the assessment in
force at each sale."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions import parse_sale_ts
from parcelstar.llm.tables import save
from parcelstar.operators.nearest import nearest_on_sphere
from parcelstar.plans.snapshot import cleaned_records
from parcelstar.sources.tables import SOURCE_ORDER, property_records

COMPARABLES = 5


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != math.inf)


def comparables(properties: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """Cleaned ``properties`` → for each that has a place, its ``n`` nearest sold ones of the same type, by
    ``rank``. Coordinates of exactly 0, 0 stand for no place."""
    lat, lon = F.col("latitude"), F.col("longitude")
    located = save(properties.where(_finite(lat) & _finite(lon) & ~((lat == 0) & (lon == 0))).select(
        "id", F.col("propertyType").alias("kind"), lat.alias("lat"), lon.alias("lon"), "lastSalePrice", "sale_ts"), "located")
    sold = located.where(F.col("sale_ts").isNotNull() & _finite(F.col("lastSalePrice")) & (F.col("lastSalePrice") > 0)).select(
        "kind", "lat", "lon", "id", F.col("lastSalePrice").alias("price"), F.to_date("sale_ts").alias("sold_on"))
    # One more than asked for: a sold property is among its own neighbours.
    near = nearest_on_sphere(located, sold, n + 1)
    others = F.slice(F.filter("nearest", lambda c: c["id"] != F.col("id")), 1, n)
    return (located.join(near, ["kind", "lat", "lon"]).select("id", F.posexplode(others).alias("place", "c"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("c.id").alias("comp_id"), F.col("c.km").alias("distance_km"),
                    F.col("c.price").alias("comp_price"), F.col("c.sold_on").alias("comp_sale_date")))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest comparable sales of every property, the basis of a valuation."""
    columns = ["id", *SOURCE_ORDER, "latitude", "longitude", "propertyType", "lastSaleDate", "lastSalePrice"]
    return comparables(cleaned_records(property_records(spark, tables_dir).select(*columns), with_src_ord=False))


def priced_sales(records: DataFrame) -> DataFrame:
    """Every sale that the feed ever told of: ``id``, ``sale_ts`` and the last price sent for it. Sales without
    a price are left out."""
    price = F.col("lastSalePrice")
    return (records.select("id", parse_sale_ts("lastSaleDate").alias("sale_ts"), price.alias("sale_price"), *SOURCE_ORDER)
            .where(F.col("sale_ts").isNotNull() & _finite(price) & (price > 0))
            .groupBy("id", "sale_ts").agg(F.max_by("sale_price", F.struct(*SOURCE_ORDER)).alias("sale_price")))


def year_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """``(earlier year, later year, pairs, summed log growth)`` → log price level by year, by least squares.

    The latest year has level 0. Years that no chain of pairs links to it have no level.
    """
    if not pairs:
        return {}
    base = max(max(a, b) for a, b, *_ in pairs)
    linked, size = {base}, 0
    while len(linked) > size:
        size = len(linked)
        linked |= {y for a, b, *_ in pairs if a in linked or b in linked for y in (a, b)}
    years = sorted(linked - {base})
    at = {year: i for i, year in enumerate(years)}
    normal, growth = np.zeros((len(years), len(years))), np.zeros(len(years))
    for earlier, later, n, total in pairs:
        for year, other, change in ((earlier, later, -total), (later, earlier, total)):
            if year in at:
                normal[at[year], at[year]] += n
                growth[at[year]] += change
                if other in at:
                    normal[at[year], at[other]] -= n
    return dict(zip(years, np.linalg.solve(normal, growth).tolist(), strict=True)) | {base: 0.0}


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly house-price index from properties sold more than once, so that a changing mix of homes
    doesn't distort it: 100 in the latest year, with the number of pairs behind each year.

    Least squares needs only the sums of each pair of years, so a few numbers leave the cluster.
    """
    sales = priced_sales(property_records(spark, tables_dir)).select(
        "id", F.struct("sale_ts", F.year("sale_ts").alias("year"), F.log("sale_price").alias("level")).alias("sale"))
    in_order = sales.groupBy("id").agg(F.sort_array(F.collect_list("sale")).alias("sales")).where(F.size("sales") > 1)
    steps = F.zip_with(F.slice("sales", F.lit(1), F.size("sales") - 1), F.slice("sales", F.lit(2), F.size("sales") - 1),
                       lambda a, b: F.struct(a["year"].alias("earlier"), b["year"].alias("later"), (b["level"] - a["level"]).alias("growth")))
    sums = (in_order.select(F.inline(steps)).where("earlier <> later").groupBy("earlier", "later")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth")).orderBy("earlier", "later").collect())  # a row for two years
    pairs: dict[int, int] = {}
    for r in sums:
        for year in (r.earlier, r.later):
            pairs[year] = pairs.get(year, 0) + r.n
    rows = [(year, 100 * math.exp(level), pairs[year]) for year, level in sorted(year_levels([tuple(r) for r in sums]).items())]
    return spark.createDataFrame(rows, "sale_year int, price_index double, pairs bigint")


def assessment_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the assessed value in force then: that of the latest year up to the sale's that has
    one. ``ratio`` tells how it compares with the price; all three are null where there is none."""
    records = property_records(spark, tables_dir)
    values = (records.select("id", *SOURCE_ORDER, F.explode("taxAssessment").alias("year", "entry"))
              .where(F.col("year").rlike(r"^[0-9]{4}\z") & _finite(F.col("entry.value")))
              .groupBy("id", F.col("year").cast("int").alias("year")).agg(F.max_by("entry.value", F.struct(*SOURCE_ORDER)).alias("value"))
              .groupBy("id").agg(F.collect_list(F.struct("year", "value")).alias("values")))  # a value for each four-digit year at most
    in_force = F.array_max(F.filter("values", lambda v: v["year"] <= F.year("sale_ts")))
    return (priced_sales(records).join(values, "id", "left").withColumn("a", in_force)
            .select("id", "sale_ts", "sale_price", F.col("a.year").alias("assessment_year"), F.col("a.value").alias("assessed_value"),
                    (F.col("a.value") / F.col("sale_price")).alias("ratio")))


_SALES_CTES = r"""
WITH _timed AS (
  SELECT *, CASE WHEN regexp_full_match(lastSaleDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}(Z|[+-]\d{2}:?\d{2})')
      THEN timezone('UTC', try_strptime(
        substr(lastSaleDate, 1, 19) || '.' || rpad(left(regexp_extract(lastSaleDate, '\.(\d+)', 1), 6), 6, '0')
        || CASE WHEN lastSaleDate LIKE '%Z' THEN '+00:00'
                ELSE regexp_replace(regexp_extract(lastSaleDate, '[+-]\d{2}:?\d{2}$'), '^([+-]\d{2}):?(\d{2})$', '\1:\2') END,
        '%Y-%m-%dT%H:%M:%S.%f%z')) END AS sale_ts
  FROM property_records
), sales AS (
  SELECT id, sale_ts, arg_max(lastSalePrice, (fetched_at, page_no, page_pos)) AS sale_price FROM _timed
  WHERE sale_ts IS NOT NULL AND lastSalePrice > 0 AND isfinite(lastSalePrice) GROUP BY ALL
)
"""

ASSESSMENT_AT_SALE_SQL = _SALES_CTES + r"""
, entries AS (
  SELECT id, unnest(map_keys(taxAssessment)) AS year, unnest(map_values(taxAssessment)).value AS value, fetched_at, page_no, page_pos
  FROM property_records
), assessed AS (
  SELECT id, CAST(year AS INT) AS year, arg_max(value, (fetched_at, page_no, page_pos)) AS value FROM entries
  WHERE regexp_full_match(year, '[0-9]{4}') AND isfinite(value) GROUP BY ALL
)
SELECT s.id, sale_ts, any_value(sale_price) AS sale_price, max(year) AS assessment_year, arg_max(value, year) AS assessed_value,
  arg_max(value, year) / any_value(sale_price) AS ratio
FROM sales s LEFT JOIN assessed a ON a.id = s.id AND a.year <= year(sale_ts)
GROUP BY s.id, sale_ts
"""

# The sums of each pair of years, from which the index is solved.
REPEAT_SALES_SQL = _SALES_CTES + """
, steps AS (
  SELECT lag(year(sale_ts)) OVER w AS earlier, year(sale_ts) AS later, ln(sale_price) - lag(ln(sale_price)) OVER w AS growth
  FROM sales WINDOW w AS (PARTITION BY id ORDER BY sale_ts)
)
SELECT earlier, later, count(*) AS n, sum(growth) AS growth FROM steps WHERE earlier <> later GROUP BY ALL ORDER BY ALL
"""
