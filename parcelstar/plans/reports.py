"""Reports over the current cleaned records (one row per property).

Measures filled with 0 stand for missing values, so averages and medians of prices exclude
zeros. Grouping is by exact text: spellings that differ in case or accents are different
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.functions import month_name, year_field
from parcelstar.operators.stats import exact_median
from parcelstar.plans.snapshot import CLEAN_SNAPSHOT_CTES as _CTES
from parcelstar.plans.snapshot import cleaned_records
from parcelstar.sources.tables import SOURCE_ORDER, property_records


def _snapshot(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current cleaned records without ``src_ord`` (reports assign no keys). ``columns``
    projects the feed before the latest-delivery shuffle, so only those columns are read
    from the files and moved."""
    records = property_records(spark, tables_dir)
    if columns is not None:
        records = records.select(*dict.fromkeys(["id", *SOURCE_ORDER, *columns]))
    return cleaned_records(records, with_src_ord=False)


def _dated(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = None if columns is None else ["lastSaleDate", *columns]
    return _snapshot(spark, tables_dir, cols).where(F.col("sale_ts").isNotNull())


def sales_by_state_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many properties last sold, and for how much, per state, year and quarter of sale.

    Equivalent to joining the full star's fact to its location and date dimensions; computed
    from the dated current records directly, which is the same rows without two joins.
    """
    rows = _dated(spark, tables_dir, ["state", "lastSalePrice"]).select(
        "state", F.year(F.to_date("sale_ts")).alias("year"), F.quarter(F.to_date("sale_ts")).alias("quarter"),
        "lastSalePrice")
    agg = rows.groupBy("state", "year", "quarter").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("lastSalePrice") > 0, 1)).alias("priced_sales"),
        F.sum("lastSalePrice").alias("total_price"))
    return agg.withColumn("avg_price", F.when(F.col("priced_sales") > 0,
                                              F.col("total_price") / F.col("priced_sales")))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales counts and median price of priced sales (seasonality)."""
    rows = _dated(spark, tables_dir, ["lastSalePrice"]).select(
        F.year(F.to_date("sale_ts")).alias("year"), F.month(F.to_date("sale_ts")).alias("month"),
        "lastSalePrice")
    counts = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("lastSalePrice") > 0, 1)).alias("priced"))
    med = exact_median(rows.where(F.col("lastSalePrice") > 0), ["year", "month"], "lastSalePrice",
                       "median_price")
    return (counts.join(med, ["year", "month"], "left")
            .select("year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("monthName"),
                    "sales", "priced", "median_price"))


def price_per_sqft_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mean sale price per square foot per (state, city)."""
    rows = _snapshot(spark, tables_dir, ["state", "city", "lastSalePrice", "squareFootage"]).where((F.col("lastSalePrice") > 0) & (F.col("squareFootage") > 0)) \
        .select("state", "city", (F.col("lastSalePrice") / F.col("squareFootage")).alias("ppsf"))
    stats = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("sales"), F.avg("ppsf").alias("mean_ppsf"))
    med = exact_median(rows, ["state", "city"], "ppsf", "median_ppsf")
    return stats.join(med, ["state", "city"]).select("state", "city", "sales", "median_ppsf", "mean_ppsf")


def assessment_growth_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of assessed value 2021 → 2023 per county, over properties assessed in both."""
    v21 = year_field("taxAssessment", "2021", "value")
    v23 = year_field("taxAssessment", "2023", "value")
    rows = _snapshot(spark, tables_dir, ["state", "county", "taxAssessment"]).select("state", "county", v21.alias("v21"), v23.alias("v23")) \
        .where((F.col("v21") > 0) & (F.col("v23") > 0))
    return rows.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("properties"), F.sum("v21").alias("value_2021"),
        F.sum("v23").alias("value_2023")) \
        .withColumn("growth", F.col("value_2023") / F.col("value_2021") - 1)


def tax_history_rows(snapshot: DataFrame) -> DataFrame:
    """One row per (property, tax year) present in either year map."""
    years = F.array_union(F.coalesce(F.map_keys("taxAssessment"), F.array().cast("array<string>")),
                          F.coalesce(F.map_keys("propertyTaxes"), F.array().cast("array<string>")))
    exploded = snapshot.select("id", "state", "taxAssessment", "propertyTaxes", F.explode(years).alias("year_key"))
    return exploded.select(
        "id", "state", F.col("year_key").try_cast("int").alias("year"),
        year_field("taxAssessment", F.col("year_key"), "value").alias("assessed_value"),
        year_field("propertyTaxes", F.col("year_key"), "total").alias("tax_total"))


def tax_history_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-keyed tax maps of current records flattened to one row per property and year."""
    return tax_history_rows(_snapshot(spark, tables_dir, ["state", "taxAssessment", "propertyTaxes"])).drop("state")


def effective_tax_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxes billed over assessed value per state and tax year."""
    rows = tax_history_rows(_snapshot(spark, tables_dir, ["state", "taxAssessment", "propertyTaxes"])) \
        .where((F.col("assessed_value") > 0) & F.col("tax_total").isNotNull())
    return rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("properties"), F.sum("assessed_value").alias("assessed"),
        F.sum("tax_total").alias("taxes")).withColumn("rate", F.col("taxes") / F.col("assessed"))


def top_owners(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The owners holding the most current properties and their share of all properties."""
    snap = _snapshot(spark, tables_dir, ["owner"])
    total = snap.agg(F.count(F.lit(1)).alias("_total"))
    counts = snap.where(F.col("ownerName").isNotNull()).groupBy(F.col("ownerName").alias("owner")) \
        .agg(F.count(F.lit(1)).alias("properties"))
    top = counts.orderBy(F.col("properties").desc(), F.col("owner").asc()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("properties").desc(), F.col("owner").asc())).cast("int"))
    # The total is exactly one row, so broadcasting it is bounded.
    return ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").select(
        "rank", "owner", "properties", (F.col("properties") / F.col("_total")).alias("share"))


def owner_concentration_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP code: properties, distinct owners, the largest owner and its share."""
    rows = _snapshot(spark, tables_dir, ["zipCode", "owner"]).where(F.col("zipCode").isNotNull()).select("zipCode", "ownerName")
    per_owner = rows.groupBy("zipCode", "ownerName").agg(F.count(F.lit(1)).alias("n"))
    per_zip = per_owner.groupBy("zipCode").agg(
        F.sum("n").alias("properties"),
        F.count("ownerName").alias("owners"),
        F.min_by(F.struct("ownerName", "n"),
                 F.when(F.col("ownerName").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("ownerName")))
                 ).alias("top"))
    return per_zip.select(
        "zipCode", F.col("properties").cast("bigint").alias("properties"), "owners",
        F.col("top.ownerName").alias("top_owner"),
        F.when(F.col("top.ownerName").isNotNull(), F.col("top.n") / F.col("properties"))
        .otherwise(F.lit(0.0)).alias("top_share"))


def owner_occupancy_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current properties that are owner-occupied, per (state, county)."""
    return _snapshot(spark, tables_dir, ["state", "county", "ownerOccupied"]).groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count(F.when(F.col("ownerOccupied"), 1)).alias("occupied")) \
        .withColumn("rate", F.col("occupied") / F.col("properties"))


def property_type_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each property type within each state."""
    counts = _snapshot(spark, tables_dir, ["state", "propertyType"]).groupBy("state", "propertyType").agg(
        F.count(F.lit(1)).alias("properties"))
    # The window runs over the aggregated counts (one row per state and type), not raw rows.
    return counts.withColumn("share", F.col("properties") / F.sum("properties").over(Window.partitionBy("state")))


def assessment_to_sale_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of assessed value over sale price per state for sales in 2021-2023, using the
    assessment of the sale year."""
    snap = _snapshot(spark, tables_dir, ["state", "lastSaleDate", "lastSalePrice", "taxAssessment"]).where(F.col("sale_ts").isNotNull())
    y = F.year(F.to_date("sale_ts"))
    rows = snap.select("state", y.alias("sale_year"), "lastSalePrice",
                       year_field("taxAssessment", y.cast("string"), "value").alias("assessed")) \
        .where(F.col("sale_year").between(2021, 2023) & (F.col("lastSalePrice") > 0) & F.col("assessed").isNotNull()) \
        .select("state", (F.col("assessed") / F.col("lastSalePrice")).alias("ratio"))
    counts = rows.groupBy("state").agg(F.count(F.lit(1)).alias("sales"))
    return counts.join(exact_median(rows, ["state"], "ratio", "median_ratio"), "state")


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals rolled up county → state → grand total in one table."""
    rows = _dated(spark, tables_dir, ["state", "county", "lastSalePrice"])
    agg = rows.rollup("state", "county").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("lastSalePrice").alias("total_price"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "county").when(F.col("_gid") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), "state", "county", "sales", "total_price")


def top_priced_per_state(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-priced current sales per state (ties by id)."""
    rows = _snapshot(spark, tables_dir, ["state", "lastSalePrice", "city"]).where(F.col("lastSalePrice") > 0) \
        .select("state", "id", "lastSalePrice", "city")
    # row_number with a rank filter lets Spark keep a per-partition top-k before the shuffle.
    w = Window.partitionBy("state").orderBy(F.col("lastSalePrice").desc(), F.col("id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("state", F.col("rank").cast("int").alias("rank"), "id", "lastSalePrice", "city")


def approx_price_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of priced sales per state (mergeable
    quantile sketch, bounded memory per group), with the exact count."""
    rows = _snapshot(spark, tables_dir, ["state", "lastSalePrice"]).where(F.col("lastSalePrice") > 0)
    q = F.percentile_approx("lastSalePrice", [0.1, 0.5, 0.9], 10000)
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "state", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def stratified_sample(snapshot: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample decided by a seeded hash of the id: reproducible for the same seed and
    input whatever the partitioning, and independent per row within each state."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(scale))
    return snapshot.where(u < F.lit(int(fraction * scale)))


def stratified_sample_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of current properties, stratified by state."""
    return stratified_sample(_snapshot(spark, tables_dir, ["state"])).select("id", "state")


# ---------------------------------------------------------------- DuckDB statements (tests)

_DATED = _CTES + ", _dated AS (SELECT * FROM clean_snapshot WHERE sale_ts IS NOT NULL)\n"

SALES_BY_STATE_QUARTER_SQL = _DATED + """
SELECT state, year(sale_ts)::INT AS year, quarter(sale_ts)::INT AS quarter, count(*) AS sales,
  count(*) FILTER (WHERE lastSalePrice > 0) AS priced_sales, sum(lastSalePrice) AS total_price,
  sum(lastSalePrice) / nullif(count(*) FILTER (WHERE lastSalePrice > 0), 0) AS avg_price
FROM _dated GROUP BY ALL"""

SALES_BY_MONTH_SQL = _DATED + """
SELECT year(sale_ts)::INT AS year, month(sale_ts)::INT AS month, monthname(sale_ts) AS monthName,
  count(*) AS sales, count(*) FILTER (WHERE lastSalePrice > 0) AS priced,
  median(lastSalePrice) FILTER (WHERE lastSalePrice > 0) AS median_price
FROM _dated GROUP BY ALL"""

PRICE_PER_SQFT_BY_CITY_SQL = _CTES + """
SELECT state, city, count(*) AS sales, median(lastSalePrice / squareFootage) AS median_ppsf,
  avg(lastSalePrice / squareFootage) AS mean_ppsf
FROM clean_snapshot WHERE lastSalePrice > 0 AND squareFootage > 0 GROUP BY ALL"""

ASSESSMENT_GROWTH_BY_COUNTY_SQL = _CTES + """
, r AS (SELECT state, county, taxAssessment['2021'].value AS v21, taxAssessment['2023'].value AS v23 FROM clean_snapshot)
SELECT state, county, count(*) AS properties, sum(v21) AS value_2021, sum(v23) AS value_2023,
  sum(v23) / sum(v21) - 1 AS growth
FROM r WHERE v21 > 0 AND v23 > 0 GROUP BY ALL"""

_TAX_LONG = _CTES + """
, t AS (SELECT id, state, taxAssessment, propertyTaxes,
    unnest(list_distinct(list_concat(coalesce(map_keys(taxAssessment), []), coalesce(map_keys(propertyTaxes), [])))) AS k
  FROM clean_snapshot)
, tax_long AS (SELECT id, state, TRY_CAST(k AS INT) AS year, taxAssessment[k].value AS assessed_value,
    propertyTaxes[k].total AS tax_total FROM t)
"""
TAX_HISTORY_LONG_SQL = _TAX_LONG + "SELECT id, year, assessed_value, tax_total FROM tax_long"
EFFECTIVE_TAX_RATE_BY_STATE_SQL = _TAX_LONG + """
SELECT state, year, count(*) AS properties, sum(assessed_value) AS assessed, sum(tax_total) AS taxes,
  sum(tax_total) / sum(assessed_value) AS rate
FROM tax_long WHERE assessed_value > 0 AND tax_total IS NOT NULL GROUP BY ALL"""

TOP_OWNERS_SQL = _CTES + """
, c AS (SELECT ownerName AS owner, count(*) AS properties FROM clean_snapshot WHERE ownerName IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY properties DESC, owner)::INT AS rank, owner, properties,
  properties / (SELECT count(*) FROM clean_snapshot) AS share
FROM c ORDER BY properties DESC, owner LIMIT 100"""

OWNER_CONCENTRATION_BY_ZIP_SQL = _CTES + """
, c AS (SELECT zipCode, ownerName, count(*) AS n FROM clean_snapshot WHERE zipCode IS NOT NULL GROUP BY ALL)
, t AS (SELECT zipCode, ownerName, n, row_number() OVER (PARTITION BY zipCode ORDER BY n DESC, ownerName) AS r
  FROM c WHERE ownerName IS NOT NULL)
SELECT z.zipCode, z.properties, z.owners, t.ownerName AS top_owner, coalesce(t.n / z.properties, 0.0) AS top_share
FROM (SELECT zipCode, sum(n) AS properties, count(ownerName) AS owners FROM c GROUP BY ALL) z
LEFT JOIN t ON t.zipCode = z.zipCode AND t.r = 1"""

OWNER_OCCUPANCY_BY_COUNTY_SQL = _CTES + """
SELECT state, county, count(*) AS properties, count(*) FILTER (WHERE ownerOccupied) AS occupied,
  count(*) FILTER (WHERE ownerOccupied) / count(*) AS rate
FROM clean_snapshot GROUP BY ALL"""

PROPERTY_TYPE_MIX_BY_STATE_SQL = _CTES + """
SELECT state, propertyType, count(*) AS properties,
  count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM clean_snapshot GROUP BY state, propertyType"""

ASSESSMENT_TO_SALE_RATIO_SQL = _DATED + """
, r AS (SELECT state, taxAssessment[CAST(year(sale_ts) AS VARCHAR)].value / lastSalePrice AS ratio
  FROM _dated WHERE year(sale_ts) BETWEEN 2021 AND 2023 AND lastSalePrice > 0
    AND taxAssessment[CAST(year(sale_ts) AS VARCHAR)].value IS NOT NULL)
SELECT state, count(*) AS sales, median(ratio) AS median_ratio FROM r GROUP BY ALL"""

SALES_ROLLUP_SQL = _DATED + """
SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  state, county, count(*) AS sales, sum(lastSalePrice) AS total_price
FROM _dated GROUP BY ROLLUP (state, county)"""

TOP_PRICED_PER_STATE_SQL = _CTES + """
SELECT state, rank, id, lastSalePrice, city FROM (
  SELECT state, row_number() OVER (PARTITION BY state ORDER BY lastSalePrice DESC, id)::INT AS rank, id,
    lastSalePrice, city FROM clean_snapshot WHERE lastSalePrice > 0) WHERE rank <= 10"""
