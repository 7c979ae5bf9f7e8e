"""Feed audits, history and staged-CSV jobs on the test tables and on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelstar.plans import history, owners, reports
from parcelstar.plans.snapshot import CLEAN_SNAPSHOT_CTES
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA, property_records
from parcelstar.sources.warehouse import Warehouse
from tests.oracle import assert_same, duck


def test_latest_state_equals_snapshot_rows_and_is_idempotent(spark, sf001, tmp_path):
    records = spark.read.schema(PROPERTY_RECORDS_SCHEMA).parquet(f"{sf001}/property_records.parquet")
    path = str(tmp_path / "state")
    days = [r[0] for r in records.select(F.to_date("fetched_at")).distinct().collect()]
    for day in sorted(days, reverse=True) + sorted(days)[:2]:  # any order, two days twice
        history.merge_days(path, records.where(F.to_date("fetched_at") == F.lit(day)))
    got = history.read_current_state(spark, path)
    want = duck(sf001, """
        SELECT id, formattedAddress, zipCode, lastSaleDate, lastSalePrice, fetched_at, page_no, page_pos,
          count(*) OVER (PARTITION BY id) AS deliveries, min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
        FROM property_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1""")
    assert_same(got, want)


def test_property_history_versions(spark, sf001):
    v = history.property_history(spark, sf001)
    stats = v.groupBy("id").agg(F.count("*").alias("n"), F.max("version").alias("mx"),
                                F.sum(F.col("is_current").cast("int")).alias("cur")).where(
        (F.col("n") != F.col("mx")) | (F.col("cur") != 1))
    assert stats.count() == 0
    ids = duck(sf001, "SELECT count(DISTINCT id) AS n FROM property_records")["n"][0]
    assert v.select("id").distinct().count() == ids


def test_retractions_on_built_rows(spark):
    # Made-up feed rows and notices.
    ts = dt.datetime
    records = spark.createDataFrame([
        ("A", "11111", ts(2024, 1, 1), 1, 0), ("A", "11111", ts(2024, 1, 5), 2, 0),
        ("B", "22222", ts(2024, 1, 1), 1, 1), ("C", "22222", ts(2024, 1, 9), 3, 0),
    ], "id string, zipCode string, fetched_at timestamp, page_no long, page_pos int")
    notices = spark.createDataFrame([
        (1, "property", "A", ts(2024, 1, 3)),   # before A's latest delivery: no effect
        (2, "zipCode", "22222", ts(2024, 1, 4)),  # withdraws B, not C (re-sent later)
        (3, "property", "B", ts(2024, 1, 4)),   # same time as 2: larger id wins
        (4, "property", "Q", ts(2024, 1, 4)),   # unknown id
    ], "retraction_id long, scope string, value string, retracted_at timestamp")
    got = {r.id: (r.retracted, r.retraction_id) for r in history.retraction_flags(records, notices).collect()}
    assert got == {"A": (False, None), "B": (True, 3), "C": (False, None)}


def test_withdrawn_properties_leave_state_and_star(spark, sf001):
    flags = history.apply_retractions(spark, sf001)
    kept = {r.id for r in flags.where(~F.col("retracted")).collect()}
    assert 0 < len(kept) < flags.count()
    state = Warehouse.default(spark, "state_without_retracted").read("current_state")
    assert sorted(r.id for r in state.select("id").collect()) == sorted(kept)


def test_owner_name_variants_and_distinct_owners(spark, sf01):
    variants = owners.owner_name_variants(spark, sf01).collect()
    for r in variants:
        assert len(r.variants) >= 2 and r.variants == sorted(r.variants)
    est = {r.state: r.owners_estimate for r in owners.approx_distinct_owners_by_state(spark, sf01).collect()}
    exact = duck(sf01, "SELECT state, count(DISTINCT owner.names[1]) AS n FROM property_records "
                       "WHERE owner.names[1] IS NOT NULL GROUP BY state")
    for _, row in exact.iterrows():
        n = row["n"]
        assert est[row["state"]] == n if n < 100 else abs(est[row["state"]] - n) <= 0.05 * n


def test_heavy_hitters_against_exact_counts(spark, sf01):
    got = {r.owner: r.count_estimate for r in owners.heavy_hitter_owners(spark, sf01).collect()}
    exact = duck(sf01, "SELECT owner.names[1] AS o, count(*) AS c, (SELECT count(*) FROM property_records) AS n "
                       "FROM property_records WHERE owner.names[1] IS NOT NULL GROUP BY 1")
    n = int(exact["n"][0])
    for _, row in exact.iterrows():
        if row["c"] >= 0.01 * n:
            assert row["o"] in got and abs(got[row["o"]] - row["c"]) <= 0.001 * n
        if row["c"] < 0.009 * n:
            assert row["o"] not in got
    assert "Harborline Residential Holdings LLC" in got


def test_approx_quantiles_within_rank_bounds(spark, sf01):
    got = reports.approx_price_quantiles_by_state(spark, sf01).collect()
    prices = duck(sf01, CLEAN_SNAPSHOT_CTES + " SELECT state, lastSalePrice AS p FROM clean_snapshot WHERE lastSalePrice > 0")
    for r in got:
        vals = sorted(prices[prices["state"] == r.state]["p"])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def test_day_merged_in_parts_equals_the_whole_day(spark, sf001, tmp_path):
    records = property_records(spark, sf001)
    for part in (0, 1, 0):  # the first part comes twice
        history.merge_days(f"{tmp_path}/parts", records.where(F.col("page_no") % 2 == part))
    history.merge_days(f"{tmp_path}/whole", records)
    parts, whole = (history.read_current_state(spark, f"{tmp_path}/{n}") for n in ("parts", "whole"))
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()
