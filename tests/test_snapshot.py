from pyspark.sql import functions as F

from parcelstar.plans import snapshot
from tests.oracle import assert_same, duck


def test_clean_snapshot_matches_sql(spark, sf001):
    got = snapshot.clean_snapshot(spark, sf001)
    want = duck(sf001, snapshot.CLEAN_SNAPSHOT_SQL)
    assert_same(got, want)


def test_clean_snapshot_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(snapshot.clean_snapshot(spark, odd), duck(odd, snapshot.CLEAN_SNAPSHOT_SQL))


def test_clean_snapshot_one_row_per_id(spark, sf01):
    snap = snapshot.clean_snapshot(spark, sf01)
    stats = snap.agg(F.count("*").alias("n"), F.count_distinct("id").alias("d"),
                     F.min("src_ord").alias("lo"), F.max("src_ord").alias("hi")).first()
    assert stats["n"] == stats["d"] == stats["hi"] and stats["lo"] == 1
