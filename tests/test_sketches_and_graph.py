"""Bounds of the frequent-item summary with missing values, and components of long chains."""

from pyspark.sql import functions as F

from parcelstar.operators.graph import connected_components
from parcelstar.operators.sketches import frequent_items


def test_missing_values_count_in_the_total(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 60, "a").when(F.col("id") < 70, "b").alias("name"))
    found = {r["item"]: (r.count_estimate, r.total) for r in frequent_items(rows, "name", 10).collect()}
    assert found == {"a": (60, 100), "b": (10, 100)}


def test_a_chain_of_five_hundred_is_one_component(spark):
    chain = spark.range(499).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(spark.range(501).select(F.col("id").alias("node")), chain)
    assert {tuple(r) for r in got.groupBy("component").count().collect()} == {(0, 500), (500, 1)}
