"""Operators against brute-force versions on small frames the tests build."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parcelstar.operators import attach_key, build_dimension, dense_index, latest_per_key
from parcelstar.operators.graph import connected_components
from parcelstar.operators.sketches import frequent_items
from parcelstar.operators.stats import exact_median


def test_dense_index_is_global_order(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(7)
    got = {r.k: r.n for r in dense_index(df, ["k"], "n", carry=["v"]).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_dense_index_nulls_first(spark):
    df = spark.createDataFrame([(None,), (5,), (1,)], "k int")
    got = sorted((r.n, r.k) for r in dense_index(df, ["k"], "n").collect())
    assert got == [(1, None), (2, 1), (3, 5)]


def test_latest_per_key_hot_key(spark):
    rows = [("hot", i, f"h{i}") for i in range(3000)] + [("cold", 1, "c1"), ("cold", 0, "c0"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "id string, o long, v string").repartition(5)
    got = {r.id: r.v for r in latest_per_key(df, "id", ["o"]).collect()}
    assert got == {"hot": "h2999", "cold": "c1", None: "n2"}


def test_dimension_keys_follow_first_seen_order_and_nulls_join(spark):
    rows = [(1, "b", None), (2, "a", "x"), (3, "b", None), (4, None, "x"), (5, "a", "x")]
    df = spark.createDataFrame(rows, "src_ord long, n string, m string")
    dim = build_dimension(df, ["n", "m"], "k")
    assert sorted((r.k, r.n, r.m) for r in dim.collect()) == [(1, "b", None), (2, "a", "x"), (3, None, "x")]
    keyed = attach_key(df, dim.select("n", "m", "k"), ["n", "m"], "k")
    assert sorted((r.src_ord, r.k) for r in keyed.collect()) == [(1, 1), (2, 2), (3, 1), (4, 3), (5, 2)]


def test_exact_median_matches_numpy(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(1, 50))) for _ in range(2001)]
    rows += [("common", v) for v in [5.0] * 3000 + [1.0, 9.0]] + [(None, 3.0), (None, 4.0)] + [("split", v) for v in [1.0, 1.0, 2.0, 2.0]]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got["hot"] == float(np.median([v for g, v in rows if g == "hot"]))
    assert got["common"] == 5.0 and got[None] == 3.5 and got["split"] == 1.5
    assert got["even"] == 2.5 and got["one"] == 7.0 and "nul" not in got


def test_frequent_items_bound(spark):
    rng = random.Random(9)
    values = ["big"] * 3000 + ["mid"] * 700 + [f"u{rng.randint(0, 5000)}" for _ in range(6300)] + [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(4)
    k = 100
    got = {r.item: (r.count_estimate, r.total) for r in frequent_items(df, "x", k).collect()}
    truth = Counter(v for v in values if v is not None)
    n = len(values)
    for item, (est, total) in got.items():
        assert total == n
        assert truth[item] - n / (k + 1) <= est <= truth[item]
    assert "big" in got and "mid" in got


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "e")]
    nodes = sorted({x for e in edges for x in e} | {"z"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want


def test_numbering_reads_only_the_columns_asked_for(spark, capsys):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "place long, carried string")
    numbered = dense_index(df, ["place"], "n", carry=["carried"])
    assert sorted(map(tuple, numbered.collect())) == [("a", 1, 1), ("b", 2, 2)]
    numbered.select("n").explain("formatted")
    assert "carried" not in capsys.readouterr().out


def test_numbering_few_rows_takes_few_tasks(spark):
    numbered = dense_index(spark.range(100), ["id"], "n")
    assert len(numbered.inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [r.n for r in numbered.orderBy("id").collect()] == list(range(1, 101))
