"""Comparable sales, price index and assessments against plain calculations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstar.operators import nearest
from parcelstar.operators.nearest import nearest_on_sphere
from parcelstar.plans import snapshot, valuation
from tests.oracle import assert_same, duck


def _km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_equals_comparing_all(spark):
    """Ties at one place, both sides of the date line, poles, lonely points and kinds with few members."""
    rng = random.Random(1)
    spots = [(40 + rng.gauss(0, .05), -100 + rng.gauss(0, .05)) for _ in range(60)]
    spots += [(10.0, 179.999), (10.0, -179.999), (10.001, -179.998), (89.99, 0.0), (89.99, 180.0), (-45.0, 20.0), (0.0, 5.0), (40.0, -100.0)]
    rows = [(rng.choice("AAAB"), *rng.choice(spots), f"p{i:03d}") for i in range(400)] + [("C", 1.0, 2.0, "c1"), ("C", -1.0, -178.0, "c2")]
    held = [r for r in rows if int(r[3][1:]) % 3]
    schema = "kind string, lat double, lon double, id string"
    got = {(r.kind, r.lat, r.lon): [(n.km, n.id) for n in r.nearest]
           for r in nearest_on_sphere(spark.createDataFrame(rows + [("D", 0.0, 1.0, "d")], schema), spark.createDataFrame(held, schema), 4).collect()}
    assert set(got) == {r[:3] for r in rows}
    for place, near in got.items():
        want = sorted((round(_km(place[1:], r[1:3]), 9), r[3]) for r in held if r[0] == place[0])[:4]
        assert [(round(km, 9), i) for km, i in near] == want


def test_nearest_in_a_dense_town(spark):
    """Tiles hold about equally many candidates, however dense a town is, and neighbours across their edges are found."""
    rng = random.Random(2)
    rows = [("A", 40 + rng.gauss(0, .001), -100 + rng.gauss(0, .001), f"p{i:04d}") for i in range(3000)]
    rows += [("A", 40 + rng.gauss(0, 5), -100 + rng.gauss(0, 5), f"q{i:04d}") for i in range(300)]
    held = spark.createDataFrame(rows, "kind string, lat double, lon double, id string")
    strips = nearest._cuts(held, ["kind"], "lat", F.sqrt(F.count(F.lit(1)) / 100))
    in_strips = held.join(strips, "kind").withColumn("strip", F.size(F.filter("lat_cuts", lambda v: v <= F.col("lat"))))
    tiled = nearest._tiled(held, strips, nearest._cuts(in_strips, ["kind", "strip"], "lon", F.count(F.lit(1)) / 100))
    sizes = [r["count"] for r in tiled.groupBy("tile").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 120
    got = {(r.lat, r.lon): [n.id for n in r.nearest] for r in nearest_on_sphere(held, held, 4, tile_rows=100).collect()}
    assert len(got) == len(rows)
    for _, lat, lon, _ in rows[::37] + rows[-20:]:
        assert got[lat, lon] == [i for _, i in sorted((_km((lat, lon), r[1:3]), r[3]) for r in rows)[:4]]


def test_comparable_sales(spark, sf001):
    got = valuation.comparable_sales(spark, sf001).collect()
    rows = duck(sf001, snapshot.CLEAN_SNAPSHOT_CTES + """SELECT id, latitude AS lat, longitude AS lon, propertyType AS kind, lastSalePrice AS price,
        CAST(sale_ts AS DATE) AS sold FROM clean_snapshot WHERE isfinite(latitude) AND isfinite(longitude) AND NOT (latitude = 0 AND longitude = 0)""")
    by_id = {r.id: r for r in rows.itertuples()}
    held = [r for r in by_id.values() if r.price > 0 and not (r.sold is None or r.sold != r.sold)]
    found = {}
    for r in sorted(got, key=lambda r: (r.id, r.rank)):
        found.setdefault(r.id, []).append((round(r.distance_km, 6), r.comp_id))
        comp = by_id[r.comp_id]
        assert (r.comp_price, str(r.comp_sale_date)) == (comp.price, str(comp.sold)[:10])
    for p in by_id.values():
        want = sorted((_km((p.lat, p.lon), (c.lat, c.lon)), c.id) for c in held if c.kind == p.kind and c.id != p.id)[:5]
        assert found.get(p.id, []) == [(round(km, 6), i) for km, i in want]


def test_levels_equal_a_dense_solver():
    rng = random.Random(4)
    pairs = [(a, b, rng.randint(1, 9), rng.uniform(-1, 2)) for a in range(2000, 2012) for b in range(a + 1, 2012) if rng.random() < .4]
    pairs += [(1950, 1951, 3, .5), (2011, 2012, 1, .1)]  # the first two years are linked to no other
    levels = valuation.year_levels(pairs)
    years = sorted(levels)
    assert levels[2012] == 0 and 1950 not in levels
    rows = [(a, b, n, g) for a, b, n, g in pairs if a in levels]
    design = np.zeros((len(rows), len(years)))
    for i, (a, b, n, _) in enumerate(rows):
        design[i, years.index(b)], design[i, years.index(a)] = math.sqrt(n), -math.sqrt(n)
    solved = np.linalg.lstsq(design[:, :-1], np.array([g / math.sqrt(n) for *_, n, g in rows]), rcond=None)[0]
    assert [levels[y] for y in years[:-1]] == pytest.approx(solved.tolist())
    assert valuation.year_levels([]) == {}


def test_index_and_assessments(spark, sf001):
    sums = duck(sf001, valuation.REPEAT_SALES_SQL)
    levels = valuation.year_levels([(r.earlier, r.later, r.n, r.growth) for r in sums.itertuples()])
    got = {r.sale_year: r for r in valuation.repeat_sales_index(spark, sf001).collect()}
    assert set(got) == set(levels) and got[max(levels)].price_index == 100
    for year, level in levels.items():
        assert got[year].price_index == pytest.approx(100 * math.exp(level))
        assert got[year].pairs == sums[(sums.earlier == year) | (sums.later == year)].n.sum()
    assert_same(valuation.assessment_at_sale(spark, sf001), duck(sf001, valuation.ASSESSMENT_AT_SALE_SQL))


def test_assessment_in_force(spark, tmp_path):
    """Gaps, later years, a value sent again, and sales without any."""
    day = dt.datetime(2024, 1, 1)
    entry = {"2015": {"value": 10.0}, "2018": {"value": None}, "2019": {"value": 30.0}, "soon": {"value": 9.0}}
    rows = [("a", "2018-05-01T00:00:00.000Z", 100.0, entry, day, 1, 0),
            ("a", "2014-12-31T23:00:00.000-02:00", 50.0, {"2015": {"value": 20.0}}, day + dt.timedelta(1), 2, 0),
            ("a", "2014-01-01T00:00:00.000Z", 40.0, None, day + dt.timedelta(1), 2, 1), ("b", "2018-05-01T00:00:00.000Z", 5.0, None, day, 1, 1)]
    from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA as schema
    names = ["id", "lastSaleDate", "lastSalePrice", "taxAssessment", "fetched_at", "page_no", "page_pos"]
    full = [{**dict.fromkeys(schema.names), **dict(zip(names, r, strict=True))} for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/property_records.parquet")
    got = {(r.id, r.sale_price): (r.assessment_year, r.assessed_value, r.ratio) for r in valuation.assessment_at_sale(spark, str(tmp_path)).collect()}
    assert got == {("a", 100.0): (2015, 20.0, .2), ("a", 50.0): (2015, 20.0, .4), ("a", 40.0): (None, None, None), ("b", 5.0): (None, None, None)}
