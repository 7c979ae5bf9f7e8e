"""Properties under two ids, on made-up records."""

import random

from parcelstar.plans import linkage
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA as SCHEMA


def _property(rng, i, **fixed):
    town = rng.choice(["Ellandale", "Corville", "San José"])
    return dict.fromkeys(SCHEMA.names) | {
        "id": f"p{i:03d}", "addressLine1": f"{rng.randint(1, 400)} {rng.choice(['Oak', 'Elm', 'Alcor'])} St", "city": town, "state": "TX",
        "latitude": 30 + rng.randint(0, 3000) / 1e4, "longitude": -99.0, "squareFootage": float(rng.randint(600, 4000)),
        "yearBuilt": rng.randint(1950, 2020), "bedrooms": float(rng.randint(1, 5)), "bathrooms": rng.choice([1.0, 1.5, 2.0]),
        "propertyType": "Condo", "lastSaleDate": f"20{rng.randint(10, 23)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T00:00:00.000Z",
        "legalDescription": f"LOT {rng.randint(1, 400)} BLK {rng.randint(1, 60)} OAK RIDGE"} | fixed


def _records():
    """Single homes; a tower whose units share place, size and year; and some homes sent again, each time with
    another field misspelt or missing."""
    rng = random.Random(5)
    homes = [_property(rng, i) for i in range(200)]
    homes[7] |= {"latitude": 0.0, "longitude": 0.0}
    tower = [_property(rng, 200 + i, addressLine1="9 Elm St", addressLine2=f"Unit {i}", city="Corville", latitude=30.5, squareFootage=800.0, yearBuilt=1999)
             for i in range(60)]
    changes = [{"addressLine1": "4 OKA ST"}, {"city": "San Jose"}, {"latitude": None}, {"squareFootage": None}, {"legalDescription": None},
               {"lastSaleDate": "not-a-date"}, {"yearBuilt": None, "bedrooms": None}, {"legalDescription": "LT 1"}]
    again = [homes[i] | {"id": f"x{i}"} | change for i, change in enumerate(changes)] + [tower[5] | {"id": "x205", "addressLine1": "9 EM ST"}]
    return homes + tower + again, {(f"p{i:03d}", f"x{i}") for i in [*range(len(changes)), 205]}


def test_finds_records_sent_again_and_no_neighbours(spark):
    rows, planted = _records()
    pairs = linkage.duplicate_pairs(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in pairs.collect()} == planted
    quality = linkage.pair_quality(pairs, spark.createDataFrame([*planted, ("a", "b")], "id_a string, id_b string")).first()
    assert (quality.found, quality.known, quality.right, quality.precision) == (len(planted), len(planted) + 1, len(planted), 1.0)


def test_ids_are_no_evidence(spark):
    rows, planted = _records()
    names = {r["id"]: f"n{i}" for i, r in enumerate(random.Random(1).sample(rows, len(rows)))}
    pairs = linkage.duplicate_pairs(spark.createDataFrame([r | {"id": names[r["id"]]} for r in rows], SCHEMA))
    assert {tuple(r) for r in pairs.collect()} == {tuple(sorted((names[a], names[b]))) for a, b in planted}


def test_no_records(spark):
    assert linkage.duplicate_pairs(spark.createDataFrame([], SCHEMA)).collect() == []
