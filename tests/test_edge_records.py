"""Edge-case property records through the cleaning and both star profiles.

Every record below is made up for the test: record ``n`` is the base record with id ``Pn``
and one change."""

import copy
import datetime as dt

from parcelstar.operators import attach_key
from parcelstar.plans.snapshot import cleaned_records
from parcelstar.plans.star import build_compact_star
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA

BASE = {
    "id": "P1", "formattedAddress": "1 Test St, Sampletown, NJ 07001", "addressLine1": "1 Test St",
    "addressLine2": None, "city": "Sampletown", "state": "NJ", "county": "Alder", "zipCode": "07001",
    "latitude": 40.5, "longitude": -74.25, "propertyType": "Condo", "bedrooms": 3.0, "bathrooms": 2.5,
    "squareFootage": 1500.0, "lotSize": 8000.0, "yearBuilt": 1990, "assessorID": "A-1",
    "legalDescription": 'LOT 1, "A"', "subdivision": "OAKS", "zoning": "R1",
    "lastSaleDate": "2017-08-18T00:00:00.000Z", "lastSalePrice": 200000.0,
    "features": '{"garage": true, "floorCount": 2}', "owner": {"names": ["Owner A", "Owner B"]},
    "ownerOccupied": True,
    "taxAssessment": {"2021": {"value": 100.0}, "2022": {"value": 110.0}, "2023": {"value": 120.0}},
    "propertyTaxes": {"2021": {"total": 10.0}, "2022": {"total": 11.0}, "2023": {"total": 12.0}},
    "fetched_at": dt.datetime(2024, 1, 1), "landed_at": dt.datetime(2024, 1, 1), "page_no": 1, "page_pos": 0,
}

CHANGES = {
    2: {"features": '{"floorCount": 2, "garage": true}'},
    3: {"lastSaleDate": None, "zoning": "R9"},
    4: {"lastSaleDate": "2017-08-18"},
    5: {"owner": None, "ownerOccupied": None, "lastSaleDate": "2021-02-03T00:00:00.000Z"},
    6: {"owner": {"names": []}, "ownerOccupied": False},
    7: {"county": None, "legalDescription": None, "subdivision": None, "zoning": None, "propertyType": None,
        "features": None, "bedrooms": None, "lastSalePrice": None},
    8: {"lastSaleDate": "2020-12-31T23:00:00.000-02:00", "taxAssessment": {"2022": {"value": 110.0}},
        "propertyTaxes": None},
}


def edge_records(spark):
    rows = [copy.deepcopy(BASE)]
    for n, change in CHANGES.items():
        r = copy.deepcopy(BASE)
        r.update(change)
        r["id"], r["page_pos"] = f"P{n}", n - 1
        rows.append(r)
    return spark.createDataFrame(rows, PROPERTY_RECORDS_SCHEMA)


def test_compact_star_keeps_undated(spark):
    star = build_compact_star(cleaned_records(edge_records(spark)))
    facts = star.fact.collect()
    assert len(facts) == 8
    date_ids = sorted(r.date_id for r in facts)
    assert date_ids == sorted([1, 1, 2, 2, 3, 1, 1, 4])
    feature_ids = sorted(r.feature_id for r in facts)
    assert feature_ids == sorted([1, 1, 2, 1, 1, 1, 3, 1])
    null_member = [r for r in star.dimension("date_dim").collect() if r.date_id == 2][0]
    assert null_member.lastSaleDate is None and null_member.year is None
