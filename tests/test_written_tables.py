"""What jobs write, read back."""

import datetime as dt

from parcelstar.plans import history, star
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA
from parcelstar.sources.warehouse import Warehouse


def _feed(spark, folder, rows):
    """Records from a few fields each; page and day follow from their order unless given."""
    day = dt.datetime(2024, 5, 1)
    full = [{**dict.fromkeys(PROPERTY_RECORDS_SCHEMA.names), "lastSaleDate": "2020-01-01T00:00:00.000Z", "page_no": i, "page_pos": 0,
             "fetched_at": day + dt.timedelta(i), "landed_at": day, **row} for i, row in enumerate(rows)]
    spark.createDataFrame(full, PROPERTY_RECORDS_SCHEMA).write.parquet(f"{folder}/property_records.parquet")
    return str(folder)


def test_new_owners_follow_stored_ones(spark, tmp_path):
    names = ["Al", "Bo", "Al", "Cy", "Bo", "Di"]  # the third day is the first later one
    feed = _feed(spark, tmp_path, [{"id": f"p{i}", "owner": {"names": [n]}} for i, n in enumerate(names)])
    got = history.incremental_dimension_append(spark, feed, cut_day=dt.date(2024, 5, 3))
    assert {(r.ownerName, r.owner_id, r.first_day.day) for r in got.collect()} == {("Al", 1, 1), ("Bo", 2, 2), ("Cy", 3, 4), ("Di", 4, 6)}
    facts = Warehouse.default(spark, "owner_dimension").read("fact_owners").orderBy("fetch_day").collect()
    assert [(r.fetch_day.day, r.owner_id) for r in facts] == [(3, 1), (4, 3), (5, 2), (6, 4)]
