"""Streams that are stopped and started again, against batch results over the same records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelstar.plans import history, star
from parcelstar.plans.snapshot import cleaned_records
from parcelstar.sources.tables import PROPERTY_RECORDS_SCHEMA, property_records
from parcelstar.streaming import ingest, upkeep
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """The feed in three parts by landing time, with a page of the first part in the last one again."""
    records = property_records(spark, sf001)
    cuts = records.select(F.percentile_approx(F.unix_micros("landed_at"), [0.3, 0.7])).first()[0]
    at = F.unix_micros("landed_at")
    return [records.where(at <= cuts[0]), records.where((at > cuts[0]) & (at <= cuts[1])), records.where(at > cuts[1])]


def _land(part, folder):
    part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_current_state(spark, sf001, parts, tmp_path):
    for part in parts:
        _land(part, f"{tmp_path}/in")
        ingest.ingest_current_state(spark, f"{tmp_path}/in", f"{tmp_path}/state", f"{tmp_path}/ckpt")
    got = ingest.read_current_state(spark, f"{tmp_path}/state")
    assert _same(got, history.current_state(history.page_summaries(property_records(spark, sf001))))


def test_fetch_counts_come_from_state(spark, sf001, parts, tmp_path):
    for part in [*parts, parts[0]]:  # a whole part lands twice
        _land(part, f"{tmp_path}/in")
        ingest.count_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/ckpt")
    assert_same(ingest.fetch_counts(spark, f"{tmp_path}/ckpt"), duck(sf001, """
        WITH d AS (SELECT DISTINCT ON (page_no, page_pos) * FROM property_records)
        SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS records, count(DISTINCT id) AS distinct_ids,
          count(*) FILTER (WHERE landed_at >= fetched_at + INTERVAL 1 DAY) AS late_records
        FROM d GROUP BY 1"""))


def test_only_late_pages_are_discarded(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 6)
    for page, days in enumerate([0, 1, 3, 2, 1, 4, 3]):  # the third day makes the fifth page too late, the fourth is just in time
        row = {**dict.fromkeys(PROPERTY_RECORDS_SCHEMA.names), "id": "a", "page_no": page, "page_pos": 0,
               "fetched_at": day + dt.timedelta(days, hours=days == 2), "landed_at": day + dt.timedelta(5)}
        _land(spark.createDataFrame([row], PROPERTY_RECORDS_SCHEMA), f"{tmp_path}/in")
        ingest.judge_pages(spark, f"{tmp_path}/in", f"{tmp_path}/pages", f"{tmp_path}/ckpt", "1 day")
    got = {r.fetch_day.day: (r.counted, r.discarded, r.late_pages) for r in ingest.watermark_report(spark, f"{tmp_path}/pages").collect()}
    assert got == {1: (1, 0, []), 2: (1, 1, [4]), 3: (1, 0, []), 4: (1, 1, [6]), 5: (1, 0, [])}


def test_star_keeps_its_keys(spark, sf001, parts, tmp_path):
    tables = []
    for run, steps in (("stopped", parts), ("once", None)):
        base = f"{tmp_path}/{run}"
        for part in steps or parts:
            _land(part, f"{base}/in")
            if steps:
                live = upkeep.keep_star(spark, f"{base}/in", f"{base}/star", f"{base}/ckpt")
        live = upkeep.keep_star(spark, f"{base}/in", f"{base}/star", f"{base}/ckpt")
        tables.append({"fact": live.fact(), **{name: live.members(name) for name in star.FULL_DIMENSIONS}})
    stopped, once = tables
    for name, rows in once.items():
        assert _same(stopped[name], rows), name
    # Looking the keys up gives the current records back.
    joined = once["fact"]
    for name, (columns, key) in star.FULL_DIMENSIONS.items():
        members = once[name]
        n, least, most = members.agg(F.count_distinct(key), F.min(key), F.max(key)).first()
        assert (n, least, most) == (members.count(), 1, n) and members.select(*columns).distinct().count() == n
        joined = joined.join(members, key)
    rows = star.dated_rows(cleaned_records(property_records(spark, sf001), with_src_ord=False)).withColumn("id", star.md5_key("id"))
    columns = ["id", "lastSalePrice", *[c for names, _ in star.FULL_DIMENSIONS.values() for c in names]]
    assert _same(joined.select(*columns), rows.select(*columns))


def test_batch_meets_only_its_own_members(spark, parts, tmp_path, monkeypatch):
    """However large the dimensions are, a batch's rows are joined with the members that they have."""
    sizes, attach = [], upkeep.attach_key

    def measured(rows, members, columns, key):
        if "dated" in rows.columns:
            sizes.append((rows.select(*columns).distinct().count(), members.count()))
        return attach(rows, members, columns, key)

    monkeypatch.setattr(upkeep, "attach_key", measured)
    live = upkeep.LiveStar(spark, f"{tmp_path}/star")
    for batch_id, part in enumerate(parts[:2]):
        live.add(part, batch_id)
    assert len(sizes) == 2 * len(star.FULL_DIMENSIONS) and all(held == members for held, members in sizes)


def test_history_in_parts_and_any_order(spark, sf001, parts, tmp_path):
    whole = history.history_versions(property_records(spark, sf001))
    table = history.HistoryTable(spark, f"{tmp_path}/history")
    for part in (parts[2], parts[0], parts[0], parts[1]):
        table.merge(part)
    assert _same(table.read(), whole)


def test_late_delivery_splits_a_version(spark, tmp_path):
    day, table = dt.datetime(2024, 1, 1), history.HistoryTable(spark, f"{tmp_path}/history")
    for days, price in ((0, 1.0), (4, 1.0), (2, 2.0)):
        row = {**dict.fromkeys(PROPERTY_RECORDS_SCHEMA.names), "id": "a", "page_no": days, "page_pos": 0, "lastSalePrice": price,
               "fetched_at": day + dt.timedelta(days)}
        table.merge(spark.createDataFrame([row], PROPERTY_RECORDS_SCHEMA))
    got = [(r.version, r.lastSalePrice, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.read().orderBy("version").collect()]
    assert got == [(1, 1.0, 1, 3), (2, 2.0, 3, 5), (3, 1.0, 5, None)]
