"""Jobs shuffle only the fields of the feed that they use."""

import pytest
from parcelstar.plans.snapshot import cleaned_records
from parcelstar.plans.star import star_records, star_rows, tax_measures
from parcelstar.sources.tables import property_records


def test_star_records_keep_measured_tax_years(spark, sf001):
    records = property_records(spark, sf001)
    kept = star_records(records)
    assert "assessorID" not in kept.columns
    years = {y for r in kept.select("taxAssessment", "propertyTaxes").collect() for taxes in r if taxes for y in taxes}
    assert years == {"2021", "2022", "2023"}
    assert kept.where("taxAssessment IS NULL").count() == records.where("taxAssessment IS NULL").count()


def test_star_rows_hold_only_what_the_star_uses(spark, sf001):
    rows = star_rows(property_records(spark, sf001))
    expected = cleaned_records(property_records(spark, sf001)).withColumns(tax_measures())
    assert not {"taxAssessment", "owner", "lastSaleDate", "yearBuilt"} & set(rows.columns)
    columns = [c for c in rows.columns if c != "src_ord"]
    assert rows.select(columns).exceptAll(expected.select(columns)).isEmpty() and rows.count() == expected.count()
