"""Each job with a DuckDB statement must return the same rows as that statement."""

import pytest

from parcelstar.plans import reports, snapshot, star
from tests.oracle import assert_same, duck

CASES = {
    "dim_features": (star.dim_features, star.DIM_FEATURES_SQL),
    "dim_legal": (star.dim_legal, star.DIM_LEGAL_SQL),
    "dim_location": (star.dim_location, star.DIM_LOCATION_SQL),
    "dim_date": (star.dim_date, star.DIM_DATE_SQL),
    "dim_owner": (star.dim_owner, star.DIM_OWNER_SQL),
    "lookup_owner": (star.lookup_owner, star.LOOKUP_OWNER_SQL),
    "star_full": (star.star_full, star.STAR_FULL_FACT_SQL),
    "star_compact": (star.star_compact, star.STAR_COMPACT_FACT_SQL),
    "sales_by_state_quarter": (reports.sales_by_state_quarter, reports.SALES_BY_STATE_QUARTER_SQL),
    "sales_by_month": (reports.sales_by_month, reports.SALES_BY_MONTH_SQL),
    "price_per_sqft_by_city": (reports.price_per_sqft_by_city, reports.PRICE_PER_SQFT_BY_CITY_SQL),
    "assessment_growth_by_county": (reports.assessment_growth_by_county, reports.ASSESSMENT_GROWTH_BY_COUNTY_SQL),
    "tax_history_long": (reports.tax_history_long, reports.TAX_HISTORY_LONG_SQL),
    "effective_tax_rate_by_state": (reports.effective_tax_rate_by_state, reports.EFFECTIVE_TAX_RATE_BY_STATE_SQL),
    "top_owners": (reports.top_owners, reports.TOP_OWNERS_SQL),
    "owner_concentration_by_zip": (reports.owner_concentration_by_zip, reports.OWNER_CONCENTRATION_BY_ZIP_SQL),
    "owner_occupancy_by_county": (reports.owner_occupancy_by_county, reports.OWNER_OCCUPANCY_BY_COUNTY_SQL),
    "property_type_mix_by_state": (reports.property_type_mix_by_state, reports.PROPERTY_TYPE_MIX_BY_STATE_SQL),
    "assessment_to_sale_ratio": (reports.assessment_to_sale_ratio, reports.ASSESSMENT_TO_SALE_RATIO_SQL),
    "sales_rollup": (reports.sales_rollup, reports.SALES_ROLLUP_SQL),
    "top_priced_per_state": (reports.top_priced_per_state, reports.TOP_PRICED_PER_STATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    assert_same(got, duck(sf001, sql))


@pytest.mark.parametrize("name", ["star_full", "dim_owner", "sales_by_month", "price_per_sqft_by_city"])
def test_job_matches_sql_larger(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), duck(sf01, sql))
