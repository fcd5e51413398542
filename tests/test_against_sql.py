"""Each job against its reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from starforge import jobs
from starforge.plans import catalogue_sql as KS
from starforge.plans import changes_sql as CS
from starforge.plans import reports_sql as R
from starforge.plans import warehouse_sql as WS
from starforge.streaming import streams_sql as SS
from starforge.testing import diff, duckdb_connection

CASES = {
    "dim_customer": WS.DIM_CUSTOMER_SQL,
    "dim_film": WS.DIM_FILM_SQL,
    "dim_film_primary_category": WS.DIM_FILM_PRIMARY_CATEGORY_SQL,
    "dim_store": WS.DIM_STORE_SQL,
    "dim_staff": WS.DIM_STAFF_SQL,
    "dim_date": WS.DIM_DATE_SQL,
    "fact_rental": WS.FACT_RENTAL_SQL,
    "fact_payment": WS.FACT_PAYMENT_SQL,
    "address_geography": WS.ADDRESS_GEOGRAPHY_SQL,
    "dimension_key_map": WS.DIMENSION_KEY_MAP_SQL,
    "monthly_revenue_by_country": WS.MONTHLY_REVENUE_BY_COUNTRY_SQL,
    "rentals_by_film_category": WS.RENTALS_BY_FILM_CATEGORY_SQL,
    "rental_star_wide": WS.RENTAL_STAR_WIDE_SQL,
    "revenue_fanout_audit": WS.REVENUE_FANOUT_AUDIT_SQL,
    "check_primary_keys": WS.CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": WS.CHECK_FOREIGN_KEYS_SQL,
    "check_required_columns": WS.CHECK_REQUIRED_COLUMNS_SQL,
    "check_value_domains": WS.CHECK_VALUE_DOMAINS_SQL,
    "warehouse_full_refresh": WS.WAREHOUSE_COUNTS_SQL,
    "stage_source_extracts": WS.STAGE_COUNTS_SQL,
    "customer_history_scd2": CS.CUSTOMER_HISTORY_SCD2_SQL,
    "rental_upsert_by_batch": CS.RENTAL_UPSERT_BY_BATCH_SQL,
    "payment_dedup_append": CS.PAYMENT_DEDUP_APPEND_SQL,
    "stream_hourly_revenue": SS.STREAM_HOURLY_REVENUE_SQL,
    "stream_payment_fact_append": SS.STREAM_PAYMENT_FACT_APPEND_SQL,
    "stream_open_rentals_by_store": SS.STREAM_OPEN_RENTALS_BY_STORE_SQL,
    "approx_distinct_renters_per_film": KS.APPROX_DISTINCT_RENTERS_PER_FILM_SQL,
    "approx_top_films": KS.APPROX_TOP_FILMS_SQL,
    "peak_concurrent_rentals": KS.PEAK_CONCURRENT_RENTALS_SQL,
    "film_co_rental_pairs": KS.FILM_CO_RENTAL_PAIRS_SQL,
    "film_stockouts": KS.FILM_STOCKOUTS_SQL,
    "copy_transfer_plan": KS.COPY_TRANSFER_PLAN_SQL,
    "monthly_revenue_close": CS.MONTHLY_REVENUE_CLOSE_SQL,
    "copy_payback": KS.COPY_PAYBACK_SQL,
    "rental_customer_as_rented": CS.RENTAL_CUSTOMER_AS_RENTED_SQL,
    "dense_surrogate_keys": WS.DENSE_SURROGATE_KEYS_SQL,
    "catalog_full_reload": WS.WAREHOUSE_COUNTS_SQL,
    **{name: getattr(R, name.upper() + "_SQL") for name in R.REPORTS},
}

# The walk-in account and the film ranking ties do not exist in every small
# table, but every case must still agree row for row.
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, dataset, name):
    folder, con = dataset
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, CASES[name])
    assert problem is None, problem
