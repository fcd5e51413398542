"""Runnable jobs: each takes a session and the folder holding the extracts
(one ``<table>.parquet`` per source) and returns the job's result DataFrame.

These are the entry points a scheduler or a notebook calls; the logic lives in
``starforge.plans`` and ``starforge.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.stage import materialize
from starforge.plans import star_reports as S
from starforge.plans import warehouse as W
from starforge.session import configure
from starforge.sources.extracts import read_extracts


def _src(spark: SparkSession, folder: str) -> W.Extracts:
    configure(spark)
    return read_extracts(spark, folder)


# Warehouse tables -----------------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return W.build_dim_date(spark)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_dim_customer(_src(spark, folder))


def dim_film(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_dim_film(_src(spark, folder))


def dim_film_primary_category(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_dim_film(_src(spark, folder), primary_only=True)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_dim_store(_src(spark, folder))


def dim_staff(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_dim_staff(_src(spark, folder))


def fact_rental(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_fact_rental(_src(spark, folder))


def fact_payment(spark: SparkSession, folder: str) -> DataFrame:
    return W.build_fact_payment(_src(spark, folder))


def address_geography(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.operators.joins import geography
    src = _src(spark, folder)
    return geography(src["address"], src["city"], src["country"])


# Star reports ---------------------------------------------------------------

def _star_rows(src: W.Extracts) -> tuple[W.Dimensions, DataFrame, DataFrame]:
    """Dimensions plus the resolved rental and payment fact rows, unnumbered:
    every fan-out row the star stores, for reports that need no fact key."""
    from pyspark.sql import functions as F
    dims = W.build_dimensions(src)
    rentals = W.rental_rows(src, dims)
    links = rentals.select("rental_id", F.lit(None).cast("long").alias("rental_key"))
    return dims, rentals, W.payment_rows(src, dims, links)


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    dims, _, payments = _star_rows(_src(spark, folder))
    return S.monthly_revenue_by_country(spark, payments, dims.customer)


def rentals_by_film_category(spark: SparkSession, folder: str) -> DataFrame:
    dims, rentals, _ = _star_rows(_src(spark, folder))
    return S.rentals_by_film_category(spark, rentals, dims.film)


def rental_star_wide(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = W.build_dimensions(src)
    return S.rental_star_wide(spark, W.build_fact_rental(src, dims), dims)


def revenue_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    _, _, payments = _star_rows(src)
    return S.revenue_fanout_audit(spark, src, payments)


def dimension_key_map(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    dims = W.build_dimensions(src)
    return S.dimension_key_map(dims, W.build_fact_rental(src, dims))


# Constraint checks over a build of the warehouse -----------------------------

def _unchecked_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    src = _src(spark, folder)
    return W.build_warehouse(spark, src, strict=False).tables()


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.operators import checks
    return checks.check_primary_keys(spark, _unchecked_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.operators import checks
    return checks.check_foreign_keys(spark, _unchecked_tables(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.operators import checks
    return checks.check_required_columns(spark, _unchecked_tables(spark, folder))


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.operators import checks
    return checks.check_value_domains(spark, _unchecked_tables(spark, folder))


# Refresh, restart and staging ----------------------------------------------

def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fresh version under the shared folder and publish it."""
    from starforge.plans.refresh import refresh_warehouse
    from starforge.session import run_dir
    configure(spark)
    return refresh_warehouse(spark, folder, run_dir(spark, "warehouse"), resume=False)


def warehouse_refresh_restart(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """Complete (or repeat) the refresh of ``root``, reusing finished tables."""
    from starforge.plans.refresh import refresh_warehouse
    from starforge.session import shared_dir
    configure(spark)
    root = root or f"{shared_dir(spark)}/starforge/warehouse-resumable"
    return refresh_warehouse(spark, folder, root, resume=True)


def stage_source_extracts(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans.refresh import stage_source_extracts as stage
    from starforge.session import run_dir
    configure(spark)
    return stage(spark, folder, run_dir(spark, "staging"))


# Reports over the extracts ------------------------------------------------------

def _report(name: str, spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans import reports
    return getattr(reports, name)(_src(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return _report("customer_lifetime_value", spark, folder)


def top_films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return _report("top_films_per_category", spark, folder)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return _report("top_customers_per_country", spark, folder)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _report("monthly_active_customers", spark, folder)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return _report("cohort_retention", spark, folder)


def customer_rental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _report("customer_rental_gaps", spark, folder)


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _report("customer_churn_flags", spark, folder)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _report("customer_rfm_scores", spark, folder)


def customer_first_last_rental(spark: SparkSession, folder: str) -> DataFrame:
    return _report("customer_first_last_rental", spark, folder)


def possible_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _report("possible_duplicate_customers", spark, folder)


def rental_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return _report("rental_current_state", spark, folder)


def renter_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return _report("renter_current_state", spark, folder)


def late_version_report(spark: SparkSession, folder: str) -> DataFrame:
    return _report("late_version_report", spark, folder)


def source_quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean rentals and payments to a load area and the quarantined rows,
    with reasons, to their own table; return the quarantined rows."""
    from starforge.plans import reports
    from starforge.session import run_dir
    clean_rentals, clean_payments, bad = reports.quarantine_rows(_src(spark, folder))
    out = run_dir(spark, "quarantine")
    clean_rentals.write.parquet(f"{out}/load/rental")
    clean_payments.write.parquet(f"{out}/load/payment")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def staff_monthly_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _report("staff_monthly_payments", spark, folder)


def inventory_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return _report("inventory_utilization", spark, folder)


def never_rented(spark: SparkSession, folder: str) -> DataFrame:
    return _report("never_rented", spark, folder)


def store_daily_revenue_running(spark: SparkSession, folder: str) -> DataFrame:
    return _report("store_daily_revenue_running", spark, folder)


def year_over_year_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _report("year_over_year_store_revenue", spark, folder)


def rental_hour_weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _report("rental_hour_weekday_matrix", spark, folder)


def unpaid_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return _report("unpaid_rentals", spark, folder)


def payment_rental_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _report("payment_rental_reconciliation", spark, folder)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return _report("duplicate_delivery_report", spark, folder)


def staff_cross_store_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _report("staff_cross_store_activity", spark, folder)


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return _report("revenue_by_store", spark, folder)


def late_return_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return _report("late_return_rate_by_store", spark, folder)


def fallback_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _report("fallback_key_audit", spark, folder)


def open_rentals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return _report("open_rentals_as_of", spark, folder)


def overdue_rentals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return _report("overdue_rentals_as_of", spark, folder)


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    return _report("orphan_reference_report", spark, folder)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _report("revenue_rollup", spark, folder)


# Incremental jobs -------------------------------------------------------------

def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans.changes import customer_history
    return customer_history(_src(spark, folder))


def rental_customer_as_rented(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans.changes import rental_customer_as_rented
    return rental_customer_as_rented(_src(spark, folder))


def rental_upsert_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rental extract in batches into a table under the shared folder."""
    from starforge.plans.changes import upsert_rental_batches
    from starforge.session import run_dir
    src = _src(spark, folder)
    return upsert_rental_batches(spark, src["rental"], run_dir(spark, "rental-upsert"))


def payment_dedup_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the monthly payment deliveries once each to a table under the shared folder."""
    from starforge.plans.changes import append_payment_deliveries
    from starforge.session import run_dir
    src = _src(spark, folder)
    return append_payment_deliveries(spark, src["payment"], run_dir(spark, "payment-append"))


def customer_account_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One customer per person, with the rentals and payments of all their accounts."""
    from starforge.plans.changes import merge_accounts
    from starforge.session import run_dir
    return merge_accounts(_src(spark, folder), run_dir(spark, "accounts"))


def monthly_revenue_close(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue as booked month by month, late payments as corrections."""
    from starforge.plans.changes import close_months
    from starforge.session import run_dir
    return close_months(spark, _src(spark, folder), run_dir(spark, "closing"))


# Streaming jobs -----------------------------------------------------------------

def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.session import run_dir
    from starforge.sources.extracts import extract_path
    from starforge.streaming.jobs import run_hourly_revenue
    configure(spark)
    return run_hourly_revenue(spark, extract_path(folder, "payment"),
                              run_dir(spark, "stream-hourly-revenue"))


def stream_payment_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.session import run_dir
    from starforge.sources.extracts import extract_path
    from starforge.streaming.jobs import run_payment_fact_append
    src = _src(spark, folder)
    customers = W.build_dim_customer(src, strict=False).select("customer_id", "customer_key")
    staff = W.build_dim_staff(src).select("staff_id", "staff_key")
    return run_payment_fact_append(spark, extract_path(folder, "payment"),
                                   run_dir(spark, "stream-payment-fact"),
                                   materialize(customers), materialize(staff))


def stream_open_rentals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    from starforge.session import run_dir
    from starforge.sources.extracts import extract_path
    from starforge.streaming.jobs import run_open_rentals_by_store
    src = _src(spark, folder)
    return run_open_rentals_by_store(spark, extract_path(folder, "rental"),
                                     run_dir(spark, "stream-open-rentals"), src["inventory"])


# Film and store analytics ---------------------------------------------------------

def _catalogue(name: str, spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans import catalogue
    return getattr(catalogue, name)(_src(spark, folder))


def approx_distinct_renters_per_film(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("approx_distinct_renters_per_film", spark, folder)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("approx_duration_quantiles", spark, folder)


def approx_top_films(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("approx_top_films", spark, folder)


def peak_concurrent_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("peak_concurrent_rentals", spark, folder)


def film_co_rental_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("film_co_rental_pairs", spark, folder)


def film_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("film_stockouts", spark, folder)


def copy_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("copy_transfer_plan", spark, folder)


def copy_payback(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue("copy_payback", spark, folder)


# Keys and catalog publishing ----------------------------------------------------

def dense_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free keys 1..n for the current rentals in ascending rental_id."""
    from starforge.operators.keys import dense_keys
    src = _src(spark, folder)
    ids = W.current_rentals(src).select("rental_id")
    return dense_keys(ids, "seq", ["rental_id"], stats_from=src["rental"].select("rental_id"))


def catalog_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check the warehouse, then load it into catalog tables: create
    the namespace and tables, empty them facts first, append each table, and
    return the row counts read back by table name."""
    import uuid

    from starforge.plans.refresh import COUNTS_SCHEMA, published_tables, refresh_warehouse
    from starforge.session import run_dir
    from starforge.sources import catalog
    from starforge.sources.schemas import WAREHOUSE_ORDER
    configure(spark)
    root = run_dir(spark, "catalog-reload")
    refresh_warehouse(spark, folder, f"{root}/versions", resume=False)
    built = published_tables(spark, f"{root}/versions")
    namespace = f"starforge_{uuid.uuid4().hex[:12]}"
    catalog.create_warehouse(spark, namespace, f"{root}/tables")
    catalog.truncate_reload(spark, namespace)
    for table in WAREHOUSE_ORDER:
        catalog.append_table(built[table], f"{namespace}.{table}")
    counts = [(t, spark.table(f"{namespace}.{t}").count()) for t in WAREHOUSE_ORDER]
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# Models and graph analytics -------------------------------------------------------

def _model(name: str, spark: SparkSession, folder: str) -> DataFrame:
    from starforge.plans import models
    return getattr(models, name)(_src(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _model("customer_segments", spark, folder)


def late_return_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model("late_return_model", spark, folder)


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _model("store_demand_forecast", spark, folder)


def payment_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _model("payment_anomaly_scores", spark, folder)


def film_co_rental_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _model("film_co_rental_rank", spark, folder)


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model("churn_model", spark, folder)


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return _model("film_recommendations", spark, folder)
