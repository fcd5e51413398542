"""Error bounds of the approximate jobs, and seeded constraint violations."""

from __future__ import annotations

from pyspark.sql import functions as F
from starforge.operators import checks
from starforge.plans import warehouse as W
from tests import fixture


def test_calendar_appended_twice_breaks_its_primary_key(spark):
    tables = W.build_warehouse(spark, fixture.extracts(spark), materialize=False).tables()
    tables["dim_date"] = tables["dim_date"].unionByName(tables["dim_date"])
    bad = checks.check_primary_keys(spark, tables)
    assert bad.where(F.col("table_name") == "dim_date").count() == 8035
    assert bad.where(F.col("table_name") != "dim_date").count() == 0


def test_empty_customer_extract_leaves_key_one_missing(spark):
    tables = W.build_warehouse(spark, fixture.extracts(spark, {"renter": []}), strict=False,
                               materialize=False).tables()
    missing = checks.check_foreign_keys(spark, tables).collect()
    assert {(r["fact_table"], r["fact_column"], r["missing_value"]) for r in missing} == {
        ("fact_rental", "customer_key", 1), ("fact_payment", "customer_key", 1)}


def test_unknown_address_is_reported_as_missing_geography(spark):
    renter = [(10, 7, "Ann", "Lee", None, 404, 1, fixture.T0, fixture.T0)]
    tables = W.build_warehouse(spark, fixture.extracts(spark, {"renter": renter}),
                               strict=False, materialize=False).tables()
    nulls = {(r["table_name"], r["column_name"]) for r in
             checks.check_required_columns(spark, tables).collect()}
    assert nulls == {("dim_customer", "address"), ("dim_customer", "city"),
                     ("dim_customer", "country")}


def test_stored_keys_are_checked_by_bitmaps(spark):
    tables = {t: df.localCheckpoint() for t, df in W.build_warehouse(
        spark, fixture.extracts(spark), materialize=False).tables().items()}
    assert checks.keys_hold(tables) and "primary_keys" not in checks.all_violations(spark, tables)
    payments, customers = tables["fact_payment"], tables["dim_customer"]
    for table, damaged in {
            "fact_payment": payments.unionByName(payments.where("payment_key = 2")),
            "fact_rental": tables["fact_rental"].withColumn("film_key", F.lit(1_000_000).cast("long")),
            "dim_date": tables["dim_date"].where("date_key != 20261231"),
            "dim_customer": customers.withColumn("customer_key", F.expr("nullif(customer_key, 3)"))}.items():
        found = checks.all_violations(spark, {**tables, table: damaged})
        assert found["primary_keys"].count() + found["foreign_keys"].count() > 0, table
