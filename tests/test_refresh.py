"""Full refresh: checks gate the publish, failures leave the old version, reruns
and restarts give the same tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starforge.operators.checks import ConstraintViolation
from starforge.plans.refresh import RefreshStopped, published_tables, refresh_warehouse
from starforge.sources.extracts import SchemaMismatch
from starforge.sources.store import WarehouseStore
from tests import fixture


def _snapshot(spark, root):
    return {t: sorted(tuple(r) for r in df.collect())
            for t, df in published_tables(spark, root).items()}


@pytest.fixture
def source(spark, scratch):
    return fixture.write(spark, f"{scratch}/src")


def test_refresh_publishes_checked_tables(spark, source, scratch):
    root = f"{scratch}/wh"
    counts = dict(refresh_warehouse(spark, source, root).collect())
    assert counts == {"dim_date": 8035, "dim_customer": 3, "dim_film": 4, "dim_store": 2,
                      "dim_staff": 2, "fact_rental": 8, "fact_payment": 5}
    tables = _snapshot(spark, root)
    assert tables["fact_rental"] == fixture.FACT_RENTAL
    assert tables["fact_payment"] == fixture.FACT_PAYMENT


def test_rerun_is_identical(spark, source, scratch):
    root = f"{scratch}/wh"
    refresh_warehouse(spark, source, root, resume=False)
    first = _snapshot(spark, root)
    refresh_warehouse(spark, source, root, resume=False)
    assert _snapshot(spark, root) == first
    assert len(WarehouseStore(spark, root).files.list_names(f"{root}/_published")) == 2


def test_restart_after_stop_equals_one_clean_run(spark, source, scratch):
    clean = f"{scratch}/clean"
    refresh_warehouse(spark, source, clean)
    root = f"{scratch}/wh"
    with pytest.raises(RefreshStopped):
        refresh_warehouse(spark, source, root, stop_after="fact_rental")
    # Nothing is published while the run is stopped.
    assert WarehouseStore(spark, root).published() is None
    refresh_warehouse(spark, source, root)
    assert _snapshot(spark, root) == _snapshot(spark, clean)


BAD_INPUTS = {
    "payment_before_calendar": {"payment": [
        (21, 10, 5, 11, Decimal("2.99"), dt.datetime(2004, 12, 31, 12), fixture.T0)]},
    "empty_customers": {"renter": []},
    **{f"rental_without_{name}": {"rental": [tuple(
        None if i == at else v for i, v in enumerate(
            (11, dt.datetime(2024, 1, 5), 100, 10, None, 5, fixture.T0)))]}
       for at, name in ((2, "copy"), (3, "customer"), (5, "staff"))},
    **{f"copy_without_{name}": {"inventory": [(1, *ids, fixture.T0)]}
       for ids, name in (((None, 7), "film"), ((100, None), "store"))},
    "payment_without_customer": {"payment": [
        (21, None, 5, 11, Decimal("2.99"), dt.datetime(2024, 1, 5), fixture.T0)]},
    "customer_address_missing": {"renter": [
        (10, 7, "Ann", "Lee", None, 404, 1, fixture.T0, fixture.T0)]},
    "district_too_long": {"address": [
        (1, "1 Elm St", None, "D" * 21, 1, None, "555", fixture.T0),
        (2, "2 Oak St", None, None, 1, None, "555", fixture.T0),
        (3, "3 Ash St", None, "South", 1, None, "555", fixture.T0)]},
}


@pytest.fixture(scope="module")
def published(spark):
    """One good warehouse that every failing run below tries to replace."""
    from starforge.session import run_dir
    base = run_dir(spark, "test-published")
    root = f"{base}/wh"
    refresh_warehouse(spark, fixture.write(spark, f"{base}/good"), root)
    return root, _snapshot(spark, root)


@pytest.mark.parametrize("case", sorted(BAD_INPUTS))
def test_violations_fail_without_publishing(spark, scratch, published, case):
    root, before = published
    bad = fixture.write(spark, f"{scratch}/bad", BAD_INPUTS[case])
    with pytest.raises(ConstraintViolation, match="required id" if "_without_" in case else None):
        refresh_warehouse(spark, bad, root)
    assert _snapshot(spark, root) == before


def test_wrong_type_fails_on_read(spark, scratch):
    df = spark.createDataFrame([(1, "Norland", "not a timestamp")],
                               "country_id long, country string, last_update string")
    df.write.parquet(f"{scratch}/src/country.parquet")
    from starforge.sources.extracts import read_extract
    with pytest.raises(SchemaMismatch):
        read_extract(spark, f"{scratch}/src", "country")


def test_a_marker_cut_short_leaves_the_old_warehouse(spark, published):
    root, before = published
    store = WarehouseStore(spark, root)
    assert store.files.create(f"{root}/_published/{10**15:020d}.json", "")
    assert _snapshot(spark, root) == before


def test_views_move_from_one_version_to_the_next(spark, source, scratch):
    from starforge.sources.catalog import publish_views
    store, name = WarehouseStore(spark, f"{scratch}/wh"), "views_of_a_test"
    src = fixture.extracts(spark)
    for payments, count in ((src["payment"].where("payment_id != 22"), 4), (src["payment"], 5)):
        refresh_warehouse(spark, source, store.root, src={**src, "payment": payments})
        publish_views(spark, name, store)
        assert spark.table(f"{name}.fact_payment").count() == count
    assert spark.table(f"{name}.dim_film").columns == store.read("dim_film").columns
    publish_views(spark, name, store, 1)  # back to the first version
    assert spark.table(f"{name}.fact_payment").count() == 4


def test_database_columns_are_typed_and_complete(spark):
    from starforge.sources.extracts import typed_columns
    found = spark.createDataFrame([(1, 2, "2024-01-02 03:04:05")], "CITY_ID int, Country_Id int, last_update string")
    with pytest.raises(SchemaMismatch, match="city lacks city$"):
        typed_columns(found, "city")
    row = typed_columns(found.selectExpr("*", "'x' AS City"), "city").first()
    assert tuple(row) == (1, "x", 2, dt.datetime(2024, 1, 2, 3, 4, 5))
