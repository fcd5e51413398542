"""The warehouse built from the hand-sized fixture, compared cell by cell."""

from __future__ import annotations

import datetime as dt

import pytest

from starforge.plans import warehouse as W
from tests import fixture


@pytest.fixture(scope="module")
def wh(spark):
    return W.build_warehouse(spark, fixture.extracts(spark))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_dim_date_bounds(wh):
    rows = wh.dim_date.orderBy("date_key").collect()
    assert len(rows) == 8035
    assert tuple(rows[0]) == (20050101, dt.date(2005, 1, 1), "Saturday", 1, 1, "January", 1, 2005)
    assert tuple(rows[-1]) == (20261231, dt.date(2026, 12, 31), "Thursday", 31, 12, "December",
                               4, 2026)


def test_dim_customer_uses_current_version_and_defaults(wh):
    assert _sorted(wh.dim_customer) == fixture.DIM_CUSTOMER


def test_dim_film_fans_out_and_strips_unicode_space(wh):
    assert _sorted(wh.dim_film) == fixture.DIM_FILM


def test_dim_store_takes_store_address_and_unknown_manager(wh):
    assert _sorted(wh.dim_store) == fixture.DIM_STORE


def test_dim_staff(wh):
    assert _sorted(wh.dim_staff) == fixture.DIM_STAFF


def test_fact_rental_durations_late_flags_and_fallbacks(wh):
    assert _sorted(wh.fact_rental) == fixture.FACT_RENTAL


def test_fact_payment_links_and_inflates_fanned_out_revenue(wh):
    got = _sorted(wh.fact_payment)
    assert got == fixture.FACT_PAYMENT
    assert sum(r[-1] for r in got) == sum(r[-1] for r in fixture.FACT_PAYMENT)


def test_schemas_match_declared(wh):
    from starforge.sources.schemas import WAREHOUSE
    for name, df in wh.tables().items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == \
            [(f.name, f.dataType) for f in WAREHOUSE[name].schema.fields], name


def test_primary_category_dimension_keeps_lowest_category(spark):
    df = W.build_dim_film(fixture.extracts(spark), primary_only=True)
    got = _sorted(df.select("film_key", "film_id", "category_name"))
    assert got == [(1, 100, "Action"), (2, 200, "Unknown"), (3, 300, "Action")]


def test_customer_dimension_fails_on_missing_geography(spark):
    renter = [(10, 7, "Ann", "Lee", None, 404, 1, fixture.T0, fixture.T0)]
    src = fixture.extracts(spark, {"renter": renter})
    with pytest.raises(Exception, match="missing address of customer"):
        W.build_dim_customer(src).collect()


def test_rental_with_missing_customer_id_fails(spark):
    rental = [(11, fixture.ts("2005-05-24 23:00:00"), 1, None, None, 5, fixture.T0)]
    src = fixture.extracts(spark, {"rental": rental})
    with pytest.raises(Exception, match="customer_id"):
        W.build_fact_rental(src, materialize=False).collect()
