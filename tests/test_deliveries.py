"""Deliveries, withdrawals, comparisons and erasure in a stored warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans import refresh as R
from starforge.plans import warehouse as W
from starforge.plans.deliveries import (DELIVERED, DeliveredWarehouse, apply_changes, changed_keys,
                                        table_changes, update_rentals)
from starforge.plans.erasure import customer_folders, erase_customers
from starforge.sources.extracts import read_extracts
from starforge.sources.schemas import WAREHOUSE
from starforge.sources.store import WarehouseStore
from tests import fixture


def by_business_ids(tables) -> dict[str, list[tuple]]:
    """All rows with surrogate keys replaced by what they stand for."""
    film = tables["dim_film"].withColumn("film", F.struct("film_id", "category_name"))
    names = {"customer_key": (tables["dim_customer"], "customer_id"), "film_key": (film, "film"),
             "store_key": (tables["dim_store"], "store_id"), "staff_key": (tables["dim_staff"], "staff_id")}
    names["rental_key"] = (tables["fact_rental"].join(film.select("film_key", "film"), "film_key")
                           .withColumn("rental", F.struct("rental_id", "film")), "rental")
    found = {}
    for table, df in tables.items():
        for key, (named, name) in names.items():
            if key in df.columns:
                df = df.join(named.select(key, F.col(name).cast("string").alias("_name")), key, "left").drop(
                    key).withColumnRenamed("_name", f"{key}_of")
        found[table] = sorted(map(tuple, df.drop(WAREHOUSE[table].key).select(
            sorted(c for c in df.columns if c != WAREHOUSE[table].key)).collect()), key=str)
    return found


def version(warehouse: DeliveredWarehouse, number: int):
    return {t: warehouse.store.read(t, number) for t in WAREHOUSE}


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    """Three deliveries of the small tables, the second of which is then withdrawn."""
    from starforge.session import run_dir
    src = read_extracts(spark, f"{data_root}/sf0.001")
    early, late = F.year("last_update") < 2023, F.year("last_update") > 2024
    parts = [early & (F.dayofmonth("last_update") != 5),
             ~early & ~late | early & (F.dayofmonth("last_update") == 5), late]
    warehouse = DeliveredWarehouse(spark, run_dir(spark, "test-deliveries"))
    for part in parts:
        warehouse.apply(src, {t: src[t].where(part) for t in DELIVERED})
    second = warehouse.store.history()[1]["deliveries"].keys() - warehouse.store.history()[0]["deliveries"].keys()
    warehouse.withdraw(src, second.pop())
    return src, parts, warehouse


def full_build(spark, scratch, src, condition=None):
    rows = {t: src[t].where(condition) if condition is not None else src[t] for t in DELIVERED}
    R.refresh_warehouse(spark, "", scratch, src={**src, **rows})
    return R.published_tables(spark, scratch)


def test_deliveries_equal_a_full_refresh(spark, delivered, scratch):
    src, parts, warehouse = delivered
    assert by_business_ids(version(warehouse, 3)) == by_business_ids(full_build(spark, scratch, src))


def test_a_withdrawn_delivery_leaves_no_trace(spark, delivered, scratch):
    src, parts, warehouse = delivered
    want = full_build(spark, scratch, src, parts[0] | parts[2])
    assert by_business_ids(version(warehouse, 4)) == by_business_ids(want)


def test_rows_keep_their_keys_and_no_key_returns(delivered):
    _, _, warehouse = delivered
    ids = {"dim_customer": ["customer_id"], "dim_store": ["store_id"], "dim_staff": ["staff_id"],
           "fact_rental": ["rental_id", "film_key"], "fact_payment": ["payment_id", "rental_key"]}
    for table, business in ids.items():
        key, meaning = WAREHOUSE[table].key, {}
        for number in (1, 2, 3, 4):
            rows = warehouse.store.read(table, number).select(key, *business).collect()
            keys = {tuple(r)[1:]: r[0] for r in rows}
            assert len(keys) == len(rows)
            for row, k in keys.items():
                assert meaning.setdefault(k, row) == row
            if number > 1:
                assert all(keys[row] == k for row, k in before.items() if row in keys)
            before = keys


def test_repeating_changes_nothing(delivered):
    src, parts, warehouse = delivered
    last = warehouse.store.published()
    assert warehouse.apply(src, {t: src[t].where(parts[2]) for t in DELIVERED}) == last
    assert warehouse.withdraw(src, "unknown") == last


def test_changes_bring_a_copy_up_to_date(delivered):
    _, _, warehouse = delivered
    counts = {r.table_name: r for r in warehouse.change_counts(2, 3).collect()}
    for table, spec in WAREHOUSE.items():
        old, new = (warehouse.store.read(table, n) for n in (2, 3))
        changes = warehouse.changes(table, 2, 3)
        copy = apply_changes(old, changes, spec.key)
        assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
        assert apply_changes(copy, changes, spec.key).exceptAll(new).count() == 0
        was, now = ({r[spec.key]: r for r in df.collect()} for df in (old, new))
        assert (counts[table].new_rows, counts[table].removed_rows, counts[table].changed_rows) == (
            len(now.keys() - was.keys()), len(was.keys() - now.keys()),
            sum(was[k] != now[k] for k in was.keys() & now.keys()))


def test_a_copy_is_updated_where_it_lies(spark, delivered):
    _, _, warehouse = delivered
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = warehouse.changes("fact_rental", 2, 3).localCheckpoint()
        plan = apply_changes(warehouse.store.read("fact_rental", 2), changes,
                             "rental_key")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Exchange hashpartitioning" not in plan


def test_changed_columns(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 6)], "k long, x string, w int")
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 7)], "k long, x string, w int")
    assert sorted(map(tuple, table_changes(old, new, "k").collect())) == [
        (2, "B", None, "update", "w,x"), (3, "c", 6, "delete", None), (4, "d", 7, "insert", None)]


def test_changed_keys_need_no_columns(spark):
    old = spark.createDataFrame([(1, None, 5), (2, 5, 5), (3, 1, 1), (5, None, None)], "k long, x int, y int")
    new = spark.createDataFrame([(1, 5, None), (2, 5, 5), (4, 1, 1), (5, None, None)], "k long, x int, y int")
    assert sorted(map(tuple, changed_keys(old, new, "k").collect())) == [
        (1, "update"), (3, "delete"), (4, "insert")]


def test_untouched_facts_are_not_shuffled(spark, delivered):
    src, _, warehouse = delivered
    tables = version(warehouse, 3)
    dims = W.Dimensions(*(tables[t] for t in ("dim_customer", "dim_film", "dim_store", "dim_staff")))
    touched = src["rental"].where("rental_id % 10 = 0").select("rental_id").distinct()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        updated = update_rentals(tables["fact_rental"], src, dims, touched, 10**6)
        plan = updated._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Exchange hashpartitioning(rental_id" not in plan
    assert sorted(updated.collect(), key=repr) == sorted(tables["fact_rental"].collect(), key=repr)


@pytest.mark.parametrize("table, column", [(t, c) for t, cs in R.REQUIRED_VALUES.items() for c in cs])
def test_missing_values_stop_a_refresh(spark, scratch, table, column):
    src = fixture.extracts(spark)
    first = src[table].columns[0]
    some = src[table].agg(F.min(first)).first()[0]
    damaged = {**src, table: src[table].withColumn(column, F.when(F.col(first) != some, F.col(column)))}
    report = {(r.source_table, r.column_name): r for r in R.refresh_or_report(spark, damaged, scratch).collect()}
    missing = src[table].where(F.col(first) == some).count()
    assert {k: r.missing_rows for k, r in report.items() if r.missing_rows} == {(table, column): missing}
    assert not any(r.published for r in report.values())
    assert WarehouseStore(spark, scratch).published() is None


def test_history_and_erasure(spark, scratch):
    src = fixture.extracts(spark)
    store = WarehouseStore(spark, scratch)
    for part in (src["payment"].where("payment_id != 22"), src["payment"], src["payment"].repartition(3)):
        report = R.refresh_or_report(spark, {**src, "payment": part}, scratch)
        assert {r.published for r in report.collect()} == {True}
    history = R.publish_history(spark, scratch).where("table_name = 'fact_payment'").orderBy("version").collect()
    assert [(r.version, r.row_count, r.is_current) for r in history] == [(1, 4, False), (2, 5, False), (3, 5, True)]
    prints = [r.input_fingerprint for r in history]
    assert prints[0] != prints[1] == prints[2]
    assert history[0].published_at < history[1].published_at < history[2].published_at

    before = {n: store.read("dim_customer", n).collect() for n in (1, 2, 3)}
    ids = spark.createDataFrame([(10,), (10,), (999,)], "customer_id long")
    assert erase_customers(store, ids) == [] and erase_customers(store, ids) == []
    R.refresh_warehouse(spark, "", scratch, resume=False, src=src)
    for n in (1, 2, 3, 4):
        rows = {r.customer_id: r for r in store.read("dim_customer", n).collect()}
        for old in before[min(n, 3)]:
            gone = dict.fromkeys(("first_name", "last_name", "email", "address", "district"), "")
            want = {**old.asDict(), **(gone if old.customer_id == 10 else {})}
            assert rows[old.customer_id].asDict() == want
    for folder in customer_folders(store):
        assert "Ann" not in str(spark.read.parquet(folder).collect())
    assert sorted(map(tuple, store.read("fact_payment").collect())) == fixture.FACT_PAYMENT
