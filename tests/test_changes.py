"""Incremental and streaming jobs: stops, restarts and replays change nothing."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starforge.operators.versions import current_versions
from starforge.plans.changes import (append_payment_deliveries, customer_history,
                                     upsert_rental_batches)
from starforge.sources.extracts import read_extract, read_extracts
from starforge.sources.store import HadoopFiles
from starforge.streaming import jobs as S
from tests import fixture


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_resumes_after_a_stop_and_ignores_replays(spark, data_root, scratch):
    rental = read_extracts(spark, f"{data_root}/sf0.001", ["rental"])["rental"]
    expected = _rows(current_versions(rental, "rental_id"))
    root = f"{scratch}/upsert"
    upsert_rental_batches(spark, rental, root, batch_days=365, stop_after=2)
    resumed = upsert_rental_batches(spark, rental, root, batch_days=365)
    assert _rows(resumed) == expected
    # A replay finds every batch committed: same rows, no new commits.
    before = HadoopFiles(spark).list_names(f"{root}/_commits")
    again = upsert_rental_batches(spark, rental, root, batch_days=365)
    assert _rows(again) == expected
    assert HadoopFiles(spark).list_names(f"{root}/_commits") == before


def test_upsert_result_does_not_depend_on_batch_size(spark, data_root, scratch):
    rental = read_extracts(spark, f"{data_root}/sf0.001", ["rental"])["rental"]
    a = upsert_rental_batches(spark, rental, f"{scratch}/a", batch_days=120)
    b = upsert_rental_batches(spark, rental, f"{scratch}/b", batch_days=1000)
    assert _rows(a) == _rows(b)


def test_upsert_rewrites_only_touched_ranges(spark, data_root, scratch):
    import json
    rental = read_extracts(spark, f"{data_root}/sf0.001", ["rental"])["rental"]
    root = f"{scratch}/ranges"
    out = upsert_rental_batches(spark, rental, root, batch_days=365, rows_per_range=100)
    assert _rows(out) == _rows(current_versions(rental, "rental_id"))
    files = HadoopFiles(spark)
    records = [json.loads(files.read(f"{root}/_commits/{n}"))
               for n in files.list_names(f"{root}/_commits")]
    last = records[-1]["parts"]
    folders = {path.rsplit("/", 1)[0] for path in last.values()}
    # The table spans several ranges, written by several batches: the last
    # batch did not rewrite the ranges it did not touch.
    assert len(last) > 1 and len(folders) > 1


def test_upsert_writes_a_rental_once_per_level(spark, scratch):
    """Nine days of ten rentals, whose ids are spread over the whole range on every day."""
    rental = spark.range(90).selectExpr(
        "id AS rental_id", "timestamp_ntz'2024-01-01' AS rental_date", "id AS inventory_id", "id AS customer_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS return_date", "id AS staff_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(CAST(id % 9 AS INT)) AS last_update")
    out = upsert_rental_batches(spark, rental, f"{scratch}/runs", batch_days=1, merge_runs=3)
    assert _rows(out) == _rows(rental)
    state = f"{scratch}/runs/state"
    written = sum(spark.read.parquet(f"{state}/{run}").count() for run in HadoopFiles(spark).list_names(state))
    assert written == 3 * 90


@pytest.mark.parametrize("job,table", [(upsert_rental_batches, "rental"),
                                       (append_payment_deliveries, "payment")])
def test_rows_for_committed_days_are_applied(spark, data_root, scratch, job, table):
    """First up to the middle of a month without every tenth row, then everything."""
    full = read_extract(spark, f"{data_root}/sf0.001", table)
    early = full.where((F.col("last_update") < "2024-02-15") & (F.col(f"{table}_id") % 10 != 0))
    job(spark, early, f"{scratch}/steps")
    got = job(spark, full, f"{scratch}/steps")
    ids = sorted(r[0] for r in got.select(f"{table}_id").collect())
    assert ids == sorted(r[0] for r in full.select(f"{table}_id").distinct().collect())
    if table == "rental":
        assert _rows(got) == _rows(current_versions(full, "rental_id"))


def test_payment_append_is_exactly_once(spark, data_root, scratch):
    payment = read_extracts(spark, f"{data_root}/sf0.001", ["payment"])["payment"]
    root = f"{scratch}/pay"
    early = payment.where(F.col("last_update") < F.lit("2023-01-01").cast("timestamp_ntz"))
    first = append_payment_deliveries(spark, early, root)
    assert first.count() == first.select("payment_id").distinct().count()
    full = append_payment_deliveries(spark, payment, root)
    again = append_payment_deliveries(spark, payment, root)
    expected = payment.dropDuplicates(["payment_id"])
    assert full.count() == expected.count() == again.count()
    assert _rows(full) == _rows(again) == _rows(expected)


def test_history_intervals_chain(spark):
    hist = customer_history(fixture.extracts(spark)).where(F.col("customer_id") == 10)
    rows = hist.orderBy("valid_from").collect()
    assert len(rows) == 2
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[1]["valid_to"] is None
    assert [r["is_current"] for r in rows] == [False, True]
    assert [r["address"] for r in rows] == ["3 Ash St", "1 Elm St"]


def test_streams_count_late_and_repeated_deliveries_once(spark, data_root, scratch):
    payment = read_extracts(spark, f"{data_root}/sf0.001", ["payment"])["payment"]
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    half = payment.where(F.col("payment_id") % 2 == 0)
    half.write.parquet(landing)
    first = S.run_hourly_revenue(spark, landing, state)
    assert first.agg(F.sum("payments")).first()[0] == half.dropDuplicates(["payment_id"]).count()
    # The second delivery repeats every row of the first, at any lateness.
    payment.write.mode("append").parquet(landing)
    both = S.run_hourly_revenue(spark, landing, state)
    distinct = payment.dropDuplicates(["payment_id"])
    assert both.agg(F.sum("payments")).first()[0] == distinct.count()
    assert both.agg(F.sum("revenue")).first()[0] == distinct.agg(F.sum("amount")).first()[0]
    # Running again on the same state reads nothing new and keeps the result.
    rerun = S.run_hourly_revenue(spark, landing, state)
    assert _rows(rerun) == _rows(both)


def test_open_rentals_stream_ignores_older_versions(spark, scratch):
    src = fixture.extracts(spark)
    landing = f"{scratch}/rentals"
    state = f"{scratch}/open-state"
    rental = src["rental"]
    stale = (F.col("rental_id") == 12) & F.col("return_date").isNull()
    # The returned version of rental 12 arrives before its older open version.
    rental.where(~stale).write.parquet(landing)
    S.run_open_rentals_by_store(spark, landing, state, src["inventory"])
    rental.where(stale).write.mode("append").parquet(landing)
    out = S.run_open_rentals_by_store(spark, landing, state, src["inventory"])
    # Only rental 14 (copy 2, store 8) is open in its latest version.
    assert _rows(out) == [(8, 1)]


def test_open_rentals_stream_rewrites_only_touched_ranges(spark, scratch):
    src = fixture.extracts(spark)
    copies = src["inventory"]
    rental = src["rental"]
    sink = S.OpenRentalSink(f"{scratch}/open", copies, ids_per_range=1)
    sink(rental.where("rental_id = 14"), 0)
    sink(rental.where("rental_id != 14"), 1)
    assert _rows(sink.read()) == [(8, 1)]
    before = sink._folders()
    later = F.col("last_update") + F.expr("INTERVAL 9000 DAYS")
    returned = rental.where("rental_id = 14").withColumn("return_date", later).withColumn("last_update", later)
    sink(returned, 1)  # replayed batches are skipped
    assert sink._folders() == before
    sink(returned, 2)
    sink(returned.limit(0), 3)
    assert _rows(sink.read()) == []
    assert {p for p, run in sink._folders().items() if before[p] != run} == {"14"}


def test_accounts_of_one_person_become_one(spark, data_root, scratch):
    from starforge.plans import reports as R
    from starforge.plans.changes import merge_accounts
    src = read_extracts(spark, f"{data_root}/odd")
    person = {r.customer_id: r.customer_id for r in src["renter"].select("customer_id").distinct().collect()}
    for a, b, _ in sorted(R.possible_duplicate_customers(src).collect()):
        old, new = sorted((person[a], person[b]), reverse=True)
        person = {k: new if v == old else v for k, v in person.items()}
    got = {r.customer_id: r for r in merge_accounts(src, scratch).collect()}
    assert {c: r.accounts for c, r in got.items()} == Counter(person.values())
    rented = Counter(person[r.customer_id] for r in R.rental_current_state(src).collect() if r.customer_id in person)
    assert {c: r.rentals for c, r in got.items() if r.rentals} == rented
    paid = defaultdict(int)
    for r in src["payment"].distinct().collect():
        if r.customer_id in person:
            paid[person[r.customer_id]] += r.amount
    assert {c: r.total_paid for c, r in got.items() if r.payments} == paid


def test_closed_months_stay(spark, data_root, scratch):
    from starforge.plans.changes import close_months
    src = read_extracts(spark, f"{data_root}/sf0.001")
    early = {**src, "payment": src["payment"].where("greatest(last_update, payment_date) < '2024-03-01'")}
    first = sorted(map(tuple, close_months(spark, early, scratch).collect()), key=str)
    whole = sorted(map(tuple, close_months(spark, src, scratch).collect()), key=str)
    assert set(first) <= set(whole) and len(first) < len(whole)
    assert sorted(map(tuple, close_months(spark, src, scratch).collect()), key=str) == whole
    assert sum(r[4] for r in whole) == src["payment"].distinct().count()
