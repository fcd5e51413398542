"""Physical plan properties that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans import reports as R
from starforge.plans import warehouse as W
from starforge.sources.extracts import read_extracts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_extracts(spark, f"{data_root}/sf0.001")


def test_current_versions_hash_aggregate_and_pruned_scan(src):
    plan = _plan(R.top_films_per_category(src))
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<rental_id:bigint,inventory_id:bigint,last_update:timestamp_ntz>" in plan


def test_top_k_is_limited_before_the_shuffle(src):
    plan = _plan(R.top_films_per_category(src))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_warehouse_has_no_python_udf_or_cartesian_product(spark, src):
    wh = W.build_warehouse(spark, src, materialize=False)
    for name, df in wh.tables().items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_keys_use_no_single_partition_window_over_rows(spark, src, monkeypatch):
    monkeypatch.setattr("starforge.operators.keys.DEFAULT_ROWS_PER_RANGE", 100)
    plan = _plan(W.build_fact_rental(src, materialize=False))
    # Only tables of less than a range, such as small dimensions, are numbered by one task.
    numbered = [line for line in plan.splitlines()
                if "Window [row_number()" in line and "rental_id" in line]
    assert numbered and all("_range" in line for line in numbered)


def test_filters_reach_the_scan(spark, src):
    from pyspark.sql import functions as F
    df = src["payment"].where(F.col("amount") < 0).select("payment_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(amount), LessThan(amount" in plan
    assert "ReadSchema: struct<payment_id:bigint,amount:decimal(5,2)>" in plan


def test_hot_customer_is_split_when_dimensions_cannot_be_broadcast(spark, data_root):
    """With broadcasts off (dimensions too large), AQE splits the partitions of
    the walk-in customer and the big stores in the fact's key lookups."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        src = read_extracts(spark, f"{data_root}/sf0.1")
        rows = W.rental_rows(src, W.build_dimensions(src))
        rows.collect()
        plan = _plan(rows)
        assert "SortMergeJoin(skew=true) [customer_id" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_payments_link_to_stored_rentals_without_moving_them(spark, src, scratch):
    from pyspark.sql import functions as F

    from starforge.operators.joins import lookup_optional
    from starforge.sources import catalog
    namespace = f"links_{scratch.rsplit('/', 1)[1][:12]}"
    catalog.create_warehouse(spark, namespace, f"{scratch}/tables")
    rentals = W.build_fact_rental(src)
    catalog.append_table(rentals, f"{namespace}.fact_rental")
    stored = spark.table(f"{namespace}.fact_rental")
    assert len(stored.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(stored.collect(), key=repr) == sorted(rentals.collect(), key=repr)

    payments = W.distinct_payments(src).select("payment_id", "rental_id")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def link(fact):
            return lookup_optional(payments, fact, "rental_id", "rental_id", "rental_key",
                                   "rental_key")
        shuffles = _plan(link(stored)).split("SortMergeJoin")[1].count("Exchange hashpartitioning(")
        before = _plan(payments.where(F.col("rental_id") > 0)).count("Exchange hashpartitioning(")
        assert shuffles == before + 1  # the payments by rental_id
        assert sorted(link(stored).collect(), key=repr) == sorted(link(rentals).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_larger_shuffles_get_more_tasks(spark):
    """A task gets about 8 MB of a shuffle, however few partitions the session starts with."""
    from pyspark.sql import functions as F
    rows = spark.range(6_000_000).select(F.xxhash64("id").alias("id"), F.xxhash64("id", "id").alias("x"))
    tasks = rows.groupBy("id").agg(F.max("x")).rdd.getNumPartitions()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_facts_shuffle_date_keys_instead_of_timestamps(src):
    plan = _plan(W.rental_rows(src, W.build_dimensions(src)))
    assert "max_by(rental_date_key" in plan and "max_by(rental_date#" not in plan


def test_larger_files_get_more_tasks(spark, scratch):
    """A task reads about 8 MB, so that it needn't hold tens of millions of stored ids at once."""
    spark.range(3_000_000).select(F.xxhash64("id").alias("id")).repartition(4).write.parquet(scratch)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the files were large for the cluster
    try:
        assert spark.read.parquet(scratch).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_versions_are_shuffled_before_they_are_aggregated(src):
    plan = _plan(W.current_rentals(src))
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning(rental_id")


def test_payments_are_linked_and_made_distinct_in_one_shuffle(src):
    plan = _plan(W.payment_rows(src, W.build_dimensions(src), W.rental_rows(src, W.build_dimensions(src)).withColumn(
        "rental_key", F.col("rental_id"))))
    assert "hashpartitioning(payment_id" not in plan
