"""Operators on small inputs built here, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators import id_sets
from starforge.operators.keys import dense_keys, global_rank, id_ranges, range_cuts
from starforge.operators.versions import current_versions


def test_dense_keys_are_one_to_n_whatever_the_partitioning(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 10_000_000), 3000) + [5, 6, 7]
    rows = [(i, c) for i in ids for c in range(1 + i % 3)]
    df = spark.createDataFrame(rows, "id long, cat long")
    expected = {(i, c): n + 1 for n, (i, c) in enumerate(sorted(rows))}
    for parts in (1, 7):
        keyed = dense_keys(df.repartition(parts), "k", ["id", "cat"], rows_per_range=256)
        got = {(r["id"], r["cat"]): r["k"] for r in keyed.collect()}
        assert got == expected


def test_one_huge_id_leaves_the_ranges_balanced(spark):
    ids = [None, *range(1, 4000), 1 << 62]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    cuts = range_cuts(df, "id", 256)
    sizes = [r["count"] for r in id_ranges(df, "id", cuts).groupBy("_range").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * len(ids) / 16
    keyed = dense_keys(df, "k", ["id"], rows_per_range=256)
    assert {r["id"]: r["k"] for r in keyed.collect()} == {i: n for n, i in enumerate(ids, 1)}


def test_global_rank_with_heavy_ties(spark):
    rows = [(i, i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    ranked = global_rank(df, "r", [F.asc("v"), F.asc("id")])
    got = {r["id"]: r["r"] for r in ranked.collect()}
    expected = {i: n + 1 for n, (_, i) in enumerate(sorted((v, i) for i, v in rows))}
    assert got == expected


def test_current_versions_keeps_latest_and_counts(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, "a", t), (1, "b", t + dt.timedelta(days=1)), (1, "b", t + dt.timedelta(days=1)),
            (2, "c", t)]
    df = spark.createDataFrame(rows, "id long, v string, last_update timestamp_ntz")
    got = sorted(tuple(r) for r in current_versions(df, "id", count_as="n").collect())
    assert got == [(1, "b", t + dt.timedelta(days=1), 2), (2, "c", t, 1)]


@pytest.mark.parametrize("start,end,days", [
    ("2005-05-24 23:00:00", "2005-05-25 01:00:00", 0),
    ("2005-05-24 10:00:00", "2005-05-24 09:00:00", -1),
    ("2005-05-24 10:00:00", "2005-05-28 09:59:59", 3),
    ("2005-05-24 10:00:00", "2005-05-28 10:00:00", 4),
    ("2005-05-24 10:00:00.000001", "2005-05-24 10:00:00", -1),
])
def test_elapsed_days_floors(spark, start, end, days):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(C.elapsed_days("s", "e")).first()[0] == days


def test_strip_text_removes_all_python_whitespace(spark):
    padded = C.UNICODE_WHITESPACE + "Eng lish" + C.UNICODE_WHITESPACE
    df = spark.createDataFrame([(padded,)], "s string")
    assert df.select(C.strip_text("s")).first()[0] == "Eng lish"
    assert padded.strip() == "Eng lish"


def test_decode_status_and_concat_name(spark):
    df = spark.createDataFrame([(1, "A", "B"), (2, "A", None), (None, None, "B")],
                               "a int, f string, l string")
    got = [tuple(r) for r in df.select(C.decode_status("a"), C.concat_name("f", "l")).collect()]
    assert got == [("Active", "A B"), ("Inactive", None), ("Inactive", None)]


def test_required_date_key_fails_on_null(spark):
    df = spark.createDataFrame([(None,)], "d timestamp_ntz")
    with pytest.raises(Exception, match="required"):
        df.select(C.date_key("d")).collect()


def test_normalise_text_ignores_case_padding_and_accent_form(spark):
    # "Zoë" in decomposed form, padded with a tab and upper case.
    df = spark.createDataFrame([("\tZOË ",), ("zoë",)], "s string")
    a, b = [r[0] for r in df.select(C.normalise_text("s")).collect()]
    assert a == b == "zoë"


def test_rental_gaps_match_a_per_customer_window(spark, data_root):
    from starforge.plans.reports import customer_rental_gaps
    from starforge.plans.warehouse import current_rentals
    from starforge.sources.extracts import read_extracts
    src = read_extracts(spark, f"{data_root}/sf0.001")
    got = customer_rental_gaps(src, bucket_hours=1)
    w = Window.partitionBy("customer_id").orderBy("rental_date", "rental_id")
    r = current_rentals(src)
    brute = (r.select("customer_id", "rental_id", F.lag("rental_id").over(w).alias("p"),
                      C.elapsed_days(F.lag("rental_date").over(w), F.col("rental_date"))
                      .alias("g"))
             .where(F.col("p").isNotNull()))
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in brute.collect())


def test_pairs_within_splits_big_groups_and_keeps_every_pair_once(spark):
    from itertools import combinations

    from starforge.operators.pairs import pairs_within
    rows = [(1, i) for i in range(300)] + [(2, i) for i in (5, 9, 9, 11)] + [(3, 7)]
    df = spark.createDataFrame(rows, "g long, item long")
    got = sorted(tuple(r) for r in pairs_within(df, ["g"], "item", chunk=64).collect())
    expected = sorted((g, a, b) for g in (1, 2, 3)
                      for a, b in combinations(sorted({i for gg, i in rows if gg == g}), 2))
    assert got == expected


def test_one_category_per_film_removes_the_fan_out(spark, data_root):
    from starforge.plans import warehouse as W
    from starforge.sources.extracts import read_extracts
    src = read_extracts(spark, f"{data_root}/sf0.001")
    dims = W.build_dimensions(src, strict=False)
    dims = W.Dimensions(dims.customer, W.build_dim_film(src, primary_only=True), dims.store,
                        dims.staff)
    rental = W.build_fact_rental(src, dims, strict=False)
    payment = W.build_fact_payment(src, dims, rental, strict=False)
    assert rental.count() == W.current_rentals(src).count()
    source = W.distinct_payments(src).agg(F.sum("amount"), F.count(F.lit(1))).first()
    fact = payment.agg(F.sum("amount"), F.count(F.lit(1))).first()
    assert tuple(fact) == tuple(source)


@pytest.mark.parametrize("max_words", [1 << 21, 0])
def test_id_sets_split_rows_by_id(spark, monkeypatch, max_words):
    monkeypatch.setattr(id_sets, "MAX_WORDS", max_words)
    ids = [-65, -64, -1, 0, 63, 64, 5_000_000_000, None]
    chosen = id_sets.IdSet(spark.createDataFrame([(i,) for i in ids + [63]], "id long"), "id")
    rows = spark.createDataFrame([(i, str(i)) for i in ids + [-2, 1, 62, 65, 63]], "id long, x string")
    assert sorted(r.x for r in chosen.rows_in(rows).collect()) == sorted(map(str, ids[:-1] + [63]))
    assert sorted(r.x for r in chosen.rows_outside(rows).collect()) == sorted(map(str, [None, -2, 1, 62, 65]))


def test_key_lookup_gives_each_id_its_key_without_moving_rows(spark):
    keys = {i: n for n, i in enumerate([*range(5, 300, 3), 63, 10**12], 2)}  # 63 has a key out of order
    table = spark.createDataFrame([*keys.items(), (None, 999)], "id long, k long")
    ids = [None, -1, *range(310), 10**12, 10**12 + 1]
    facts = spark.createDataFrame([(i,) for i in ids], "id long")
    lookup = id_sets.KeyLookup(table, "id", "k")
    found = lookup.add_to(facts, 1)
    assert lookup.small and "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: r["k"] for r in found.collect()} == {i: keys.get(i, 1) for i in ids}
    # An id with two rows gives two keys, as a join does.
    twice = id_sets.KeyLookup(table.unionByName(spark.createDataFrame([(8, 7)], table.schema)), "id", "k")
    assert sorted(r["k"] for r in twice.add_to(facts.where("id = 8"), 1).collect()) == [3, 7]
