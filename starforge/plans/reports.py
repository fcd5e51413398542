"""Reports over the operational extracts: customers, rentals, stores and quality.

Every report starts from the same three cleaned views: the current version of
each rental, the current version of each customer, and payments with exact
repeats removed. Aggregations are grouped on business keys with partial
aggregation, so the walk-in customer that owns a tenth of all rows is reduced
map-side before any shuffle. Windows are only ever partitioned on keys whose
groups are bounded (a store's days, a customer's hours, a category's top ten
after a partial group limit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators.joins import geography, lookup_value
from starforge.operators.keys import global_rank
from starforge.operators.pairs import pairs_within
from starforge.operators.stage import materialize
from starforge.plans.warehouse import (Extracts, current_rentals, current_renters,
                                       distinct_payments)

# Reference moments the reports are defined against.
CHURN_AS_OF = dt.datetime(2026, 12, 20)
RFM_AS_OF = dt.datetime(2026, 12, 31)
OPEN_AS_OF = dt.datetime(2026, 6, 30)
OVERDUE_AS_OF = dt.datetime(2026, 12, 31)

MONEY = "decimal(18,2)"


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _rentals_with_copy(src: Extracts, columns: tuple[str, ...] = ("film_id", "store_id")) -> DataFrame:
    """Current rentals whose copy exists, with the copy's film and store."""
    inv = src["inventory"].select("inventory_id", *columns)
    return current_rentals(src).join(inv, "inventory_id")


def _payment_store(src: Extracts) -> DataFrame:
    """Distinct payments with the store of their rental's current-version copy
    (NULL when the rental or copy is unknown)."""
    rental_store = (current_rentals(src).select("rental_id", "inventory_id")
                    .join(src["inventory"].select("inventory_id", "store_id"), "inventory_id")
                    .select("rental_id", "store_id"))
    return distinct_payments(src).join(rental_store, "rental_id", "left")


# Customers ------------------------------------------------------------------

def customer_lifetime_value(src: Extracts) -> DataFrame:
    """Rentals, payments and amount paid per customer over the whole history."""
    ids = src["renter"].select("customer_id").distinct()
    rentals = (current_rentals(src).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental")))
    pays = (distinct_payments(src).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid")))
    out = ids.join(rentals, "customer_id", "left").join(pays, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        _money(F.coalesce("total_paid", F.lit(0))).alias("total_paid"),
        "first_rental", "last_rental")


def top_films_per_category(src: Extracts, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each category (ties: smaller film_id)."""
    counts = (_rentals_with_copy(src, ("film_id",)).groupBy("film_id")
              .agg(F.count(F.lit(1)).alias("rentals")))
    cats = (src["film_category"].select("film_id", "category_id")
            .join(src["category"].select("category_id", "name"), "category_id", "left"))
    rows = (counts.join(cats, "film_id", "left")
            .select(C.fill_text("name", "Unknown").alias("category_name"), "film_id", "rentals")
            .dropDuplicates(["category_name", "film_id"]))
    # rank <= k over row_number lets Spark keep only k rows per category in each
    # task before the shuffle (a partial group limit), so a big category never
    # lands whole on one task.
    w = Window.partitionBy("category_name").orderBy(F.desc("rentals"), F.asc("film_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category_name", F.col("rank").cast("int"), "film_id",
                         F.col("rentals").cast("long"))


def customer_country(src: Extracts) -> DataFrame:
    """customer_id -> country through the current version's address."""
    geo = geography(src["address"], src["city"], src["country"]).select("address_id", "country")
    return current_renters(src).select("customer_id", "address_id").join(geo, "address_id", "left")


def top_customers_per_country(src: Extracts, k: int = 5) -> DataFrame:
    """The ``k`` highest-paying known customers in each country."""
    paid = (distinct_payments(src).groupBy("customer_id")
            .agg(F.sum("amount").alias("total_paid")))
    rows = paid.join(customer_country(src).select("customer_id", "country"), "customer_id")
    w = Window.partitionBy("country").orderBy(F.desc("total_paid"), F.asc("customer_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int"), "customer_id",
                         _money(F.col("total_paid")).alias("total_paid"))


def monthly_active_customers(src: Extracts) -> DataFrame:
    """Distinct renting customers and rentals per month of rental_date."""
    r = current_rentals(src)
    per_customer = (r.groupBy(F.year("rental_date").alias("year"),
                              F.month("rental_date").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_customer.groupBy("year", "month")
            .agg(F.count(F.lit(1)).cast("long").alias("active_customers"),
                 F.sum("n").cast("long").alias("rentals"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "active_customers",
                    "rentals"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(src: Extracts) -> DataFrame:
    """Customers active per month since the month of their first rental."""
    months = (current_rentals(src)
              .select("customer_id", F.trunc("rental_date", "month").alias("month"))
              .distinct())
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohort, "customer_id")
              .select("cohort_month",
                      (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
                      .cast("int").alias("months_since"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("customers")))
    out = active.join(sizes, "cohort_month")
    return out.select(F.col("cohort_month").cast("date"), "months_since",
                      F.col("customers").cast("long"), F.col("cohort_size").cast("long"),
                      (F.col("customers") / F.col("cohort_size")).cast("double")
                      .alias("retention"))


def customer_rental_gaps(src: Extracts, bucket_hours: int = 1) -> DataFrame:
    """Days between each customer's consecutive rentals (by date, then id).

    A window per customer would put the walk-in account's whole history on one
    task. Rentals are instead cut into (customer, time bucket) groups: inside a
    bucket the predecessor is a plain ``lag``; the first rental of a bucket takes
    the last rental of the customer's previous non-empty bucket, found with a
    window over the small table of one row per (customer, bucket).
    """
    r = current_rentals(src).select("customer_id", "rental_id", "rental_date")
    seconds = bucket_hours * 3600
    r = r.withColumn("_b", F.floor(F.unix_micros(F.col("rental_date").cast("timestamp"))
                                   / F.lit(seconds * 1_000_000)).cast("long"))
    inner = Window.partitionBy("customer_id", "_b").orderBy("rental_date", "rental_id")
    r = (r.withColumn("_prev_id", F.lag("rental_id").over(inner))
         .withColumn("_prev_date", F.lag("rental_date").over(inner)))
    last = (r.groupBy("customer_id", "_b")
            .agg(F.max(F.struct("rental_date", "rental_id")).alias("_last")))
    across = Window.partitionBy("customer_id").orderBy("_b")
    carry = last.select("customer_id", "_b", F.lag("_last").over(across).alias("_carry"))
    firsts = (r.where(F.col("_prev_id").isNull())
              .join(carry, ["customer_id", "_b"])
              .where(F.col("_carry").isNotNull())
              .select("customer_id", "rental_id", F.col("_carry.rental_id").alias("_prev_id"),
                      "rental_date", F.col("_carry.rental_date").alias("_prev_date")))
    rest = r.where(F.col("_prev_id").isNotNull()).select(
        "customer_id", "rental_id", "_prev_id", "rental_date", "_prev_date")
    both = rest.unionByName(firsts)
    return both.select("customer_id", "rental_id",
                       F.col("_prev_id").alias("previous_rental_id"),
                       C.elapsed_days("_prev_date", "rental_date").alias("gap_days"))


def customer_churn_flags(src: Extracts, as_of: dt.datetime = CHURN_AS_OF,
                         quiet_days: int = 90) -> DataFrame:
    """Customers whose latest rental is more than ``quiet_days`` before ``as_of``."""
    ids = src["renter"].select("customer_id").distinct()
    last = current_rentals(src).groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"))
    days = C.elapsed_days(F.col("last_rental"), _ts(as_of))
    out = ids.join(last, "customer_id", "left")
    return out.select("customer_id", "last_rental", days.alias("days_since"),
                      (F.col("last_rental").isNull() | (days > quiet_days)).alias("churned"))


def _ntile(rank: Column, n: Column, groups: int) -> Column:
    """The ntile(groups) bucket of a 1-based rank among n rows."""
    q = F.floor(n / groups)
    rem = n - q * groups
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((rank - big - 1) / q) + 1).cast("int")


def customer_rfm_scores(src: Extracts, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles of paying customers.

    Quintiles need each customer's global rank; ``global_rank`` gets it from a
    range-partitioned sort plus per-partition offsets, not a one-task window.
    """
    base = (distinct_payments(src).groupBy("customer_id")
            .agg(F.max("payment_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("amount").alias("monetary"))
            .select("customer_id",
                    C.elapsed_days(F.col("_last"), _ts(as_of)).alias("recency_days"),
                    F.col("frequency").cast("long"), _money(F.col("monetary")).alias("monetary")))
    base = materialize(base)
    n = F.lit(base.count())
    r = global_rank(base.select("customer_id", "recency_days"), "_r",
                    [F.desc("recency_days"), F.asc("customer_id")])
    f = global_rank(base.select("customer_id", "frequency"), "_f",
                    [F.asc("frequency"), F.asc("customer_id")])
    m = global_rank(base.select("customer_id", "monetary"), "_m",
                    [F.asc("monetary"), F.asc("customer_id")])
    out = (base.join(r.select("customer_id", "_r"), "customer_id")
           .join(f.select("customer_id", "_f"), "customer_id")
           .join(m.select("customer_id", "_m"), "customer_id"))
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      _ntile(F.col("_r"), n, 5).alias("r_score"),
                      _ntile(F.col("_f"), n, 5).alias("f_score"),
                      _ntile(F.col("_m"), n, 5).alias("m_score"))


def customer_first_last_rental(src: Extracts) -> DataFrame:
    """Each customer's first and latest rental and film (known copies only)."""
    r = _rentals_with_copy(src, ("film_id",))
    agg = r.groupBy("customer_id").agg(
        F.min(F.struct("rental_date", "rental_id", "film_id")).alias("_first"),
        F.max(F.struct("rental_date", "rental_id", "film_id")).alias("_last"))
    return agg.select("customer_id", F.col("_first.rental_id").alias("first_rental_id"),
                      F.col("_first.film_id").alias("first_film_id"),
                      F.col("_last.rental_id").alias("last_rental_id"),
                      F.col("_last.film_id").alias("last_film_id"))


# Columns of ``identity_keys`` that one person's accounts share, and where they count.
SAME_PERSON = {"email": (["em"], "em != ''"),
               "name_address": (["fn", "ln", "address_id"], "fn IS NOT NULL AND ln IS NOT NULL")}


def identity_keys(src: Extracts) -> DataFrame:
    """Normalised names and email of all current customers, stored."""
    return materialize(current_renters(src).select(
        "customer_id", "address_id", C.normalise_text("first_name").alias("fn"),
        C.normalise_text("last_name").alias("ln"), C.normalise_text("email").alias("em")))


def possible_duplicate_customers(src: Extracts) -> DataFrame:
    """Pairs of customer ids with the same normalised email, or the same
    normalised names at the same address. Only customers sharing a normalised
    key are ever paired, and a key shared by very many ids is split across
    tasks (``pairs_within``)."""
    r = identity_keys(src)

    def pairs(reason: str) -> DataFrame:
        keys, cond = SAME_PERSON[reason]
        found = pairs_within(r.where(cond), keys, "customer_id", left="customer_id_a",
                             right="customer_id_b")
        return found.select("customer_id_a", "customer_id_b", F.lit(reason).alias("reason"))

    both = pairs("email").unionByName(pairs("name_address"))
    # "email" wins when both rules match: it sorts first.
    return (both.groupBy("customer_id_a", "customer_id_b")
            .agg(F.min("reason").alias("reason")))


# Change extracts --------------------------------------------------------------

def rental_current_state(src: Extracts) -> DataFrame:
    from starforge.operators.versions import current_versions
    cur = current_versions(src["rental"], "rental_id", count_as="versions")
    return cur.select("rental_id", "rental_date", "inventory_id", "customer_id", "return_date",
                      "staff_id", "last_update", F.col("return_date").isNull().alias("is_open"),
                      "versions")


def renter_current_state(src: Extracts) -> DataFrame:
    return current_renters(src).select("customer_id", "store_id", "first_name", "last_name",
                                       "email", "address_id", "active", "create_date",
                                       "last_update")


def _lag_bucket(days: Column) -> Column:
    return (F.when(days < 0, "negative").when(days == 0, "0").when(days < 10, "1-9")
            .when(days < 100, "10-99").otherwise("100+"))


def late_version_report(src: Extracts) -> DataFrame:
    """Distinct change rows by how long after the business event they were recorded."""
    rental = src["rental"].dropDuplicates()
    payment = src["payment"].dropDuplicates()
    r = rental.select(F.lit("rental").alias("source_table"), C.elapsed_days(
        F.coalesce("return_date", "rental_date"), F.col("last_update")).alias("d"))
    p = payment.select(F.lit("payment").alias("source_table"),
                       C.elapsed_days("payment_date", "last_update").alias("d"))
    both = r.unionByName(p)
    return (both.groupBy("source_table", _lag_bucket(F.col("d")).alias("lag_bucket"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def quarantine_rows(src: Extracts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean rentals, clean payments, quarantined reasons) of the extracts."""
    rentals = current_rentals(src)
    payments = src["payment"].dropDuplicates()
    inv = src["inventory"].select(F.col("inventory_id").alias("_inv"))
    cust = src["renter"].select(F.col("customer_id").alias("_cust")).distinct()
    staff = src["staff"].select(F.col("staff_id").alias("_staff"))
    rental_ids = src["rental"].select(F.col("rental_id").alias("_rid")).distinct()

    def flagged(df: DataFrame, table: str, id_col: str, rules: list[tuple[str, Column]]):
        reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
        return df.select(F.lit(table).alias("source_table"), F.col(id_col).alias("row_id"),
                         F.explode(F.array_compact(reasons)).alias("reason"))

    r = (rentals.join(inv, rentals["inventory_id"] == inv["_inv"], "left")
         .join(cust, rentals["customer_id"] == cust["_cust"], "left")
         .join(staff, rentals["staff_id"] == staff["_staff"], "left"))
    r_rules = [("unknown_inventory", F.col("_inv").isNull()),
               ("unknown_customer", F.col("_cust").isNull()),
               ("unknown_staff", F.col("_staff").isNull()),
               ("return_before_rental", F.col("return_date") < F.col("rental_date"))]
    p = (payments.join(cust, payments["customer_id"] == cust["_cust"], "left")
         .join(staff, payments["staff_id"] == staff["_staff"], "left")
         .join(rental_ids, payments["rental_id"] == rental_ids["_rid"], "left"))
    p_rules = [("unknown_customer", F.col("_cust").isNull()),
               ("unknown_staff", F.col("_staff").isNull()),
               ("unknown_rental", F.col("rental_id").isNotNull() & F.col("_rid").isNull()),
               ("non_positive_amount", F.col("amount") <= 0)]
    bad = flagged(r, "rental", "rental_id", r_rules).unionByName(
        flagged(p, "payment", "payment_id", p_rules)).dropDuplicates()

    def clean(df: DataFrame, rules) -> DataFrame:
        ok = F.lit(True)
        for _, cond in rules:
            ok = ok & ~F.coalesce(cond, F.lit(False))
        return df.where(ok)

    clean_r = clean(r, r_rules).select(*rentals.columns)
    clean_p = clean(p, p_rules).select(*payments.columns)
    return clean_r, clean_p, bad


# Stores, staff and copies -----------------------------------------------------

def staff_monthly_payments(src: Extracts) -> DataFrame:
    p = distinct_payments(src)
    return (p.groupBy("staff_id", F.year("payment_date").cast("int").alias("year"),
                      F.month("payment_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("payments"),
                 _money(F.sum("amount")).alias("amount"),
                 F.sum(F.when(F.col("amount") < 0, 1).otherwise(0)).cast("long")
                 .alias("refunds")))


def inventory_utilization(src: Extracts) -> DataFrame:
    r = current_rentals(src)
    days = C.elapsed_days("rental_date", "return_date")
    per_copy = (r.groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("rentals"),
                     F.sum(F.when(days >= 0, days)).alias("days_out"),
                     F.sum(F.when(F.col("return_date").isNull(), 1).otherwise(0))
                     .alias("open_now")))
    inv = src["inventory"].select("inventory_id", "film_id", "store_id")
    out = inv.join(per_copy, "inventory_id", "left")
    return out.select("inventory_id", "film_id", "store_id",
                      F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                      F.coalesce("days_out", F.lit(0)).cast("long").alias("days_out"),
                      F.coalesce("open_now", F.lit(0)).cast("long").alias("open_now"))


def never_rented(src: Extracts) -> DataFrame:
    used = src["rental"].select("inventory_id").distinct()
    inv = src["inventory"].select("inventory_id", "film_id")
    copies = inv.join(used, "inventory_id", "left_anti").select(
        F.lit("copy").alias("kind"), F.col("inventory_id").alias("id"))
    rented_films = inv.join(used, "inventory_id").select("film_id").distinct()
    films = (src["film"].select("film_id").join(rented_films, "film_id", "left_anti")
             .select(F.lit("film").alias("kind"), F.col("film_id").alias("id")))
    return copies.unionByName(films)


def _store_revenue_days(src: Extracts) -> DataFrame:
    p = _payment_store(src).where(F.col("store_id").isNotNull())
    return (p.groupBy("store_id", F.to_date("payment_date").alias("day"))
            .agg(F.sum("amount").alias("revenue")))


def store_daily_revenue_running(src: Extracts) -> DataFrame:
    """Daily store revenue with a running total per year and a 7-day moving sum.

    Both windows run over one store's days, which the calendar bounds (a few
    thousand rows), however many payments a store takes.
    """
    d = _store_revenue_days(src).withColumn("_n", F.unix_date("day"))
    ytd = Window.partitionBy("store_id", F.year("day")).orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.partitionBy("store_id").orderBy("_n").rangeBetween(-6, 0)
    return d.select("store_id", "day", _money(F.col("revenue")).alias("revenue"),
                    _money(F.sum("revenue").over(ytd)).alias("running_revenue"),
                    _money(F.sum("revenue").over(week)).alias("moving_7d"))


def year_over_year_store_revenue(src: Extracts) -> DataFrame:
    p = _payment_store(src).where(F.col("store_id").isNotNull())
    y = p.groupBy("store_id", F.year("payment_date").cast("int").alias("year")) \
        .agg(F.sum("amount").alias("revenue"))
    prev = y.select("store_id", (F.col("year") + 1).alias("year"),
                    F.col("revenue").alias("previous_revenue"))
    out = y.join(prev, ["store_id", "year"], "left")
    growth = F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0), None) \
        .otherwise(F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    return out.select("store_id", "year", _money(F.col("revenue")).alias("revenue"),
                      _money(F.col("previous_revenue")).alias("previous_revenue"),
                      growth.cast("double").alias("growth"))


def rental_hour_weekday_matrix(src: Extracts) -> DataFrame:
    r = current_rentals(src)
    return (r.groupBy(C.day_name("rental_date").alias("day_of_week"),
                      F.hour("rental_date").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("rentals")))


def unpaid_rentals(src: Extracts) -> DataFrame:
    r = current_rentals(src).where(F.col("return_date").isNotNull())
    paid = src["payment"].select("rental_id").where(F.col("rental_id").isNotNull()).distinct()
    return r.join(paid, "rental_id", "left_anti").select("rental_id", "customer_id",
                                                          "return_date")


def payment_rental_reconciliation(src: Extracts) -> DataFrame:
    r = (_rentals_with_copy(src, ("film_id",))
         .join(src["film"].select("film_id", "rental_rate"), "film_id"))
    paid = distinct_payments(src).groupBy("rental_id").agg(F.sum("amount").alias("_paid"))
    out = r.select("rental_id", "rental_rate").join(paid, "rental_id", "left")
    paid_col = _money(F.coalesce("_paid", F.lit(0)))
    diff = _money(paid_col - F.col("rental_rate"))
    status = (F.when(F.col("_paid").isNull(), "unpaid").when(diff < 0, "under")
              .when(diff == 0, "exact").otherwise("over"))
    return out.select("rental_id", "rental_rate", paid_col.alias("paid"),
                      diff.alias("difference"), status.alias("status"))


def duplicate_delivery_report(src: Extracts) -> DataFrame:
    """Total, distinct and repeated rows and distinct ids of each change extract.

    One grouped pass per extract over all its columns: each group is one
    distinct row, and its size counts the copies.
    """
    frames = []
    for table, first in (("rental", "rental_id"), ("payment", "payment_id"),
                         ("renter", "customer_id")):
        df = src[table]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(copies.agg(
            F.sum("_copies").cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_distinct(first).cast("long").alias("distinct_ids")).select(
            F.lit(table).alias("source_table"), F.coalesce("total_rows", F.lit(0))
            .cast("long").alias("total_rows"), "distinct_rows",
            (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
            .alias("repeated_rows"), "distinct_ids"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def staff_cross_store_activity(src: Extracts) -> DataFrame:
    r = _rentals_with_copy(src, ("store_id",)).withColumnRenamed("store_id", "_copy_store")
    s = src["staff"].select("staff_id", F.col("store_id").alias("_staff_store"))
    j = r.join(s, "staff_id")
    out = (j.groupBy("staff_id")
           .agg(F.count(F.lit(1)).alias("rentals"),
                F.sum(F.when(~F.col("_copy_store").eqNullSafe(F.col("_staff_store")), 1)
                      .otherwise(0)).alias("cross_store")))
    return out.select("staff_id", F.col("rentals").cast("long"), F.col("cross_store").cast("long"),
                      (F.col("cross_store") / F.col("rentals")).cast("double").alias("share"))


def revenue_by_store(src: Extracts) -> DataFrame:
    p = _payment_store(src)
    return (p.groupBy("store_id", F.year("payment_date").cast("int").alias("year"))
            .agg(_money(F.sum("amount")).alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("payments")))


def late_return_rate_by_store(src: Extracts) -> DataFrame:
    # The allowance is looked up by film id without adding rows.
    r = lookup_value(_rentals_with_copy(src).where(F.col("return_date").isNotNull()),
                     src["film"], "film_id", "rental_duration", "rental_duration",
                     order="last_update")
    days = C.elapsed_days("rental_date", "return_date")
    late = F.when(days > F.col("rental_duration"), 1).otherwise(0)
    out = (r.groupBy("store_id", F.year("rental_date").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("returned"), F.sum(late).alias("late")))
    return out.select("store_id", "year", F.col("returned").cast("long"),
                      F.col("late").cast("long"),
                      (F.col("late") / F.col("returned")).cast("double").alias("late_rate"))


def fallback_key_audit(src: Extracts) -> DataFrame:
    """Source rows whose dimension lookup misses and so falls back to key 1."""
    r = current_rentals(src)
    p = distinct_payments(src)
    cust = src["renter"].select(F.col("customer_id").alias("_c")).distinct()
    staff = src["staff"].select(F.col("staff_id").alias("_s"))
    store = src["store"].select(F.col("store_id").alias("_st"))
    inv = src["inventory"].select(F.col("inventory_id").alias("_i"), F.col("store_id")
                                  .alias("_inv_store"))
    rj = (r.join(cust, r["customer_id"] == cust["_c"], "left")
          .join(staff, r["staff_id"] == staff["_s"], "left")
          .join(inv, r["inventory_id"] == inv["_i"], "left")
          .join(store, F.col("_inv_store") == store["_st"], "left"))

    def miss(c: str) -> Column:
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long")

    rc = rj.agg(miss("_c").alias("customer"), miss("_i").alias("film"),
                miss("_st").alias("store"), miss("_s").alias("staff"))
    pj = (p.join(cust, p["customer_id"] == cust["_c"], "left")
          .join(staff, p["staff_id"] == staff["_s"], "left"))
    pc = pj.agg(miss("_c").alias("customer"), miss("_s").alias("staff"))

    def rows(df: DataFrame, table: str, dims: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("fact_table"), F.lit(d).alias("dimension"),
                     F.col(d).alias("fallback_rows")) for d in dims])).alias("s")).select("s.*")

    return rows(rc, "fact_rental", ["customer", "film", "store", "staff"]).unionByName(
        rows(pc, "fact_payment", ["customer", "staff"]))


def open_rentals_as_of(src: Extracts, as_of: dt.datetime = OPEN_AS_OF) -> DataFrame:
    r = current_rentals(src)
    t = _ts(as_of)
    out_now = ((F.col("rental_date") <= t)
               & (F.col("return_date").isNull() | (F.col("return_date") > t))
               & ~F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False)))
    return r.where(out_now).select("rental_id", "customer_id", "inventory_id", "rental_date",
                                   C.elapsed_days(F.col("rental_date"), t).alias("days_out"))


def overdue_rentals_as_of(src: Extracts, as_of: dt.datetime = OVERDUE_AS_OF) -> DataFrame:
    t = _ts(as_of)
    r = (_rentals_with_copy(src, ("film_id",))
         .where(F.col("return_date").isNull() & (F.col("rental_date") <= t))
         .join(src["film"].select("film_id", "rental_duration"), "film_id"))
    days = C.elapsed_days(F.col("rental_date"), t)
    return (r.where(days > F.col("rental_duration"))
            .select("rental_id", "customer_id", "film_id", days.alias("days_out"),
                    (days - F.col("rental_duration")).cast("int").alias("days_overdue")))


def orphan_reference_report(src: Extracts) -> DataFrame:
    """Rows whose foreign id points to no row, per relation, with NULL counts."""
    rentals = current_rentals(src)
    payments = src["payment"].dropDuplicates()
    renters = current_renters(src)
    relations = [
        ("rental.inventory_id", rentals, "inventory_id", src["inventory"], "inventory_id"),
        ("rental.customer_id", rentals, "customer_id", src["renter"], "customer_id"),
        ("rental.staff_id", rentals, "staff_id", src["staff"], "staff_id"),
        ("payment.customer_id", payments, "customer_id", src["renter"], "customer_id"),
        ("payment.staff_id", payments, "staff_id", src["staff"], "staff_id"),
        ("payment.rental_id", payments, "rental_id", src["rental"], "rental_id"),
        ("store.manager_staff_id", src["store"], "manager_staff_id", src["staff"], "staff_id"),
        ("film_category.category_id", src["film_category"], "category_id", src["category"],
         "category_id"),
        ("renter.address_id", renters, "address_id", src["address"], "address_id"),
        ("address.city_id", src["address"], "city_id", src["city"], "city_id"),
    ]
    frames = []
    for name, df, col, ref, ref_col in relations:
        # Count per distinct id first, then compare the distinct ids only.
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        keys = ref.select(F.col(ref_col).alias("_k")).distinct()
        j = counts.join(keys, counts[col] == keys["_k"], "left")
        frames.append(j.agg(
            F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col("_k").isNull(), F.col("_n"))),
                       F.lit(0)).cast("long").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("long")
            .alias("null_rows")).select(F.lit(name).alias("relation"), "orphan_rows",
                                        "null_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def revenue_rollup(src: Extracts) -> DataFrame:
    """Revenue by country > store > year > quarter with every rollup level."""
    geo = geography(src["address"], src["city"], src["country"]).select("address_id", "country")
    store_country = src["store"].select("store_id", "address_id").join(geo, "address_id", "left")
    p = (_payment_store(src).where(F.col("store_id").isNotNull())
         .join(store_country.select("store_id", "country"), "store_id", "left"))
    p = p.select("country", "store_id", F.year("payment_date").cast("int").alias("year"),
                 F.quarter("payment_date").cast("int").alias("quarter"), "amount")
    return (p.rollup("country", "store_id", "year", "quarter")
            .agg(_money(F.sum("amount")).alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("payments")))
