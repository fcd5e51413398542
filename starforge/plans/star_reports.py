"""Reports read from the built star: they join facts to dimensions by surrogate key.

These answer the warehouse's questions the way the star stores them: a rental of
a film in two categories is two fact rows, and its payments are two payment
rows, so category totals and revenue by customer country show the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.warehouse import Dimensions, Extracts, build_dim_date


def _calendar(spark: SparkSession) -> DataFrame:
    # The calendar's size is fixed by its bounds (8,035 days), never by the data,
    # so broadcasting it is safe at any scale.
    return F.broadcast(build_dim_date(spark))


def monthly_revenue_by_country(spark: SparkSession, fact_payment: DataFrame,
                               dim_customer: DataFrame) -> DataFrame:
    """Payment revenue per calendar month and customer country.

    ``fact_payment`` is the payment fact or its resolved rows before numbering
    (the report uses no surrogate key of its own, only the fan-out rows).
    """
    d = _calendar(spark).select("date_key", "year", "month_number")
    c = dim_customer.select("customer_key", "country")
    f = fact_payment.select("customer_key", "payment_date_key", "amount")
    # Aggregate to (date, customer) first: the partial aggregate shrinks the fact
    # before it meets the customer dimension, and a hot customer collapses to
    # one row per day before any shuffle.
    daily = (f.groupBy("payment_date_key", "customer_key")
             .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    joined = (daily.join(d, daily["payment_date_key"] == d["date_key"])
              .join(c, "customer_key"))
    return (joined.groupBy("year", "month_number", "country")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"),
                 F.sum("n").cast("long").alias("payments")))


def rentals_by_film_category(spark: SparkSession, fact_rental: DataFrame,
                             dim_film: DataFrame) -> DataFrame:
    """Rental fact rows and distinct rentals per film category and month
    (``fact_rental`` may be the fact or its rows before numbering)."""
    d = _calendar(spark).select("date_key", "year", "month_number")
    film = dim_film.select("film_key", "category_name")
    r = fact_rental.select("rental_id", "film_key", "rental_date_key")
    joined = r.join(film, "film_key").join(d, r["rental_date_key"] == d["date_key"])
    # Distinct rentals per group: dedupe (group, rental_id) with one partial
    # aggregate, then count rows and distinct ids in a second, small pass.
    per_rental = (joined.groupBy("category_name", "year", "month_number", "rental_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_rental.groupBy("category_name", "year", "month_number")
            .agg(F.sum("n").cast("long").alias("rentals"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rentals")))


def rental_star_wide(spark: SparkSession, fact_rental: DataFrame, dims: Dimensions) -> DataFrame:
    """The rental fact with the attributes of every dimension it points to."""
    r = fact_rental
    c = dims.customer.select("customer_key", "country")
    f = dims.film.select("film_key", "title", "category_name")
    s = dims.store.select("store_key", "store_id")
    st = dims.staff.select("staff_key", F.col("active_status").alias("staff_status"))
    d = _calendar(spark).select(F.col("date_key").alias("rental_date_key"),
                                F.col("full_date").alias("rental_day"))
    wide = (r.join(c, "customer_key", "left").join(f, "film_key", "left")
            .join(s, "store_key", "left").join(st, "staff_key", "left")
            .join(d, "rental_date_key", "left"))
    return wide.select("rental_key", "rental_id", "country", "title", "category_name",
                       "store_id", "staff_status", "rental_day", "rental_duration_days",
                       "is_late_return")


def revenue_fanout_audit(spark: SparkSession, src: Extracts, fact_payment: DataFrame) -> DataFrame:
    """Source payment totals against the payment fact (or its rows before
    numbering), per year of payment."""
    from starforge.plans.warehouse import distinct_payments
    s = (distinct_payments(src).groupBy(F.year("payment_date").alias("year"))
         .agg(F.count(F.lit(1)).alias("source_payments"),
              F.sum("amount").alias("source_amount")))
    f = (fact_payment.groupBy((F.col("payment_date_key") / 10000).cast("int").alias("year"))
         .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("amount").alias("fact_amount")))
    out = s.join(f, "year")
    return out.select(
        F.col("year").cast("int"), F.col("source_payments").cast("long"),
        F.col("source_amount").cast("decimal(18,2)"), F.col("fact_rows").cast("long"),
        F.col("fact_amount").cast("decimal(18,2)"),
        (F.col("fact_amount") - F.col("source_amount")).cast("decimal(18,2)")
        .alias("extra_amount"))


def dimension_key_map(dims: Dimensions, fact_rental: DataFrame) -> DataFrame:
    """(table, surrogate key, business id) for the keyed dimensions and rentals."""
    parts = [("dim_customer", dims.customer, "customer_key", "customer_id"),
             ("dim_film", dims.film, "film_key", "film_id"),
             ("dim_store", dims.store, "store_key", "store_id"),
             ("dim_staff", dims.staff, "staff_key", "staff_id"),
             ("fact_rental", fact_rental, "rental_key", "rental_id")]
    frames = [df.select(F.lit(t).alias("table_name"),
                        F.col(k).cast("long").alias("surrogate_key"),
                        F.col(i).cast("long").alias("business_id"))
              for t, df, k, i in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
