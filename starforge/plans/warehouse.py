"""Builders of the rental star warehouse: five dimensions and two facts.

Each builder takes the typed extracts (``dict`` name -> DataFrame, see
``starforge.sources.extracts.read_extracts``) and returns a lazy DataFrame with
the warehouse table's columns in order. Dimensions come first, then the rental
fact, then the payment fact, which links to the rental fact's keys.

``strict=True`` (the default) fails the job where a required value is missing
(geography of a customer or store, a required id or date); ``strict=False``
lets the NULL through so the constraint checks can report it instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators.joins import (bridge_join, enrich_fact, flatten_snowflake, geography,
                                       lookup_optional, lookup_surrogate)
from starforge.operators import stage
from starforge.operators.id_sets import IdSet, KeyLookup
from starforge.operators.keys import dense_keys
from starforge.operators.versions import current_versions
from starforge.sources.schemas import WAREHOUSE

CALENDAR_START = "2005-01-01"
CALENDAR_END = "2026-12-31"
FALLBACK_KEY = 1

Extracts = dict[str, DataFrame]


def _required_text(c: str, what: str, strict: bool) -> Column:
    if not strict:
        return F.col(c)
    return F.coalesce(F.col(c), F.raise_error(F.lit(f"missing {what}")).cast("string"))


def typed(df: DataFrame, table: str) -> DataFrame:
    spec = WAREHOUSE[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def current_renters(src: Extracts) -> DataFrame:
    """Latest version of each customer in the renter change extract."""
    return current_versions(src["renter"], "customer_id")


def current_rentals(src: Extracts) -> DataFrame:
    """Latest version of each rental in the rental change extract."""
    return current_versions(src["rental"], "rental_id")


def distinct_payments(src: Extracts) -> DataFrame:
    """Payments with exact repeats removed (rows equal in payment_id are copies)."""
    return src["payment"].dropDuplicates(["payment_id"])


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START,
                   end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by YYYYMMDD."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                             F.expr("INTERVAL 1 DAY"))).alias("d"))
    return typed(days.select(
        C.date_key_nullable("d").alias("date_key"), C.calendar_date("d").alias("full_date"),
        C.day_name("d").alias("day_of_week"), C.day_of_month("d").alias("day_of_month"),
        C.month_number("d").alias("month_number"), C.month_name("d").alias("month_name"),
        C.quarter("d").alias("quarter"), C.year("d").alias("year")), "dim_date")


def _geo_columns(strict: bool, what: str) -> list[Column]:
    return [_required_text("address", f"address of {what}", strict).alias("address"),
            C.fill_text("district").alias("district"),
            _required_text("city", f"city of {what}", strict).alias("city"),
            _required_text("country", f"country of {what}", strict).alias("country")]


def customer_rows(src: Extracts, strict: bool = True) -> DataFrame:
    """Current customers flattened with their geography, unkeyed."""
    geo = geography(src["address"], src["city"], src["country"])
    return flatten_snowflake(current_renters(src), "address_id", geo).select(
        F.col("customer_id"), "first_name", "last_name",
        C.fill_text("email").alias("email"),
        C.decode_status("active").alias("active_status"), *_geo_columns(strict, "customer"))


def build_dim_customer(src: Extracts, strict: bool = True) -> DataFrame:
    """Customer dimension keyed 1..n by customer_id."""
    return typed(dense_keys(customer_rows(src, strict), "customer_key", ["customer_id"],
                             stats_from=src["renter"].select("customer_id")), "dim_customer")


def film_rows(src: Extracts, primary_only: bool = False) -> DataFrame:
    """Films with language and category, at film x category grain (or one row
    per film with its lowest category id when ``primary_only``), unkeyed."""
    film = src["film"].select("film_id", "title", "description", "release_year",
                              "language_name", "rental_duration", "rental_rate", "length",
                              "replacement_cost", "rating")
    category = src["category"].select("category_id", F.col("name").alias("category_label"))
    rows = bridge_join(film, src["film_category"], category, "film_id", "category_id",
                       keep_lowest=primary_only)
    return rows.select(
        "film_id", "category_id", "title", C.fill_text("description").alias("description"),
        C.fill_number("release_year").alias("release_year"),
        C.strip_text("language_name").alias("language"), "rental_duration", "rental_rate",
        C.fill_number("length").alias("length"), "replacement_cost",
        C.fill_text("rating", "G").alias("rating"),
        C.fill_text("category_label", "Unknown").alias("category_name"))


def build_dim_film(src: Extracts, primary_only: bool = False) -> DataFrame:
    """Film dimension keyed 1..n by film_id, then category_id."""
    return typed(dense_keys(film_rows(src, primary_only), "film_key",
                             ["film_id", "category_id"],
                             stats_from=src["film"].select("film_id")), "dim_film")


def store_rows(src: Extracts, strict: bool = True) -> DataFrame:
    """Stores with manager name and the store's own geography, unkeyed."""
    manager = src["staff"].select(F.col("staff_id").alias("_mgr_id"),
                                  F.col("first_name").alias("_mgr_first"),
                                  F.col("last_name").alias("_mgr_last"))
    store = src["store"].select("store_id", "manager_staff_id", "address_id")
    # Few addresses are a store's, so the others needn't move.
    own = src["address"].join(store.select("address_id"), "address_id", "left_semi")
    geo = geography(own, src["city"], src["country"])
    with_mgr = store.join(manager, store["manager_staff_id"] == manager["_mgr_id"], "left")
    return flatten_snowflake(with_mgr, "address_id", geo).select(
        "store_id",
        C.fill_text(C.concat_name("_mgr_first", "_mgr_last"), "Unknown").alias("manager_name"),
        *_geo_columns(strict, "store"))


def build_dim_store(src: Extracts, strict: bool = True) -> DataFrame:
    """Store dimension keyed 1..n by store_id."""
    return typed(dense_keys(store_rows(src, strict), "store_key", ["store_id"],
                             stats_from=src["store"].select("store_id")), "dim_store")


def staff_rows(src: Extracts) -> DataFrame:
    """Staff with email default and decoded status, unkeyed."""
    return src["staff"].select("staff_id", "first_name", "last_name",
                               C.fill_text("email").alias("email"), "store_id",
                               C.decode_status("active").alias("active_status"))


def build_dim_staff(src: Extracts) -> DataFrame:
    """Staff dimension keyed 1..n by staff_id."""
    return typed(dense_keys(staff_rows(src), "staff_key", ["staff_id"],
                             stats_from=src["staff"].select("staff_id")), "dim_staff")


@dataclass
class Dimensions:
    """The four keyed dimensions the facts look keys up in.

    With ``customer_keys``, made from stored customers, facts aren't shuffled for their customers.
    """

    customer: DataFrame
    film: DataFrame
    store: DataFrame
    staff: DataFrame
    customer_keys: KeyLookup | None = None

    def add_customer_key(self, fact: DataFrame) -> DataFrame:
        if self.customer_keys is not None:
            return self.customer_keys.add_to(fact, FALLBACK_KEY)
        return lookup_surrogate(fact, self.customer, "customer_id", "customer_id", "customer_key",
                                "customer_key", FALLBACK_KEY)


def build_dimensions(src: Extracts, strict: bool = True, materialize: bool = False) -> Dimensions:
    """The four keyed dimensions. ``materialize`` checkpoints each one, so the
    six key lookups of the facts read it instead of rebuilding it."""
    dims = [build_dim_customer(src, strict), build_dim_film(src),
            build_dim_store(src, strict), build_dim_staff(src)]
    if materialize:
        dims = [stage.materialize(d, "dimension") for d in dims]
    return Dimensions(*dims)


def _id(c: str, strict: bool) -> Column:
    return C.cast_key_strict(c, c) if strict else C.cast_key_nullable(c)


def _date(strict: bool, what: str) -> Column:
    key = F.col(f"{what}_key")
    missing = F.raise_error(F.lit(f"required {what} is NULL")).cast("int")
    return F.coalesce(key, missing).alias(f"{what}_key") if strict else key


def rental_rows(src: Extracts, dims: Dimensions, strict: bool = True,
                rentals: DataFrame | None = None, only: IdSet | None = None) -> DataFrame:
    """Current rentals with resolved keys and measures, before numbering.

    ``rentals`` gives the rental versions to resolve instead of all, ``only`` the
    rental_ids. Dates become keys and whole days first, as those take far less
    room in the shuffles.

    The copy gives film and store; a film in n categories gives n rows. The
    late flag compares with the allowance carried on the same film row, so an
    unknown copy or film is never late. There are far fewer copies than rentals,
    so films and stores are looked up for the copies, and the rentals move once
    for all three.
    """
    ids = ["rental_id", "inventory_id", "customer_id", "staff_id"]
    versions = rentals if rentals is not None else src["rental"]
    versions = versions.select(
        *ids, C.date_key_nullable("rental_date").alias("rental_date_key"),
        C.date_key_nullable("return_date").alias("return_date_key"),
        C.elapsed_days("rental_date", "return_date").alias("rental_duration_days"), "last_update")
    if only is not None:
        versions = only.rows_in(versions)
    r = current_versions(versions, "rental_id")
    r = r.select(*[_id(c, strict).alias(c) for c in ids], _date(strict, "rental_date"),
                 "return_date_key", "rental_duration_days")
    films = dims.film.select("film_id", "film_key", F.col("rental_duration").alias("_allowed"))
    copies = src["inventory"].select("inventory_id", "film_id", "store_id").join(films, "film_id", "left")
    copies = lookup_optional(copies, dims.store, "store_id", "store_id", "store_key", "store_key")
    x = enrich_fact(r, copies, "inventory_id", ["film_key", "_allowed", "store_key"])
    x = dims.add_customer_key(x)
    x = lookup_surrogate(x, dims.staff, "staff_id", "staff_id", "staff_key", "staff_key",
                         FALLBACK_KEY)
    return x.select(
        "rental_id", "customer_key",
        *[F.coalesce(F.col(c), F.lit(FALLBACK_KEY).cast("long")).alias(c) for c in ("film_key", "store_key")],
        "staff_key", "rental_date_key", "return_date_key", "rental_duration_days",
        C.late_flag("rental_duration_days", "_allowed").alias("is_late_return"))


def build_fact_rental(src: Extracts, dims: Dimensions | None = None, strict: bool = True,
                      materialize: bool = True, rentals: DataFrame | None = None) -> DataFrame:
    """Rental fact keyed 1..n by rental_id, then film_key."""
    dims = dims or build_dimensions(src, strict)
    rows = rental_rows(src, dims, strict, rentals)
    return typed(dense_keys(rows, "rental_key", ["rental_id", "film_key"],
                             materialize=materialize,
                             stats_from=src["rental"].select("rental_id")), "fact_rental")


def payment_rows(src: Extracts, dims: Dimensions, fact_rental: DataFrame,
                 strict: bool = True, only: IdSet | None = None) -> DataFrame:
    """Distinct payments with keys resolved, one row per matching fact_rental row.

    ``only`` gives the payment_ids to resolve instead of all. Copies of a payment
    name the same rental, so the shuffle that links rentals also brings them together.
    """
    p = src["payment"].select(
        "payment_id", "customer_id", "staff_id", "rental_id", "amount",
        C.date_key_nullable("payment_date").alias("payment_date_key"))
    if only is not None:
        p = only.rows_in(p)
    p = p.repartition("rental_id").dropDuplicates(["payment_id", "rental_id"])
    p = p.select(*[_id(c, strict).alias(c) for c in ("payment_id", "customer_id", "staff_id")],
                 C.cast_key_nullable("rental_id").alias("rental_id"), "amount", _date(strict, "payment_date"))
    x = lookup_optional(p, fact_rental, "rental_id", "rental_id", "rental_key", "rental_key")
    x = dims.add_customer_key(x)
    x = lookup_surrogate(x, dims.staff, "staff_id", "staff_id", "staff_key", "staff_key",
                         FALLBACK_KEY)
    return x.select("payment_id", "customer_key", "staff_key", "rental_key", "payment_date_key", "amount")


def build_fact_payment(src: Extracts, dims: Dimensions | None = None,
                       fact_rental: DataFrame | None = None, strict: bool = True,
                       materialize: bool = True) -> DataFrame:
    """Payment fact keyed 1..n by payment_id, then rental_key."""
    dims = dims or build_dimensions(src, strict)
    if fact_rental is None:
        fact_rental = build_fact_rental(src, dims, strict, materialize)
    rows = payment_rows(src, dims, fact_rental, strict)
    return typed(dense_keys(rows, "payment_key", ["payment_id", "rental_key"],
                             materialize=materialize,
                             stats_from=src["payment"].select("payment_id")), "fact_payment")


@dataclass
class Warehouse:
    """The seven built tables, lazily."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_film: DataFrame
    dim_store: DataFrame
    dim_staff: DataFrame
    fact_rental: DataFrame
    fact_payment: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE}


def build_warehouse(spark: SparkSession, src: Extracts, strict: bool = True,
                    materialize: bool = True, materialize_dimensions: bool = False) -> Warehouse:
    """All seven tables in dependency order: dimensions, rentals, payments.

    ``materialize`` checkpoints each fact's resolved rows before numbering;
    ``materialize_dimensions`` also checkpoints the dimensions, worth it when
    they are large enough that rebuilding them per lookup costs more than one
    write.
    """
    dims = build_dimensions(src, strict, materialize_dimensions)
    rental = build_fact_rental(src, dims, strict, materialize)
    payment = build_fact_payment(src, dims, rental, strict, materialize)
    return Warehouse(build_dim_date(spark), dims.customer, dims.film, dims.store, dims.staff,
                     rental, payment)
