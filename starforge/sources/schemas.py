"""Declared schemas of the operational extracts and of the warehouse tables.

Extract schemas are what a typed read enforces; warehouse specs carry the
column types plus the rules the constraint checks apply: primary key, the
columns that may not be NULL, string length bounds and numeric bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The twelve operational extracts, with the columns the warehouse and reports use.
EXTRACTS: dict[str, T.StructType] = {
    "country": _schema(("country_id", ID), ("country", STR), ("last_update", TS)),
    "category": _schema(("category_id", ID), ("name", STR), ("last_update", TS)),
    "city": _schema(("city_id", ID), ("city", STR), ("country_id", ID), ("last_update", TS)),
    "address": _schema(("address_id", ID), ("address", STR), ("address2", STR),
                       ("district", STR), ("city_id", ID), ("postal_code", STR),
                       ("phone", STR), ("last_update", TS)),
    "renter": _schema(("customer_id", ID), ("store_id", ID), ("first_name", STR),
                      ("last_name", STR), ("email", STR), ("address_id", ID),
                      ("active", INT), ("create_date", TS), ("last_update", TS)),
    "staff": _schema(("staff_id", ID), ("first_name", STR), ("last_name", STR),
                     ("address_id", ID), ("email", STR), ("store_id", ID), ("active", INT),
                     ("username", STR), ("last_update", TS)),
    "store": _schema(("store_id", ID), ("manager_staff_id", ID), ("address_id", ID),
                     ("last_update", TS)),
    "film": _schema(("film_id", ID), ("title", STR), ("description", STR),
                    ("release_year", INT), ("language_name", STR), ("rental_duration", INT),
                    ("rental_rate", T.DecimalType(4, 2)), ("length", INT),
                    ("replacement_cost", T.DecimalType(5, 2)), ("rating", STR),
                    ("special_features", T.ArrayType(STR)), ("last_update", TS)),
    "film_category": _schema(("film_id", ID), ("category_id", ID), ("last_update", TS)),
    "inventory": _schema(("inventory_id", ID), ("film_id", ID), ("store_id", ID),
                         ("last_update", TS)),
    "rental": _schema(("rental_id", ID), ("rental_date", TS), ("inventory_id", ID),
                      ("customer_id", ID), ("return_date", TS), ("staff_id", ID),
                      ("last_update", TS)),
    "payment": _schema(("payment_id", ID), ("customer_id", ID), ("staff_id", ID),
                       ("rental_id", ID), ("amount", T.DecimalType(5, 2)),
                       ("payment_date", TS), ("last_update", TS)),
}

# Columns present in a source but never carried: an opaque geometry value.
IGNORED_COLUMNS = {"address": ("location",)}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, key and the rules the checks enforce."""

    name: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # (column, low, high, allowed extra values); None leaves a side open.
    ranges: tuple[tuple[str, float | None, float | None, tuple], ...] = ()
    abs_max: dict[str, float] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


_NAMES = {"first_name": 45, "last_name": 45, "email": 50}
_GEO = {"address": 50, "district": 20, "city": 50, "country": 50}

WAREHOUSE: dict[str, TableSpec] = {
    "dim_date": TableSpec(
        "dim_date",
        _schema(("date_key", INT), ("full_date", T.DateType()), ("day_of_week", STR),
                ("day_of_month", INT), ("month_number", INT), ("month_name", STR),
                ("quarter", INT), ("year", INT)),
        key="date_key",
        max_length={"day_of_week": 10, "month_name": 15}),
    "dim_customer": TableSpec(
        "dim_customer",
        _schema(("customer_key", ID), ("customer_id", ID), ("first_name", STR),
                ("last_name", STR), ("email", STR), ("active_status", STR),
                ("address", STR), ("district", STR), ("city", STR), ("country", STR)),
        key="customer_key", nullable=("email",),
        max_length={**_NAMES, "active_status": 10, **_GEO}),
    "dim_film": TableSpec(
        "dim_film",
        _schema(("film_key", ID), ("film_id", ID), ("title", STR), ("description", STR),
                ("release_year", INT), ("language", STR), ("rental_duration", INT),
                ("rental_rate", T.DecimalType(4, 2)), ("length", INT),
                ("replacement_cost", T.DecimalType(5, 2)), ("rating", STR),
                ("category_name", STR)),
        key="film_key", nullable=("description", "release_year", "length", "rating"),
        max_length={"title": 128, "language": 20, "rating": 10, "category_name": 25},
        ranges=(("rental_duration", 0, 255, ()), ("length", 0, 65535, ()),
                ("release_year", 1901, 2155, (0,))),
        abs_max={"rental_rate": 99.99, "replacement_cost": 999.99}),
    "dim_store": TableSpec(
        "dim_store",
        _schema(("store_key", ID), ("store_id", ID), ("manager_name", STR), ("address", STR),
                ("district", STR), ("city", STR), ("country", STR)),
        key="store_key", max_length={"manager_name": 90, **_GEO}),
    "dim_staff": TableSpec(
        "dim_staff",
        _schema(("staff_key", ID), ("staff_id", ID), ("first_name", STR), ("last_name", STR),
                ("email", STR), ("store_id", ID), ("active_status", STR)),
        key="staff_key", nullable=("email",),
        max_length={**_NAMES, "active_status": 10}),
    "fact_rental": TableSpec(
        "fact_rental",
        _schema(("rental_key", ID), ("rental_id", ID), ("customer_key", ID), ("film_key", ID),
                ("store_key", ID), ("staff_key", ID), ("rental_date_key", INT),
                ("return_date_key", INT), ("rental_duration_days", INT),
                ("is_late_return", INT)),
        key="rental_key",
        nullable=("return_date_key", "rental_duration_days", "is_late_return")),
    "fact_payment": TableSpec(
        "fact_payment",
        _schema(("payment_key", ID), ("payment_id", ID), ("customer_key", ID),
                ("staff_key", ID), ("rental_key", ID), ("payment_date_key", INT),
                ("amount", T.DecimalType(5, 2))),
        key="payment_key", nullable=("rental_key",),
        abs_max={"amount": 999.99}),
}

# Build and publish order: dimensions, then rentals, then payments.
WAREHOUSE_ORDER = ("dim_date", "dim_customer", "dim_film", "dim_store", "dim_staff",
                   "fact_rental", "fact_payment")

# Declared foreign keys: (fact, column, dimension, dimension key).
FOREIGN_KEYS = (
    ("fact_rental", "customer_key", "dim_customer", "customer_key"),
    ("fact_rental", "film_key", "dim_film", "film_key"),
    ("fact_rental", "store_key", "dim_store", "store_key"),
    ("fact_rental", "staff_key", "dim_staff", "staff_key"),
    ("fact_rental", "rental_date_key", "dim_date", "date_key"),
    ("fact_payment", "customer_key", "dim_customer", "customer_key"),
    ("fact_payment", "staff_key", "dim_staff", "staff_key"),
    ("fact_payment", "payment_date_key", "dim_date", "date_key"),
)
