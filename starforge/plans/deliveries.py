"""A warehouse kept up to date by deliveries of changed customers, rentals and payments.

Each delivery is stored with the warehouse. A new version holds what a full
refresh on all stored deliveries would, but only customers and facts that a
delivery touches are resolved again; all others are copied as they are. Rows keep their surrogate
keys through all versions, and no key is ever given to another row. So a
delivery can also be taken out again, and two versions can be compared, or a
copy brought up to date, by their keys alone.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.id_sets import IdSet
from starforge.operators.keys import dense_keys, keep_keys
from starforge.operators.stage import materialize
from starforge.plans import warehouse as W
from starforge.plans.erasure import without_erased
from starforge.plans.refresh import MissingValues, inspect_extracts, stage_warehouse, verify_version
from starforge.sources.schemas import EXTRACTS, WAREHOUSE, WAREHOUSE_ORDER
from starforge.sources.store import WarehouseStore

DELIVERED = ("renter", "rental", "payment")
FILM_KEYS = "_film_keys"  # dim_film names no category id, so this keeps it
DIMENSION_IDS = {"dim_customer": ["customer_id"], "dim_film": ["film_id", "category_id"],
                 "dim_store": ["store_id"], "dim_staff": ["staff_id"]}


def _ids(column: str, *frames: DataFrame) -> DataFrame:
    """The distinct ids of several frames, stored."""
    return materialize(reduce(DataFrame.unionByName, [f.select(column) for f in frames]).distinct(), "ids")


def _highest(table: DataFrame, key: str) -> int:
    return table.agg(F.max(key)).first()[0] or 0


# Customers and facts ----------------------------------------------------------

def update_customers(old: DataFrame, src: W.Extracts, touched: DataFrame, store: WarehouseStore,
                     top: int) -> DataFrame:
    """``old`` with the customers in ``touched`` resolved again from ``src``, at their addresses."""
    touched = IdSet(touched, "customer_id")
    # Customers without an id are kept for the checks to refuse.
    renter = touched.rows_in(src["renter"]).unionByName(src["renter"].where("customer_id IS NULL"))
    places = IdSet(renter, "address_id")
    rows = W.customer_rows({**src, "renter": renter, "address": places.rows_in(src["address"])}, strict=False)
    keyed = keep_keys(without_erased(rows, store), touched.rows_in(old), "customer_key", ["customer_id"], top)
    return touched.rows_outside(old).unionByName(W.typed(keyed, "dim_customer"))


def update_rentals(fact: DataFrame, src: W.Extracts, dims: W.Dimensions, touched: DataFrame,
                   top: int) -> DataFrame:
    """``fact`` with the rows of the ``touched`` rental_ids resolved again from ``src``.

    A row that was there keeps its key, others get keys after ``top``.
    """
    touched = IdSet(touched, "rental_id")
    rows = W.rental_rows(src, dims, strict=False, only=touched)
    keyed = keep_keys(rows, touched.rows_in(fact), "rental_key", ["rental_id", "film_key"], top)
    return touched.rows_outside(fact).unionByName(W.typed(keyed, "fact_rental"))


def payments_of(payment: DataFrame, rentals: DataFrame) -> DataFrame:
    """Payments that name one of ``rentals``, also if they came before it."""
    return IdSet(rentals, "rental_id").rows_in(payment.select("payment_id", "rental_id"))


def update_payments(fact: DataFrame, src: W.Extracts, dims: W.Dimensions, fact_rental: DataFrame,
                    touched: DataFrame, top: int) -> DataFrame:
    """``fact`` with the rows of the ``touched`` payment_ids linked again to ``fact_rental``."""
    touched = IdSet(touched, "payment_id")
    rows = W.payment_rows(src, dims, fact_rental, strict=False, only=touched)
    keyed = keep_keys(rows, touched.rows_in(fact), "payment_key", ["payment_id", "rental_key"], top)
    return touched.rows_outside(fact).unionByName(W.typed(keyed, "fact_payment"))


# Versions ---------------------------------------------------------------------

class DeliveredWarehouse:
    """The warehouse under ``root``, with the deliveries that it is built from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, WarehouseStore(spark, root)

    def apply(self, reference: W.Extracts, delivery: W.Extracts) -> dict:
        """Publish a version with the rows of ``delivery`` (renter, rental, payment) added.

        ``reference`` holds the other extracts, complete. Rows may be older than
        those already applied. A delivery that is already in changes nothing. The
        first one is a full refresh. Returns the record of the current version.
        """
        name, missing = inspect_extracts({t: delivery[t] for t in DELIVERED})
        if any(missing.values()):
            raise MissingValues(missing)
        last = self.store.published()
        stored = dict(last["deliveries"]) if last else {}
        if name in stored:
            return last
        folder = f"{self.store.root}/deliveries/{name}"
        stored[name] = {t: self.store.write(delivery[t].select(*EXTRACTS[t].names),
                                            f"{folder}/{t}/{uuid.uuid4().hex}") for t in DELIVERED}
        return self._publish(reference, stored, name)

    def withdraw(self, reference: W.Extracts, name: str) -> dict:
        """Publish a version as if the delivery called ``name`` had never come."""
        last = self.store.published()
        if last is None or name not in last["deliveries"]:
            return last
        kept = {n: paths for n, paths in last["deliveries"].items() if n != name}
        return self._publish(reference, kept, name)

    def _rows(self, deliveries: list[dict[str, str]], table: str) -> DataFrame:
        paths = [self.store.replacement(d[table]) for d in deliveries]
        return self.spark.read.schema(EXTRACTS[table]).parquet(*paths)

    def _publish(self, reference: W.Extracts, deliveries: dict[str, dict[str, str]], changed: str) -> dict:
        src = {t: df for t, df in reference.items() if t not in DELIVERED}
        known, missing = inspect_extracts(src)
        if any(missing.values()):
            raise MissingValues(missing)
        last = self.store.published()
        src |= {t: self._rows(list(deliveries.values()), t) for t in DELIVERED}
        version = uuid.uuid4().hex
        if last is None:
            stage_warehouse(self.spark, src, self.store, version)
            films = dense_keys(W.film_rows(src), "film_key", DIMENSION_IDS["dim_film"])
            self._stage_film_keys(version, films)
            top = {}
        else:
            touched = (last["deliveries"] | deliveries)[changed] if known == last["reference"] else None
            self._stage_next(version, src, last, touched)
            top = last["top"]
        verify_version(self.spark, self.store, version)
        tables = {t: self.store.read_staged(version, t) for t in WAREHOUSE_ORDER}
        top = {t: max(top.get(t, 0), _highest(df, WAREHOUSE[t].key)) for t, df in tables.items()}
        return self.store.publish(
            version, [*WAREHOUSE_ORDER, FILM_KEYS], "+".join([known, *sorted(deliveries)]),
            deliveries=deliveries, reference=known, top=top)

    def _stage_film_keys(self, version: str, films: DataFrame) -> None:
        self.store.stage(version, FILM_KEYS, films.select("film_key", "film_id", "category_id"))

    def _stage_next(self, version: str, src: W.Extracts, last: dict, touched: dict[str, str] | None) -> None:
        """Stage all tables after ``last``; ``touched`` is the delivery that came or went, None if
        other extracts changed too and all facts have to be resolved again."""
        store, read = self.store, self.spark.read.parquet
        old = {t: read(path) for t, path in last["tables"].items()}
        store.stage(version, "dim_date", W.build_dim_date(self.spark))
        rows = {"dim_film": W.film_rows(src), "dim_store": W.store_rows(src, strict=False),
                "dim_staff": W.staff_rows(src)}
        if touched is None:
            rows["dim_customer"] = without_erased(W.customer_rows(src, strict=False), store)
        else:
            store.stage(version, "dim_customer", update_customers(
                old["dim_customer"], src, self._rows([touched], "renter"), store, last["top"]["dim_customer"]))
        for table, ids in DIMENSION_IDS.items():
            if table not in rows:
                continue
            known = old[FILM_KEYS] if table == "dim_film" else old[table]
            keyed = keep_keys(rows[table], known, WAREHOUSE[table].key, ids, last["top"][table])
            if table == "dim_film":
                self._stage_film_keys(version, keyed)
            store.stage(version, table, W.typed(keyed, table))
        dims = W.Dimensions(*(store.read_staged(version, t)
                              for t in ("dim_customer", "dim_film", "dim_store", "dim_staff")))

        if touched is None:
            rentals = _ids("rental_id", src["rental"], old["fact_rental"])
            payments = _ids("payment_id", src["payment"], old["fact_payment"])
        else:
            # Facts of a customer who came or went change between their key and the fallback key.
            moved = dims.customer.join(old["dim_customer"], "customer_id", "left_anti").select("customer_id") \
                .unionByName(old["dim_customer"].join(dims.customer, "customer_id", "left_anti")
                             .select("customer_id"))
            moved = IdSet(moved, "customer_id")
            rentals = _ids("rental_id", self._rows([touched], "rental"),
                           moved.rows_in(src["rental"]))
            payments = _ids("payment_id", self._rows([touched], "payment"),
                            moved.rows_in(src["payment"]),
                            payments_of(src["payment"], rentals))
        fact = update_rentals(old["fact_rental"], src, dims, rentals, last["top"]["fact_rental"])
        store.stage(version, "fact_rental", fact.sortWithinPartitions("rental_date_key"))
        fact = update_payments(old["fact_payment"], src, dims, store.read_staged(version, "fact_rental"),
                               payments, last["top"]["fact_payment"])
        store.stage(version, "fact_payment", fact.sortWithinPartitions("payment_date_key"))

    def changes(self, table: str, before: int, after: int) -> DataFrame:
        """Rows of ``table`` that differ between two versions, see ``table_changes``.

        They are found by their digests first, so equal rows aren't shuffled with all columns.
        """
        old, new, key = self.store.read(table, before), self.store.read(table, after), WAREHOUSE[table].key
        differing = IdSet(changed_keys(old, new, key), key)
        return table_changes(differing.rows_in(old), differing.rows_in(new), key)

    def change_counts(self, before: int, after: int) -> DataFrame:
        """For each table its rows in version ``after``, and how many are new, gone and changed."""
        rows = {r["number"]: r["rows"] for r in self.store.history()}[after]

        def number(change: str) -> Column:
            return F.count_if(F.col("change") == change)
        counts = [changed_keys(self.store.read(t, before), self.store.read(t, after), WAREHOUSE[t].key).agg(
            F.lit(t).alias("table_name"), F.lit(rows[t]).cast("long").alias("row_count"),
            number("insert").alias("new_rows"), number("delete").alias("removed_rows"),
            number("update").alias("changed_rows")) for t in WAREHOUSE_ORDER]
        return reduce(DataFrame.unionByName, counts)


# Differences ------------------------------------------------------------------

def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose row differs: its columns, ``change`` and ``changed_columns``.

    ``change`` is insert, delete or update. Deleted rows show their old columns,
    others their new ones. ``changed_columns`` names the differing columns of an
    update in alphabetical order, joined by commas. Two NULLs don't differ.
    """
    others = [c for c in before.columns if c != key]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*others).alias(name))
    both = packed(before, "_before").join(packed(after, "_after"), key, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in sorted(others)]))
    change = (F.when(F.col("_before").isNull(), "insert").when(F.col("_after").isNull(), "delete")
              .when(F.size(differing) > 0, "update"))
    shown = F.coalesce("_after", "_before")
    return both.select(key, *[shown[c].alias(c) for c in others], change.alias("change"), F.when(
        change == "update", F.array_join(differing, ",")).alias("changed_columns")).where("change IS NOT NULL")


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key`` and ``change`` of the rows that ``table_changes`` gives, without their columns.

    Rows are compared by a 64-bit digest, so only that and the key are shuffled.
    """
    others = [c for c in before.columns if c != key]
    # The hash passes over NULLs, so it also has to be told where they are.
    digest = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    both = before.select(key, digest.alias("_before")).join(after.select(key, digest.alias("_after")), key, "full")
    change = (F.when(F.col("_before").isNull(), "insert").when(F.col("_after").isNull(), "delete")
              .when(F.col("_before") != F.col("_after"), "update"))
    return both.select(key, change.alias("change")).where("change IS NOT NULL")


def apply_changes(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``copy`` with the result of ``table_changes`` applied; applying it again alters nothing."""
    return IdSet(changes, key).rows_outside(copy).unionByName(
        changes.where("change != 'delete'").select(*copy.columns))
