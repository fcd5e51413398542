"""Erasing customers' personal data from every version of a stored warehouse.

A request is kept with the warehouse, so that later refreshes from unchanged
extracts don't bring the data back. Keys, facts, city and country stay, and so
do all totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import WarehouseStore

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "address", "district")


def _requests(store: WarehouseStore) -> list[str]:
    folder = f"{store.root}/erasure_requests"
    return [f"{folder}/{name}" for name in store.files.list_names(folder)
            if store.files.exists(f"{folder}/{name}/_SUCCESS")]


def _blank(customers: DataFrame, ids: DataFrame) -> DataFrame:
    marked = customers.join(ids.select("customer_id").distinct().withColumn("_erased", F.lit(True)),
                            "customer_id", "left")
    return marked.select(*[
        F.when(F.col("_erased"), F.lit("")).otherwise(F.col(c)).alias(c) if c in PERSONAL_COLUMNS
        else F.col(c) for c in customers.columns])


def without_erased(customers: DataFrame, store: WarehouseStore) -> DataFrame:
    """``customers`` with "" for the personal data of all who ever asked ``store`` for erasure."""
    requests = _requests(store)
    return _blank(customers, store.spark.read.parquet(*requests)) if requests else customers


def customer_folders(store: WarehouseStore) -> list[str]:
    """Every stored table with customers' data: of published, refused and unfinished versions, and
    of deliveries."""
    parents = [f"{store.root}/versions/{v}/dim_customer" for v in store.files.list_names(f"{store.root}/versions")]
    parents += [f"{store.root}/deliveries/{d}/renter" for d in store.files.list_names(f"{store.root}/deliveries")]
    return [f"{parent}/{attempt}" for parent in parents for attempt in store.files.list_names(parent)]


def erase_customers(store: WarehouseStore, ids: DataFrame) -> list[str]:
    """Erase the personal data of the customers in ``ids`` (customer_id) for good.

    Every stored copy is written anew without it, then readers of all versions
    are switched to the new copies at once, and the old ones are deleted. Folders
    written by an earlier process are not deleted but returned, for their owner
    to delete. Unknown ids and repeated requests change nothing. Run no refresh of
    the same warehouse meanwhile.
    """
    request = f"{store.root}/erasure_requests/{uuid.uuid4().hex}"
    ids.select("customer_id").distinct().write.parquet(request)
    known = store.spark.read.parquet(request)
    replaced, unfinished = {}, []
    for folder in customer_folders(store):
        if not store.files.exists(f"{folder}/_SUCCESS"):
            unfinished.append(folder)
            continue
        held = store.spark.read.parquet(folder)
        data = [F.col(c) != "" for c in PERSONAL_COLUMNS if c in held.columns]
        if held.join(known, "customer_id", "left_semi").where(F.array_contains(F.array(*data), True)).head(1):
            parent = folder.rsplit("/", 1)[0]
            replaced[folder] = store.write(_blank(held, known), f"{parent}/{uuid.uuid4().hex}")
    return store.replace(replaced) + store.discard(unfinished)
