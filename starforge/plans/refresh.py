"""Full refresh of the rental warehouse: stage, check, then publish at once.

The run reads the twelve extracts with their declared schemas, builds the seven
tables in dependency order (calendar and dimensions, then rentals, then
payments), staging each one as Parquet in a new warehouse version. Facts are
staged twice: once as resolved rows and once keyed, so the expensive join
pipeline is computed once and key numbering re-reads Parquet. All four
constraint checks run on the staged version; only if all are empty is the
version published, by one marker file. A failed run publishes nothing and the
previous warehouse stays readable and unchanged.

One scan of the extracts comes first. It refuses a delivery that lacks required
ids or dates, and it digests the source rows: a version is named after that
fingerprint and every staged table carries a completion marker, so running again
on the same rows reuses the completed tables and rebuilds the rest. Since keys are
numbered deterministically the result equals one clean run.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.checks import ConstraintViolation, all_violations
from starforge.operators.id_sets import KeyLookup
from starforge.operators.keys import dense_keys
from starforge.plans import warehouse as W
from starforge.plans.erasure import without_erased
from starforge.sources.extracts import read_extracts
from starforge.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from starforge.sources.store import WarehouseStore

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


class RefreshStopped(RuntimeError):
    """Raised when a run is told to stop after a given table (for drills)."""


class MissingValues(ConstraintViolation):
    """Raised for a delivery that lacks required ids or dates; ``counts`` says where."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        found = ", ".join(f"{t}.{c} in {n} rows" for (t, c), n in counts.items() if n)
        super().__init__(f"required ids or dates are missing; nothing published: {found}")
        self.counts = counts


# Without these a fact row would have no date, or be booked under the fallback key.
REQUIRED_VALUES = {"rental": ("rental_date", "inventory_id", "customer_id", "staff_id"),
                   "inventory": ("film_id", "store_id"),
                   "payment": ("customer_id", "staff_id", "payment_date")}


def inspect_extracts(src: W.Extracts) -> tuple[str, dict[tuple[str, str], int]]:
    """A fingerprint of all source rows, and the rows that lack each required value.

    Every row of a delivery counts, also superseded versions and repeats. The
    fingerprint depends on the rows alone, not on their order or files.
    """
    parts = []
    for table, df in sorted(src.items()):
        missing = [F.count_if(F.col(c).isNull()) for c in REQUIRED_VALUES.get(table, ())]
        parts.append(df.agg(
            F.lit(table).alias("name"), F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*df.columns).cast("decimal(38)")).alias("digest"),
            (F.array(*missing) if missing else F.array().cast("array<bigint>")).alias("missing")))
    found = reduce(DataFrame.unionByName, parts).collect()  # one row per table
    text = ";".join(sorted(f"{r['name']}:{r['rows']}:{r['digest']}" for r in found))
    counts = {(r["name"], c): n for r in found
              for c, n in zip(REQUIRED_VALUES.get(r["name"], ()), r["missing"])}
    return hashlib.sha256(text.encode()).hexdigest()[:24], counts


def _date_clustered(df: DataFrame, date_key: str) -> DataFrame:
    """Sort each output file by its date key (a sort inside each task, no
    shuffle), so Parquet row-group statistics let date filters skip data."""
    return df.sortWithinPartitions(date_key)


def stage_warehouse(spark: SparkSession, src: W.Extracts, store: WarehouseStore, version: str,
                    stop_after: str | None = None) -> None:
    """Stage every table of ``version`` that is not complete yet."""

    def need(table: str) -> bool:
        return store.staged_path(version, table) is None

    def done(table: str) -> None:
        if stop_after == table:
            raise RefreshStopped(f"stopped after {table}")

    if need("dim_date"):
        store.stage(version, "dim_date", W.build_dim_date(spark))
    done("dim_date")
    builders = {"dim_customer": lambda: without_erased(
                    W.build_dim_customer(src, strict=False), store),
                "dim_film": lambda: W.build_dim_film(src),
                "dim_store": lambda: W.build_dim_store(src, strict=False),
                "dim_staff": lambda: W.build_dim_staff(src)}
    for table, build in builders.items():
        if need(table):
            store.stage(version, table, build())
        done(table)
    dims = W.Dimensions(*(store.read_staged(version, t)
                          for t in ("dim_customer", "dim_film", "dim_store", "dim_staff")))
    if need("fact_rental") or need("fact_payment"):
        dims.customer_keys = KeyLookup(dims.customer, "customer_id", "customer_key")
    if need("fact_rental"):
        if need("_rows_fact_rental"):
            store.stage(version, "_rows_fact_rental", W.rental_rows(src, dims, strict=False))
        rows = store.read_staged(version, "_rows_fact_rental")
        keyed = W.typed(dense_keys(rows, "rental_key", ["rental_id", "film_key"]), "fact_rental")
        store.stage(version, "fact_rental", _date_clustered(keyed, "rental_date_key"))
    done("fact_rental")
    if need("fact_payment"):
        rentals = store.read_staged(version, "fact_rental")
        if need("_rows_fact_payment"):
            store.stage(version, "_rows_fact_payment",
                        W.payment_rows(src, dims, rentals, strict=False))
        rows = store.read_staged(version, "_rows_fact_payment")
        keyed = W.typed(dense_keys(rows, "payment_key", ["payment_id", "rental_key"]),
                        "fact_payment")
        store.stage(version, "fact_payment", _date_clustered(keyed, "payment_date_key"))
    done("fact_payment")


def verify_version(spark: SparkSession, store: WarehouseStore, version: str) -> None:
    """Run the four checks on a staged version; raise with a summary on any violation."""
    tables = {t: store.read_staged(version, t) for t in WAREHOUSE_ORDER}
    # All four checks in one job: each violation becomes (check, JSON row).
    found = None
    for name, violations in all_violations(spark, tables).items():
        rows = violations.select(F.lit(name).alias("check"),
                                 F.to_json(F.struct(*violations.columns)).alias("row"))
        found = rows if found is None else found.unionByName(rows)
    sample = found.limit(20).collect()
    if sample:
        raise ConstraintViolation("warehouse checks failed; nothing published. "
                                  + "; ".join(f"{r['check']}: {r['row']}" for r in sample))


def refresh_warehouse(spark: SparkSession, folder: str, root: str, *, resume: bool = True,
                      stop_after: str | None = None,
                      src: W.Extracts | None = None) -> DataFrame:
    """Rebuild and publish the warehouse under ``root`` from the extracts in ``folder``.

    ``src`` gives the extracts themselves instead. With ``resume`` the version is
    named by their fingerprint, so a run that stopped is completed by running
    again; without it every run stages a fresh version. Returns (table_name,
    row_count) of the published tables.
    """
    src = src if src is not None else read_extracts(spark, folder)
    store = WarehouseStore(spark, root)
    fingerprint, missing = inspect_extracts(src)
    if any(missing.values()):
        raise MissingValues(missing)
    version = fingerprint if resume else f"{fingerprint}-{uuid.uuid4().hex[:8]}"
    stage_warehouse(spark, src, store, version, stop_after)
    verify_version(spark, store, version)
    record = store.publish(version, list(WAREHOUSE_ORDER), fingerprint)
    rows = [(t, int(record["rows"][t])) for t in WAREHOUSE_ORDER]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def refresh_or_report(spark: SparkSession, src: W.Extracts, root: str) -> DataFrame:
    """Refresh ``root`` from ``src``, unless required values are missing: where, and whether
    the delivery was published. Readers keep the earlier version of a refused one."""
    try:
        refresh_warehouse(spark, "", root, resume=False, src=src)
        counts = {(t, c): 0 for t, columns in REQUIRED_VALUES.items() for c in columns}
    except MissingValues as refused:
        counts = refused.counts
    rows = [(t, c, n, not any(counts.values())) for (t, c), n in counts.items()]
    return spark.createDataFrame(
        rows, "source_table string, column_name string, missing_rows long, published boolean")


def publish_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per published version and table, for audits and rollbacks.

    ``input_fingerprint`` is equal for versions built from the same source rows.
    ``WarehouseStore.read(table, version)`` reads any of them.
    """
    history = WarehouseStore(spark, root).history()
    rows = [(r["number"], t, r["rows"][t], r["fingerprint"], r["published_at"], r is history[-1])
            for r in history for t in WAREHOUSE_ORDER]
    return spark.createDataFrame(
        rows, "version long, table_name string, row_count long, input_fingerprint string, "
              "published_at string, is_current boolean").withColumn(
        "published_at", F.col("published_at").cast("timestamp"))


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven tables of the currently published version."""
    store = WarehouseStore(spark, root)
    return {t: store.read(t) for t in WAREHOUSE}


def stage_source_extracts(spark: SparkSession, folder: str, stage_root: str) -> DataFrame:
    """Land the twelve extracts, typed and unchanged, as staging tables of one run.

    Returns (source_table, rows_read, rows_staged). A declared column with a
    different type fails the read before anything is written.
    """
    src = read_extracts(spark, folder)
    store = WarehouseStore(spark, stage_root)
    run = uuid.uuid4().hex
    out = []
    for name, df in src.items():
        rows_read = df.count()
        path = store.stage(run, name, df)
        out.append((name, rows_read, spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("source_table", T.StringType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_staged", T.LongType())])
    return spark.createDataFrame(out, schema)
