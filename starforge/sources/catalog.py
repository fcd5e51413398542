"""Catalog-managed warehouse tables: create, empty and append.

For teams that publish through a Spark catalog (tables addressed by name)
rather than through the versioned folder store. Tables are managed tables
declared with their warehouse schema, ``USING parquet``, inside a namespace
stored where the caller says; the column default of ``is_late_return`` (0) is
declared too. The rental fact is stored in buckets by ``rental_id``, so linking
payments to it shuffles only the payments.

Reloading tables replaces them one at a time, and readers may meet one that is
empty. ``publish_views`` avoids that: its names are views of a version in the
folder store, switched only once that version is complete and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from starforge.sources.store import WarehouseStore

COLUMN_DEFAULTS = {("fact_rental", "is_late_return"): "0"}
BUCKET_COLUMNS = {"fact_rental": "rental_id"}


def _ddl_type(dt) -> str:
    return dt.simpleString().upper()


def create_warehouse(spark: SparkSession, namespace: str, location: str,
                     buckets: int | None = None) -> list[str]:
    """Create the namespace (stored at ``location``) and its seven managed
    tables if absent; return their names.

    Bucketed tables get ``buckets`` buckets, by default as many as the session
    has shuffle partitions. Each should fit a task's memory at the table's
    later size, as their number stays."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}'")
    names = []
    for table in WAREHOUSE_ORDER:
        spec = WAREHOUSE[table]
        cols = []
        for f in spec.schema.fields:
            col = f"{f.name} {_ddl_type(f.dataType)}"
            default = COLUMN_DEFAULTS.get((table, f.name))
            if default is not None:
                col += f" DEFAULT {default}"
            cols.append(col)
        name = f"{namespace}.{table}"
        key = BUCKET_COLUMNS.get(table)
        layout = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS" if key else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet {layout}")
        names.append(name)
    return names


def truncate_reload(spark: SparkSession, namespace: str) -> None:
    """Empty the seven tables, facts first (the reverse of the build order)."""
    for table in reversed(WAREHOUSE_ORDER):
        spark.sql(f"TRUNCATE TABLE {namespace}.{table}")


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to catalog table ``name`` by column name.

    Rows of a bucketed table are first brought together by bucket, so that
    each append adds one file to a bucket rather than one per task."""
    spark = df.sparkSession
    rows = df.select(*spark.table(name).columns)
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    if "Num Buckets" in details:
        key = details["Bucket Columns"].strip("[]`")
        rows = rows.repartition(int(details["Num Buckets"]), key)
    rows.write.mode("append").insertInto(name)


def publish_views(spark: SparkSession, namespace: str, store: WarehouseStore,
                  number: int | None = None) -> None:
    """Point the seven views of ``namespace`` at the published version, or at an earlier one.

    Each view goes from one complete table to another. A query that is already
    running keeps reading the old version.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for table in WAREHOUSE_ORDER:
        path = store.path(table, number)
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{table} AS SELECT * FROM parquet.`{path}`")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10000, properties: dict | None = None) -> None:
    """Write ``df`` to a database table over JDBC in batched inserts, one
    connection per partition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
