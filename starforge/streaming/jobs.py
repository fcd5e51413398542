"""Structured Streaming jobs over the change extracts.

Sources are file streams with the declared extract schema, so new files dropped
into a folder are picked up in micro-batches. Every query keeps a checkpoint
under the given state folder: stopping and starting again resumes from the
last committed micro-batch with its operator state, and the sinks are written
so that a replayed micro-batch changes nothing.

Deduplication by id has no watermark on purpose: repeats may arrive with any
delay and must still count once, so the id state is kept for the life of the
query. On a cluster, use the RocksDB state store provider for that state.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.sources.schemas import EXTRACTS
from starforge.sources.store import HadoopFiles


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of extract ``name`` with its declared schema.

    ``path`` is a folder that receives new files, or one file, which is then
    watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(EXTRACTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not HadoopFiles(spark).is_dir(path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        path = folder
    return reader.parquet(path)


class SnapshotSink:
    """foreachBatch target that stores each micro-batch's full result as a new
    folder and commits it with a marker named by the batch id; readers take the
    highest committed batch. A replayed batch id is skipped."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)
        self.spark = spark

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        marker = f"{self.root}/_commits/{batch_id:012d}"
        if self.files.exists(marker):
            return
        path = f"{self.root}/data/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self.files.create(marker, path)

    def read(self, schema: T.StructType) -> DataFrame:
        names = self.files.list_names(f"{self.root}/_commits")
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.files.read(f"{self.root}/_commits/{names[-1]}"))


# Hourly revenue ----------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("payments", T.LongType()),
                              T.StructField("revenue", T.DecimalType(18, 2))])


def hourly_revenue(payments: DataFrame) -> DataFrame:
    """Distinct payments per hour of payment_date (a streaming plan)."""
    distinct = payments.dropDuplicates(["payment_id"])
    hourly = (distinct.groupBy(F.window("payment_date", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")))
    return hourly.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("payments").cast("long"),
                         F.col("revenue").cast("decimal(18,2)"))


def run_hourly_revenue(spark: SparkSession, source: str, state_root: str) -> DataFrame:
    """Run the hourly revenue stream over everything available; return the result."""
    sink = SnapshotSink(spark, f"{state_root}/result")
    query = (hourly_revenue(read_stream(spark, source, "payment")).writeStream
             .outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", f"{state_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.read(HOURLY_SCHEMA)


# Payment fact feed -----------------------------------------------------------

def payment_fact_rows(payments: DataFrame, customer_keys: DataFrame,
                      staff_keys: DataFrame) -> DataFrame:
    """Distinct payments with customer and staff keys (miss gives 1)."""
    distinct = payments.dropDuplicates(["payment_id"])
    c = customer_keys.select(F.col("customer_id").alias("_c"), "customer_key")
    s = staff_keys.select(F.col("staff_id").alias("_s"), "staff_key")
    j = (distinct.join(c, distinct["customer_id"] == c["_c"], "left")
         .join(s, distinct["staff_id"] == s["_s"], "left"))
    return j.select("payment_id",
                    F.coalesce("customer_key", F.lit(1).cast("long")).alias("customer_key"),
                    F.coalesce("staff_key", F.lit(1).cast("long")).alias("staff_key"),
                    C.date_key_nullable("payment_date").alias("payment_date_key"), "amount")


def run_payment_fact_append(spark: SparkSession, source: str, state_root: str,
                            customer_keys: DataFrame, staff_keys: DataFrame) -> DataFrame:
    """Append each new distinct payment once to a Parquet fact sink.

    The file sink's own commit log makes the append exactly-once across
    restarts; reading the sink folder returns only committed files.
    """
    out = f"{state_root}/fact_payment_stream"
    rows = payment_fact_rows(read_stream(spark, source, "payment"), customer_keys, staff_keys)
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", f"{state_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


# Open rentals per store --------------------------------------------------------

OPEN_SCHEMA = T.StructType([T.StructField("store_id", T.LongType()),
                            T.StructField("open_rentals", T.LongType())])


class OpenRentalSink:
    """foreachBatch target that keeps the latest version of every rental, and
    from it the open rentals of each store.

    Rentals are stored in rental_id ranges. A micro-batch rewrites only the
    ranges that it touches, and counts only those again, into new folders; its
    marker then names the folder of every range. A replayed batch is skipped,
    and a version older than the stored one changes nothing.
    """

    def __init__(self, root: str, inventory: DataFrame, ids_per_range: int):
        self.root = root.rstrip("/")
        self.spark = inventory.sparkSession
        self.files = HadoopFiles(self.spark)
        self.copies = inventory.select("inventory_id", "store_id")
        self.ids_per_range = ids_per_range

    def _folders(self) -> dict[str, str]:
        """The run that last wrote each range, from the newest marker."""
        commits = f"{self.root}/_commits"
        names = [n for n in self.files.list_names(commits) if n.endswith(".json")]
        return json.loads(self.files.read(f"{commits}/{names[-1]}")) if names else {}

    def _read(self, kind: str, folders: dict[str, str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{kind}/{run}/part={part}"
                                         for part, run in folders.items()])

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        marker = f"{self.root}/_commits/{batch_id:012d}.json"
        if self.files.exists(marker):
            return
        rows = df.select("rental_id", "last_update", "inventory_id",
                         F.col("return_date").isNull().alias("is_open"))
        part = F.floor(F.col("rental_id") / F.lit(self.ids_per_range)).cast("string")
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        folders = self._folders()
        old = {p: folders[p] for p in touched if p in folders}
        if old:
            rows = rows.unionByName(self._read("rentals", old))
        newest = rows.groupBy("rental_id").agg(
            F.max("last_update").alias("last_update"),
            *[F.max_by(c, "last_update").alias(c) for c in ("inventory_id", "is_open")])
        run = uuid.uuid4().hex
        newest.withColumn("part", part).write.partitionBy("part").parquet(f"{self.root}/rentals/{run}")
        folders |= dict.fromkeys(touched, run)
        if touched:
            # Stores without open rentals count 0, so every range has a folder here too.
            counts = (self._read("rentals", dict.fromkeys(touched, run)).join(self.copies, "inventory_id", "left")
                      .groupBy(part.alias("part"), "store_id").agg(F.count_if("is_open").alias("open_rentals")))
            counts.write.partitionBy("part").parquet(f"{self.root}/counts/{run}")
        self.files.create(marker, json.dumps(folders))

    def read(self) -> DataFrame:
        """Open rentals of every store that has any."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], OPEN_SCHEMA)
        return (self._read("counts", folders).groupBy("store_id")
                .agg(F.sum("open_rentals").alias("open_rentals")).where("open_rentals > 0"))


def run_open_rentals_by_store(spark: SparkSession, source: str, state_root: str, inventory: DataFrame,
                              ids_per_range: int = 50_000_000) -> DataFrame:
    """Bring the number of rentals now out per store up to date with all new files."""
    sink = OpenRentalSink(f"{state_root}/result", inventory, ids_per_range)
    query = (read_stream(spark, source, "rental").writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{state_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.read()
