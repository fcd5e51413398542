"""Incremental maintenance from the change extracts.

* ``customer_history``: a type-2 customer dimension, one row per version.
* ``merge_customer_dimension``: upsert into an existing customer dimension,
  keeping surrogate keys and numbering newcomers after the largest key.
* ``upsert_rental_batches``: keep a current-rental table up to date by merging
  the extract in batches of ``last_update`` days, with a commit log for restarts.
* ``append_payment_deliveries``: append each monthly delivery's unseen payments
  exactly once.
* ``update_fact_rental``: refresh only the rental fact rows of changed rentals.

State lives in folders under a root given by the caller; every write goes to a
new folder and a small commit marker makes it visible, so a job stopped at any
point is resumed by running it again and nothing is ever appended twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators.components import connected_components
from starforge.operators.joins import flatten_snowflake, geography
from starforge.operators.keys import dense_keys
from starforge.operators.versions import current_versions, version_intervals
from starforge.plans import warehouse as W
from starforge.plans.reports import SAME_PERSON, identity_keys
from starforge.sources.schemas import EXTRACTS
from starforge.sources.store import HadoopFiles


# Type-2 history -------------------------------------------------------------

def customer_history(src: W.Extracts) -> DataFrame:
    """One row per (customer_id, last_update) with its validity interval and the
    customer dimension's attributes for that version."""
    versions = version_intervals(src["renter"], "customer_id")
    geo = geography(src["address"], src["city"], src["country"])
    flat = flatten_snowflake(versions, "address_id", geo).select(
        "customer_id", "first_name", "last_name", C.fill_text("email").alias("email"),
        C.decode_status("active").alias("active_status"), "address",
        C.fill_text("district").alias("district"), "city", "country", "valid_from",
        "valid_to", "is_current")
    keyed = dense_keys(flat, "version_key", ["customer_id", "valid_from"])
    return keyed.select("version_key", "customer_id", "first_name", "last_name", "email",
                        "active_status", "address", "district", "city", "country",
                        "valid_from", "valid_to", "is_current")


def rental_customer_as_rented(src: W.Extracts) -> DataFrame:
    """Each current rental with the customer version in force on its rental date.

    A rental from before the customer's first version takes that version. A
    customer has few versions, so the join multiplies no rows even for the
    busiest account, and AQE may split or broadcast it.
    """
    earlier = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    versions = customer_history(src).select(
        F.col("customer_id").alias("_customer_id"), "version_key", "city", "country",
        F.when(earlier.isNotNull(), F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    rentals = W.current_rentals(src).select("rental_id", "customer_id", "rental_date")
    in_force = ((F.col("customer_id") == F.col("_customer_id"))
                & (F.col("_from").isNull() | (F.col("_from") <= F.col("rental_date")))
                & (F.col("_to").isNull() | (F.col("_to") > F.col("rental_date"))))
    return rentals.join(versions, in_force, "left").select(
        "rental_id", "customer_id", "version_key", "city", "country")


# Dimension merge ------------------------------------------------------------

def merge_customer_dimension(existing: DataFrame, src: W.Extracts) -> DataFrame:
    """Upsert the current customers of ``src`` into ``existing`` (a built
    customer dimension).

    Matched customers take the new attributes and keep their key; unmatched
    ones are numbered after the largest existing key in ascending customer_id;
    customers only in ``existing`` stay as they are. Merging the same rows
    again gives the same table.
    """
    incoming = W.build_dim_customer(src, strict=False).drop("customer_key")
    keys = existing.select("customer_id", "customer_key")
    matched = incoming.join(keys, "customer_id")
    new = incoming.join(keys, "customer_id", "left_anti")
    top = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0)).alias("m")).first()["m"]
    new_keyed = dense_keys(new, "_seq", ["customer_id"]).withColumn(
        "customer_key", (F.col("_seq") + F.lit(top)).cast("long")).drop("_seq")
    untouched = existing.join(incoming.select("customer_id"), "customer_id", "left_anti")
    cols = existing.columns
    return (untouched.select(*cols).unionByName(matched.select(*cols))
            .unionByName(new_keyed.select(*cols)))


# Batched upsert of the rental extract ----------------------------------------

RENTAL_COLUMNS = [f.name for f in EXTRACTS["rental"].fields]


class _CommitLog:
    """Numbered commit markers under ``root/_commits``: one per applied batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = HadoopFiles(spark)
        self.dir = f"{root.rstrip('/')}/_commits"

    def entries(self) -> list[dict]:
        return self.files.read_markers(self.dir)

    def next_number(self) -> int:
        names = [n for n in self.files.list_names(self.dir) if n.endswith(".json")]
        return int(names[-1].split(".")[0]) + 1 if names else 1

    def commit(self, seq: int, record: dict) -> None:
        if not self.files.create(f"{self.dir}/{seq:010d}.json", json.dumps(record)):
            raise RuntimeError(f"batch {seq} was committed by another run")


def _contents(rows: DataFrame, period: str) -> dict[str, str]:
    """Row count and checksum of every ``period``, to notice rows that arrive late.

    One entry for each day or month reaches the driver, never the rows.
    """
    digest = F.sum(F.xxhash64(*[c for c in rows.columns if c != period]).cast("decimal(38)"))
    return {r[0]: f"{r[1]}:{r[2]}" for r in
            rows.groupBy(F.col(period).cast("string")).agg(F.count(F.lit(1)), digest).collect()}


def upsert_rental_batches(spark: SparkSession, rental: DataFrame, root: str,
                          batch_days: int = 92, stop_after: int | None = None,
                          rows_per_range: int = 50_000_000, merge_runs: int = 8) -> DataFrame:
    """Merge the rental extract into the table under ``root``, oldest batch first.

    A batch holds the rows of up to ``batch_days`` days of ``last_update``.
    Merging keeps, per rental_id, the row with the greatest ``last_update`` (a
    late or repeated row changes nothing).

    The table is kept in rental_id ranges of about ``rows_per_range`` ids, and each
    range in runs that hold one row per rental. A batch adds a run to the ranges it
    touches. Once a range has ``merge_runs`` runs of a level, they are merged into one
    of the next level; readers merge the few that are left. So a row is written again
    only once per level, not with every batch, however the ids are spread over time.
    The commit marker of a batch records the folders of all runs and what each of its
    days held. A rerun applies the days that are new or hold other rows than before,
    also old ones that got late rows. Applying a day again cannot change the result.
    """
    log = _CommitLog(spark, root)
    entries = log.entries()
    if entries:
        lo, width = entries[-1]["lo"], entries[-1]["width"]
        # Runs are named range/level/batch; a table with one folder per range has the range alone.
        parts = {k if "/" in k else f"{k}/0/0": path for k, path in entries[-1]["parts"].items()}
    else:
        stats = rental.agg(F.min("rental_id").alias("lo"), F.max("rental_id").alias("hi")).first()
        lo = int(stats["lo"] or 0)
        width = max(1, min(int(stats["hi"] or 0) - lo + 1, rows_per_range))
        parts = {}
    applied = {day: held for e in entries for day, held in e["days"].items()}
    dated = rental.select(*RENTAL_COLUMNS, F.to_date("last_update").cast("string").alias("_day"))
    held = {day: h for day, h in _contents(dated, "_day").items() if day}
    pending = sorted(day for day, h in held.items() if applied.get(day) != h)
    batches, start = [], None
    for day in map(dt.date.fromisoformat, pending):
        if start is None or day >= start + dt.timedelta(days=batch_days):
            start = day
            batches.append([])
        batches[-1].append(day.isoformat())
    batches = batches[:stop_after]
    if batches:
        # Split the pending rows once; each batch then reads its own folder.
        days = spark.createDataFrame([(d, i) for i, batch in enumerate(batches) for d in batch],
                                     "_day string, _batch int")
        split = f"{root.rstrip('/')}/pending/{uuid.uuid4().hex}"
        (dated.join(F.broadcast(days), "_day").drop("_day").withColumn(
            "_range", F.floor((F.col("rental_id") - F.lit(lo)) / F.lit(width)).cast("long"))
         .write.partitionBy("_batch").parquet(split))
    for i, batch_days_held in enumerate(batches):
        number = log.next_number()
        runs = spark.read.parquet(f"{split}/_batch={i}")
        level, replaced = 0, []
        while runs is not None:
            path = f"{root.rstrip('/')}/state/{uuid.uuid4().hex}"
            current_versions(runs, "rental_id").withColumn("_part", F.col("_range")).write.partitionBy(
                "_part").parquet(path)
            for key in replaced:
                del parts[key]
            for folder in log.files.list_names(path):
                if folder.startswith("_part="):
                    parts[f"{folder.removeprefix('_part=')}/{level}/{number}"] = f"{path}/{folder}"
            # Ranges with enough runs of this level get one of the next instead.
            of_level = defaultdict(list)
            for key in parts:
                if key.split("/")[1] == str(level):
                    of_level[key.split("/")[0]].append(key)
            replaced = [key for keys in of_level.values() if len(keys) >= merge_runs for key in keys]
            runs = spark.read.parquet(*[parts[key] for key in replaced]) if replaced else None
            level += 1
        log.commit(number, {"days": {d: held[d] for d in batch_days_held}, "lo": lo,
                            "width": width, "parts": parts})
    if not parts:
        return spark.createDataFrame([], EXTRACTS["rental"])
    return current_versions(spark.read.parquet(*parts.values()).select(*RENTAL_COLUMNS), "rental_id")


# Exactly-once append of payment deliveries ----------------------------------

PAYMENT_COLUMNS = [f.name for f in EXTRACTS["payment"].fields]


def append_payment_deliveries(spark: SparkSession, payment: DataFrame, root: str) -> DataFrame:
    """Append the payments of every monthly delivery (by month of ``last_update``)
    that isn't stored under ``root`` yet; return the stored table.

    A payment is stored once, with its first delivery: each payment_id goes to
    the earliest pending month it appears in, minus ids already stored. A month
    is pending when it is new or holds other rows than when it was committed,
    so rows that reach an old month late are appended too. The rows are written
    in one new folder partitioned by month, and one marker per month commits
    it; a restart skips committed months and redoes the rest in a fresh folder.
    """
    log = _CommitLog(spark, root)
    committed = log.entries()
    done = {e["month"]: e["held"] for e in committed}
    tagged = payment.select(*PAYMENT_COLUMNS).withColumn(
        "delivery", F.date_format("last_update", "yyyy-MM"))
    held = {month: h for month, h in _contents(tagged, "delivery").items() if month}
    pending = sorted(month for month, h in held.items() if done.get(month) != h)
    if pending:
        rows = tagged.where(F.col("delivery").isin(pending))
        first = rows.groupBy("payment_id").agg(F.min("delivery").alias("_first"))
        fresh = (rows.join(first, "payment_id")
                 .where(F.col("delivery") == F.col("_first")).drop("_first")
                 .dropDuplicates(["payment_id"]))
        if committed:
            stored_ids = _read_deliveries(spark, committed).select("payment_id")
            fresh = fresh.join(stored_ids, "payment_id", "left_anti")
        path = f"{root.rstrip('/')}/deliveries/{uuid.uuid4().hex}"
        fresh.write.partitionBy("delivery").parquet(path)
        for m in pending:
            log.commit(log.next_number(), {"month": m, "held": held[m],
                                           "path": f"{path}/delivery={m}"})
        committed = log.entries()
    return _read_deliveries(spark, committed)


def _read_deliveries(spark: SparkSession, committed: list[dict]) -> DataFrame:
    files = HadoopFiles(spark)
    paths = [e["path"] for e in committed if files.exists(e["path"])]
    if not paths:
        return spark.createDataFrame([], EXTRACTS["payment"])
    return spark.read.parquet(*paths).select(*PAYMENT_COLUMNS)


# Incremental rental fact ------------------------------------------------------

def update_fact_rental(existing: DataFrame, src: W.Extracts, dims: W.Dimensions,
                       new_versions: DataFrame) -> DataFrame:
    """Replace the fact rows of rentals with newer versions, add new rentals.

    ``new_versions`` are rental rows recorded after the ones ``existing`` was
    built from. Only the rental ids they touch are rebuilt: their latest
    version is resolved through the same lookups as a full build, and their
    rows get fresh keys after the largest existing key. Rows of untouched
    rentals, keys included, stay as they are.
    """
    latest = current_versions(new_versions, "rental_id")
    rebuilt = W.rental_rows(src, dims, strict=False, rentals=latest)
    kept = existing.join(latest.select("rental_id"), "rental_id", "left_anti")
    top = existing.agg(F.coalesce(F.max("rental_key"), F.lit(0)).alias("m")).first()["m"]
    keyed = dense_keys(rebuilt, "_seq", ["rental_id", "film_key"], materialize=True).withColumn(
        "rental_key", (F.col("_seq") + F.lit(top)).cast("long")).drop("_seq")
    return kept.unionByName(W.typed(keyed, "fact_rental"))


# Merged accounts ------------------------------------------------------------------

def merge_accounts(src: W.Extracts, root: str) -> DataFrame:
    """Merge the accounts that ``possible_duplicate_customers`` links, directly or by others, into one person.

    Writes ``accounts`` (every account and its person, the smallest of its ids),
    ``rentals`` and ``payments`` (under the person's customer_id) to ``root``, and
    returns one row per person. Accounts that share an identity key are linked to
    the smallest among them, so a key of many accounts makes no more links than those.
    """
    spark = src["renter"].sparkSession
    keys, links = identity_keys(src), []
    for columns, condition in SAME_PERSON.values():
        known = keys.where(condition)
        least = known.groupBy(*columns).agg(F.min("customer_id").alias("b"))
        links.append(known.join(least, columns).select(F.col("customer_id").alias("a"), "b"))
    people = connected_components(links[0].unionByName(links[1])).select(
        F.col("id").alias("account_id"), F.col("component").alias("_person"))
    current = W.current_renters(src).withColumnRenamed("customer_id", "account_id")
    current.join(people, "account_id", "left").withColumn(
        "customer_id", F.coalesce("_person", "account_id")).drop("_person").write.parquet(f"{root}/accounts")
    accounts = spark.read.parquet(f"{root}/accounts")
    person = accounts.select("account_id", F.col("customer_id").alias("_person"))
    for name, rows in (("rentals", W.current_rentals(src)), ("payments", W.distinct_payments(src))):
        rows.withColumnRenamed("customer_id", "account_id").join(person, "account_id").withColumnRenamed(
            "_person", "customer_id").write.parquet(f"{root}/{name}")
    shown = ["first_name", "last_name", "email", "address_id"]
    latest = F.max_by(F.struct(*shown), F.struct("last_update", -F.col("account_id")))
    rentals = spark.read.parquet(f"{root}/rentals").groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    paid = spark.read.parquet(f"{root}/payments").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid"))
    return (accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"), latest.alias("_latest"))
            .join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", "accounts", *[f"_latest.{c}" for c in shown],
                    *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
                        ("rentals", "long"), ("payments", "long"), ("total_paid", "decimal(18,2)"))]))


# Monthly closing ------------------------------------------------------------------

BOOKINGS = "store_id long, booked_month date, payment_month date, revenue decimal(18,2), payments long"


def close_months(spark: SparkSession, src: W.Extracts, root: str) -> DataFrame:
    """Book each store's revenue in the months that are still open under ``root``; return all bookings.

    A payment is booked in the month of its date or of its arrival
    (``last_update``), whichever is later: late ones appear as corrections of
    their own month. The months up to the latest delivery are closed, oldest
    first, by one marker each. Closed months are never booked again, so a run that
    stopped is completed by running again.
    """
    log = _CommitLog(spark, root)
    closed = {e["month"] for e in log.entries()}
    payment_month, arrival = (F.trunc(c, "month") for c in ("payment_date", "last_update"))
    booked = W.distinct_payments(src).select(
        "staff_id", "amount", payment_month.alias("payment_month"),
        F.greatest(payment_month, arrival).alias("booked_month"))
    months = [m for m in sorted(str(r[0]) for r in booked.select("booked_month").distinct().collect())
              if m not in closed]
    if months:
        path = f"{root}/months/{uuid.uuid4().hex}"
        (booked.where(F.col("booked_month").cast("string").isin(months))
         .join(src["staff"].select("staff_id", "store_id"), "staff_id", "left")
         .groupBy("store_id", "booked_month", "payment_month")
         .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
         .withColumn("_month", F.col("booked_month").cast("string")).write.partitionBy("_month").parquet(path))
        for month in months:
            log.commit(log.next_number(), {"month": month, "path": f"{path}/_month={month}"})
    return spark.read.schema(BOOKINGS).parquet(*[e["path"] for e in log.entries()])
