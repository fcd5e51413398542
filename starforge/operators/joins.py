"""Join operators: snowflake flattening, bridges and surrogate-key lookups.

All joins are left outer equi-joins, so the driving side never loses rows.
None forces a broadcast: dimension sizes grow with the data, so the planner and
AQE pick broadcast-hash (when the runtime size is under the threshold) or
sort-merge with skew splitting (when a hot key such as a walk-in customer
concentrates rows on one side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geography(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """address -> city -> country flattened to one row per address.

    One frame serves every table that needs a place (customers, stores), so the
    chain is planned once and the exchanges can be reused.
    """
    a = address.select("address_id", "address", "district", "city_id")
    c = city.select("city_id", "city", "country_id")
    k = country.select("country_id", "country")
    return (a.join(c, "city_id", "left").join(k, "country_id", "left")
            .select("address_id", "address", "district", "city_id", "city", "country_id",
                    "country"))


def flatten_snowflake(df: DataFrame, address_col: str, geo: DataFrame) -> DataFrame:
    """Attach address, district, city and country through ``address_col``."""
    g = geo.select(F.col("address_id").alias("_geo_address_id"), "address", "district",
                   "city", "country")
    return df.join(g, df[address_col] == g["_geo_address_id"], "left").drop("_geo_address_id")


def bridge_join(left: DataFrame, bridge: DataFrame, target: DataFrame, left_key: str,
                target_key: str, keep_lowest: bool = False) -> DataFrame:
    """Attach a many-to-many target through a bridge table.

    n bridge rows give n output rows; none gives one row with NULL target
    columns. ``keep_lowest`` keeps only the bridge row with the smallest target
    key per left key, so the result has one row per left row.
    """
    b = bridge.select(left_key, target_key)
    if keep_lowest:
        b = b.groupBy(left_key).agg(F.min(target_key).alias(target_key))
    return left.join(b.join(target, target_key, "left"), left_key, "left")


def enrich_fact(fact: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Bring ``columns`` of ``lookup`` onto each fact row through ``key``."""
    return fact.join(lookup.select(key, *columns), key, "left")


def lookup_surrogate(fact: DataFrame, key_map: DataFrame, business_col: str, map_id: str,
                     map_key: str, out: str, fallback: int | None = 1) -> DataFrame:
    """Swap a business id for a surrogate key; a miss gives ``fallback``.

    ``key_map`` must have one row per ``map_id`` (true of the customer, store
    and staff dimensions); otherwise each match adds a row.
    """
    m = key_map.select(F.col(map_id).alias("_lk_id"), F.col(map_key).alias("_lk_key"))
    joined = fact.join(m, fact[business_col] == m["_lk_id"], "left")
    key = F.col("_lk_key") if fallback is None else F.coalesce(F.col("_lk_key"),
                                                                F.lit(fallback).cast("long"))
    return joined.withColumn(out, key.cast("long")).drop("_lk_id", "_lk_key")


def lookup_optional(fact: DataFrame, key_map: DataFrame, business_col: str, map_id: str,
                    map_key: str, out: str) -> DataFrame:
    """Link to another fact by business id: NULL when missing or unknown, and
    one row per matching row when the target fans out."""
    return lookup_surrogate(fact, key_map, business_col, map_id, map_key, out, fallback=None)


def lookup_value(df: DataFrame, table: DataFrame, key: str, value: str, out: str,
                 order: str | None = None) -> DataFrame:
    """Map ``key`` to one ``value`` without adding rows; a miss gives NULL.

    When ``table`` has several rows per key, the value of the row with the
    greatest ``order`` wins (one grouped pass, partial-aggregated).
    """
    t = table.select(key, value, *([order] if order else []))
    if order:
        t = t.groupBy(key).agg(F.max_by(value, order).alias(out))
    else:
        t = t.groupBy(key).agg(F.max(value).alias(out))
    return df.join(t, key, "left")
