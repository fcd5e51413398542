"""A hand-sized rental business whose warehouse can be worked out by hand.

All rows are made up for the tests. They exercise the rules that are easy to
get wrong: defaults, white space in language names, a film in two categories,
fallback keys, open rentals, negative durations, the late-return boundary,
change-extract versions and exact repeats.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starforge.sources.extracts import conform
from starforge.sources.schemas import EXTRACTS

T0 = dt.datetime(2004, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows() -> dict[str, list[tuple]]:
    lu = T0
    later = dt.datetime(2006, 1, 1)
    return {
        "country": [(1, "Norland", lu)],
        "category": [(1, "Action", lu), (2, "Drama", lu)],
        "city": [(1, "Avon", 1, lu)],
        "address": [(1, "1 Elm St", None, "North", 1, None, "555", lu),
                    (2, "2 Oak St", None, None, 1, None, "555", lu),
                    (3, "3 Ash St", None, "South", 1, None, "555", lu)],
        "renter": [
            # Customer 10 first lived at address 3, then moved to address 1.
            (10, 7, "Ann", "Lee", "old@example.com", 3, 0, lu, lu),
            (10, 7, "Ann", "Lee", "ann@example.com", 1, 1, lu, later),
            (10, 7, "Ann", "Lee", "ann@example.com", 1, 1, lu, later),
            (20, 7, "Bo", "Kim", None, 2, 0, lu, lu),
            (30, 8, "Cy", "Roe", None, 1, 2, lu, lu)],
        "staff": [(5, "Dee", "Fox", 1, None, 8, 1, "dee", lu),
                  (6, "Eli", "Orr", 2, "eli@example.com", 7, None, "eli", lu)],
        "store": [(7, 5, 3, lu), (8, 99, 2, lu)],
        "film": [
            (100, "Alpha", "Plot", 2006, " English\t", 3, Decimal("0.99"), 90,
             Decimal("9.99"), "PG", None, lu),
            (200, "Beta", None, None, "English ", 5, Decimal("2.99"), None,
             Decimal("19.99"), None, None, lu),
            (300, "Gamma", "Plot", 2006, "　English ", 3, Decimal("4.99"), 120,
             Decimal("29.99"), "R", ["Trailers"], lu)],
        "film_category": [(100, 1, lu), (300, 1, lu), (300, 2, lu)],
        "inventory": [(1, 100, 7, lu), (2, 200, 8, lu), (3, 300, 8, lu)],
        "rental": [
            (11, ts("2005-05-24 23:00:00"), 1, 10, ts("2005-05-25 01:00:00"), 5, later),
            # Rental 12 was first extracted while open, then again once returned.
            (12, ts("2005-05-24 10:00:00"), 1, 20, None, 6, lu),
            (12, ts("2005-05-24 10:00:00"), 1, 20, ts("2005-05-28 09:59:59"), 6, later),
            (13, ts("2005-05-24 10:00:00"), 1, 20, ts("2005-05-28 10:00:00"), 6, later),
            (14, ts("2005-05-24 10:00:00"), 2, 30, None, 5, later),
            (15, ts("2005-05-24 10:00:00"), 2, 30, ts("2005-05-24 09:00:00"), 5, later),
            (16, ts("2005-05-24 10:00:00"), 99, 99, ts("2005-06-23 10:00:00"), 99, later),
            (17, ts("2026-12-31 10:00:00"), 3, 10, ts("2027-01-05 10:00:00"), 5, later),
            (17, ts("2026-12-31 10:00:00"), 3, 10, ts("2027-01-05 10:00:00"), 5, later)],
        "payment": [
            (21, 10, 5, 11, Decimal("2.99"), ts("2005-05-24 23:00:00"), later),
            (21, 10, 5, 11, Decimal("2.99"), ts("2005-05-24 23:00:00"), later),
            (22, 20, 6, None, Decimal("1.99"), ts("2005-05-25 12:00:00"), later),
            (23, 99, 99, 999, Decimal("0.00"), ts("2005-05-26 12:00:00"), later),
            (24, 10, 5, 17, Decimal("4.99"), ts("2026-12-31 10:00:00"), later)],
    }


def extracts(spark: SparkSession, changes: dict[str, list[tuple]] | None = None):
    """The fixture as typed extracts; ``changes`` replaces whole tables."""
    data = rows()
    data.update(changes or {})
    return {name: conform(spark.createDataFrame(data[name], EXTRACTS[name]), name)
            for name in EXTRACTS}


def write(spark: SparkSession, folder: str, changes: dict[str, list[tuple]] | None = None) -> str:
    """Write the fixture as one Parquet file per extract under ``folder``."""
    for name, df in extracts(spark, changes).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


DIM_CUSTOMER = [
    (1, 10, "Ann", "Lee", "ann@example.com", "Active", "1 Elm St", "North", "Avon", "Norland"),
    (2, 20, "Bo", "Kim", "", "Inactive", "2 Oak St", "", "Avon", "Norland"),
    (3, 30, "Cy", "Roe", "", "Inactive", "1 Elm St", "North", "Avon", "Norland"),
]
DIM_FILM = [
    (1, 100, "Alpha", "Plot", 2006, "English", 3, Decimal("0.99"), 90, Decimal("9.99"), "PG",
     "Action"),
    (2, 200, "Beta", "", 0, "English", 5, Decimal("2.99"), 0, Decimal("19.99"), "G", "Unknown"),
    (3, 300, "Gamma", "Plot", 2006, "English", 3, Decimal("4.99"), 120, Decimal("29.99"), "R",
     "Action"),
    (4, 300, "Gamma", "Plot", 2006, "English", 3, Decimal("4.99"), 120, Decimal("29.99"), "R",
     "Drama"),
]
DIM_STORE = [
    (1, 7, "Dee Fox", "3 Ash St", "South", "Avon", "Norland"),
    (2, 8, "Unknown", "2 Oak St", "", "Avon", "Norland"),
]
DIM_STAFF = [
    (1, 5, "Dee", "Fox", "", 8, "Active"),
    (2, 6, "Eli", "Orr", "eli@example.com", 7, "Inactive"),
]
FACT_RENTAL = [
    (1, 11, 1, 1, 1, 1, 20050524, 20050525, 0, 0),
    (2, 12, 2, 1, 1, 2, 20050524, 20050528, 3, 0),
    (3, 13, 2, 1, 1, 2, 20050524, 20050528, 4, 1),
    (4, 14, 3, 2, 2, 1, 20050524, None, None, 0),
    (5, 15, 3, 2, 2, 1, 20050524, 20050524, -1, 0),
    (6, 16, 1, 1, 1, 1, 20050524, 20050623, 30, 0),
    (7, 17, 1, 3, 2, 1, 20261231, 20270105, 5, 1),
    (8, 17, 1, 4, 2, 1, 20261231, 20270105, 5, 1),
]
FACT_PAYMENT = [
    (1, 21, 1, 1, 1, 20050524, Decimal("2.99")),
    (2, 22, 2, 2, None, 20050525, Decimal("1.99")),
    (3, 23, 1, 1, None, 20050526, Decimal("0.00")),
    (4, 24, 1, 1, 7, 20261231, Decimal("4.99")),
    (5, 24, 1, 1, 8, 20261231, Decimal("4.99")),
]
