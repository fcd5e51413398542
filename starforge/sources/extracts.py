"""Typed reads of the operational extracts (Parquet files or a JDBC database)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.schemas import EXTRACTS


class SchemaMismatch(ValueError):
    """An extract column is missing or has a type other than its declared one."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of extract ``name`` and check their types.

    Extra columns (and the opaque ``address.location``) are dropped; a missing
    column or a type that differs from the declaration raises ``SchemaMismatch``.
    Only declared columns reach the plan, so the scan reads nothing else.
    """
    declared = EXTRACTS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"{name}.{f.name} is missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{name}.{f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def extract_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one extract from ``directory/name.parquet`` with its declared schema."""
    return conform(spark.read.parquet(extract_path(directory, name)), name)


def read_extracts(spark: SparkSession, directory: str,
                  names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read several extracts (all twelve by default) from one folder."""
    return {n: read_extract(spark, directory, n) for n in (names or EXTRACTS)}


def read_jdbc_extract(spark: SparkSession, url: str, name: str, *,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int = 1,
                      properties: dict | None = None) -> DataFrame:
    """Read one operational table over JDBC in parallel id slices.

    ``partition_column`` with ``lower_bound``/``upper_bound`` splits the read into
    ``num_partitions`` range queries that executors run side by side. All rows are
    read. Slices see the database at slightly different times, so read from a
    replica that stands still where that matters. A column that the database lacks
    raises ``SchemaMismatch``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return typed_columns(df, name)


def typed_columns(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of extract ``name``, whatever case and types a database gives them."""
    found = {c.lower(): c for c in df.columns}
    missing = [f.name for f in EXTRACTS[name].fields if f.name.lower() not in found]
    if missing:
        raise SchemaMismatch(f"{name} lacks {', '.join(missing)}")
    return df.select(*[F.col(found[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in EXTRACTS[name].fields])


def read_jdbc_extracts(spark: SparkSession, url: str,
                       bounds: dict[str, tuple[str, int, int, int]],
                       properties: dict | None = None) -> dict[str, DataFrame]:
    """Read all twelve tables; ``bounds`` gives the slicing column, bounds and
    partition count of the tables worth splitting."""
    out = {}
    for name in EXTRACTS:
        column, lo, hi, parts = bounds.get(name, (None, None, None, 1))
        out[name] = read_jdbc_extract(spark, url, name, partition_column=column,
                                      lower_bound=lo, upper_bound=hi, num_partitions=parts,
                                      properties=properties)
    return out
