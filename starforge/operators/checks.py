"""Constraint checks over warehouse tables, each returning its violations.

Parquet tables enforce no primary key, foreign key, NOT NULL or length bound,
so these jobs do. Every check aggregates before it compares: a primary key is
counted per value (partial aggregation), a foreign key compares the distinct
fact values (not every fact row) with the dimension, and column checks are one
aggregate per table. An empty result means the table passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.schemas import FOREIGN_KEYS, WAREHOUSE, TableSpec

PK_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                          T.StructField("key_value", T.LongType()),
                          T.StructField("occurrences", T.LongType())])
FK_SCHEMA = T.StructType([T.StructField("fact_table", T.StringType()),
                          T.StructField("fact_column", T.StringType()),
                          T.StructField("missing_value", T.LongType()),
                          T.StructField("rows", T.LongType())])
NULL_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("column_name", T.StringType()),
                            T.StructField("null_rows", T.LongType())])
DOMAIN_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("column_name", T.StringType()),
                              T.StructField("bad_rows", T.LongType())])


def _union(spark: SparkSession, frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for f in frames:
        out = out.unionByName(f)
    return out


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that repeat, and the NULL key, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where((F.col("occurrences") > 1) | F.col(key).isNull())
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                      F.col("occurrences").cast("long"))


def check_primary_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union(spark, [primary_key_violations(df, t, WAREHOUSE[t].key)
                          for t, df in tables.items()], PK_SCHEMA)


def check_foreign_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL fact values that their dimension lacks, with the fact rows that hold them.

    Each fact is read once: its key columns become (column, value) rows, counted
    by every task before they are shuffled. One join then compares the distinct
    values of all columns with the keys of all dimensions.
    """
    declared = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    if not declared:
        return spark.createDataFrame([], FK_SCHEMA)
    values, keys = [], []
    for fact in sorted({k[0] for k in declared}):
        columns = F.array(*[F.struct(F.lit(c).alias("fact_column"), F.lit(d).alias("_dim"),
                                     F.col(c).cast("long").alias("missing_value"))
                            for f, c, d, _ in declared if f == fact])
        values.append(tables[fact].select(F.inline(columns)).where("missing_value IS NOT NULL")
                      .groupBy("fact_column", "_dim", "missing_value").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(fact).alias("fact_table"), "*"))
    for dim, key in sorted({(d, k) for _, _, d, k in declared}):
        keys.append(tables[dim].select(F.lit(dim).alias("_dim"), F.col(key).cast("long").alias("missing_value")))
    values, keys = (reduce(DataFrame.unionByName, frames) for frames in (values, keys))
    return values.join(keys, ["_dim", "missing_value"], "left_anti").select(*FK_SCHEMA.names)


def _unpivot(counts: DataFrame, table: str, value_name: str) -> DataFrame:
    cols = counts.columns
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias(value_name))
        for c in cols])).alias("s"))
    return (stacked.select(F.lit(table).alias("table_name"), "s.column_name", f"s.{value_name}")
            .where(F.col(value_name) > 0))


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL counts of the table's required columns, in one aggregate."""
    counts = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c)
                      for c in spec.required])
    return _unpivot(counts, spec.name, "null_rows")


def check_required_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union(spark, [null_violations(df, WAREHOUSE[t]) for t, df in tables.items()],
                  NULL_SCHEMA)


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Counts of values over their length bound or outside their numeric range."""
    rules = {}
    for c, n in spec.max_length.items():
        rules[c] = F.length(F.col(c)) > n
    for c, lo, hi, extra in spec.ranges:
        v = F.col(c)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        if extra:
            ok = ok | v.isin(*extra)
        rules[c] = ~ok
    for c, bound in spec.abs_max.items():
        rules[c] = F.abs(F.col(c)) > F.lit(bound)
    if not rules:
        return None
    counts = df.agg(*[F.sum(F.when(rule, 1).otherwise(0)).alias(c) for c, rule in rules.items()])
    return _unpivot(counts, spec.name, "bad_rows")


def check_value_domains(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [domain_violations(df, WAREHOUSE[t]) for t, df in tables.items()]
    return _union(spark, [f for f in frames if f is not None], DOMAIN_SCHEMA)


def keys_hold(tables: Mapping[str, DataFrame]) -> bool:
    """Whether every primary key is unique and not NULL, and every foreign key known.

    Surrogate keys lie close together, so each task marks those it meets in bitmaps of
    32,768 keys, and only bitmaps are shuffled. A primary key repeats where a bitmap has
    fewer marks than rows; a foreign key is unknown where it adds marks to its dimension's.
    """
    names, marks = list(tables), []
    for i, (table, df) in enumerate(tables.items()):
        columns = [(i, True, WAREHOUSE[table].key)]
        columns += [(names.index(d), False, c) for f, c, d, _ in FOREIGN_KEYS if f == table and d in tables]
        for dim, own, column in columns:
            key = F.col(column).cast("long")
            rows = df if own else df.where(key.isNotNull())
            marks.append(rows.groupBy(F.bitmap_bucket_number(key).alias("_part")).agg(
                F.count(F.lit(1)).alias("_rows"), F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("_keys"))
                .select(F.lit(dim).alias("_dim"), F.lit(own).alias("_own"), "*"))
    own_rows = F.coalesce(F.sum(F.when(F.col("_own"), F.col("_rows"))), F.lit(0))
    own_keys = F.coalesce(F.sum(F.when(F.col("_own"), F.bitmap_count("_keys"))), F.lit(0))
    wrong = reduce(DataFrame.unionByName, marks).groupBy("_dim", "_part").agg(
        own_rows.alias("_rows"), own_keys.alias("_own"), F.bitmap_count(F.bitmap_or_agg("_keys")).alias("_all"))
    return not wrong.where("_rows != _own OR _all != _own").head(1)


def all_violations(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four checks of stored tables, by name; those of keys list rows only if ``keys_hold`` fails."""
    found = {"required_columns": check_required_columns(spark, tables),
             "value_domains": check_value_domains(spark, tables)}
    if not keys_hold(tables):
        found |= {"primary_keys": check_primary_keys(spark, tables),
                  "foreign_keys": check_foreign_keys(spark, tables)}
    return found


class ConstraintViolation(RuntimeError):
    """Raised when a warehouse version fails a check; carries a summary."""
