"""Collapsing change extracts: exact repeats, current versions, version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats (or repeats of ``subset`` when the source promises that
    rows equal there are copies). Partial aggregation removes repeats map-side
    before the shuffle."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def current_versions(df: DataFrame, key: str, version: str = "last_update",
                     count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    The extracts promise that rows equal in key and version are copies, so each
    column is taken with its own ``max_by(column, version)``. Unlike a max over
    a struct of the whole row, these aggregates keep fixed-width buffers (hash
    aggregation) and Catalyst drops the ones a query never uses, so the scan reads
    only the columns needed downstream. ``count_as`` adds the number of distinct
    versions seen for the key.

    The only shuffle is on ``key``, whose groups are one entity's few versions. The
    rows are shuffled before they are aggregated: few of a file's rows share a key,
    so aggregating each file first would hold nearly all its rows in memory, and
    send every column with a version of its own.
    """
    df = df.repartition(key)
    others = [c for c in df.columns if c not in (key, version)]
    aggs = [F.max(F.col(version)).alias(version)]
    aggs += [F.max_by(F.col(c), F.col(version)).alias(c) for c in others]
    if count_as:
        aggs.append(F.count_distinct(F.col(version)).cast("int").alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(*df.columns, *([count_as] if count_as else []))


def version_intervals(df: DataFrame, key: str, version: str = "last_update",
                      valid_from: str = "valid_from", valid_to: str = "valid_to",
                      is_current: str = "is_current") -> DataFrame:
    """One row per distinct (key, version) with its validity interval.

    ``valid_to`` is the next greater version of the same key (NULL for the
    latest), ``is_current`` marks the latest. The window is partitioned by the
    entity key, so each task orders one entity's handful of versions.
    """
    dedup = df.dropDuplicates([key, version])
    w = Window.partitionBy(key).orderBy(F.col(version))
    nxt = F.lead(F.col(version)).over(w)
    return (dedup.withColumn(valid_from, F.col(version))
            .withColumn(valid_to, nxt)
            .withColumn(is_current, F.col(valid_to).isNull()))
