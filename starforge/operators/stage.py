"""Cutting lineage by staging a DataFrame as Parquet in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later passes read compressed columnar files instead of recomputing the
    plan, and a lost executor costs a re-read, not a rebuild of every upstream
    join. Parquet keeps column pruning and vectorized reads, which a
    row-serialized RDD checkpoint does not.
    """
    from starforge.session import shared_dir
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/starforge/stage/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)
