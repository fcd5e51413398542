"""What the operators' Arrow functions need on every executor."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Rows vary from a few numbers to megabytes of text, so bytes bound a batch before rows do.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_shipped: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Bound Arrow batches and send this package to the executors, once per application.

    Executors import the operators' functions by name, so that what a Python
    worker has loaded (a tokenizer, its word cache) serves all of its tasks.
    """
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "starforge_package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(PACKAGE)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def release_memory() -> None:
    """Give freed memory back to the system, which allocators otherwise keep for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_batches(rows: DataFrame, run: Callable, schema) -> DataFrame:
    """``rows.mapInArrow(run, schema)``, whose workers are small again after each task.

    Spark keeps Python workers for later tasks, several to a core where one
    function feeds another, so what they hold while idle counts.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()
    return rows.mapInArrow(task, schema)
