"""A versioned Parquet warehouse with an all-at-once publish.

Layout under the warehouse root::

    versions/<version>/<table>/<attempt>/part-*.parquet   table data, one attempt per write
    versions/<version>/_done/<table>.json                 marks a staged table complete
    _published/<number>.json                              one marker per published version
    _replaced/<id>.json                                   folders that others have replaced

Parquet has no multi-table transaction, so a publish is one new marker file
naming the seven table folders; readers take the marker with the highest
number and see the previous complete warehouse or the new one, never a mix.
Markers are written under a draft name and renamed. HDFS and local file systems
do that in one step and refuse a name that exists; on object stores without such
a rename, let one publisher run at a time. Tables are never overwritten: a rerun
of a stopped write goes to a new attempt folder and only the completed attempt
is marked.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession


class HadoopFiles:
    """Small file operations through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)))

    def create(self, p: str, text: str) -> bool:
        """Create ``p`` holding all of ``text``, or nothing; False when it already exists.

        The text goes to a temporary name first, so readers never meet half a file.
        """
        fs, path = self._fs(p), self._path(p)
        if fs.exists(path):
            return False
        draft = self._path(f"{p}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(path) or not fs.rename(draft, path):
            fs.delete(draft, False)
            return False
        return True

    def read_markers(self, folder: str) -> list[dict]:
        """All complete JSON markers of ``folder`` in order; one cut short by a crash is left out."""
        found = []
        for name in self.list_names(folder):
            if name.endswith(".json"):
                try:
                    found.append(json.loads(self.read(f"{folder}/{name}")))
                except ValueError:
                    continue
        return found

    def read(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, p: str) -> None:
        self._fs(p).delete(self._path(p), True)


class WarehouseStore:
    """Staging, completion markers and publishing for one warehouse root."""

    # Table folders written by this process: the only ones that it may delete again.
    made: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    # staging -------------------------------------------------------------
    def version_dir(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def _done(self, version: str, table: str) -> str:
        return f"{self.version_dir(version)}/_done/{table}.json"

    def staged_path(self, version: str, table: str) -> str | None:
        """The completed attempt of ``table`` in ``version``, if any."""
        marker = self._done(version, table)
        if not self.files.exists(marker):
            return None
        return self.replacement(json.loads(self.files.read(marker))["path"])

    def replacement(self, path: str) -> str:
        moved = {k: v for m in self.files.read_markers(f"{self.root}/_replaced") for k, v in m.items()}
        while path in moved:
            path = moved[path]
        return path

    def write(self, table: DataFrame, path: str) -> str:
        table.write.mode("errorifexists").parquet(path, compression="zstd")
        self.made.add(path)
        return path

    def replace(self, folders: dict[str, str]) -> list[str]:
        """Let readers of each old folder, in any version, find its new one from now on.

        Old folders of this process are deleted. Those of earlier ones are
        returned: their owner has to delete them.
        """
        if folders and not self.files.create(f"{self.root}/_replaced/{uuid.uuid4().hex}.json",
                                             json.dumps(folders)):
            raise RuntimeError("the folders could not be replaced; rerun to retry")
        return self.discard(list(folders))

    def discard(self, folders: list[str]) -> list[str]:
        """Delete those folders that this process wrote; return the others."""
        own = [f for f in folders if f in self.made]
        for folder in own:
            self.files.delete(folder)
            self.made.discard(folder)
        return [f for f in folders if f not in own]

    def stage(self, version: str, table: str, df: DataFrame, rows: int | None = None) -> str:
        """Write ``df`` as a new attempt of ``table`` and mark it complete."""
        path = self.write(df, f"{self.version_dir(version)}/{table}/{uuid.uuid4().hex}")
        if rows is None:
            rows = self.spark.read.parquet(path).count()
        record = json.dumps({"path": path, "rows": rows})
        if not self.files.create(self._done(version, table), record):
            # Another attempt finished first; keep the one already marked.
            return self.staged_path(version, table)
        return path

    def staged_rows(self, version: str, table: str) -> int:
        return int(json.loads(self.files.read(self._done(version, table)))["rows"])

    def read_staged(self, version: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.staged_path(version, table))

    # publishing ----------------------------------------------------------
    def _published_dir(self) -> str:
        return f"{self.root}/_published"

    def history(self) -> list[dict]:
        """All published versions, oldest first: number, version, published_at, fingerprint of
        the source rows, folder and row count of every table, and what else was recorded."""
        records = self.files.read_markers(self._published_dir())
        for record in records:
            record["tables"] = {t: self.replacement(p) for t, p in record["tables"].items()}
        return records

    def published(self) -> dict | None:
        """The version that readers get, or None before the first publish."""
        records = self.history()
        return records[-1] if records else None

    def publish(self, version: str, tables: list[str], fingerprint: str, **more) -> dict:
        """Switch readers to ``version`` in one step (a new publish marker)."""
        staged = {t: self.staged_path(version, t) for t in tables}
        if any(p is None for p in staged.values()):
            raise RuntimeError(f"version {version} has unstaged tables")
        last = self.published()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if last:  # clocks may differ between publishers
            now = max(now, dt.datetime.fromisoformat(last["published_at"]) + dt.timedelta(microseconds=1))
        number = last["number"] + 1 if last else 1
        record = {"number": number, "version": version, "published_at": now.isoformat(),
                  "fingerprint": fingerprint, "tables": staged,
                  "rows": {t: self.staged_rows(version, t) for t in tables}, **more}
        if not self.files.create(f"{self._published_dir()}/{number:020d}.json", json.dumps(record)):
            raise RuntimeError("another publish happened concurrently; rerun to retry")
        return record

    def path(self, table: str, number: int | None = None) -> str:
        """The folder of ``table`` in the published version, or in an earlier one by its number."""
        found = [r for r in self.history() if number in (None, r["number"])]
        if not found:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return found[-1]["tables"][table]

    def read(self, table: str, number: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(table, number))
