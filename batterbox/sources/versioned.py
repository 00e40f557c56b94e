"""Parquet tables whose writes can be retried after a crash without loss.

A write fills a new folder ``v=<n>.<attempt>``; Spark's job commit leaves a ``_SUCCESS`` marker. A write that dies midway
leaves a folder without the marker, which readers ignore and the next write skips over. ``VersionedTable`` keeps whole
snapshots, of which the newest counts. ``MergedTable`` keeps a log of merged batches above a snapshot, so that a merge costs
what its batch costs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshot_dirs(self) -> list[tuple[int, bool]]:
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[len(_PREFIX):].split(".")[0]
            if status.isDirectory() and name.startswith(_PREFIX) and number.isdigit():
                complete = fs.exists(status.getPath().suffix("/_SUCCESS"))
                found.append((int(number), bool(complete), name))
        return sorted(found)

    def _latest(self) -> tuple[int, str] | None:
        complete = [(v, name) for v, ok, name in self._snapshot_dirs() if ok]
        return complete[-1] if complete else None

    def latest_version(self) -> int | None:
        latest = self._latest()
        return latest[0] if latest else None

    def read(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{latest[1]}")

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as snapshot ``version`` (default: the next number) and return the number.

        Each attempt gets its own folder, so a retried write never touches an earlier attempt's files.
        """
        if version is None:
            dirs = self._snapshot_dirs()
            version = (dirs[-1][0] + 1) if dirs else 1
        folder = f"{self.path}/{_PREFIX}{version:012d}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        self._written.append(folder)
        return version

    def retire(self, keep: int) -> None:
        """Delete the folders that this object wrote itself, except for the last ``keep``. Those of earlier runs stay."""
        old, self._written = self._written[: len(self._written) - keep], self._written[-keep:] if keep else []
        _, fs = self._fs()
        for folder in old:
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder), True)


class MergedTable:
    """One row per key, as ``reducer`` leaves of all rows ever merged. One writer at a time.

    ``reducer`` must give the same table for any split of the rows into batches, in any order and with repeats (such as
    keeping the latest version per key). Then a batch can be merged again after a stop.
    """

    def __init__(self, spark: SparkSession, path: str, reducer: Callable[[DataFrame], DataFrame]):
        self.spark, self.reducer, self.path = spark, reducer, path.rstrip("/")
        self.base, self.log = VersionedTable(spark, f"{self.path}/base"), VersionedTable(spark, f"{self.path}/log")

    def _pending(self) -> list[str]:
        """Folders of the log that the base doesn't hold yet."""
        held = self.base.latest_version() or 0
        return [f"{self.log.path}/{name}" for number, complete, name in self.log._snapshot_dirs() if complete and number > held]

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Add ``batch`` to the log; the rest of the table is neither read nor written."""
        return self.log.write(self.reducer(batch), version)

    def read(self) -> DataFrame:
        parts = [self.spark.read.parquet(folder) for folder in self._pending()]
        if self.base.latest_version() is not None:
            parts.append(self.base.read())
        if not parts:
            raise FileNotFoundError(f"nothing merged under {self.path}")
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return self.reducer(whole) if len(parts) > 1 else whole

    def compact(self, keep: int = 1) -> None:
        """Write the whole table as the new base, once the log has grown long, and retire this object's older folders."""
        latest = self.log.latest_version()
        if latest is not None and latest > (self.base.latest_version() or 0):
            self.base.write(self.read(), latest)
            self.base.retire(keep)
            self.log.retire(keep)

    def merge_files(self, files: list[str]) -> list[str]:
        """Merge those Parquet ``files`` that were not merged before, and return them.

        They are noted only after their rows are in the log. If a run stops in between, the next one merges them again.
        """
        noted = VersionedTable(self.spark, f"{self.path}/files")
        known = {name for number, complete, name in noted._snapshot_dirs() if complete}
        merged = {r.file for name in known for r in self.spark.read.parquet(f"{noted.path}/{name}").collect()}
        new = sorted(set(files) - merged)
        if new:
            self.merge(self.spark.read.parquet(*new))
            noted.write(self.spark.createDataFrame([(f,) for f in new], "file string").select(F.col("file")))
        return new
