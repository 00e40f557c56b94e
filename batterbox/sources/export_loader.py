"""Idempotent loading of exported CSV files into a typed pitch table and a quarantine table.

A file is the unit of loading. Each run tags its rows with a run id and, only after both tables are written,
appends one manifest row per file. Readers keep rows whose (file, run) pair is in the manifest, so rows of a
run that died midway stay invisible, and a rerun loads exactly the files the manifest lacks: running it again
over the same files adds no rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.sources import export_csv


class ExportLoader:
    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path.suffix("/_SUCCESS")))

    def manifest(self) -> DataFrame | None:
        return self.spark.read.parquet(self._path("files")) if self._exists("files") else None

    def _committed(self, name: str) -> DataFrame:
        manifest = self.manifest()
        table = self.spark.read.parquet(self._path(name))
        return table.join(manifest.select("file_name", "run_id"), ["file_name", "run_id"], "left_semi").drop("run_id")

    def pitches(self) -> DataFrame:
        return self._committed("pitches")

    def rejected(self) -> DataFrame:
        return self._committed("quarantine")

    def state(self) -> str:
        """A digest of the loaded files: the same as long as no other file is loaded, whatever their order."""
        files, total = self.manifest().select(F.count("*"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
        return f"{files}-{abs(int(total or 0)):x}"

    def load(self, lines: DataFrame) -> str:
        """Load every file of ``lines`` not yet in the manifest; returns this run's id.

        Lines are parsed once and kept (memory, spilling to disk) while the three tables are written.
        """
        run_id = uuid.uuid4().hex
        manifest = self.manifest()
        if manifest is not None:
            lines = lines.join(manifest.select("file_name"), "file_name", "left_anti")
            if lines.isEmpty():
                return run_id
        parsed = export_csv.parsed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            checks = export_csv.file_checks(parsed)
            classified = export_csv.classify_parsed(parsed, checks)
            tag = F.lit(run_id).alias("run_id")
            export_csv.typed_pitches(classified).select("*", tag).write.mode("append").parquet(self._path("pitches"))
            export_csv.quarantine(classified).select("*", tag).write.mode("append").parquet(self._path("quarantine"))
            files = export_csv.report_columns(checks).select("file_name", "ok", "data_lines", tag)
            files.write.mode("append").parquet(self._path("files"))
        finally:
            parsed.unpersist()
        return run_id
