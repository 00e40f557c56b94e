"""Jobs over the raw CSV export lines: header validation, quarantine and typed loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.plans.common import fresh_output_dir
from batterbox.sources import export_csv
from batterbox.sources.export_loader import ExportLoader
from batterbox.sources.tables import read_export_lines


def export_file_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported file's header checked against the expected pitch columns."""
    return export_csv.schema_report(read_export_lines(spark, folder))


def _load(spark: SparkSession, folder: str) -> ExportLoader:
    loader = ExportLoader(spark, fresh_output_dir(spark, "export_load"))
    loader.load(read_export_lines(spark, folder))
    return loader


def ingest_export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pitch rows of every well-formed export line, loaded into a table under the checkpoint folder."""
    return _load(spark, folder).pitches()


def export_csv_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected export line with the first reason it fails, as written by the load."""
    return _load(spark, folder).rejected()
