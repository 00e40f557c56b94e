"""The end-to-end hitting report job and its parts: names, nested records, storage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from batterbox.config import DEFAULT, LINE_HEADERS, LINE_TITLE, OVERALL_HEADERS, PITCH_TYPE_HEADERS, PITCH_TYPE_TITLE, ReportConfig
from batterbox.operators import report
from batterbox.operators.cleaning import clean_pitches, feed_team_roster, restrict_to_roster
from batterbox.plans import sql_text as S
from batterbox.plans.batting_plans import (
    BATTING_LINE_SQL, OVERALL_STATS_SQL, PITCH_TYPE_STATS_SQL, batting_line_job, overall_stats_job, pitch_type_stats_job)
from batterbox.plans.common import fresh_output_dir, load_roster_pitches, standing_dir
from batterbox.sources.export_loader import ExportLoader
from batterbox.sources.tables import read_export_lines, read_pitches


#: Columns of the feed that no panel of the report reads.
UNPRINTED = ("notes", "auto_pitch_type", "rel_speed", "spin_rate", "pitcher", "pitcher_id", "pitcher_team", "received_at")


def _roster_and_pitches(pitches: DataFrame, cfg: ReportConfig):
    roster = feed_team_roster(pitches, cfg)
    return roster, restrict_to_roster(clean_pitches(pitches), roster, cfg)


def report_manifest_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per rostered batter naming their report, as stored beside the reports."""
    target = fresh_output_dir(spark, "reports")
    write_reports_to(spark, folder, target, cfg)
    return spark.read.parquet(f"{target}/manifest")


def printed_batting_line_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The batting line under the headers that the report prints."""
    return report.display_columns(batting_line_job(spark, folder, cfg), LINE_HEADERS)


def printed_pitch_types_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The pitch-type table under the headers that the report prints."""
    return report.display_columns(pitch_type_stats_job(spark, folder, cfg), PITCH_TYPE_HEADERS)


def printed_overall_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The overall swing and contact table under the headers that the report prints."""
    return report.display_columns(overall_stats_job(spark, folder, cfg), OVERALL_HEADERS)


def printed_report_tables_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The three tables of every report as printed: one row per cell."""
    return report.printed_tables(load_roster_pitches(spark, folder, cfg), cfg)


def _cells_sql(table: str, number: int, title: str | None, headers: tuple[tuple[str, str], ...]) -> str:
    row = "row_order" if number == 3 else "1"
    return "\nUNION ALL ".join(
        f"SELECT batter, {number} AS table_no, {row} AS row_no, {i} AS column_no, {S.quoted(title)} AS title, {S.quoted(header)} AS header, "
        + ("NULL::DOUBLE AS value, pitch_type AS text" if c == "pitch_type" else f"CAST({c} AS DOUBLE) AS value, NULL::VARCHAR AS text")
        + f" FROM {table}" for i, (c, header) in enumerate(headers, 1))


PRINTED_REPORT_TABLES_SQL = f"""WITH l AS ({BATTING_LINE_SQL}), o AS ({OVERALL_STATS_SQL}), t AS ({PITCH_TYPE_STATS_SQL})
{_cells_sql("l", 1, LINE_TITLE, LINE_HEADERS)}
UNION ALL {_cells_sql("o", 2, None, OVERALL_HEADERS)}
UNION ALL {_cells_sql("t", 3, PITCH_TYPE_TITLE, PITCH_TYPE_HEADERS)}"""


REPORT_MANIFEST_SQL = f"""WITH {S.clean_cte()},
n AS (
  SELECT batter,
    CASE WHEN strpos(batter, ', ') > 0
      THEN split_part(batter, ', ', 2) || ' ' || split_part(batter, ', ', 1) ELSE batter END AS display_name
  FROM roster
),
t AS (SELECT *, display_name || ' Hitting Report' AS title FROM n),
f AS (SELECT *, title || '.pdf' AS file_name, replace(batter, ', ', '_') AS file_key FROM t)
SELECT *, count(*) OVER (PARTITION BY file_name) > 1 AS collides FROM f"""


def report_bundle_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One nested record per rostered batter with every bounded report panel."""
    roster, rp = _roster_and_pitches(read_pitches(spark, folder), cfg)
    return report.report_bundle(rp, roster, cfg)


def write_reports_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report records stored one folder per batter, read back (the folder key is ``batter_key``)."""
    target = fresh_output_dir(spark, "reports")
    write_reports_to(spark, folder, target, cfg, per_batter=True)
    return spark.read.parquet(f"{target}/records")


def write_reports_to(
    spark: SparkSession, folder: str, target: str, cfg: ReportConfig = DEFAULT, per_batter: bool = False,
    fmt: str = "parquet",
) -> None:
    """Store the report of the pitches in ``folder``; see :func:`write_reports_of`."""
    write_reports_of(read_pitches(spark, folder), target, cfg, per_batter, fmt)


def write_reports_of(
    pitches: DataFrame, target: str, cfg: ReportConfig = DEFAULT, per_batter: bool = False, fmt: str = "parquet"
) -> None:
    """Build and store the whole report of any pitch table: records, chart points and the manifest, side by side under ``target``.

    The roster's pitches are computed once and kept (memory, spilling to disk) while the panels read them.
    """
    roster, rp = _roster_and_pitches(pitches, cfg)
    rp = rp.drop(*UNPRINTED).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bundle = report.report_bundle(rp, roster, cfg)
        report.write_reports(bundle, f"{target}/records", fmt=fmt, per_batter=per_batter)
        report.write_chart_points(report.chart_points(rp, cfg), f"{target}/points")
        report.report_names(roster).write.mode("errorifexists").parquet(f"{target}/manifest")
    finally:
        rp.unpersist()


def hitter_reports_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """End to end: raw pitches to one stored report per rostered batter; returns the stored records."""
    target = fresh_output_dir(spark, "hitter_reports")
    write_reports_to(spark, folder, target, cfg)
    return spark.read.parquet(f"{target}/records")


def report_exports(spark: SparkSession, lines: DataFrame, target: str, cfg: ReportConfig = DEFAULT) -> str:
    """Load the device's export files into ``target`` and store the reports of all loaded files; returns the reports' folder.

    Files load once; rejected lines go to the load's quarantine with their reasons. Reports lie under a digest of the files
    they are made of, and their manifest comes last. So a second run over the same files writes nothing, and a run that
    was stopped is made up for by the next.
    """
    loader = ExportLoader(spark, f"{target}/exports")
    loader.load(lines)
    attempts = f"{target}/reports/{loader.state()}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{attempts}/*/manifest/_SUCCESS")
    finished = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if finished:
        return f"{attempts}/{finished[0].getPath().getParent().getParent().getName()}"
    folder = f"{attempts}/{uuid.uuid4().hex}"
    write_reports_of(loader.pitches(), folder, cfg)
    return folder


def export_hitter_reports_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """From the device's CSV export lines to one stored report per rostered batter: their titles, pitches and batting lines."""
    lines = read_export_lines(spark, folder)
    stored = report_exports(spark, lines, standing_dir(spark, "export_reports", lines), cfg)
    return spark.read.parquet(f"{stored}/records").select("batter", "title", "overall.pitches", "batting_line.*")
