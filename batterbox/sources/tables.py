"""Parquet tables of the pitch-tracking warehouse.

Every table lives in one folder as ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes the columns a
query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("pitches", "games", "players", "teams", "export_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder."""
    return spark.read.parquet(table_path(folder, name))


def read_pitches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pitches")


def read_games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "games")


def read_players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
