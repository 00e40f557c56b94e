"""Exported CSV files read straight from storage as the rows the export parser takes: one row per raw line,
``(file_name, line_no, line)``, with ``line_no`` counted from 1 within each file.

Files are read as text and split by Spark like any other input, so a large file is read by many tasks. Line
numbers come from the splits: every split of a file is read in order by one task, so a line's number is its
position within the split plus the number of lines in the file's earlier splits. The lines are stored once, with
their split and position, so both steps see the same splits whatever executors come or go. Lines are counted per split
first (a grouping that combines map-side), the counts become offsets per file with a window over the small split
table, and the offsets are joined back; the split table is broadcast only when its measured size allows.

Lines end at ``\\n`` only: a carriage return before it stays in the line, as it does in the stored export
lines, so the parser sees CRLF files as they are. Spark's text reader drops a UTF-8 byte-order mark at the
start of a file, which the parser would ignore anyway (so ``has_bom`` reads false for files loaded this way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.plans.common import fresh_output_dir

# Split tables up to this many rows are broadcast to the line scan; larger ones are joined by shuffle.
SPLIT_BROADCAST_ROWS = 200_000


def read_export_files(spark: SparkSession, path: str | list[str], split_broadcast_rows: int = SPLIT_BROADCAST_ROWS
                      ) -> DataFrame:
    """Every line of the CSV files under ``path`` with its file (full path) and line number."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    path = fresh_output_dir(spark, "export_lines")
    raw.write.parquet(path)
    return number_lines(spark.read.schema(raw.schema).parquet(path), split_broadcast_rows)


def split_offsets(raw: DataFrame) -> DataFrame:
    """First position of every split, and the lines in its file before it."""
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "file_name", "_split", "_first_id", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )


def number_lines(raw: DataFrame, split_broadcast_rows: int = SPLIT_BROADCAST_ROWS, offsets: DataFrame | None = None) -> DataFrame:
    """Stored lines (file_name, _split, _id, line) with their number in the file; a line without an offset is an error."""
    offsets = split_offsets(raw) if offsets is None else offsets
    if offsets.count() <= split_broadcast_rows:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["file_name", "_split"], "left")
    lost = F.raise_error(F.concat(F.lit("no line offset for a split of "), "file_name")).cast("bigint")
    line_no = F.coalesce(F.col("_id") - F.col("_first_id") + F.col("_before") + F.lit(1), lost).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")
