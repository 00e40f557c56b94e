"""Structured Streaming jobs over the pitch feed as it lands in a folder of Parquet files.

Each job keeps a streaming aggregate whose state lives in the query's checkpoint, so a stopped job resumes
from its last committed micro-batch without losing or double-counting rows. No watermark is set by default:
the feed delivers rows up to weeks late and every late row must still count. Passing ``allowed_lateness``
bounds the state instead, at the price of dropping rows later than that.

Results go to snapshot tables keyed by the micro-batch id: a retried batch writes a fresh attempt of the same
snapshot, readers take the newest complete one, and nothing is overwritten in place. A running job retires its own older
snapshots.

The roster is not known in advance in a stream (a batter becomes rostered when a pitch for the team arrives),
so the aggregates carry a per-batter ``rostered`` flag over all cleaned pitches and the result is filtered on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions import flags
from batterbox.functions.geometry import x_bin, y_bin
from batterbox.functions.text import present
from batterbox.operators.batting import LINE_COLUMNS, add_rates, counting_aggs
from batterbox.operators.cleaning import clean_pitches
from batterbox.operators.zones import zone_share_from_cells
from batterbox.sources.versioned import MergedTable, VersionedTable


#: Snapshots that a running job leaves for readers that are still at them.
KEPT_SNAPSHOTS = 5
#: Micro-batches of changes after which they are written as one table.
COMPACT_EVERY = 20


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its result."""

    checkpoint: str
    output: str


def read_feed(
    spark: SparkSession, feed_dir: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The pitch feed folder as a stream; files are taken oldest first."""
    schema = schema or spark.read.parquet(feed_dir).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def _maybe_watermark(df: DataFrame, allowed_lateness: str | None) -> DataFrame:
    return df.withWatermark("pitch_time", allowed_lateness) if allowed_lateness else df


def _rostered(cfg: ReportConfig):
    return F.max(F.coalesce(F.col("batter_team") == F.lit(cfg.team), F.lit(False)).cast("int")).alias("_rostered")


def batting_state(feed: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Streaming aggregate: counting statistics per batter name over all cleaned pitches, and the roster flag."""
    clean = clean_pitches(feed).filter(F.col("batter").isNotNull())
    return clean.groupBy("batter").agg(*counting_aggs(), _rostered(cfg))


def batting_line_from_state(state: DataFrame) -> DataFrame:
    """The report's batting line from :func:`batting_state` rows: rostered batters only, rates added."""
    return add_rates(state.filter(F.col("_rostered") == 1)).select("batter", *LINE_COLUMNS)


def zone_state(feed: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Streaming aggregate: counted pitches per batter, pitcher hand and grid cell, plus the roster flag.

    Pitches that are not counted still land in a (batter, NULL, NULL) group so that the flag sees them.
    """
    clean = clean_pitches(feed).filter(F.col("batter").isNotNull())
    counted = flags.seen_pitch() & F.col("pitcher_throws").isin(list(cfg.hands))
    cell = x_bin(cfg) * F.lit(10) + y_bin(cfg)
    keyed = clean.select(
        "batter", "batter_team",
        F.when(counted & cell.isNotNull(), F.col("pitcher_throws")).alias("pitcher_throws"),
        F.when(counted, cell).alias("_cell"),
    )
    return keyed.groupBy("batter", "pitcher_throws", "_cell").agg(
        F.count_if(F.col("_cell").isNotNull()).alias("pitches"), _rostered(cfg)
    )


def zone_share_from_state(state: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share grids of the rostered batters from :func:`zone_state` rows, which are read once.

    A batter has a row for each hand and cell and one more at most, so the window is small; the grids are then counted where
    it leaves the rows.
    """
    flagged = state.withColumn("_r", F.max("_rostered").over(Window.partitionBy("batter")))
    return zone_share_from_cells(flagged.filter(F.col("_r") == 1), cfg)


def game_count_updates(feed: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Streaming aggregate: pitches per game, batting team and hour of pitch time (UTC, aligned to the hour)."""
    rows = _maybe_watermark(feed, allowed_lateness).filter(present(F.col("batter_team")))
    return rows.groupBy("game_uid", "batter_team", F.window("pitch_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("pitches")
    ).select("game_uid", "batter_team", F.col("w.start").alias("window_start"), "pitches")


def _snapshot_sink(table: VersionedTable, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a later reading doesn't update the state again; readings side by side would, so a result reads it once
        try:
            table.write(finish(batch), version=int(batch_id) + 1)
            table.retire(KEPT_SNAPSHOTS)
        finally:
            batch.unpersist()

    return write


def _start(agg: DataFrame, mode: str, sink, paths: StreamPaths, available_now: bool, name: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).foreachBatch(sink)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_batting_line(
    feed: DataFrame, paths: StreamPaths, cfg: ReportConfig = DEFAULT, available_now: bool = True
) -> StreamingQuery:
    """Keep the batting line table current: each micro-batch writes the whole (small) line table."""
    table = VersionedTable(feed.sparkSession, paths.output)
    return _start(batting_state(feed, cfg), "complete", _snapshot_sink(table, batting_line_from_state), paths,
                  available_now, "batting_line")


def start_zone_share(
    feed: DataFrame, paths: StreamPaths, cfg: ReportConfig = DEFAULT, available_now: bool = True
) -> StreamingQuery:
    """Keep the dense pitch-share grids current from the stream."""
    table = VersionedTable(feed.sparkSession, paths.output)
    return _start(zone_state(feed, cfg), "complete",
                  _snapshot_sink(table, lambda s: zone_share_from_state(s, cfg)), paths, available_now, "zone_share")


def start_game_counts(
    feed: DataFrame, paths: StreamPaths, allowed_lateness: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Hourly pitch counts per game and batting team; each micro-batch appends the windows it changed.

    From time to time the changes are written as one table, so that neither storage nor reads grow with the batches.
    """
    table = MergedTable(feed.sparkSession, paths.output, _latest_counts)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("_batch", F.lit(int(batch_id))), version=int(batch_id) + 1)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact(KEPT_SNAPSHOTS)

    return _start(game_count_updates(feed, allowed_lateness), "update", append_changes, paths, available_now,
                  "live_game_counts")


def _latest_counts(changes: DataFrame) -> DataFrame:
    """For every window the value from the latest micro-batch that changed it."""
    latest = changes.groupBy("game_uid", "batter_team", "window_start").agg(F.max(F.struct("_batch", "pitches")).alias("v"))
    return latest.select("game_uid", "batter_team", "window_start", "v.pitches", "v._batch")


def read_game_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts of every game, batting team and hour."""
    latest = MergedTable(spark, output, _latest_counts).read()
    return latest.select("game_uid", "batter_team", "window_start", F.col("pitches").cast("bigint"))


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, output).read()


def refresh_batting_line(
    spark: SparkSession,
    feed_dir: str,
    paths: StreamPaths,
    cfg: ReportConfig = DEFAULT,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One scheduled run of the incremental refresh: take every feed file that arrived since the last run,
    fold it into the stored state, write the batting line, and stop. Safe to kill and rerun at any point."""
    feed = read_feed(spark, feed_dir, schema, max_files_per_trigger)
    start_batting_line(feed, paths, cfg, available_now=True).awaitTermination()
    return read_snapshot(spark, paths.output)
