"""The hitting report per rostered batter: names and file names, one nested record of every bounded panel,
and the storage of both.

A record holds the batting line, the overall row, the pitch-type table (one row per type), the dense grids with
their colour positions (9 cells per panel) and the number of points per chart: all bounded by the report's
shape, never by a batter's pitch count. The chart points themselves grow with the batter's pitches, so they are
stored as a flat table keyed by batter next to the records instead of being collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, LINE_HEADERS, LINE_TITLE, OVERALL_HEADERS, PITCH_TYPE_HEADERS, PITCH_TYPE_TITLE, ReportConfig
from batterbox.functions.text import display_name
from batterbox.operators import batting, discipline, points, zones

LINE_FIELDS = batting.LINE_COLUMNS
PROFILE_FIELDS = discipline.PROFILE_COLUMNS
GRID_FIELDS = ("panel", "x_bin", "y_bin", "value", "midpoint", "fill_pos", "label", "title", "x", "y")


def report_names(roster: DataFrame) -> DataFrame:
    """Display name, title, file name and file key per batter, and whether two reports share a file name."""
    named = roster.select(
        "batter",
        display_name(F.col("batter")).alias("display_name"),
    ).select(
        "*",
        F.concat(F.col("display_name"), F.lit(" Hitting Report")).alias("title"),
    ).select(
        "*",
        F.concat(F.col("title"), F.lit(".pdf")).alias("file_name"),
        F.replace(F.col("batter"), F.lit(", "), F.lit("_")).alias("file_key"),
    )
    same_file = F.count(F.lit(1)).over(Window.partitionBy("file_name"))
    return named.select("*", (same_file > 1).alias("collides"))


def display_columns(table: DataFrame, headers: Sequence[tuple[str, str]], keys: Sequence[str] = ("batter",)
                    ) -> DataFrame:
    """A report table with its columns picked, ordered and renamed to the printed headers, keys first.

    ``headers`` is one of :data:`~batterbox.config.LINE_HEADERS`, :data:`~batterbox.config.PITCH_TYPE_HEADERS`
    or :data:`~batterbox.config.OVERALL_HEADERS`; a pitch-type table keeps ``row_order`` (most-seen type first)
    so a reader can sort it the way the report does.
    """
    extra = [k for k in ("row_order",) if k in table.columns]
    return table.select(*keys, *extra, *[F.col(c).alias(h) for c, h in headers])


def printed_cells(table: DataFrame, number: int, title: str | None, headers: Sequence[tuple[str, str]]) -> DataFrame:
    """A report table as one row per printed cell, with its place, header and content (a number, or text for a pitch type)."""
    row = F.col("row_order") if "row_order" in table.columns else F.lit(1)
    cells = [
        F.struct(F.lit(i).alias("column_no"), F.lit(title).cast("string").alias("title"), F.lit(header).alias("header"),
                 (F.lit(None) if c == "pitch_type" else F.col(c)).cast("double").alias("value"),
                 (F.col(c) if c == "pitch_type" else F.lit(None)).cast("string").alias("text"))
        for i, (c, header) in enumerate(headers, 1)
    ]
    return table.select("batter", F.lit(number).alias("table_no"), row.alias("row_no"), F.inline(F.array(*cells)))


def printed_tables(rp: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The three tables of every report, cell by cell, as any renderer can print them."""
    return (
        printed_cells(batting.batting_line(rp), 1, LINE_TITLE, LINE_HEADERS)
        .union(printed_cells(discipline.overall_stats(rp, cfg), 2, None, OVERALL_HEADERS))
        .union(printed_cells(discipline.pitch_type_stats(rp, cfg), 3, PITCH_TYPE_TITLE, PITCH_TYPE_HEADERS))
    )


def chart_points(rp: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """All chart points of the report in one flat table: zone dots, ball-in-play points and spray points."""
    zone = points.zone_points(rp, cfg).select(
        F.lit("zone").alias("chart"), "batter", "pitch_uid", "panel", "x", "y",
        F.lit(None).cast("string").alias("play_result"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("color"),
    )
    bip = points.bip_points(rp).select(
        F.lit("bip").alias("chart"), "batter", "pitch_uid", F.col("pitch_type").alias("panel"), "x", "y",
        "play_result", F.lit(None).cast("string").alias("label"), "color",
    )
    spray = points.spray_points(rp).select(
        F.lit("spray").alias("chart"), "batter", "pitch_uid", F.lit(None).cast("string").alias("panel"),
        F.col("hc_x").alias("x"), F.col("hc_y").alias("y"), "play_result", F.col("ev_label").alias("label"), "color",
    )
    return zone.unionByName(bip).unionByName(spray)


def report_bundle(rp: DataFrame, roster: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One nested record per rostered batter with a pitch: every bounded panel of the report.

    Two aggregations build it. One pass groups the roster's pitches by batter and computes, side by side, the
    batting-line counters, the swing and contact counts, all cell counters of the four grids and the point
    counts; the record's panels are projections of that wide row. The heat maps unfold the same row into cells
    and scale them with windows per batter and panel, which stay within the batter's partition, before the
    cells are gathered back into the record. The pitch-type table needs its own grouping by batter and type.
    Both groupings combine map-side, so the joins at the end see one or a few rows per batter.
    """
    flagged = zones.zone_flags(rp, cfg)
    point_aggs = [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_pts_{name}") for name, cond in points.zone_panels(cfg)
    ]
    wide = flagged.groupBy("batter").agg(
        *batting.counting_aggs(),
        *discipline.profile_aggs(cfg),
        *zones.avg_aggs(cfg), *zones.whiff_aggs(cfg), *zones.share_aggs(cfg),
        *point_aggs,
        F.count_if(points.bip_keep()).alias("_pts_bip"),
        F.count_if(points.spray_keep()).alias("_pts_spray"),
    )
    with_rates = batting.add_rates(wide)
    grids = zones.place_tiles(zones.scale_cells(zones.heat_cells(wide, cfg=cfg)), cfg).groupBy("batter").agg(
        F.sort_array(F.collect_list(F.struct(*GRID_FIELDS))).alias("grids")
    )
    zone_points = sum((F.col(f"_pts_{name}") for name, _ in points.zone_panels(cfg)), F.lit(0))
    panels = with_rates.select(
        "batter",
        F.struct(*LINE_FIELDS).alias("batting_line"),
        F.struct(*discipline.profile_rates()).alias("overall"),
        F.struct(
            zone_points.cast("bigint").alias("zone"), F.col("_pts_bip").alias("bip"),
            F.col("_pts_spray").alias("spray"),
        ).alias("point_counts"),
    )
    types = discipline.pitch_type_stats(rp, cfg).groupBy("batter").agg(
        F.sort_array(F.collect_list(F.struct(
            "row_order", "pitch_type", "pitch_pct", "batting_avg", *PROFILE_FIELDS
        ))).alias("pitch_types")
    )
    return (
        panels.join(report_names(roster), "batter", "inner")
        .join(grids, "batter", "left")
        .join(types, "batter", "left")
        .select(
            "batter", "display_name", "title", "file_name", "file_key", "collides",
            "batting_line", "overall",
            F.coalesce(F.col("pitch_types"), F.array().cast(types.schema["pitch_types"].dataType)).alias("pitch_types"),
            "grids", "point_counts",
        )
    )


def write_chart_points(points_table: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the chart points clustered by batter: files hold sorted, contiguous key ranges, so a reader's filter
    on a batter skips most files by their statistics. The ranges are cut on ``(batter, chart, pitch_uid)``, which
    splits a batter with very many points across several tasks instead of one."""
    keys = ("batter", "chart", "pitch_uid")
    points_table.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def write_reports(
    bundle: DataFrame, path: str, fmt: str = "parquet", per_batter: bool = False, mode: str = "errorifexists"
) -> None:
    """Store report records. With ``per_batter`` each batter's record goes to its own folder
    (``batter_key=<file key>``); the batter's name stays inside the record either way."""
    writer_df = bundle
    if per_batter:
        writer_df = bundle.withColumn("batter_key", F.col("file_key")).repartition("batter_key")
        writer_df.write.mode(mode).partitionBy("batter_key").format(fmt).save(path)
    else:
        writer_df.write.mode(mode).format(fmt).save(path)
