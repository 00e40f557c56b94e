"""Point layers of the report's charts: balls in play, spray chart, and the dots on the zone grids.

All are row-level filters and projections of the roster's pitches; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batterbox import config as C
from batterbox.config import BIP_VIEW, DEFAULT, ZONE_VIEW, ReportConfig
from batterbox.functions import flags
from batterbox.functions.geometry import field_x, field_y, in_view, mirrored_x
from batterbox.functions.text import is_in, lookup, not_in, one_place_label


def bip_keep() -> Column:
    """Pitches drawn on the ball-in-play chart. The filter is an exclusion list, so missing and empty results
    pass and a ball in play is not required; steal attempts pass only on a whiff or an unfieldable foul."""
    result, call = F.col("play_result"), F.col("pitch_call")
    return not_in(result, C.BIP_EXCLUDED_RESULTS) | (is_in(call, C.BIP_SWING_CALLS) & not_in(result, ("Undefined",)))


def spray_keep() -> Column:
    """Pitches drawn on the spray chart: every result except the excluded ones; missing and '' pass."""
    return not_in(F.col("play_result"), C.SPRAY_EXCLUDED_RESULTS)


def zone_panels(cfg: ReportConfig = DEFAULT) -> list[tuple[str, Column]]:
    """The zone charts a pitch is drawn on, as (panel, condition) pairs."""
    panels = [("avg", flags.outcome_pitch()), ("whiff", flags.grid_swing())]
    for hand in cfg.hands:
        panels.append((hand.lower(), flags.seen_pitch() & (F.col("pitcher_throws") == F.lit(hand))))
    return panels


def bip_points(df: DataFrame) -> DataFrame:
    """Ball-in-play chart points: unmirrored location, result, pitch type and colour."""
    result = F.col("play_result")
    return df.filter(bip_keep()).select(
        "pitch_uid", "batter",
        F.col("plate_side").alias("x"), F.col("plate_height").alias("y"),
        "play_result", "pitch_type", lookup(result, C.BIP_COLORS).alias("color"),
    )


def spray_points(df: DataFrame) -> DataFrame:
    """Spray chart points: field coordinates from bearing and distance, exit-speed label and colour."""
    result = F.col("play_result")
    bearing, distance = F.col("bearing"), F.col("distance")
    return df.filter(spray_keep()).select(
        "pitch_uid", "batter", "play_result",
        field_x(bearing, distance).alias("hc_x"), field_y(bearing, distance).alias("hc_y"),
        one_place_label(F.col("exit_speed")).alias("ev_label"),
        lookup(result, C.SPRAY_COLORS).alias("color"),
    )


def zone_points(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Dots of the four zone charts: one row per pitch and panel it is drawn on, mirrored, unclipped."""
    panels = [F.when(cond, F.lit(name)) for name, cond in zone_panels(cfg)]
    tagged = df.select(
        "pitch_uid", "batter", F.explode(F.array_compact(F.array(*panels))).alias("panel"),
        mirrored_x().alias("x"), F.col("plate_height").alias("y"),
    )
    return tagged


def points_in_view(zone: DataFrame, bip: DataFrame) -> DataFrame:
    """Chart points inside their chart's axis limits; points without a coordinate are dropped."""
    zone_rows = zone.select(
        F.lit("zone").alias("source"), "pitch_uid", "batter", "panel", "x", "y"
    ).filter(in_view(F.col("x"), F.col("y"), ZONE_VIEW))
    bip_rows = bip.select(
        F.lit("bip").alias("source"), "pitch_uid", "batter", F.lit(None).cast("string").alias("panel"), "x", "y"
    ).filter(in_view(F.col("x"), F.col("y"), BIP_VIEW))
    return zone_rows.unionByName(bip_rows)
