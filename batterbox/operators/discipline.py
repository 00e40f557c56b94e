"""Swing decisions, batted-ball mix and contact quality: the report's overall and by-pitch-type tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, GRID_SWING_CALLS, SWING_CALLS, ReportConfig
from batterbox.functions import flags
from batterbox.functions.rounding import pct, rate, round_nearest

PROFILE_COLUMNS = (
    "pitches", "swing_pct", "zone_swing_pct", "whiff_pct", "chase_pct", "ground_ball_pct",
    "fly_ball_pct", "line_drive_pct", "avg_ev", "max_ev", "hard_hit_pct",
)


def profile_aggs(cfg: ReportConfig = DEFAULT) -> list[Column]:
    """Raw counts behind the swing and contact rates; all combine map-side."""
    return [
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(flags.swing(cfg)).alias("_swings"),
        F.count_if(flags.in_zone(cfg)).alias("_in_zone"),
        F.count_if(flags.zone_swing(cfg)).alias("_zone_swings"),
        F.count_if(flags.chase(cfg)).alias("_chases"),
        F.count_if(flags.whiff()).alias("_whiffs"),
        F.count_if(flags.batted()).alias("_batted"),
        F.count_if(flags.hit_type_is("GroundBall")).alias("_ground_balls"),
        F.count_if(flags.hit_type_is("FlyBall")).alias("_fly_balls"),
        F.count_if(flags.hit_type_is("LineDrive")).alias("_line_drives"),
        F.avg("exit_speed").alias("_avg_ev"),
        F.max("exit_speed").alias("_max_ev"),
        F.count_if(flags.hard_hit(cfg)).alias("_hard_hits"),
        F.count_if(flags.in_play()).alias("_in_play"),
    ]


def profile_rates() -> list[Column]:
    """The report's rates from :func:`profile_aggs` counts; zone-swing and chase give 0 on an empty base."""
    c = F.col
    return [
        c("pitches"),
        pct(c("_swings"), c("pitches")).alias("swing_pct"),
        pct(c("_zone_swings"), c("_in_zone"), on_zero=0.0).alias("zone_swing_pct"),
        pct(c("_whiffs"), c("_swings")).alias("whiff_pct"),
        pct(c("_chases"), c("_swings"), on_zero=0.0).alias("chase_pct"),
        pct(c("_ground_balls"), c("_batted")).alias("ground_ball_pct"),
        pct(c("_fly_balls"), c("_batted")).alias("fly_ball_pct"),
        pct(c("_line_drives"), c("_batted")).alias("line_drive_pct"),
        round_nearest(c("_avg_ev"), 1).alias("avg_ev"),
        round_nearest(c("_max_ev"), 1).alias("max_ev"),
        pct(c("_hard_hits"), c("_in_play")).alias("hard_hit_pct"),
    ]


def plate_profile(df: DataFrame, by: Sequence[str], cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Pitches, swing decisions, batted-ball mix and exit speed per group."""
    return df.groupBy(*by).agg(*profile_aggs(cfg)).select(*by, *profile_rates())


def overall_stats(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report's overall row per batter, over every pitch including single-pitch types."""
    return plate_profile(df, ["batter"], cfg)


def pitch_type_stats(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per batter and pitch type: usage, swing decisions, batted-ball mix, exit speed and average.

    Usage divides by all of the batter's pitches, so it is taken before single-pitch types are dropped.
    The windows run over the aggregated rows (a handful per batter), never over pitches.
    """
    agg = df.groupBy("batter", "pitch_type").agg(
        *profile_aggs(cfg),
        F.count_if(flags.is_hit()).alias("_h"),
        F.count_if(flags.is_ab()).alias("_ab"),
    )
    by_batter = Window.partitionBy("batter")
    with_usage = agg.select(
        "*",
        pct(F.col("pitches"), F.sum("pitches").over(by_batter)).alias("pitch_pct"),
        rate(F.col("_h"), F.col("_ab")).alias("batting_avg"),
    ).filter(F.col("pitches") >= F.lit(cfg.min_pitches))
    order = Window.partitionBy("batter").orderBy(F.col("pitches").desc(), F.col("pitch_type").asc())
    return with_usage.select(
        "batter", "pitch_type", "pitch_pct", "batting_avg",
        F.row_number().over(order).cast("int").alias("row_order"),
        *profile_rates(),
    ).select(
        "batter", "pitch_type", "pitch_pct", "batting_avg", "row_order", *PROFILE_COLUMNS
    )


def pitch_counts(df: DataFrame, by: Sequence[str] = ("batter", "pitch_type"), min_pitches: int = 2) -> DataFrame:
    """Pitches per group, keeping groups with at least ``min_pitches``."""
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("pitches"))
        .filter(F.col("pitches") >= F.lit(min_pitches))
    )


def count_state_discipline(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Swing, zone-swing, whiff and chase rates per batter and ball-strike count."""
    known = df.filter(F.col("balls").isNotNull() & F.col("strikes").isNotNull())
    return plate_profile(known, ["batter", "balls", "strikes"], cfg).select(
        "batter", "balls", "strikes", "pitches", "swing_pct", "zone_swing_pct", "whiff_pct", "chase_pct"
    )


def pitch_mix_by_hand(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of each pitch type a batter sees from left- and right-handed pitchers."""
    counts = (
        df.filter(F.col("pitcher_throws").isin(list(cfg.hands)))
        .groupBy("batter", "pitcher_throws", "pitch_type")
        .agg(F.count(F.lit(1)).alias("pitches"))
    )
    total = F.sum("pitches").over(Window.partitionBy("batter", "pitcher_throws"))
    return counts.select(
        "batter", "pitcher_throws", "pitch_type", "pitches", pct(F.col("pitches"), total).alias("share_pct")
    )


def pitch_flags(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every cleaned pitch tagged with the flags the report counts. Row-level and narrow: no shuffle.

    ``in_zone``, ``chase`` and ``zone_swing`` are three-valued (NULL when a missing coordinate leaves the zone
    undecided); every other flag is true or false.
    """
    return df.select(
        "pitch_uid", "batter", "pitch_type",
        flags.in_zone(cfg).alias("in_zone"),
        flags.swing(cfg).alias("swing"),
        flags.chase(cfg).alias("chase"),
        flags.zone_swing(cfg).alias("zone_swing"),
        flags.hard_hit(cfg).alias("hard_hit"),
        flags.is_pa().alias("is_pa"),
        flags.is_ab().alias("is_ab"),
        flags.is_hit().alias("is_hit"),
        flags.is_so().alias("is_so"),
        flags.is_bb().alias("is_bb"),
        flags.is_hbp().alias("is_hbp"),
    )


#: Which calls are swings: in the report's tables, and when fieldable fouls count too.
SWING_SETS = {"report": SWING_CALLS, "wide": GRID_SWING_CALLS}


def swing_definition_effect(df: DataFrame, swing_sets: dict[str, tuple[str, ...]] = SWING_SETS, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Swing, whiff and chase rates per batter under each definition of a swing, all counted in one pass."""
    aggs, rows = [F.count(F.lit(1)).alias("_pitches"), F.count_if(flags.in_zone(cfg)).alias("_in_zone"), F.count_if(flags.whiff()).alias("_whiffs")], []
    for i, (name, calls) in enumerate(swing_sets.items()):
        wider = replace(cfg, swing_calls=tuple(calls))
        aggs += [F.count_if(flags.swing(wider)).alias(f"_swings{i}"), F.count_if(flags.zone_swing(wider)).alias(f"_zone_swings{i}"),
                 F.count_if(flags.chase(wider)).alias(f"_chases{i}")]
        rows.append(F.struct(F.lit(name).alias("swing_set"), F.col(f"_swings{i}").alias("swings"),
                             F.col(f"_zone_swings{i}").alias("zone_swings"), F.col(f"_chases{i}").alias("chases")))
    c = F.col
    return df.groupBy("batter").agg(*aggs).select("*", F.inline(F.array(*rows))).select(
        "batter", "swing_set", "swings", pct(c("swings"), c("_pitches")).alias("swing_pct"),
        pct(c("zone_swings"), c("_in_zone"), on_zero=0.0).alias("zone_swing_pct"), pct(c("_whiffs"), c("swings")).alias("whiff_pct"),
        pct(c("chases"), c("swings"), on_zero=0.0).alias("chase_pct"))


def pitching_staff(clean: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per pitcher and pitch type: usage, speed, spin, share in the strike zone, and the batters' whiff rate and average."""
    in_zone, c = flags.in_zone(cfg), F.col
    each = clean.groupBy("pitcher_id", "pitch_type").agg(
        F.min("pitcher").alias("pitcher"), F.count(F.lit(1)).alias("pitches"), F.avg("rel_speed").alias("_speed"), F.avg("spin_rate").alias("_spin"),
        F.count_if(in_zone).alias("_inside"), F.count(in_zone).alias("_located"), F.count_if(flags.whiff()).alias("_whiffs"),
        F.count_if(flags.swing(cfg)).alias("_swings"), F.count_if(flags.is_hit()).alias("_h"), F.count_if(flags.is_ab()).alias("_ab"))
    total = F.sum("pitches").over(Window.partitionBy("pitcher_id"))
    return each.select(
        "pitcher_id", "pitch_type", "pitcher", "pitches", pct(c("pitches"), total).alias("pitch_pct"), round_nearest(c("_speed"), 1).alias("avg_speed"),
        round_nearest(c("_spin"), 1).alias("avg_spin"), pct(c("_inside"), c("_located")).alias("zone_pct"),
        pct(c("_whiffs"), c("_swings")).alias("whiff_pct"), rate(c("_h"), c("_ab")).alias("batting_avg"))
