"""Batting lines: counting statistics and the four rate statistics, for any grouping.

One set of counter expressions serves every grouping (batter, team, pitch type, hand, game, month, ...).
Counters are ``count_if`` aggregates, so Spark combines them map-side before the shuffle and a batter with a
third of all pitches costs no more than a small one. Rates are computed after aggregation from the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batterbox.functions import flags
from batterbox.functions.rounding import pct, rate, round_nearest

COUNT_COLUMNS = ("pa", "ab", "h", "singles", "doubles", "triples", "hr", "so", "bb", "hbp")
RATE_COLUMNS = ("batting_avg", "obp", "slg", "ops")
LINE_COLUMNS = COUNT_COLUMNS + RATE_COLUMNS


def counting_aggs() -> list[Column]:
    """Aggregate expressions for the ten counting statistics (``h`` is the sum of the four hit kinds)."""
    return [
        F.count_if(flags.is_pa()).alias("pa"),
        F.count_if(flags.is_ab()).alias("ab"),
        F.count_if(flags.is_hit()).alias("h"),
        F.count_if(flags.is_result("Single")).alias("singles"),
        F.count_if(flags.is_result("Double")).alias("doubles"),
        F.count_if(flags.is_result("Triple")).alias("triples"),
        F.count_if(flags.is_result("HomeRun")).alias("hr"),
        F.count_if(flags.is_so()).alias("so"),
        F.count_if(flags.is_bb()).alias("bb"),
        F.count_if(flags.is_hbp()).alias("hbp"),
    ]


def add_rates(counts: DataFrame) -> DataFrame:
    """Append average, on-base, slugging and OPS to a frame holding the counting columns.

    OPS adds the rounded parts, so it is computed in a second projection over the rounded columns; this keeps
    the generated code small instead of nesting one rounding inside another.
    """
    h, ab, pa = F.col("h"), F.col("ab"), F.col("pa")
    total_bases = F.col("singles") + 2 * F.col("doubles") + 3 * F.col("triples") + 4 * F.col("hr")
    rounded = counts.select(
        "*",
        rate(h, ab).alias("batting_avg"),
        rate(h + F.col("bb") + F.col("hbp"), pa).alias("obp"),
        rate(total_bases, ab).alias("slg"),
    )
    return rounded.select("*", round_nearest(F.col("obp") + F.col("slg"), 3).alias("ops"))


def counting_stats(df: DataFrame, by: Sequence[str] = ("batter",)) -> DataFrame:
    """The ten counting statistics per group."""
    return df.groupBy(*by).agg(*counting_aggs())


def batting_line(df: DataFrame, by: Sequence[str] = ("batter",)) -> DataFrame:
    """Counting statistics and rates per group, in the report's column order."""
    counts = counting_stats(df, by)
    return add_rates(counts).select(*by, *LINE_COLUMNS)


def pitch_family_line(df: DataFrame, min_pitches: int = 2) -> DataFrame:
    """The batting line per batter and pitch type, single-pitch types kept, beside the average that the report's table shows.

    That table leaves out types below ``min_pitches``.
    """
    counts = df.groupBy("batter", F.col("pitch_type").alias("pitch_family")).agg(F.count(F.lit(1)).alias("pitches"), *counting_aggs())
    lines = add_rates(counts).withColumn("in_report", F.col("pitches") >= min_pitches)
    return lines.select("batter", "pitch_family", "pitches", "in_report", F.when(F.col("in_report"), F.col("batting_avg")).alias("report_avg"), *LINE_COLUMNS)


def strikeout_walk_rates(df: DataFrame, by: Sequence[str] = ("batter",)) -> DataFrame:
    """Strikeouts and walks per at-bat, as the report divides them (the walk rate can pass 100)."""
    counts = df.groupBy(*by).agg(
        F.count_if(flags.is_ab()).alias("ab"),
        F.count_if(flags.is_so()).alias("so"),
        F.count_if(flags.is_bb()).alias("bb"),
    )
    return counts.select(
        *by, "ab", "so", "bb",
        pct(F.col("so"), F.col("ab")).alias("strikeout_pct"),
        pct(F.col("bb"), F.col("ab")).alias("walk_pct"),
    )


def first_pitch_strike_rate(df: DataFrame, by: Sequence[str] = ("batter",)) -> DataFrame:
    """Share of first pitches of an appearance that are strikes (any swing, foul or called strike)."""
    first = F.col("pitch_of_pa") == F.lit(1)
    counts = df.groupBy(*by).agg(
        F.count_if(first).alias("first_pitches"),
        F.count_if(first & flags.first_pitch_strike()).alias("first_pitch_strikes"),
    )
    return counts.select(
        *by, "first_pitches", "first_pitch_strikes",
        pct(F.col("first_pitch_strikes"), F.col("first_pitches")).alias("first_pitch_strike_pct"),
    )


def runs_non_error(df: DataFrame, by: Sequence[str] = ("batter",)) -> DataFrame:
    """Runs scored on plays with a result that is present and not an error; 0 when there are none."""
    counted = F.col("play_result").isNotNull() & (F.col("play_result") != F.lit("Error"))
    runs = F.when(counted, F.coalesce(F.col("runs_scored").cast("bigint"), F.lit(0)))
    return df.groupBy(*by).agg(F.coalesce(F.sum(runs), F.lit(0)).cast("bigint").alias("runs_non_error"))
