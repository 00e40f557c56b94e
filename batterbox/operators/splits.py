"""Batting lines split by situation: hand, game, month, site, opponent, pitcher, and over time.

Counting statistics are additive, so every split first reduces pitches to counts per fine group (map-side
combined) and only then joins dimensions or runs windows over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions import flags
from batterbox.functions.rounding import rate
from batterbox.operators.batting import COUNT_COLUMNS, LINE_COLUMNS, add_rates, batting_line, counting_aggs


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def by_hand(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    known = df.filter(F.col("pitcher_throws").isin(list(cfg.hands)))
    return batting_line(known, ["batter", "pitcher_throws"])


def game_log(df: DataFrame, games: DataFrame) -> DataFrame:
    """Per batter and game, the game's line and date (NULL date for an unlisted game)."""
    lines = batting_line(df, ["batter", "game_uid"])
    dates = games.select("game_uid", "game_date")
    return lines.join(dates, "game_uid", "left").select("batter", "game_uid", "game_date", *LINE_COLUMNS)


def monthly(df: DataFrame) -> DataFrame:
    with_month = df.withColumn("month", utc_month(F.col("pitch_time")))
    return batting_line(with_month, ["batter", "month"])


def home_away(df: DataFrame, games: DataFrame) -> DataFrame:
    """Home and away lines: counts per batter, game and batting team first, then the games join."""
    counts = df.groupBy("batter", "game_uid", "batter_team").agg(*counting_aggs())
    sides = games.select("game_uid", "home_team", "away_team")
    joined = counts.join(sides, "game_uid", "inner")
    site = F.when(F.col("batter_team") == F.col("home_team"), F.lit("home")).when(
        F.col("batter_team") == F.col("away_team"), F.lit("away")
    )
    regrouped = (
        joined.withColumn("site", site)
        .filter(F.col("site").isNotNull())
        .groupBy("batter", "site")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    )
    return add_rates(regrouped).select("batter", "site", *LINE_COLUMNS)


def opponents(df: DataFrame) -> DataFrame:
    known = df.filter(F.col("pitcher_team").isNotNull()).withColumnRenamed("pitcher_team", "opponent")
    return batting_line(known, ["batter", "opponent"])


def versus_pitcher(df: DataFrame) -> DataFrame:
    known = df.filter(F.col("pitcher_id").isNotNull())
    counts = known.groupBy("batter", "pitcher_id").agg(F.min("pitcher").alias("pitcher"), *counting_aggs())
    return add_rates(counts).select("batter", "pitcher_id", "pitcher", *LINE_COLUMNS)


def team_line(clean: DataFrame) -> DataFrame:
    known = clean.filter(F.col("batter_team").isNotNull())
    return batting_line(known, ["batter_team"])


def season_to_date(df: DataFrame) -> DataFrame:
    """Running line after each date a batter has a pitch: daily counts, then a running sum per batter."""
    daily = df.withColumn("as_of", utc_date(F.col("pitch_time"))).groupBy("batter", "as_of").agg(*counting_aggs())
    running = Window.partitionBy("batter").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select(
        "batter", "as_of", *[F.sum(c).over(running).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )
    return add_rates(cumulative).select("batter", "as_of", *LINE_COLUMNS)


def rolling_form(df: DataFrame, games_back: int = 10) -> DataFrame:
    """Average over each batter's last ``games_back`` games, as of each game.

    A batter's games are ordered by their first pitch to that batter in the game, ties by game id.
    """
    per_game = df.groupBy("batter", "game_uid").agg(
        F.min("pitch_time").alias("_first_pitch"),
        F.count_if(flags.is_hit()).alias("_h"),
        F.count_if(flags.is_ab()).alias("_ab"),
    )
    window = (
        Window.partitionBy("batter")
        .orderBy(F.col("_first_pitch").asc_nulls_first(), F.col("game_uid").asc())
        .rowsBetween(-(games_back - 1), 0)
    )
    rolled = per_game.select(
        "batter", "game_uid",
        F.count(F.lit(1)).over(window).cast("int").alias("games_in_window"),
        F.sum("_h").over(window).cast("bigint").alias("h"),
        F.sum("_ab").over(window).cast("bigint").alias("ab"),
    )
    return rolled.withColumn("avg_last10", rate(F.col("h"), F.col("ab")))
