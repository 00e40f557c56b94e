"""Audits of the pitch feed: late and orphan rows, name variants, transfers, stint mismatches, completeness,
implausible readings and holes in pitch numbering.

Each audit is one scan with map-side aggregation or a join against a small dimension table (games, players);
Spark's planner broadcasts a dimension only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions import flags
from batterbox.functions.text import present
from batterbox.operators.splits import utc_date

DAY_MICROS = 86_400_000_000


def late_pitches(pitches: DataFrame, late_after_micros: int = DAY_MICROS) -> DataFrame:
    """Per game: rows, rows delivered more than a day after the pitch, and the largest delay in seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("pitch_time")
    return pitches.groupBy("game_uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_after_micros)).alias("late_rows"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def orphan_pitches(pitches: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Rows whose game, batter id or pitcher id is missing from the games or players tables."""
    game_keys = games.select("game_uid").distinct().withColumn("_game_found", F.lit(True))
    ids = players.select("player_id").distinct()
    batter_ids = ids.select(F.col("player_id").alias("batter_id"), F.lit(True).alias("_batter_found"))
    pitcher_ids = ids.select(F.col("player_id").alias("pitcher_id"), F.lit(True).alias("_pitcher_found"))
    joined = (
        pitches.select("pitch_uid", "game_uid", "batter_id", "pitcher_id")
        .join(game_keys, "game_uid", "left")
        .join(batter_ids, "batter_id", "left")
        .join(pitcher_ids, "pitcher_id", "left")
    )
    flagged = joined.select(
        "pitch_uid",
        F.col("_game_found").isNull().alias("missing_game"),
        (F.col("batter_id").isNotNull() & F.col("_batter_found").isNull()).alias("missing_batter"),
        (F.col("pitcher_id").isNotNull() & F.col("_pitcher_found").isNull()).alias("missing_pitcher"),
    )
    return flagged.filter(F.col("missing_game") | F.col("missing_batter") | F.col("missing_pitcher"))


def batter_name_variants(pitches: DataFrame) -> DataFrame:
    """Batter ids typed under two or more distinct names.

    Rows first collapse to (id, name) pairs map-side, so the per-id name list holds distinct names only.
    """
    known = pitches.filter(F.col("batter_id").isNotNull() & present(F.col("batter")))
    pairs = known.groupBy("batter_id", "batter").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = pairs.groupBy("batter_id").agg(
        F.sort_array(F.collect_list("batter")).alias("names"), F.sum("_rows").cast("bigint").alias("rows")
    )
    return per_id.filter(F.size("names") >= 2)


def transfer_pitches(roster_rows: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Roster pitches whose row names another team or none; they still count for the batter."""
    team = F.col("batter_team")
    other = team.isNull() | (team != F.lit(cfg.team))
    return roster_rows.filter(other).select("pitch_uid", "batter", "batter_team", "pitch_time")


def stints(players: DataFrame) -> DataFrame:
    """Non-overlapping roster stints per player: a stint ends the day before the player's next stint starts.

    Copies of a stint (same player and start) collapse to one; runs on the small players table only.
    """
    unique = players.dropDuplicates(["player_id", "stint_start"])
    nxt = F.lead("stint_start").over(Window.partitionBy("player_id").orderBy("stint_start"))
    return unique.select(
        "player_id", "team_code", "stint_start",
        F.least(
            F.coalesce(F.col("stint_end"), F.lit("9999-12-31").cast("date")),
            F.coalesce(F.date_sub(nxt, 1), F.lit("9999-12-31").cast("date")),
        ).alias("_stint_last"),
    )


def stint_team_mismatch(pitches: DataFrame, players: DataFrame) -> DataFrame:
    """Rows whose batting team differs from the batter's roster stint on the pitch's UTC date, or have no stint."""
    rows = pitches.filter(F.col("batter_id").isNotNull()).select(
        "pitch_uid", "batter_id", "batter_team", utc_date(F.col("pitch_time")).alias("_day")
    )
    s = stints(players).withColumnRenamed("player_id", "_pid")
    cond = (
        (rows["batter_id"] == s["_pid"])
        & (rows["_day"] >= s["stint_start"])
        & (rows["_day"] <= s["_stint_last"])
    )
    joined = rows.join(s, cond, "left")
    return joined.filter(F.col("_pid").isNull() | ~F.col("batter_team").eqNullSafe(F.col("team_code"))).select(
        "pitch_uid", "batter_id", "batter_team", F.col("team_code").alias("stint_team")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, and (text columns only) values 'NA', '' and 'Undefined'. One scan, one row out
    per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        names.append((i, f.name, f.dataType.typeName() == "string"))
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f.dataType.typeName() == "string":
            aggs += [
                F.count_if(c == F.lit("NA")).alias(f"a{i}"),
                F.count_if(c == F.lit("")).alias(f"b{i}"),
                F.count_if(c == F.lit("Undefined")).alias(f"u{i}"),
            ]
    wide = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(
            F.lit(name).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
            (F.col(f"a{i}") if text else zero).alias("na_text"),
            (F.col(f"b{i}") if text else zero).alias("blank"),
            (F.col(f"u{i}") if text else zero).alias("undefined"),
        )
        for i, name, text in names
    ]
    return wide.select(F.inline(F.array(*rows)))


# Plausible limits of the tracking readings: (check name, column, low, high); None means unbounded.
READING_LIMITS = (
    ("exit_speed", "exit_speed", 40.0, 120.0),
    ("plate_side", "plate_side", -3.0, 3.0),
    ("plate_height", "plate_height", -1.0, 6.0),
    ("distance", "distance", None, 500.0),
    ("bearing", "bearing", -90.0, 90.0),
)


def out_of_range_readings(pitches: DataFrame, limits=READING_LIMITS) -> DataFrame:
    """One row per pitch row and failed check, with the reading; NULL readings fail nothing."""
    failures = []
    for name, column, lo, hi in limits:
        v = F.col(column)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (v < F.lit(lo))
        if hi is not None:
            outside = outside | (v > F.lit(hi))
        failures.append(F.when(outside, F.struct(F.lit(name).alias("check"), v.cast("double").alias("value"))))
    return pitches.select("pitch_uid", F.inline(F.array_compact(F.array(*failures))))


def pitch_sequence_gaps(pitches: DataFrame) -> DataFrame:
    """Games whose pitch numbers skip or repeat: counts per (game, number) first, then per game."""
    numbered = pitches.filter(F.col("pitch_no").isNotNull())
    per_number = numbered.groupBy("game_uid", "pitch_no").agg(F.count(F.lit(1)).alias("_n"))
    per_game = per_number.groupBy("game_uid").agg(
        F.count(F.lit(1)).alias("distinct_numbers"),
        F.max("pitch_no").alias("max_number"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"),
    )
    return per_game.select(
        "game_uid", "distinct_numbers", "max_number",
        (F.col("max_number") - F.col("distinct_numbers")).cast("bigint").alias("missing"), "repeated",
    ).filter((F.col("missing") > 0) | (F.col("repeated") > 0))


def game_pitch_counts(clean: DataFrame, games: DataFrame) -> DataFrame:
    """Pitches, plate appearances, at-bats and balls in play per game and batting team, with the game date."""
    counts = (
        clean.filter(F.col("batter_team").isNotNull())
        .groupBy("game_uid", "batter_team")
        .agg(
            F.count(F.lit(1)).alias("pitches"),
            F.count_if(flags.is_pa()).alias("pa"),
            F.count_if(flags.is_ab()).alias("ab"),
            F.count_if(flags.in_play()).alias("in_play"),
        )
    )
    dates = games.select("game_uid", "game_date")
    return counts.join(dates, "game_uid", "left").select(
        "game_uid", "batter_team", "game_date", "pitches", "pa", "ab", "in_play"
    )


def roster_stint_report(roster_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Per rostered name and player id behind it: the id's rows and the teams of the id's stints."""
    per_id = (
        roster_rows.filter(F.col("batter_id").isNotNull())
        .groupBy("batter", "batter_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    teams = players.groupBy(F.col("player_id").alias("batter_id")).agg(
        F.sort_array(F.collect_set("team_code")).alias("_teams")
    )
    return per_id.join(teams, "batter_id", "left").select(
        "batter", "batter_id", "rows", F.coalesce(F.col("_teams"), F.array().cast("array<string>")).alias("teams")
    )


def distinct_pitchers_faced(pitches: DataFrame) -> DataFrame:
    """Different pitcher ids per batter name over the whole feed (exact; planned as a two-level aggregate)."""
    known = pitches.filter(present(F.col("batter")) & F.col("pitcher_id").isNotNull())
    return known.groupBy("batter").agg(F.count_distinct("pitcher_id").alias("pitchers"))


def exit_speed_quantiles(roster_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of exit speed on balls in play per batter, from mergeable quantile sketches.

    With ``accuracy`` 10,000 the returned value's rank is within n / 10,000 of the exact one.
    """
    bip = roster_rows.filter(flags.in_play() & F.col("exit_speed").isNotNull())
    q = bip.groupBy("batter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("exit_speed", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("batter", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
