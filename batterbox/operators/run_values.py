"""What every pitch is worth in runs, by how half innings go on from each count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.operators.cleaning import clean_pitches, feed_team_roster, restrict_to_roster

_STATE = ("outs", "balls", "strikes")


def state_moves(current: DataFrame) -> DataFrame:
    """How often each batter's pitches of a type lead from one state to the next, with runs scored at once and until the end.

    A state is outs, balls and strikes before a pitch; ``after`` is null at the end of a half inning. Half inning windows
    are small, and all that follows works on these counts instead of on pitches. ``batter_team`` is kept to tell the roster.
    """
    half = Window.partitionBy("game_uid", "inning", "top_bottom").orderBy("pitch_no", "pitch_uid")
    who = ("batter", "batter_team", "pitch_type")
    placed = current.select(
        *who, "game_uid", "inning", "top_bottom", "pitch_no", "pitch_uid", F.struct(*_STATE).alias("before"),
        F.coalesce("runs_scored", F.lit(0)).alias("runs"))
    each = placed.select(
        *who, "before", F.lead("before").over(half).alias("after"), "runs",
        F.sum("runs").over(half.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("rest"))
    return each.groupBy(*who, "before", "after").agg(
        F.count(F.lit(1)).alias("pitches"), F.sum("runs").alias("runs"), F.sum("rest").alias("rest"))


def pitch_run_values(current: DataFrame, cfg: ReportConfig = DEFAULT, moves: DataFrame | None = None) -> DataFrame:
    """Pitches and their total run value per rostered batter and pitch type; above 0 favours the batter.

    A pitch is worth its runs plus what the next state promises minus what its own state promised. Expectations come
    from every pitch of ``current`` (one row per pitch), untagged ones included.

    The moves are needed for the expectations, for the values and for the roster. ``moves`` is the stored result of
    :func:`state_moves`, if there is one; then ``current`` is not read again.
    """
    feed, moves = (current, state_moves(current)) if moves is None else (moves, moves)
    expected = moves.groupBy("before").agg((F.sum("rest") / F.sum("pitches")).alias("runs_ahead"))
    ahead = lambda name: expected.select(F.col("before").alias(f"_{name}"), F.col("runs_ahead").alias(f"ahead_{name}"))
    rostered = restrict_to_roster(clean_pitches(moves), feed_team_roster(feed, cfg), cfg)
    valued = rostered.join(ahead("before"), F.col("before") == F.col("_before")).join(
        ahead("after"), F.col("after") == F.col("_after"), "left")
    value = F.col("runs") + F.col("pitches") * (F.coalesce("ahead_after", F.lit(0.0)) - F.col("ahead_before"))
    return valued.groupBy("batter", "pitch_type").agg(F.sum("pitches").alias("pitches"), F.round(F.sum(value), 6).alias("run_value"))
