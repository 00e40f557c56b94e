"""Monthly batting lines as they were known when the month ended, beside what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.operators.batting import COUNT_COLUMNS, add_rates, counting_aggs
from batterbox.operators.cleaning import clean_pitches, feed_team_roster, restrict_to_roster
from batterbox.operators.splits import utc_month

#: What a line depends on. Other columns of the feed are not read.
_READ = ("batter", "pitch_type", "pitch_call", "kor_bb", "play_result", "pitch_time")
_SHOWN = ("pa", "ab", "h", "batting_avg", "ops")


def monthly_states(pitches: DataFrame) -> DataFrame:
    """Cleaned pitches of each month in two states: ``then`` (known before the next month began) and ``now``.

    Versions of a pitch meet once and give both states. A pitch takes part in every month that one of its versions
    names, because a correction can move it.
    """
    versions = pitches.select("pitch_uid", "received_at", *_READ).distinct()  # repeats collapse before they meet
    months = F.collect_set(utc_month(F.col("pitch_time"))).over(Window.partitionBy("pitch_uid"))
    each = versions.withColumn("_months", months).select("*", F.explode("_months").alias("month"))
    version = F.struct("received_at", *_READ)
    known = F.to_date("received_at") < F.add_months("month", 1)
    states = each.groupBy("pitch_uid", "month").agg(F.max(F.when(known, version)).alias("then"), F.max(version).alias("now"))
    rows = states.select("month", F.inline(F.array(
        F.struct(F.lit("then").alias("state"), F.col("then").alias("v")), F.struct(F.lit("now").alias("state"), F.col("now").alias("v")))))
    return clean_pitches(rows.select("month", "state", "v.*")).filter(utc_month(F.col("pitch_time")) == F.col("month"))


def reports_to_reissue(pitches: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rostered batters' months whose counts have changed since the month ended, with the line then and now."""
    rows = restrict_to_roster(monthly_states(pitches), feed_team_roster(pitches, cfg), cfg)
    lines = add_rates(rows.groupBy("batter", "month", "state").agg(*counting_aggs()))
    both = []
    for state in ("then", "now"):
        of_state = lambda c: F.max(F.when(F.col("state") == state, F.col(c)))
        both += [F.coalesce(of_state(c), F.lit(0)).alias(f"{c}_{state}") for c in COUNT_COLUMNS]
        both += [of_state(c).alias(f"{c}_{state}") for c in _SHOWN if c not in COUNT_COLUMNS]
    changed = [F.col(f"{c}_then") != F.col(f"{c}_now") for c in COUNT_COLUMNS]
    return lines.groupBy("batter", "month").agg(*both).filter(F.array_contains(F.array(*changed), True)).select(
        "batter", "month", *[f"{c}_{state}" for c in _SHOWN for state in ("then", "now")])
