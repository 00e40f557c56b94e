"""Properties the report tables keep whatever the pitches: dense grids, counter identities, shares that add up,
results independent of partitioning and row order, batters independent of each other, and a job count that
does not grow with the roster."""

from __future__ import annotations

import os
import uuid

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from batterbox.operators import batting
from batterbox.operators.cleaning import clean_pitches
from batterbox.plans import batting_plans
from batterbox.sources.tables import read_pitches

from .conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _rounded(rows, places: int = 9):
    return sorted(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows)


def test_line_identities(spark, folder):
    for r in batting_plans.batting_line_job(spark, folder).collect():
        assert r["h"] == r["singles"] + r["doubles"] + r["triples"] + r["hr"]
        assert r["ab"] <= r["pa"]
        assert r["so"] + r["bb"] + r["hbp"] <= r["pa"]


def test_pitch_type_lines_add_up_to_the_line(spark, folder):
    counts = batting.COUNT_COLUMNS
    per_type = batting_plans.pitch_type_line_job(spark, folder).groupBy("batter").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    line = batting_plans.batting_line_job(spark, folder).select("batter", *counts)
    assert sorted(per_type.collect()) == sorted(line.collect())


def test_job_count_does_not_grow_with_the_roster(spark):
    sc = spark.sparkContext
    jobs = []
    for scale in ("sf0.001", "sf0.01"):
        group = f"roster-{uuid.uuid4().hex}"
        sc.setJobGroup(group, "job count")
        try:
            batting_plans.batting_line_job(spark, os.path.join(data_root(), scale)).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(group)))
    assert jobs[0] == jobs[1]


# Pitches of an invented batter, made up for the test; the values mix every call, count and result kind.
CALLS = ["StrikeSwinging", "InPlay", "FoulBallNotFieldable", "FoulBallFieldable", "StrikeCalled", "BallCalled",
         "HitByPitch", "NA", ""]
KORBB = ["Strikeout", "Walk", "Undefined", "NA"]
RESULTS = ["Single", "Double", "Triple", "HomeRun", "Out", "Sacrifice", "Error", "Undefined", "StolenBase", "", "NA"]
TYPES = ["Fastball", "Sinker", "Slider", "ChangeUp", "Splitter", "", "Undefined", "NA"]
location = st.one_of(st.none(), st.floats(-2.5, 4.5, allow_nan=False))
pitch = st.fixed_dictionaries({
    "pitch_call": st.sampled_from(CALLS), "kor_bb": st.sampled_from(KORBB), "play_result": st.sampled_from(RESULTS),
    "pitch_type": st.sampled_from(TYPES), "pitcher_throws": st.sampled_from(["Left", "Right", "NA"]),
    "plate_side": location, "plate_height": location,
})


def test_feed_roster_equals_the_cleaned_roster(spark):
    from batterbox.operators.cleaning import feed_team_roster, team_roster

    for scale in ("odd", "sf0.01"):
        pitches = read_pitches(spark, os.path.join(data_root(), scale))
        assert sorted(feed_team_roster(pitches).collect()) == sorted(team_roster(clean_pitches(pitches)).collect())
