"""Physical plans: no Python in the hot path, filters in the scan, the roster broadcast after its size check."""

from __future__ import annotations

import os

import pytest

from batterbox.plans import batting_plans, feed_plans

from .conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [
    batting_plans.batting_line_job, batting_plans.pitch_type_stats_job, batting_plans.season_to_date_line_job,
     feed_plans.stint_team_mismatch_job,
])
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_roster_is_broadcast_and_filters_pushed(spark, folder):
    df = batting_plans.batting_line_job(spark, folder)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(pitch_type)" in physical
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        roster_scan = batting_plans.batting_line_job(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "EqualTo(batter_team,HLC_FOX)" in roster_scan


def test_scan_reads_only_needed_columns(spark, folder):
    df = batting_plans.runs_non_error_job(spark, folder)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in physical.splitlines() if "ReadSchema" in line]
    assert scan and all("notes" not in line and "spin_rate" not in line for line in scan)
