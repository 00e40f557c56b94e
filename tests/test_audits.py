"""Small tables with results worked out by hand. Names, teams and lines are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from batterbox.config import ReportConfig
from batterbox.operators import feed, quality
from batterbox.plans.report_plans import export_hitter_reports_job
from batterbox.sources import export_csv, export_files

COLUMNS = ("PitchUID,GameUID,PitchNo,Date,Time,Batter,BatterId,BatterTeam,PitcherThrows,TaggedPitchType,PitchCall,KorBB,PlayResult,"
           "TaggedHitType,PlateLocSide,PlateLocHeight,ExitSpeed,Bearing,Distance,PitchofPA,RunsScored")


def _line(uid, result="Single", runs="0", batter_id="7"):
    return f'{uid},g1,1,2026-04-01,13:05:07.250,"Doe, Alex",{batter_id},OWL_TST,Right,Fastball,InPlay,Undefined,{result},LineDrive,0.1,2.5,95.5,10,200,1,{runs}'


def _lines(spark, *lines):
    return spark.createDataFrame([("a.csv", i, line) for i, line in enumerate([COLUMNS, *lines], 1)], "file_name string, line_no int, line string")


def test_rows_without_a_stint_are_reported_with_or_without_a_team(spark):
    day = datetime.datetime(2026, 4, 1, 12)
    pitches = spark.createDataFrame([("a", 1, "T1", day), ("b", 1, "T2", day), ("c", 2, None, day), ("d", 2, "T1", day), ("e", None, "T1", day)],
                                    "pitch_uid string, batter_id long, batter_team string, pitch_time timestamp")
    players = spark.createDataFrame([(1, "T1", datetime.date(2026, 2, 1), None)],
                                    "player_id long, team_code string, stint_start date, stint_end date")
    found = {tuple(r) for r in quality.stint_team_mismatch(pitches, players).collect()}
    assert found == {("b", 1, "T2", "T1"), ("c", 2, None, None), ("d", 2, "T1", None)}


def test_numbers_too_large_for_their_column_are_quarantined(spark):
    lines = _lines(spark, _line("p1"), _line("p2", runs="99999999999"), _line("p3", batter_id="9" * 30), _line("p4", runs="NA"))
    classified = export_csv.classified_lines(lines)
    assert {tuple(r) for r in export_csv.quarantine(classified).collect()} == {("a.csv", 3, "bad_number"), ("a.csv", 4, "bad_number")}
    assert {r.pitch_uid: r.runs_scored for r in export_csv.typed_pitches(classified).collect()} == {"p1": 0, "p4": None}


def test_a_split_without_an_offset_is_an_error(spark):
    raw = spark.createDataFrame([("a", 0, 5, "x"), ("a", 9, 70, "y")], "file_name string, _split long, _id long, line string")
    assert [r.line_no for r in export_files.number_lines(raw).orderBy("line").collect()] == [1, 2]
    offsets = export_files.split_offsets(raw).filter("_split = 0")
    with pytest.raises(Exception, match="no line offset"):
        export_files.number_lines(raw, offsets=offsets).collect()


def test_exit_speed_quantiles(spark):
    speeds = [(b, "InPlay", float(s)) for b in ("a", "b") for s in range(1, 11) if b == "a" or s == 4] + [("a", "FoulBall", 200.0), ("a", "InPlay", None)]
    rows = spark.createDataFrame(speeds, "batter string, pitch_call string, exit_speed double")
    assert sorted(map(tuple, quality.exit_speed_quantiles(rows).collect())) == [("a", 10, 5.0, 9.0), ("b", 1, 4.0, 4.0)]


def test_reports_from_export_lines(spark, scratch_dir):
    _lines(spark, _line("p1"), _line("p2", "Out"), _line("p3", "HomeRun", "1"), _line("p4", "Out"), "broken").write.parquet(f"{scratch_dir}/export_lines.parquet")
    (record,) = export_hitter_reports_job(spark, scratch_dir, ReportConfig(team="OWL_TST")).collect()
    assert (record.batter, record.title) == ("Doe, Alex", "Alex Doe Hitting Report")
    assert (record.pitches, record.ab, record.h, record.hr) == (4, 4, 2, 1)


def test_repeats_and_corrections_tell_which_column_holds_a_null(spark):
    day = datetime.datetime(2026, 4, 1, 12)
    rows = spark.createDataFrame(
        [("same", day, "x", None), ("same", day, "x", None), ("same", day, "x", None),
         ("moved", day, "x", None), ("moved", day, None, "x"), ("moved", day, None, "x"),
         ("once", day, "x", "y"), (None, day, "x", "y"), (None, day, "x", "z")],
        "pitch_uid string, received_at timestamp, hit_type string, play_result string")
    assert {(r.pitch_uid, r.copies) for r in feed.duplicate_pitches(rows).collect()} == {("same", 3), ("moved", 2)}
    found = {r.pitch_uid: (r.versions, r.copies, r.changed_columns) for r in feed.pitch_corrections(rows).collect()}
    assert found == {"moved": (2, 3, ["hit_type", "play_result"]), None: (2, 2, ["play_result"])}
