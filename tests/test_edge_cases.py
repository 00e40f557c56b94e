"""Hand-built pitches that hit every edge of the report's definitions.

The names, teams and values are made up for the test; they exercise recodes, hard-hit limits, grid edges,
missing coordinates, steal attempts, blank against 'NA' text, one-part and three-part names and a
missing batter.
"""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from batterbox.config import ReportConfig
from batterbox.operators import batting, discipline, points
from batterbox.operators.cleaning import clean_pitches, roster_pitches, team_roster
from batterbox.operators.report import report_names

CFG = ReportConfig(team="OWL_TST")

EDGE_CSV = """PitchId,Batter,BatterTeam,PitcherThrows,TaggedPitchType,PitchCall,KorBB,PlayResult,TaggedHitType,PlateLocSide,PlateLocHeight,ExitSpeed,Bearing,Distance,PitchofPA,RunsScored
1,"Doe, Alex",OWL_TST,Right,Sinker,InPlay,Undefined,Single,LineDrive,0,2.5,95,0,200,1,1
2,"Doe, Alex",OWL_TST,Right,FourSeamFastBall,InPlay,Undefined,HomeRun,FlyBall,0.35,2.5,120,30,400,2,2
3,"Doe, Alex",OWL_TST,Right,Fastball,InPlay,Undefined,Out,GroundBall,-0.35,2.5,120.1,-30,100,1,0
4,"Doe, Alex",OWL_TST,Left,Fastball,StrikeSwinging,Strikeout,Undefined,Undefined,1.05,1.6,,,,3,0
5,"Doe, Alex",OWL_TST,Left,Fastball,FoulBallFieldable,Undefined,Undefined,Undefined,0,2.5,70,,,1,0
6,"Doe, Alex",OWL_TST,Right,Fastball,BallCalled,Walk,Undefined,Undefined,1.5,4.2,,,,4,0
7,"Doe, Alex",OWL_TST,Right,Splitter,InPlay,Undefined,Sacrifice,Bunt,-1.05,3.3,,,,1,1
8,"Doe, Alex",OWL_TST,Left,ChangeUp,InPlay,Undefined,Error,Popup,0.7,3,94.9,10,120,2,1
9,"Doe, Alex",OWL_TST,Right,ChangeUp,StrikeSwinging,Undefined,StolenBase,Undefined,,4,,,,2,0
10,"Doe, Alex",OWL_TST,Right,ChangeUp,FoulBallNotFieldable,Undefined,Undefined,Undefined,,2.5,80.3,,,3,
11,"Doe, Alex",OWL_TST,Left,Slider,StrikeCalled,Strikeout,Undefined,Undefined,1,1.4,,,,3,0
12,"Doe, Alex",OWL_TST,Left,Slider,HitByPitch,Undefined,Undefined,Undefined,-1.9,2,,,,1,0
13,"Doe, Alex",OWL_TST,Right,Curveball,InPlay,Undefined,Double,LineDrive,-0.7,2,,-45,300,2,0
14,"Doe, Alex",OWL_TST,Right,Undefined,InPlay,Undefined,Triple,FlyBall,0,2.5,99,20,380,1,3
15,"Doe, Alex",OTH_TEA,Right,Fastball,InPlay,Undefined,Triple,FlyBall,0.7,2,99.25,20,380,2,0
16,"Doe, Alex",OWL_TST,Right,Slider,BallCalled,Undefined,CaughtStealing,Undefined,0,3.5,,,,1,0
17,"Doe, Alex",OWL_TST,Right,Fastball,InPlay,Undefined,FieldersChoice,GroundBall,0.1,2.4,85,5,60,2,0
18,"Roe, Sam",OTH_TEA,Right,Fastball,InPlay,Undefined,Single,LineDrive,0,2.5,100,0,210,1,0
19,Mononym,OWL_TST,Right,Cutter,BallCalled,Undefined,Undefined,Undefined,1.6,2.5,,,,3,0
20,Mononym,OWL_TST,Right,Cutter,BallCalled,Walk,Undefined,Undefined,1.7,2.5,,,,4,0
21,"Poe, Jr., Kim",OWL_TST,Left,,InPlay,Undefined,NA,FlyBall,0,2.5,90,,,2,2
22,"Poe, Jr., Kim",OWL_TST,Undefined,,StrikeCalled,Undefined,,Undefined,0,2.5,,,,1,1
23,"Poe, Jr., Kim",OWL_TST,Left,NA,InPlay,Undefined,Single,LineDrive,0,2.5,97,0,220,1,0
24,NA,OWL_TST,Right,Fastball,BallCalled,Undefined,Undefined,Undefined,2,2.5,,,,1,0
"""

COLUMNS = (
    ("pitch_uid", "string"), ("batter", "string"), ("batter_team", "string"), ("pitcher_throws", "string"),
    ("pitch_type", "string"), ("pitch_call", "string"), ("kor_bb", "string"), ("play_result", "string"),
    ("hit_type", "string"), ("plate_side", "double"), ("plate_height", "double"), ("exit_speed", "double"),
    ("bearing", "double"), ("distance", "double"), ("pitch_of_pa", "int"), ("runs_scored", "int"),
)


def _value(text: str, kind: str):
    if kind == "string":
        return text
    if text == "":
        return None
    return float(text) if kind == "double" else int(text)


@pytest.fixture(scope="module")
def rows(spark):
    reader = csv.reader(io.StringIO(EDGE_CSV))
    next(reader)
    data = [tuple(_value(v, k) for v, (_, k) in zip(rec, COLUMNS)) for rec in reader]
    schema = ", ".join(f"{n} {k}" for n, k in COLUMNS)
    pitches = spark.createDataFrame(data, schema)
    clean = clean_pitches(pitches)
    return clean, roster_pitches(clean, CFG)


def _by_batter(df, cols):
    return {r["batter"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_counts(rows):
    clean, rp = rows
    assert clean.count() == 22
    assert sorted(r[0] for r in team_roster(clean, CFG).collect()) == ["Doe, Alex", "Mononym", "Poe, Jr., Kim"]
    assert rp.count() == 20


def test_batting_line(rows):
    _, rp = rows
    got = _by_batter(batting.batting_line(rp), batting.LINE_COLUMNS)
    assert got["Doe, Alex"] == (12, 9, 4, 1, 1, 1, 1, 2, 1, 1, 0.444, 0.5, 1.111, 1.611)
    assert got["Mononym"] == (1, 0, 0, 0, 0, 0, 0, 0, 1, 0, None, 1.0, None, None)
    assert got["Poe, Jr., Kim"] == (1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)


def test_overall_stats(rows):
    _, rp = rows
    got = _by_batter(discipline.overall_stats(rp, CFG), discipline.PROFILE_COLUMNS)
    assert got["Doe, Alex"] == (16, 68.8, 70.0, 18.2, 27.3, 28.6, 28.6, 28.6, 95.6, 120.1, 37.5)
    assert got["Mononym"] == (2, 0.0, 0.0, None, 0.0, None, None, None, None, None, None)
    assert got["Poe, Jr., Kim"] == (2, 50.0, 50.0, 0.0, 0.0, 0.0, 100.0, 0.0, 90.0, 90.0, 0.0)


def test_pitch_type_stats(rows):
    _, rp = rows
    table = discipline.pitch_type_stats(rp, CFG).collect()
    got = {(r["batter"], r["pitch_type"]): r for r in table}
    assert set(got) == {
        ("Doe, Alex", "ChangeUp"), ("Doe, Alex", "Fastball"), ("Doe, Alex", "Slider"),
        ("Mononym", "Cutter"), ("Poe, Jr., Kim", ""),
    }
    fb = got[("Doe, Alex", "Fastball")]
    assert (fb["pitches"], fb["pitch_pct"], fb["swing_pct"], fb["zone_swing_pct"], fb["whiff_pct"], fb["chase_pct"],
            fb["avg_ev"], fb["max_ev"], fb["hard_hit_pct"], fb["batting_avg"], fb["row_order"]) == (
        8, 50.0, 75.0, 83.3, 16.7, 16.7, 98.2, 120.1, 60.0, 0.5, 1)
    assert got[("Doe, Alex", "ChangeUp")]["row_order"] == 2
    assert got[("Doe, Alex", "Slider")]["pitch_pct"] == 18.8


def test_rates_runs_and_first_pitches(rows):
    _, rp = rows
    swr = _by_batter(batting.strikeout_walk_rates(rp), ("strikeout_pct", "walk_pct"))
    fps = _by_batter(batting.first_pitch_strike_rate(rp), ("first_pitches", "first_pitch_strikes", "first_pitch_strike_pct"))
    runs = _by_batter(batting.runs_non_error(rp), ("runs_non_error",))
    assert swr == {"Doe, Alex": (22.2, 11.1), "Mononym": (None, None), "Poe, Jr., Kim": (0.0, 0.0)}
    assert fps == {"Doe, Alex": (6, 4, 66.7), "Mononym": (0, 0, None), "Poe, Jr., Kim": (1, 1, 100.0)}
    assert runs == {"Doe, Alex": (4,), "Mononym": (0,), "Poe, Jr., Kim": (1,)}


def _occupied(df, key, count_col):
    return sorted(tuple(r) for r in df.filter(F.col(count_col) > 0).select(*key).collect())


def test_point_layers(rows):
    _, rp = rows
    bip = points.bip_points(rp)
    got = sorted((int(r["pitch_uid"]), r["play_result"]) for r in bip.collect())
    assert got == [(1, "Single"), (2, "HomeRun"), (3, "Out"), (7, "Sacrifice"), (8, "Error"), (9, "StolenBase"),
                   (13, "Double"), (15, "Triple"), (17, "FieldersChoice"), (21, None), (22, "")]
    in_view = points.points_in_view(points.zone_points(rp, CFG).limit(0), bip)
    assert sorted(int(r["pitch_uid"]) for r in in_view.collect()) == [1, 2, 3, 7, 8, 13, 15, 17, 21, 22]
    spray = {int(r["pitch_uid"]): r for r in points.spray_points(rp).collect()}
    assert sorted(spray) == [1, 2, 3, 13, 15, 21, 22]
    assert [spray[i]["ev_label"] for i in (1, 2, 3, 13, 15, 21, 22)] == ["95", "120", "120.1", "NA", "99.2", "90", "NA"]
    assert round(spray[2]["hc_y"], 6) == 346.410162 and round(spray[13]["hc_x"], 6) == -212.132034
    assert spray[21]["hc_x"] is None


def test_report_names(rows, spark):
    clean, _ = rows
    names = {r["batter"]: r for r in report_names(team_roster(clean, CFG)).collect()}
    assert names["Poe, Jr., Kim"]["display_name"] == "Jr. Poe"
    assert names["Mononym"]["display_name"] == "Mononym"
    assert names["Doe, Alex"]["file_name"] == "Alex Doe Hitting Report.pdf"
    assert names["Doe, Alex"]["file_key"] == "Doe_Alex"
    assert not any(r["collides"] for r in names.values())


def test_display_headers(rows):
    from batterbox.config import LINE_HEADERS, OVERALL_HEADERS, PITCH_TYPE_HEADERS
    from batterbox.operators.report import display_columns

    _, rp = rows
    line = display_columns(batting.batting_line(rp), LINE_HEADERS)
    assert line.columns == ["batter", "PA", "AB", "H", "1B", "2B", "3B", "HR", "SO", "BB", "HBP", "AVG", "OBP",
                            "SLG", "OPS"]
    types = display_columns(discipline.pitch_type_stats(rp, CFG), PITCH_TYPE_HEADERS)
    assert types.columns[:4] == ["batter", "row_order", "Pitch Type", "Pitches"] and types.columns[-1] == "AVG"
    overall = display_columns(discipline.overall_stats(rp, CFG), OVERALL_HEADERS)
    assert overall.columns == ["batter", "Pitches", "Swing%", "Zone Swing%", "Whiff%", "Chase%", "GroundBall%",
                               "FlyBall%", "LineDrive%", "Avg EV", "Max EV", "HardHit%"]
    plain = {r["batter"]: r for r in discipline.overall_stats(rp, CFG).collect()}
    for r in overall.collect():
        assert r["Whiff%"] == plain[r["batter"]]["whiff_pct"] and r["Max EV"] == plain[r["batter"]]["max_ev"]
