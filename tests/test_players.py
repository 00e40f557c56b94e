"""Appearances, merged players and changed months on pitches made up for the tests."""

from __future__ import annotations

import datetime as dt

from batterbox.operators.appearances import plate_appearances
from batterbox.operators.players import player_lines, unowned_pitches
from batterbox.operators.reissue import reports_to_reissue

PITCH = {
    "pitch_uid": "string", "game_uid": "string", "pitch_no": "int", "pitch_of_pa": "int", "inning": "int", "top_bottom": "string",
    "batter": "string", "batter_id": "long", "batter_team": "string", "pitcher_id": "long", "pitch_type": "string", "pitch_call": "string",
    "kor_bb": "string", "play_result": "string", "pitch_time": "timestamp", "received_at": "timestamp",
}


def pitches(spark, rows: list[dict]):
    usual = {"game_uid": "g", "inning": 1, "top_bottom": "Top", "batter": "Moe, Al", "batter_id": 1, "batter_team": "HLC_FOX", "pitcher_id": 9,
             "pitch_type": "Fastball", "pitch_call": "BallCalled"}
    full = [tuple(({"pitch_uid": f"p{i}", "pitch_no": i} | usual | row).get(c) for c in PITCH) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in PITCH.items()))


def test_appearances_with_a_gap_a_repeat_and_a_missing_start(spark):
    rows = [
        {"pitch_of_pa": 2, "pitch_type": "Sinker"}, {"pitch_of_pa": 3, "kor_bb": "Walk"},  # the game's first pitch is lost
        {"pitch_of_pa": 1, "pitch_type": "NA"}, {"pitch_of_pa": 3, "pitch_call": "InPlay", "play_result": "Single"},
        {"pitch_of_pa": 1}, {"pitch_of_pa": 2}, {"pitch_of_pa": 2, "pitch_call": "HitByPitch", "kor_bb": "NA"},
        {"pitch_of_pa": 1, "pitch_type": "Undefined"}, {"pitch_of_pa": 2, "batter": "NA", "kor_bb": "Strikeout", "pitch_call": "StrikeSwinging"},
        {"pitch_of_pa": 1, "game_uid": "h", "pitch_type": "Splitter"},
    ]
    got = {(r.game_uid, r.pa_no): r for r in plate_appearances(pitches(spark, rows).repartition(3)).collect()}
    assert {k: (r.pitches, r.pitch_types, r.outcome, r.complete) for k, r in got.items()} == {
        ("g", 1): (2, ["Fastball", "Fastball"], "Walk", False),
        ("g", 2): (2, [None, "Fastball"], "Single", False),
        ("g", 3): (3, ["Fastball"] * 3, "HitByPitch", False),
        ("g", 4): (2, ["Undefined", "Fastball"], "Strikeout", True),
        ("h", 1): (1, ["ChangeUp"], None, True),
    }
    assert got["g", 4].batter is None and got["g", 4].pitcher_id == 9
    assert sum(r.pitches for r in got.values()) == len(rows)


def test_late_retagged_and_repeated_pitches(spark):
    at = lambda month, day: dt.datetime(2026, month, day, 12)
    hit = {"pitch_call": "InPlay", "play_result": "Single"}
    rows = [
        {"pitch_uid": "a", "batter": "Late", "pitch_time": at(3, 30), "received_at": at(3, 30), **hit},
        {"pitch_uid": "b", "batter": "Late", "pitch_time": at(3, 31), "received_at": at(4, 2), **hit},
        {"pitch_uid": "c", "batter": "Tag", "pitch_time": at(3, 9), "received_at": at(3, 9), **hit},
        {"pitch_uid": "c", "batter": "Tag", "pitch_time": at(3, 9), "received_at": at(4, 9), "pitch_call": "InPlay", "play_result": "Out"},
        {"pitch_uid": "d", "batter": "Same", "pitch_time": at(3, 9), "received_at": at(3, 9), **hit},
        {"pitch_uid": "d", "batter": "Same", "pitch_time": at(3, 9), "received_at": at(3, 9), **hit},
        {"pitch_uid": "e", "batter": "Soon", "pitch_time": at(3, 9), "received_at": at(3, 9), **hit},
        {"pitch_uid": "e", "batter": "Soon", "pitch_time": at(3, 9), "received_at": at(3, 11), "pitch_call": "InPlay", "play_result": "Out"},
        {"pitch_uid": "f", "batter": "Moved", "pitch_time": at(3, 9), "received_at": at(3, 9), **hit},
        {"pitch_uid": "f", "batter": "Moved", "pitch_time": at(4, 9), "received_at": at(4, 10), **hit},
    ]
    got = {(r.batter, r.month.month): (r.pa_then, r.pa_now, r.h_then, r.h_now, r.batting_avg_then, r.batting_avg_now)
           for r in reports_to_reissue(pitches(spark, rows)).collect()}
    assert got == {("Late", 3): (1, 2, 1, 2, 1.0, 1.0), ("Tag", 3): (1, 1, 1, 0, 1.0, 0.0), ("Moved", 3): (1, 0, 1, 0, 1.0, None)}


def test_players_under_several_names(spark):
    hit = {"pitch_call": "InPlay", "play_result": "Single"}
    rows = [
        {**hit}, {"batter": "MOE,Al", "batter_team": "HLC_OWL", **hit}, {"batter": "moe, al", "batter_id": None, **hit},
        {"batter": "Roe, Jo", "batter_id": 2}, {"batter": "Roe, Jo", "batter_id": 3, "batter_team": "HLC_OWL"},
        {"batter": "Roe, Jo", "batter_id": None, **hit}, {"batter": "Doe, Di", "batter_id": None}, {"batter": None, "batter_id": None},
        {"batter": None, "batter_id": 1},
    ]
    players = spark.createDataFrame([(1, "Moe, Albert", dt.date(2026, 3, 1)), (1, "Moe, Al", dt.date(2026, 2, 1))],
                                    "player_id long, player_name string, stint_start date")
    clean = pitches(spark, rows)
    got = {r.player_id: (r.player_name, r.names, r.pa, r.h) for r in player_lines(clean, players).collect()}
    assert got == {1: ("Moe, Albert", ["MOE,Al", "Moe, Al", "moe, al"], 3, 3), 2: (None, ["Roe, Jo"], 0, 0)}
    assert {r.pitch_uid: r.reason for r in unowned_pitches(clean).collect()} == {
        "p6": "name of several players", "p7": "unknown name", "p8": "no name"}
