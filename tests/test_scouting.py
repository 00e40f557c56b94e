"""Percentiles, run values and version histories on pitches made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from batterbox.operators.feed import pitch_versions, upsert_pitches, version_history
from batterbox.operators.run_values import pitch_run_values
from batterbox.operators.standings import percentile_ranks
from batterbox.plans.scouting_plans import pitch_run_values_job
from batterbox.sources.versioned import MergedTable

COLUMNS = {
    "pitch_uid": "string", "game_uid": "string", "pitch_no": "int", "inning": "int", "top_bottom": "string", "outs": "int", "balls": "int",
    "strikes": "int", "batter": "string", "batter_team": "string", "pitch_type": "string", "pitch_call": "string", "kor_bb": "string",
    "hit_type": "string", "play_result": "string", "runs_scored": "int", "plate_side": "double", "plate_height": "double",
    "exit_speed": "double", "received_at": "timestamp",
}


def pitches(spark, rows: list[dict]):
    usual = {"game_uid": "g", "inning": 1, "top_bottom": "Top", "outs": 0, "balls": 0, "strikes": 0, "batter": "Moe, Al",
             "batter_team": "HLC_FOX", "pitch_type": "Fastball", "pitch_call": "BallCalled"}
    full = [tuple(({"pitch_uid": f"p{i}", "pitch_no": i} | usual | row).get(c) for c in COLUMNS) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def test_percentiles_with_ties_and_few_appearances(spark):
    hit, out = {"pitch_call": "InPlay", "play_result": "Single"}, {"pitch_call": "InPlay", "play_result": "Out"}
    other = {"batter_team": "HLC_OWL"}
    rows = [{"batter": "A", **hit}, {"batter": "A", **hit}, {"batter": "B", **hit, **other}, {"batter": "B", **out, **other},
            {"batter": "C", **hit}, {"batter": "C", **out}, {"batter": "D", **out}, {"batter": "D", "kor_bb": "Strikeout"}, {"batter": "E", **hit}]
    got = {(r.batter, r.stat): (r.value, r.compared, r.percentile) for r in percentile_ranks(pitches(spark, rows), min_pa=2).collect()}
    assert {b for b, _ in got} == {"A", "C", "D"}
    assert [got[b, "batting_avg"] for b in "ACD"] == [(1.0, 4, 87.5), (0.5, 4, 50.0), (0.0, 4, 12.5)]
    assert [got[b, "strikeout_pct"] for b in "AD"] == [(0.0, 4, 62.5), (50.0, 4, 12.5)]
    assert ("A", "avg_ev") not in got


def test_run_values_add_up_to_the_runs_of_a_half_inning(spark):
    rows = [
        {}, {"balls": 1, "runs_scored": 2, "pitch_type": "Sinker"}, {"runs_scored": None, "batter": "Roe, Jo"},
        {"inning": 2}, {"inning": 2, "balls": 1, "pitch_type": "Slider"}, {"inning": 3, "outs": None, "runs_scored": 1},
        {"inning": 4, "pitch_type": "NA", "runs_scored": 1}, {"inning": 4, "batter": "Owl, Di", "batter_team": "HLC_OWL"},
    ]
    got = {(r.batter, r.pitch_type): (r.pitches, r.run_value) for r in pitch_run_values(pitches(spark, rows)).collect()}
    # runs still to come from the start of a count: 0-0: (2 + 0 + 0 + 1 + 0) / 5 = 0.6; 1-0: (2 + 0) / 2 = 1; outs unknown: 1
    assert got == {
        ("Moe, Al", "Fastball"): (4, pytest.approx((1 - 0.6) + (2 + 0.6 - 1) + (1 - 0.6) + (1 - 1))),
        ("Moe, Al", "Slider"): (1, pytest.approx(0 - 1)),
        ("Roe, Jo", "Fastball"): (1, pytest.approx(0 - 0.6)),
    }


def test_run_values_go_through_half_innings_once(spark, scratch_dir):
    rows = [
        {}, {"balls": 1, "batter_team": "HLC_OWL", "runs_scored": 1}, {"batter": None}, {"batter": "NA"}, {"batter_team": None, "outs": None},
        {"batter": "Owl, Di", "batter_team": "HLC_OWL"}, {"batter": "Roe, Jo", "pitch_type": "Undefined"}, {"inning": 2, "pitch_type": None},
        {"inning": 2, "batter": "Roe, Jo", "batter_team": "HLC_OWL", "runs_scored": 2}, {"inning": 2, "pitch_type": "", "top_bottom": None},
    ]
    feed = pitches(spark, rows)
    feed.union(feed).write.parquet(f"{scratch_dir}/pitches.parquet")
    got = pitch_run_values_job(spark, scratch_dir)
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, pitch_run_values(feed).collect()))
    assert {(r.batter, r.pitch_type, r.pitches) for r in got.collect()} == {("Moe, Al", "Fastball", 3), ("Moe, Al", "", 1)}


def test_history_takes_late_versions_and_repeated_batches(spark, scratch_dir):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    first, late, last = ({"pitch_uid": "a", "pitch_no": 1, "received_at": at(d), "play_result": r} for d, r in ((1, "Out"), (2, "Out"), (5, "Single")))
    table = MergedTable(spark, f"{scratch_dir}/versions", pitch_versions)
    for batch in ([first, last], [late], [late, first, first]):
        table.merge(pitches(spark, batch))
    history = version_history(table.read())
    assert [(r.version, r.received_at, r.valid_to) for r in history.orderBy("version").collect()] == [
        (1, at(1), at(2)), (2, at(2), at(5)), (3, at(5), None)]
    then = history.filter("received_at <= '2026-03-03' and (valid_to is null or valid_to > '2026-03-03')").drop("version", "valid_to")
    assert then.collect() == upsert_pitches(pitches(spark, [first, late])).collect()
