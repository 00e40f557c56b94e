"""Streaming jobs: results equal the batch jobs, and a job stopped midway resumes without loss or double counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from batterbox.config import ReportConfig
from batterbox.operators.batting import batting_line
from batterbox.operators.cleaning import clean_pitches, roster_pitches
from batterbox.streaming import live

CFG = ReportConfig(team="OWL_TST")
SCHEMA = ("pitch_uid string, batter string, batter_team string, pitcher_throws string, pitch_type string, "
          "pitch_call string, kor_bb string, play_result string, plate_side double, plate_height double, "
          "pitch_time timestamp, received_at timestamp, game_uid string")
T0 = dt.datetime(2026, 4, 1, 18, 0, 0)


def batch(spark, start: int, n: int):
    # Made-up pitches; the batter named "Late, Lee" only becomes rostered in the last batch.
    calls = ["InPlay", "StrikeSwinging", "BallCalled", "HitByPitch", "StrikeCalled"]
    results = ["Single", "Out", "Undefined", "Double", "Undefined"]
    rows = []
    for i in range(start, start + n):
        batter = ["Doe, Alex", "Roe, Sam", "Late, Lee"][i % 3]
        team = "OWL_TST" if batter == "Doe, Alex" or (batter == "Late, Lee" and start >= 40) else "OTH_TEA"
        rows.append((f"p{i}", batter, team, ["Left", "Right"][i % 2], ["Fastball", "Slider", "Undefined"][i % 3 if i % 7 else 0],
                     calls[i % 5], "Strikeout" if i % 11 == 0 else "Undefined", results[i % 5],
                     (i % 9 - 4) / 4.0, 1.5 + (i % 7) / 4.0, T0 + dt.timedelta(minutes=37 * i),
                     T0 + dt.timedelta(minutes=37 * i + (60 * 24 * 5 if i % 13 == 0 else 3)), f"g{i // 20}"))
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_batting_line_survives_restart(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    paths = live.StreamPaths(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    parts = [batch(spark, 0, 20), batch(spark, 20, 20), batch(spark, 40, 20)]
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(feed_dir)
    schema = parts[0].schema
    first = live.start_batting_line(live.read_feed(spark, feed_dir, schema, max_files_per_trigger=1), paths, CFG)
    first.processAllAvailable()
    first.stop()
    parts[2].coalesce(1).write.mode("append").parquet(feed_dir)
    got = live.refresh_batting_line(spark, feed_dir, paths, CFG, schema=schema)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = batting_line(roster_pitches(clean_pitches(everything), CFG))
    assert rows_of(got) == rows_of(want)
    assert "Late, Lee" in {r["batter"] for r in got.collect()}


def test_game_counts_take_late_rows(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    parts = [batch(spark, 0, 30), batch(spark, 30, 30)]
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(feed_dir)
    paths = live.StreamPaths(f"{scratch_dir}/ckpt", f"{scratch_dir}/out")
    live.start_game_counts(live.read_feed(spark, feed_dir, parts[0].schema, max_files_per_trigger=1), paths).awaitTermination()
    everything = parts[0].unionByName(parts[1])
    want = everything.groupBy("game_uid", "batter_team", F.window("pitch_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("pitches"))
    assert rows_of(live.read_game_counts(spark, paths.output)) == rows_of(want)
