"""Merging the re-sending feed: any batch split, any order, re-applied batches, all give one table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batterbox.operators import feed as feed_operators
from batterbox.operators.feed import duplicate_pitches, pitch_corrections, upsert_pitches
from batterbox.sources.versioned import MergedTable, VersionedTable

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def feed(spark):
    # Made-up feed rows: p1 re-tagged once, p2 sent twice unchanged, p3 tied on arrival with different results.
    rows = [
        ("p1", T0, "Out", 90.0),
        ("p1", T0 + dt.timedelta(days=2), "Single", 91.0),
        ("p2", T0, "Double", None),
        ("p2", T0, "Double", None),
        ("p3", T0, "Out", 80.0),
        ("p3", T0, "Error", 80.0),
        ("p4", T0 + dt.timedelta(hours=1), None, None),
    ]
    return spark.createDataFrame(rows, "pitch_uid string, received_at timestamp, play_result string, exit_speed double")


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_version_wins(spark):
    got = {r["pitch_uid"]: r for r in upsert_pitches(feed(spark)).collect()}
    assert got["p1"]["play_result"] == "Single"
    assert len(got) == 4


def test_batches_and_reapplies_give_the_same_table(spark, scratch_dir):
    rows = feed(spark)
    whole = as_set(upsert_pitches(rows))
    parts = rows.randomSplit([0.5, 0.5], seed=3)
    table = MergedTable(spark, f"{scratch_dir}/current", upsert_pitches)
    for part in [parts[1], parts[0], parts[1]]:
        table.merge(part)
    assert as_set(table.read()) == whole
    table.compact()
    assert as_set(table.read()) == whole and not table._pending()
    table.merge(parts[0])
    assert as_set(MergedTable(spark, f"{scratch_dir}/current", upsert_pitches).read()) == whole


def test_an_interrupted_merge_is_made_up_for(spark, scratch_dir):
    rows, feed_dir = feed(spark), f"{scratch_dir}/feed"
    rows.filter("pitch_uid < 'p2'").coalesce(1).write.parquet(feed_dir)
    table = MergedTable(spark, f"{scratch_dir}/current", upsert_pitches)
    first = table.merge_files(spark.read.parquet(feed_dir).inputFiles())
    rows.filter("pitch_uid >= 'p2'").coalesce(1).write.mode("append").parquet(feed_dir)
    files = spark.read.parquet(feed_dir).inputFiles()
    # Made up for the test: a task that fails midway, as a lost executor or a full disk would make it.
    table.reducer = lambda df: upsert_pitches(df).filter(F.when(F.col("pitch_uid") == "p4", F.raise_error(F.lit("stopped"))).isNull())
    with pytest.raises(Exception, match="stopped"):
        table.merge_files(files)
    again = MergedTable(spark, f"{scratch_dir}/current", upsert_pitches)
    assert as_set(again.read()) == as_set(upsert_pitches(rows.filter("pitch_uid < 'p2'")))
    assert set(again.merge_files(files)) == set(files) - set(first) and again.merge_files(files) == []
    assert as_set(again.read()) == as_set(upsert_pitches(rows))


def test_retiring_leaves_the_newest_and_other_runs(spark, scratch_dir):
    rows = spark.range(1)
    VersionedTable(spark, scratch_dir).write(rows)
    table = VersionedTable(spark, scratch_dir)
    for _ in range(4):
        table.write(rows)
        table.retire(2)
    assert [number for number, _, _ in table._snapshot_dirs()] == [1, 4, 5]


def test_duplicates_and_corrections(spark):
    rows = feed(spark)
    dups = as_set(duplicate_pitches(rows))
    assert dups == [("p2", T0, 2)]
    fixes = {r["pitch_uid"]: r for r in pitch_corrections(rows).collect()}
    assert set(fixes) == {"p1", "p3"}
    assert fixes["p1"]["changed_columns"] == ["exit_speed", "play_result"]
    assert (fixes["p1"]["versions"], fixes["p1"]["copies"]) == (2, 2)
    assert fixes["p3"]["changed_columns"] == ["play_result"]


def test_corrections_drop_other_pitches_before_any_shuffle_of_whole_rows(spark, monkeypatch):
    rows = feed(spark).union(feed(spark).filter("pitch_uid = 'p1'").selectExpr("null", "received_at", "play_result", "exit_speed"))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in pitch_corrections(rows)._jdf.queryExecution().executedPlan().toString()
        want = as_set(pitch_corrections(rows))
        monkeypatch.setattr(feed_operators, "MAP_BITS", 1)  # a full map lets every pitch through
        assert as_set(pitch_corrections(rows)) == want and {r[0] for r in want} == {None, "p1", "p3"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
