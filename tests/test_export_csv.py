"""CSV export lines: the Spark parser against a plain Python reading of the same rules, plus idempotent loads.

The file contents are made up for the test: a byte-order mark, carriage returns, a quoted name with a comma,
an unclosed quote, a short line, text in a number field, a blank line and a file without a required column.
"""

from __future__ import annotations

import pytest

from batterbox.sources import export_csv
from batterbox.sources.export_loader import ExportLoader

HEADER = ("PitchUID,GameUID,PitchNo,Date,Time,Batter,BatterId,BatterTeam,PitcherThrows,TaggedPitchType,PitchCall,"
          "KorBB,PlayResult,TaggedHitType,PlateLocSide,PlateLocHeight,ExitSpeed,Bearing,Distance,PitchofPA,RunsScored")
SHUFFLED = ("Batter,PitchUID,RunsScored,PitchofPA,Distance,Bearing,ExitSpeed,PlateLocHeight,PlateLocSide,TaggedHitType,"
            "PlayResult,KorBB,PitchCall,TaggedPitchType,PitcherThrows,BatterTeam,BatterId,Time,Date,PitchNo,GameUID,RelSpeed")


def good(uid, batter='"Doe, Alex"', ev="95.5"):
    return f"{uid},g1,1,2026-04-01,13:05:07.250,{batter},7,OWL_TST,Right,Fastball,InPlay,Undefined,Single,LineDrive,0.1,2.5,{ev},10,200,1,0"


FILES = {
    "a.csv": [
        "\ufeff" + HEADER + "\r",
        good("p1") + "\r",
        good("p2", batter='"Quote ""Q"", Mid"') + "\r",
        good("p3", batter='"Open, Name') + "\r",
        good("p4", ev="fast"),
        "p5,g1,1",
        "",
        good("p6", ev="NA"),
        good("p7", batter='"Doe, Alex"x'),
    ],
    "b.csv": [
        SHUFFLED,
        '"Roe, Sam",q1,2,3,150,-20,101.25,2.0,-0.3,FlyBall,Double,Undefined,InPlay,Slider,Left,OTH_TEA,9,09:00:00.000,2026-05-02,4,g2,88.5',
        '"Roe, Sam",q2,,NA,,,,,,Undefined,NA,Undefined,BallCalled,,Left,OTH_TEA,,09:00:01.000,2026-05-02,5,g2,',
    ],
    "c.csv": [
        HEADER.replace(",ExitSpeed", ""),
        good("r1").replace(",95.5", ""),
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, line) for name, content in FILES.items() for i, line in enumerate(content)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_schema_report(lines):
    got = {r["file_name"]: r for r in export_csv.schema_report(lines).collect()}
    assert got["a.csv"]["has_bom"] and got["a.csv"]["crlf"] and got["a.csv"]["ok"]
    assert got["a.csv"]["data_lines"] == 7
    assert got["b.csv"]["extra"] == [] and got["b.csv"]["missing"] == [] and not got["b.csv"]["crlf"]
    assert got["c.csv"]["missing"] == ["ExitSpeed"] and not got["c.csv"]["ok"]


def test_reasons(lines):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in export_csv.quarantine(export_csv.classified_lines(lines)).collect()}
    assert got == {
        ("a.csv", 4): "bad_quote",
        ("a.csv", 5): "bad_number",
        ("a.csv", 6): "field_count",
        ("a.csv", 9): "bad_quote",
        ("c.csv", 2): "missing_column",
    }


def test_typed_rows(lines):
    rows = {r["pitch_uid"]: r for r in export_csv.typed_pitches(export_csv.classified_lines(lines)).collect()}
    assert sorted(rows) == ["p1", "p2", "p6", "q1", "q2"]
    assert rows["p1"]["batter"] == "Doe, Alex" and rows["p1"]["exit_speed"] == 95.5
    assert rows["p2"]["batter"] == 'Quote "Q", Mid'
    assert rows["p6"]["exit_speed"] is None
    assert str(rows["p1"]["pitch_time"]) in ("2026-04-01 13:05:07.250000", "2026-04-01 13:05:07.250")
    q1, q2 = rows["q1"], rows["q2"]
    assert (q1["runs_scored"], q1["pitch_of_pa"], q1["plate_side"], q1["rel_speed"], q1["spin_rate"]) == (2, 3, -0.3, 88.5, None)
    assert (q2["runs_scored"], q2["pitch_of_pa"], q2["play_result"], q2["pitch_type"], q2["kor_bb"]) == (None, None, None, "", "Undefined")


def test_load_is_idempotent(spark, lines, scratch_dir):
    loader = ExportLoader(spark, f"{scratch_dir}/exports")
    loader.load(lines)
    first = sorted(tuple(r) for r in loader.pitches().select("file_name", "line_no").collect())
    loader.load(lines)
    again = sorted(tuple(r) for r in loader.pitches().select("file_name", "line_no").collect())
    assert first == again and len(first) == 5
    assert loader.rejected().count() == 5


def _write_files(folder, files):
    for name, content in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in content))


def test_files_read_as_numbered_lines(spark, lines, scratch_dir):
    from batterbox.sources.export_files import read_export_files

    _write_files(scratch_dir, FILES)
    got = read_export_files(spark, scratch_dir).selectExpr(
        "regexp_extract(file_name, '[^/]+$', 0) AS file_name", "line_no", "line"
    )
    want = [(r["file_name"], r["line_no"], r["line"].removeprefix("\ufeff")) for r in lines.collect()]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_line_numbers_hold_across_many_splits(spark, scratch_dir):
    from batterbox.sources.export_files import read_export_files

    # A long made-up file, so that small splits cut it into many pieces read by different tasks.
    big = {"long.csv": [HEADER] + [good(f"p{i}", ev=str(i)) for i in range(3000)], "short.csv": [HEADER, good("s1")]}
    _write_files(scratch_dir, big)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_export_files(spark, scratch_dir, split_broadcast_rows=0)
        assert got.rdd.getNumPartitions() > 10
        rows = got.selectExpr("regexp_extract(file_name, '[^/]+$', 0) AS f", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i + 1, line) for name, content in big.items() for i, line in enumerate(content))
    assert sorted(tuple(r) for r in rows) == want
