"""Report records survive a write and read-back, per batter and together."""

from __future__ import annotations

import os

from batterbox.plans import report_plans

from .conftest import data_root


def test_records_round_trip(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    target = f"{scratch_dir}/reports"
    report_plans.write_reports_to(spark, folder, target, per_batter=True)
    records = spark.read.parquet(f"{target}/records")
    manifest = spark.read.parquet(f"{target}/manifest")
    chart = spark.read.parquet(f"{target}/points")
    built = report_plans.report_bundle_job(spark, folder)
    assert sorted(r["batter"] for r in records.collect()) == sorted(r["batter"] for r in built.collect())
    assert records.select("batter_key").distinct().count() == records.count()
    assert {r["batter"] for r in manifest.collect()} == {r["batter"] for r in records.collect()}
    for r in records.collect():
        assert len(r["grids"]) == 36
        counts = r["point_counts"]
        here = chart.filter(chart.batter == r["batter"])
        assert here.filter(here.chart == "bip").count() == counts["bip"]
        assert r["batting_line"]["pa"] >= r["batting_line"]["ab"]
        assert r["batting_line"]["h"] == sum(r["batting_line"][k] for k in ("singles", "doubles", "triples", "hr"))


def test_json_records_equal_the_bundle(spark, scratch_dir):
    from batterbox.operators import report

    folder = os.path.join(data_root(), "odd")
    built = report_plans.report_bundle_job(spark, folder)
    target = f"{scratch_dir}/json"
    report.write_reports(built, target, fmt="json")
    stored = spark.read.schema(built.schema).json(target)

    def rows(df):
        return sorted((r["batter"], repr(r.asDict(recursive=True))) for r in df.collect())

    assert rows(stored) == rows(built)


def test_reports_from_exports_are_made_once(spark, scratch_dir):
    from batterbox.sources.export_loader import ExportLoader
    from batterbox.sources.tables import read_export_lines

    lines = read_export_lines(spark, os.path.join(data_root(), "sf0.001"))
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names)
    stored = report_plans.report_exports(spark, lines, scratch_dir)
    before = files()
    assert report_plans.report_exports(spark, lines.orderBy("line"), scratch_dir) == stored and files() == before
    records = {r["batter"]: r for r in spark.read.parquet(f"{stored}/records").collect()}
    loader = ExportLoader(spark, f"{scratch_dir}/exports")
    assert records and loader.rejected().filter("reason is null").isEmpty() and not loader.rejected().isEmpty()
    assert {c["title"] for c in next(iter(records.values()))["grids"]} == {
        "AVG By Zone", "Whiff% By Zone", "Pitch Percentage per Zone Vs Left Handed Pitcher", "Pitch Percentage per Zone Vs Right Handed Pitcher"}
