"""Exports and inspections show what is stored; the daily trend reads its trips once."""

from __future__ import annotations

from tallyframe.operators.profile import inspect_dataset
from tallyframe.operators.slicing import leading_fraction
from tallyframe.plans import trip_reports
from tallyframe.sources.export import export_results
from tallyframe.sources.files import scan_csv


def test_exports_keep_edge_blanks_of_labels(spark, tmp_path):
    spark.createDataFrame([("1", 2), ("1 ", 3), (None, 4)], "label string, n int").write.parquet(f"{tmp_path}/stored/by_label")
    report = export_results(spark, ["by_label"], f"{tmp_path}/stored", f"{tmp_path}/out").collect()
    assert [tuple(r) for r in report] == [("by_label", True, 3)]
    assert {r["label"] for r in scan_csv(spark, f"{tmp_path}/out/by_label").collect()} == {"1", "1 ", None}


def test_inspection_shows_schema_rows_and_count(spark, capsys):
    inspect_dataset(spark.createDataFrame([("1", "some text")], "label string, tweet string")).show()
    shown = capsys.readouterr().out
    assert "tweet: string" in shown and "some text" in shown and "rows: 1; label column: label" in shown


def test_daily_trend_scans_trips_once(spark, mid_dir):
    plan = trip_reports.daily_trip_trend(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_leading_slice_keeps_ties_and_nulls(spark):
    rows = [(None, 0), *[(5, 1)] * 40, *[(k, 2) for k in range(6, 200)]]
    df = spark.createDataFrame(rows, "t long, u int")
    assert leading_fraction(df, ["t", "u"], 1.0).count() == 41
    assert leading_fraction(df.where("t is null"), ["t", "u"], 100.0).count() == 1
