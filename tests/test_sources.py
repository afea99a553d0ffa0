"""Readers, writers, ingestion and export on small tables built in the tests."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tallyframe.sources.export import export_results
from tallyframe.sources.files import scan_csv, scan_csv_typed, scan_jsonl, scan_latest, sink_csv, sink_jsonl, sink_parquet
from tallyframe.sources.ingest import MissingSourceError, ingest_new_periods, ingest_periods, period_totals, read_landed
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-")


# Made-up text rows: quotes, embedded newlines and tabs, edge blanks, no-break space, emoji,
# empty string and NULL.
TEXT_ROWS = [
    ("1", "0", 'she said "hi"\nthen left'),
    ("2", "1 ", "  padded\t "),
    ("3", None, ""),
    ("4", "1", None),
    ("5", "", "a b \U0001F600,comma"),
]


def test_csv_round_trip_keeps_text(spark, folder):
    df = spark.createDataFrame(TEXT_ROWS, "id string, label string, tweet string")
    path = sink_csv(df, os.path.join(folder, "posts"), single_part=True, text=True)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    back = scan_csv(spark, path)
    assert_same_rows(spark_rows(back), spark_rows(df))


def test_csv_round_trip_of_posts_table(spark, mid_dir, folder):
    posts = spark.read.parquet(f"{mid_dir}/posts.parquet")
    path = sink_csv(posts, os.path.join(folder, "posts"), single_part=True, text=True)
    back = scan_csv(spark, path)
    expected = posts.select(F.col("id").cast("string").alias("id"), "label", "tweet")
    assert_same_rows(spark_rows(back), spark_rows(expected))


def test_typed_csv_reads_counts_as_bigint(spark, folder):
    df = spark.createDataFrame([(1.0, "Short", 1.5, None, 3), (None, "Long", 2.25, 7.0, 1)],
                               "passenger_count double, trip_category string, avg_trip_distance double, avg_fare_amount double, count bigint")
    path = sink_csv(df, os.path.join(folder, "s"), single_part=True)
    back = scan_csv_typed(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["double", "string", "double", "double", "bigint"]
    assert_same_rows(spark_rows(back), spark_rows(df))
    assert_same_rows(spark_rows(scan_csv_typed(spark, path, df.schema)), spark_rows(df))


def test_jsonl_round_trip_keeps_nested_values(spark, mid_dir, folder):
    reviews = spark.read.parquet(f"{mid_dir}/reviews.parquet")
    path = sink_jsonl(reviews, os.path.join(folder, "feed"))
    back = scan_jsonl(spark, path, schema=reviews.schema)
    assert_same_rows(spark_rows(back), spark_rows(reviews))
    inferred = scan_jsonl(spark, path).select(*reviews.columns)
    assert inferred.schema["rating"].dataType.simpleString() == "double"
    assert inferred.schema["timestamp"].dataType.simpleString() == "bigint"


def test_parquet_sink_replaces(spark, folder):
    path = os.path.join(folder, "t")
    sink_parquet(spark.range(10), path)
    sink_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_latest_file_wins_and_no_match_raises(spark, folder):
    a, b = os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")
    with open(a, "w") as f:
        f.write("x,n\nold,1\n")
    with open(b, "w") as f:
        f.write("x,n\nnew,2\n")
    with open(os.path.join(folder, "z.txt"), "w") as f:
        f.write("not csv")
    now = time.time()
    os.utime(a, (now - 100, now - 100))
    os.utime(b, (now - 50, now - 50))
    row = scan_latest(spark, folder).collect()[0]
    assert (row.x, row.n) == ("new", 2)
    empty = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(empty, "only.txt"), "w") as f:
        f.write("x")
    with pytest.raises(FileNotFoundError):
        scan_latest(spark, empty)


def _month(spark, rows, passenger_type="double", name="passenger_count"):
    return spark.createDataFrame(rows, f"{name} {passenger_type}, fare_amount double")


def test_ingest_aligns_names_and_types_and_replaces_only_named(spark, folder):
    src = os.path.join(folder, "src")
    _month(spark, [(1.0, 10.0), (2.0, None)]).write.parquet(f"{src}/m1")
    _month(spark, [(3, 5.0)], "bigint", "Passenger_Count").write.parquet(f"{src}/m2")
    _month(spark, [(1.0, 1.0)]).write.parquet(f"{src}/m3")
    table = os.path.join(folder, "table")
    ingest_periods(spark, {"2026-01": f"{src}/m1", "2026-02": f"{src}/m2", "2026-03": f"{src}/m3"}, table)
    landed = spark.read.parquet(table)
    assert landed.schema["passenger_count"].dataType.simpleString() == "double"
    totals = {r.period: (r.row_count, r.fare_total) for r in period_totals(spark, table).collect()}
    assert totals == {"2026-01": (2, 10.0), "2026-02": (1, 5.0), "2026-03": (1, 1.0)}
    _month(spark, [(9.0, 99.0)]).write.parquet(f"{src}/m2b")
    ingest_periods(spark, {"2026-02": f"{src}/m2b"}, table)
    totals = {r.period: (r.row_count, r.fare_total) for r in period_totals(spark, table).collect()}
    assert totals == {"2026-01": (2, 10.0), "2026-02": (1, 99.0), "2026-03": (1, 1.0)}


def test_missing_source_fails_before_writing(spark, folder):
    src = os.path.join(folder, "src")
    _month(spark, [(1.0, 10.0)]).write.parquet(f"{src}/m1")
    table = os.path.join(folder, "table")
    with pytest.raises(MissingSourceError):
        ingest_periods(spark, {"2026-01": f"{src}/m1", "2026-02": f"{src}/absent"}, table)
    assert not os.path.exists(table)


def test_incremental_ingest_skips_present_months(spark, folder):
    src = os.path.join(folder, "src")
    _month(spark, [(1.0, 10.0)]).write.parquet(f"{src}/m1")
    _month(spark, [(2.0, 20.0)]).write.parquet(f"{src}/m2")
    table = os.path.join(folder, "table")
    assert ingest_new_periods(spark, {"2026-01": f"{src}/m1"}, table) == ["2026-01"]
    _month(spark, [(5.0, 50.0), (5.0, 50.0)]).write.parquet(f"{src}/m1b")
    landed = ingest_new_periods(spark, {"2026-01": f"{src}/m1b", "2026-02": f"{src}/m2"}, table)
    assert landed == ["2026-02"]
    assert ingest_new_periods(spark, {"2026-01": f"{src}/m1b", "2026-02": f"{src}/m2"}, table) == []
    totals = {r.period: (r.row_count, r.fare_total) for r in period_totals(spark, table).collect()}
    assert totals == {"2026-01": (1, 10.0), "2026-02": (1, 20.0)}


def test_export_reads_all_parts_and_skips_absent(spark, folder):
    src, dest = os.path.join(folder, "agg"), os.path.join(folder, "export")
    spark.range(25).repartition(4).write.parquet(f"{src}/many")
    spark.range(3).coalesce(1).write.parquet(f"{src}/one")
    got = {r.name: (r.exported, r.row_count) for r in export_results(spark, ["many", "one", "gone"], src, dest).collect()}
    assert got == {"many": (True, 25), "one": (True, 3), "gone": (False, None)}
    assert len([p for p in os.listdir(f"{dest}/many") if p.endswith(".csv")]) == 1
    assert spark.read.parquet(f"{src}/many").count() == 25


def test_period_template_expands_and_keeps_each_period_once():
    from tallyframe.sources.ingest import sources_for_periods

    got = sources_for_periods("raw/yellow_tripdata_{period}.parquet", ["2026-01", "2026-02", "2026-01"])
    assert got == {"2026-01": "raw/yellow_tripdata_2026-01.parquet", "2026-02": "raw/yellow_tripdata_2026-02.parquet"}


def test_landing_widens_types_and_replaces_by_empty_months(spark, tmp_path):
    table = str(tmp_path / "landed")
    months = {
        "2026-01": spark.createDataFrame([(1,), (2,)], "fare_amount bigint"),
        "2026-02": spark.createDataFrame([(1.75, 3.0), (2.99, 1.0)], "fare_amount double, cbd_congestion_fee double"),
        "2026-03": spark.createDataFrame([], "fare_amount double"),
    }
    for name, rows in months.items():
        rows.write.parquet(f"{tmp_path}/{name}")
        ingest_periods(spark, {name: f"{tmp_path}/{name}"}, table)
    totals = {r["period"]: r["fare_total"] for r in period_totals(spark, table).collect()}
    assert totals == {"2026-01": 3.0, "2026-02": 4.74}
    assert "cbd_congestion_fee" in read_landed(spark, table).columns
    assert ingest_new_periods(spark, {"2026-03": f"{tmp_path}/2026-03"}, table) == []
    ingest_periods(spark, {"2026-02": f"{tmp_path}/2026-03"}, table)
    assert [r["period"] for r in period_totals(spark, table).collect()] == ["2026-01"]


def test_half_written_month_is_left_out_and_landed_again(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([(float(k),) for k in range(100)], "fare_amount double").repartition(4).write.parquet(source)
    table = tmp_path / "landed"
    ingest_periods(spark, {"2026-01": source, "2026-02": source}, str(table))
    # A stop while the second month is written leaves some of its files and no success marker.
    folder = table / "period=2026-02"
    (folder / "_SUCCESS").unlink()
    for part in sorted(folder.glob("part-*"))[1:]:
        part.unlink()
    assert [(r["period"], r["row_count"]) for r in period_totals(spark, str(table)).collect()] == [("2026-01", 100)]
    assert ingest_new_periods(spark, {"2026-01": source, "2026-02": source}, str(table)) == ["2026-02"]
    assert {r["period"]: r["row_count"] for r in period_totals(spark, str(table)).collect()} == {"2026-01": 100, "2026-02": 100}


def test_landing_a_wider_month_writes_no_other_month(spark, tmp_path):
    table = tmp_path / "landed"
    spark.createDataFrame([(1, "a")], "fare_amount int, flag string").write.parquet(f"{tmp_path}/1")
    spark.createDataFrame([(2.5,)], "fare_amount double").write.parquet(f"{tmp_path}/2")
    ingest_periods(spark, {"2026-01": f"{tmp_path}/1"}, str(table))
    before = {p: p.stat().st_mtime_ns for p in (table / "period=2026-01").iterdir()}
    ingest_periods(spark, {"2026-02": f"{tmp_path}/2"}, str(table))
    assert {p: p.stat().st_mtime_ns for p in (table / "period=2026-01").iterdir()} == before
    landed = read_landed(spark, str(table))
    assert sorted(tuple(r) for r in landed.select("period", "fare_amount", "flag").collect()) == [("2026-01", 1.0, "a"), ("2026-02", 2.5, None)]
    with pytest.raises(MissingSourceError):
        read_landed(spark, str(tmp_path / "nothing"))
