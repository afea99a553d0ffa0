"""End-to-end jobs on small made-up sources: reruns replace, never append."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyframe.plans.jobs import clean_text_job, raw_text_job, trip_summary_job
from tallyframe.sources.files import sink_csv
from tests.helpers import assert_same_rows, spark_rows


def _tree(root):
    out = []
    for dirpath, dirnames, filenames in os.walk(root):
        rel = os.path.relpath(dirpath, root)
        out.append((rel, sum(1 for f in filenames if not f.startswith((".", "_")))))
    return sorted(out)


def test_trip_job_rerun_gives_same_rows_and_outputs(spark):
    base = tempfile.mkdtemp(prefix="run-")
    # Made-up monthly trips; the second month spells passenger_count differently as a BIGINT.
    jan = spark.createDataFrame(
        [(dt.datetime(2026, 1, 3, 8, 15), 1.0, 1.5, 9.0), (None, 2.0, 9.0, 55.0), (dt.datetime(2026, 1, 3, 8, 40), None, 2.0, 10.0)],
        "tpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double, fare_amount double",
    )
    feb = spark.createDataFrame(
        [(dt.datetime(2026, 2, 1, 0, 5), 3, 8.0, 50.0)],
        "tpep_pickup_datetime timestamp_ntz, Passenger_Count bigint, trip_distance double, fare_amount double",
    )
    jan.coalesce(1).write.parquet(f"{base}/src/2026-01")
    feb.coalesce(1).write.parquet(f"{base}/src/2026-02")
    sources = {"2026-01": f"{base}/src/2026-01", "2026-02": f"{base}/src/2026-02"}
    first = spark_rows(trip_summary_job(spark, sources, f"{base}/out"))
    tree = _tree(f"{base}/out")
    landed = spark.read.parquet(f"{base}/out/trips")
    assert landed.schema["passenger_count"].dataType.simpleString() == "double"
    second = spark_rows(trip_summary_job(spark, sources, f"{base}/out"))
    assert_same_rows(second, first)
    assert _tree(f"{base}/out") == tree
    assert spark.read.parquet(f"{base}/out/trips").count() == 4
    got = {r.summary: (r.exported, r.row_count) for r in trip_summary_job(spark, sources, f"{base}/out").collect()}
    assert got == {"agg_by_trip": (True, 4), "agg_by_fare": (True, 3), "agg_by_time": (True, 3)}
    exported = spark.read.options(header="true", inferSchema="true").csv(f"{base}/out/export/agg_by_trip")
    assert exported.agg(F.sum("count")).collect()[0][0] == 4


def test_text_jobs_from_csv(spark):
    base = tempfile.mkdtemp(prefix="run-")
    # Made-up posts with a link, a blank-padded label, an empty text and a NULL text.
    posts = spark.createDataFrame(
        [("1", "0", "Nice day http://a.b/c #sunny"), ("2", "1 ", "  x  "), ("3", "1", ""), ("4", None, None)],
        "id string, label string, tweet string",
    )
    src = sink_csv(posts, f"{base}/posts", single_part=True, text=True)
    clean = {r.label: r.avg_tweet_length for r in clean_text_job(spark, src, f"{base}/clean").collect()}
    assert clean == {"0": 14.0, "1 ": 3.0, "1": 0.0, None: None}
    raw = {r.label: (r.tweet_count, r.avg_tweet_length) for r in raw_text_job(spark, src, f"{base}/raw").collect()}
    assert raw == {"0": (1, 28.0), "1 ": (1, 5.0), "1": (1, 0.0), None: (1, None)}
    assert len([f for f in os.listdir(f"{base}/raw/label_count") if f.endswith(".csv")]) == 1


def test_command_line_clean_text_job(spark):
    from tallyframe.plans.jobs import main

    base = tempfile.mkdtemp(prefix="run-")
    # Made-up posts as a CSV file with a header.
    with open(os.path.join(base, "posts.csv"), "w") as f:
        f.write('id,label,tweet\n1,0,"Nice day http://a.b/c #sunny"\n2,1,"can\'t  wait"\n3,,\n')
    main(["clean-text", "--input", os.path.join(base, "posts.csv"), "--output", os.path.join(base, "out")])
    got = {r.label: r.avg_tweet_length for r in spark.read.parquet(os.path.join(base, "out")).collect()}
    assert got == {"0": 14.0, "1": 9.0, None: None}


def test_trip_job_names_missing_columns_before_it_writes(spark, tmp_path):
    import os

    import pytest

    from tallyframe.plans import jobs

    spark.createDataFrame([(1.0,)], "fare_amount double").write.parquet(str(tmp_path / "m"))
    with pytest.raises(ValueError, match="passenger_count, tpep_pickup_datetime, trip_distance"):
        jobs.trip_summary_job(spark, {"2026-01": str(tmp_path / "m")}, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_converted_feed_always_has_the_corrupt_record_column(spark, tmp_path):
    from tallyframe.plans import jobs

    (tmp_path / "feed.jsonl").write_text('{"a": 1}\n')
    assert jobs.CORRUPT_RECORD in jobs.jsonl_to_parquet(spark, str(tmp_path / "feed.jsonl"), str(tmp_path / "out")).columns


def test_trip_job_finds_the_pickup_column_by_name(spark, tmp_path):
    from tallyframe.plans import jobs

    # Made-up months of two fleets that name the pickup time differently.
    for month, pickup in (("2026-01", "lpep_pickup_datetime"), ("2026-02", "Tpep_Pickup_Datetime")):
        rows = [(dt.datetime(2026, int(month[-1]), 3, 8, 15), 1.0, 1.5, 9.0)]
        spark.createDataFrame(rows, f"{pickup} timestamp_ntz, passenger_count double, trip_distance double, fare_amount double").write.parquet(f"{tmp_path}/{month}")
    out = str(tmp_path / "out")
    first = jobs.trip_summary_job(spark, {"2026-01": f"{tmp_path}/2026-01"}, out)
    assert {tuple(r) for r in first.collect()} == {("agg_by_trip", True, 1), ("agg_by_fare", True, 1), ("agg_by_time", True, 1)}
    jobs.trip_summary_job(spark, {"2026-02": f"{tmp_path}/2026-02"}, out)
    hours = spark.read.parquet(f"{out}/aggregated/agg_by_time").collect()
    assert {(r["trip_date"], r["trip_hour"], r["trips"]) for r in hours} == {("2026-01-03", 8, 1), ("2026-02-03", 8, 1)}
