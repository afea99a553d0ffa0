"""Streaming jobs: final results equal the batch results, across a stop and a restart."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tallyframe.operators import trips as trip_ops
from tallyframe.sources.ingest import period_totals
from tallyframe.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows


def _waves(spark, rows, landing, start, files=4, as_text=False):
    numbered = rows.withColumn("__f", F.pmod(F.xxhash64(*rows.columns), F.lit(files)))
    for wave in (range(0, files // 2), range(files // 2, files)):
        for i in wave:
            w = numbered.where(F.col("__f") == i).drop("__f").coalesce(1).write.mode("append")
            w.text(landing) if as_text else w.parquet(landing)
        start().awaitTermination()


def _dirs():
    base = tempfile.mkdtemp(prefix="run-")
    return [os.path.join(base, n) for n in ("landing", "out", "checkpoint", "quarantine")]


def test_running_trip_summary_equals_batch_after_restart(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    landing, out, ck, _ = _dirs()
    _waves(spark, trips, landing, lambda: jobs.running_trip_summary(jobs.file_stream(spark, landing, trips.schema, files_per_batch=1), out, ck))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(trip_ops.trip_summary(trips)))


def test_landing_lands_each_row_once(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    landing, out, ck, _ = _dirs()
    _waves(spark, trips, landing, lambda: jobs.land_trips_by_month(jobs.file_stream(spark, landing, trips.schema), out, ck))
    # A second restart with no new files changes nothing.
    jobs.land_trips_by_month(jobs.file_stream(spark, landing, trips.schema), out, ck).awaitTermination()
    got = period_totals(spark, out)
    assert got.agg(F.sum("row_count")).collect()[0][0] == trips.count()
    from tallyframe.functions.time import month_key

    expected = trips.groupBy(month_key("tpep_pickup_datetime").alias("period")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("fare_amount").alias("fare_total")
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_stream_dedup_equals_batch_dedup(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    doubled = trips.unionByName(trips.limit(50))
    landing, out, ck, _ = _dirs()
    _waves(spark, doubled, landing, lambda: jobs.dedupe_trip_stream(jobs.file_stream(spark, landing, trips.schema, files_per_batch=1), out, ck))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(trips.dropDuplicates()))


def test_stream_dedup_keeps_digests_on_disk(spark, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    rows = [(1.0, None, "a"), (None, 1.0, "a"), (1.0, 1.0, None), (1.0, 1.0, "null"), (1.0, 1.0, ""), (0.0, 2.0, '","'), (-0.0, 2.0, '","')]
    landing, out, ck = (f"{tmp_path}/{part}" for part in ("landing", "out", "checkpoint"))
    for _ in range(2):  # the second time all rows are known
        frame = spark.createDataFrame(rows, "a double, b double, c string")
        frame.write.mode("append").parquet(landing)
        jobs.dedupe_trip_stream(jobs.file_stream(spark, landing, frame.schema), out, ck).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(got) == 6 and set(got) == set(rows)
    assert glob.glob(f"{ck}/state/0/*/*.changelog") and not glob.glob(f"{ck}/state/0/*/*.delta")
    assert spark.conf.get(name) == before


def test_review_ingest_quarantines_bad_lines(spark, small_dir):
    reviews = spark.read.parquet(f"{small_dir}/reviews.parquet")
    # Made-up malformed lines.
    bad = ['{"rating": 4.0, "title": "cut', "oops", '{"title": "no end}']
    lines = reviews.select(F.to_json(F.struct(*reviews.columns)).alias("value")).unionByName(
        spark.createDataFrame([(b,) for b in bad], "value string")
    )
    landing, out, ck, quarantine = _dirs()
    _waves(spark, lines, landing, lambda: jobs.ingest_review_lines(spark.readStream.option("maxFilesPerTrigger", 1).text(landing), reviews.schema, out, quarantine, ck), as_text=True)
    assert_same_rows(spark_rows(jobs.read_batches(spark, out, reviews.schema)), spark_rows(reviews))
    quarantined = sorted(r.line for r in spark.read.parquet(f"{quarantine}/batch=*").collect())
    assert quarantined == sorted(bad)


def test_zone_windows_count_every_on_time_trip(spark):
    import datetime as dt

    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID bigint"
    landing, out, ck, _ = _dirs()
    first = [(dt.datetime(2026, 3, 8, 1, 50), 1), (dt.datetime(2026, 3, 8, 2, 5), 1), (dt.datetime(2026, 3, 8, 2, 10), 2)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.zone_window_counts(jobs.file_stream(spark, landing, spark.createDataFrame([], schema).schema), out, ck).awaitTermination()
    # Later files push the watermark past the first windows; a trip far too late is dropped.
    later = [(dt.datetime(2026, 3, 8, 6, 0), 1), (dt.datetime(2026, 3, 8, 1, 55), 1)]
    for row in later:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.zone_window_counts(jobs.file_stream(spark, landing, spark.createDataFrame([], schema).schema), out, ck).awaitTermination()
    got = {(str(r.window_start), r.PULocationID): r.trips for r in spark.read.parquet(out).collect()}
    assert got[("2026-03-08 01:45:00", 1)] == 1
    assert got[("2026-03-08 02:00:00", 1)] == 1
    assert got[("2026-03-08 02:00:00", 2)] == 1


def test_a_clock_in_the_future_closes_no_windows(spark):
    import datetime as dt

    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID bigint"
    landing, out, ck, _ = _dirs()
    for hour, year in ((1, 2026), (2, 2031), (2, 2026), (9, 2026)):
        row = (dt.datetime(year, 3, 2, hour), 1)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.file_stream(spark, landing, spark.createDataFrame([], schema).schema)
        jobs.zone_window_counts(stream, out, ck, span=(dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1))).awaitTermination()
    assert sorted(str(r.window_start) for r in spark.read.parquet(out).collect()) == ["2026-03-02 01:00:00", "2026-03-02 02:00:00"]
