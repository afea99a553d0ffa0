"""Physical plan checks: pruned and pushed-down scans, bounded top-k, no Python evaluation."""

from __future__ import annotations

from tallyframe.operators import posts as post_ops
from tallyframe.operators import trips as trip_ops
from tallyframe.plans import post_reports, review_reports, trip_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_summary_reads_only_its_columns(spark, mid_dir):
    plan = _plan(trip_reports.trip_summary(spark, mid_dir))
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "passenger_count" in schema_line and "trip_distance" in schema_line and "fare_amount" in schema_line
    assert "tip_amount" not in schema_line and "VendorID" not in schema_line
    assert "HashAggregate" in plan and plan.count("Exchange") <= 1


def test_span_filters_reach_the_scan(spark, mid_dir):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    plan = _plan(trip_ops.weekly_hour_profile(trips))
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1][:400]


def test_no_python_evaluation_in_reports(spark, mid_dir):
    frames = [
        trip_reports.trip_summary(spark, mid_dir),
        trip_reports.hourly_summary(spark, mid_dir),
        trip_reports.zone_hourly_demand(spark, mid_dir),
        post_reports.clean_length_by_label(spark, mid_dir),
        post_reports.hashtag_counts(spark, mid_dir),
        review_reports.review_media_summary(spark, mid_dir),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_bounded(spark, mid_dir):
    plan = _plan(review_reports.top_values(spark, mid_dir))
    assert "TakeOrderedAndProject" in plan


def test_per_label_ranking_limits_before_the_shuffle(spark, mid_dir):
    posts = spark.read.parquet(f"{mid_dir}/posts.parquet")
    plan = post_ops.top_words_by_label(posts)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_zone_lookup_is_broadcast(spark, mid_dir):
    plan = _plan(trip_reports.zone_hourly_demand(spark, mid_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_daily_summaries_share_one_scan(spark, mid_dir):
    from tallyframe.operators.trips import summaries_in_one_pass

    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    together = summaries_in_one_pass(trips)
    # The three summaries read one checkpoint of the combined aggregate, not the trip table.
    for df in together.values():
        plan = _plan(df)
        assert "taxi_trips.parquet" not in plan and "FileScan" not in plan


def test_whole_trips_are_shuffled_once_and_then_grouped(spark, mid_dir, monkeypatch):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    plan = _plan(trip_ops.dedupe_trips(trips))
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")  # no aggregate below the shuffle
    monkeypatch.setattr(trip_ops, "GROUPED_ROWS", 500)
    assert trip_ops.equal_rows_together(trips).rdd.getNumPartitions() == -(-trips.count() // 500)
