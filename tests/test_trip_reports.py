"""Trip reports against their SQL statements, hand-written edge cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyframe.operators import trips as ops
from tallyframe.plans import trip_reports as tr
from tests.helpers import assert_same_rows, duckdb_frame, spark_rows

REPORTS = {
    "trip_summary": (tr.trip_summary, tr.TRIP_SUMMARY_SQL),
    "fare_summary": (tr.fare_summary, tr.FARE_SUMMARY_SQL),
    "hourly_summary": (tr.hourly_summary, tr.HOURLY_SUMMARY_SQL),
    "distance_band": (tr.distance_band_report, tr.DISTANCE_BAND_SQL),
    "fare_band": (tr.fare_band_report, tr.FARE_BAND_SQL),
    "trip_time_parts": (tr.trip_time_parts, tr.TRIP_TIME_PARTS_SQL),
    "date_key": (tr.date_key_report, tr.DATE_KEY_SQL),
    "hour_of_day": (tr.hour_of_day_report, tr.HOUR_OF_DAY_SQL),
    "trip_duration_minutes": (tr.trip_duration_minutes, tr.TRIP_DURATION_MINUTES_SQL),
    "avg_fare_by_category": (tr.avg_fare_by_category, tr.AVG_FARE_BY_CATEGORY_SQL),
    "avg_distance_by_category": (tr.avg_distance_by_category, tr.AVG_DISTANCE_BY_CATEGORY_SQL),
    "revenue_by_category": (tr.revenue_by_category, tr.REVENUE_BY_CATEGORY_SQL),
    "trip_chart_data": (tr.trip_chart_data, tr.TRIP_CHART_DATA_SQL),
    "monthly_trip_summary": (tr.monthly_trip_summary, tr.MONTHLY_TRIP_SUMMARY_SQL),
    "zone_hourly_demand": (tr.zone_hourly_demand, tr.ZONE_HOURLY_DEMAND_SQL),
    "borough_revenue": (tr.borough_revenue, tr.BOROUGH_REVENUE_SQL),
    "trip_summary_rollup": (tr.trip_summary_rollup, tr.TRIP_SUMMARY_ROLLUP_SQL),
    "payment_tip_summary": (tr.payment_tip_summary, tr.PAYMENT_TIP_SUMMARY_SQL),
    "airport_daily_share": (tr.airport_daily_share, tr.AIRPORT_DAILY_SHARE_SQL),
    "vendor_monthly_share": (tr.vendor_monthly_share, tr.VENDOR_MONTHLY_SHARE_SQL),
    "daily_trip_trend": (tr.daily_trip_trend, tr.DAILY_TRIP_TREND_SQL),
    "weekly_hour_profile": (tr.weekly_hour_profile, tr.WEEKLY_HOUR_PROFILE_SQL),
    "top_routes": (tr.top_routes, tr.TOP_ROUTES_SQL),
    "duration_by_category": (tr.duration_by_category, tr.DURATION_BY_CATEGORY_SQL),
    "fare_percentiles_by_category": (tr.fare_percentiles_by_category, tr.FARE_PERCENTILES_BY_CATEGORY_SQL),
    "approx_busy_zones": (tr.approx_busy_zones, tr.APPROX_BUSY_ZONES_SQL),
    "zone_monthly_rank": (tr.zone_monthly_rank, tr.ZONE_MONTHLY_RANK_SQL),
    "trip_quality_report": (tr.trip_quality_report, tr.TRIP_QUALITY_REPORT_SQL),
    "trip_quarantine": (tr.trip_quarantine, tr.TRIP_QUARANTINE_SQL),
    "dedupe_trips": (tr.dedupe_trips, tr.DEDUPE_TRIPS_SQL),
    "row_count": (tr.row_count, tr.ROW_COUNT_SQL),
    "trip_speed_outliers": (tr.trip_speed_outliers, tr.TRIP_SPEED_OUTLIERS_SQL),
    "normalize_names": (tr.normalize_names, tr.NORMALIZE_NAMES_SQL),
    "column_profile": (tr.column_profile, tr.COLUMN_PROFILE_SQL),
    "profile_table": (tr.profile_table, tr.PROFILE_TABLE_SQL),
    "trips_under_way": (tr.trips_under_way, tr.TRIPS_UNDER_WAY_SQL),
    "zone_taxi_balance": (tr.zone_taxi_balance, tr.ZONE_TAXI_BALANCE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, mid_dir, name):
    run, sql = REPORTS[name]
    assert_same_rows(spark_rows(run(spark, mid_dir)), duckdb_frame(mid_dir, sql))


@pytest.mark.parametrize("name", ["trip_summary", "hourly_summary", "fare_percentiles_by_category", "trip_quality_report", "daily_trip_trend", "trips_under_way", "zone_taxi_balance"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    run, sql = REPORTS[name]
    assert_same_rows(spark_rows(run(spark, odd_dir)), duckdb_frame(odd_dir, sql))


EDGE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("pickup_datetime", StringType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
    ]
)
# Made-up trips that sit on every band boundary, with NULLs, a refund and unparsable text.
EDGE_ROWS = [
    (1, "2024-01-01 00:00:00", 1.0, 1.75, 9.75),
    (2, "2024-01-01 00:59:59", 1.0, 2.0, 10.0),
    (3, "2024-01-01 01:00:00", 1.0, 8.0, 50.0),
    (4, "2024-01-01 23:59:59", 2.0, 8.25, 50.25),
    (5, "2024-01-02 00:00:00", None, 0.0, -5.25),
    (6, "2024-01-02 00:30:00", 2.0, None, None),
    (7, None, 0.0, -1.0, 0.0),
    (8, "not a time", None, 3.5, 30.0),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_edge_bands(edge):
    from tallyframe.functions import distance_band, fare_band

    got = {r.id: (r.t, r.f) for r in edge.select("id", distance_band().alias("t"), fare_band().alias("f")).collect()}
    assert got == {
        1: ("Short", "Low"), 2: ("Medium", "Medium"), 3: ("Medium", "Medium"), 4: ("Long", "High"),
        5: ("Short", "Low"), 6: ("Long", "High"), 7: ("Short", "Low"), 8: ("Medium", "Medium"),
    }


def test_edge_trip_summary(edge):
    got = {(r[0], r[1]): tuple(r[2:]) for r in ops.trip_summary(edge).collect()}
    assert got == {
        (1.0, "Short"): (1.75, 9.75, 1), (1.0, "Medium"): (5.0, 30.0, 2), (2.0, "Long"): (8.25, 50.25, 2),
        (0.0, "Short"): (-1.0, 0.0, 1), (None, "Short"): (0.0, -5.25, 1), (None, "Medium"): (3.5, 30.0, 1),
    }


def test_edge_fare_summary(edge):
    got = {r[0]: tuple(r[1:]) for r in ops.fare_summary(edge).collect()}
    assert got == {"Low": (3, 1.5), "Medium": (3, 30.0), "High": (2, 50.25)}


def test_edge_hourly_summary_parses_text_pickups(edge):
    got = {(r[0], r[1]): tuple(r[2:]) for r in ops.hourly_summary(edge).collect()}
    assert got == {
        ("2024-01-01", 0): (2, 9.875, 1.875), ("2024-01-01", 1): (1, 50.0, 8.0), ("2024-01-01", 23): (1, 50.25, 8.25),
        ("2024-01-02", 0): (2, -5.25, 0.0), (None, None): (2, 15.0, 1.25),
    }


def test_edge_chart_data_counts_revenue_from_rows(edge):
    got = {r[0]: tuple(r[1:]) for r in ops.trip_chart_data(edge).collect()}
    assert got == {"Short": (1.5, 0.25, 4.5), "Medium": (30.0, 4.5, 90.0), "Long": (50.25, 8.25, 50.25)}


def test_missing_measures_raise_one_error(spark):
    df = spark.createDataFrame([(1.0,)], "passenger_count double")
    with pytest.raises(ValueError) as err:
        ops.trip_summary(df)
    assert "trip_distance" in str(err.value) and "fare_amount" in str(err.value)


def test_counts_sum_to_rows(spark, mid_dir):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    n = trips.count()
    for summary, col in ((ops.trip_summary, "count"), (ops.fare_summary, "count"), (ops.hourly_summary, "trips")):
        assert summary(trips).agg(F.sum(col)).collect()[0][0] == n


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    one = spark_rows(ops.fare_percentiles_by_category(trips.repartition(1)))
    many = spark_rows(ops.fare_percentiles_by_category(trips.repartition(13)))
    assert_same_rows(one, many)


def test_new_york_session_keeps_wall_clock_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "tpep_pickup_datetime timestamp_ntz")
        row = ops.hourly_summary(df.withColumns({"trip_distance": F.lit(1.0), "fare_amount": F.lit(1.0)})).collect()[0]
        assert (row.trip_date, row.trip_hour) == ("2026-03-08", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ansi_off_gives_same_summary(spark, edge):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = spark_rows(ops.hourly_summary(edge))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(off, spark_rows(ops.hourly_summary(edge)))


def test_zone_flow_rank_matches_power_iteration(spark, small_dir):
    import numpy as np

    got = {r.zone_id: (r.score, r.rank) for r in tr.zone_flow_rank(spark, small_dir).collect()}
    zones = [r[0] for r in spark.read.parquet(f"{small_dir}/taxi_zones.parquet").select("LocationID").collect()]
    edges = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").groupBy("PULocationID", "DOLocationID").count().collect()
    nodes = sorted(set(zones) | {e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        s = 0.15 / len(nodes) + 0.85 * (s @ p + s[out == 0].sum() / len(nodes))
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n][0] - s[idx[n]]) < 1e-10
    order = sorted(nodes, key=lambda n: (-s[idx[n]], n))
    assert [got[n][1] for n in order] == list(range(1, len(nodes) + 1))


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    from tallyframe.functions import distance_band

    banded = trips.select(distance_band().alias("c"), "fare_amount").where(F.col("fare_amount").isNotNull())
    fares = {}
    for r in banded.collect():
        fares.setdefault(r.c, []).append(r.fare_amount)
    for row in ops.approx_fare_quantiles(trips).collect():
        values = fares[row.trip_category]
        m = len(values)
        assert row.fares == m
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert sum(x < v for x in values) <= (q + 0.01) * m
            assert sum(x <= v for x in values) >= (q - 0.01) * m


def test_sample_is_within_bounds(spark, mid_dir):
    n = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet").count()
    k = tr.trip_sample(spark, mid_dir).count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_profile_and_column_profile(spark, mid_dir):
    prof = {r.column: r for r in tr.profile_table(spark, mid_dir).collect()}
    assert prof["total_revenue"].present is False and prof["total_revenue"].dtype is None
    assert prof["tpep_pickup_datetime"].dtype == "timestamp_ntz" and prof["fare_amount"].expected
    cols = spark_rows(tr.column_profile(spark, mid_dir))
    expected = duckdb_frame(
        mid_dir,
        "SELECT 'fare_amount' AS column, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count, "
        "count(DISTINCT fare_amount) AS distinct_count, count(*) AS row_count FROM taxi_trips",
    )
    assert_same_rows(cols[cols.column == "fare_amount"].reset_index(drop=True), expected)


def test_one_pass_summaries_equal_separate_ones(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/taxi_trips.parquet")
    together = ops.summaries_in_one_pass(trips)
    assert_same_rows(spark_rows(together["agg_by_trip"]), spark_rows(ops.trip_summary(trips)))
    assert_same_rows(spark_rows(together["agg_by_fare"]), spark_rows(ops.fare_summary(trips)))
    assert_same_rows(spark_rows(together["agg_by_time"]), spark_rows(ops.hourly_summary(trips)))


def test_one_pass_summaries_without_pickup_column(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/taxi_trips.parquet").drop("tpep_pickup_datetime")
    together = ops.summaries_in_one_pass(trips)
    assert sorted(together) == ["agg_by_fare", "agg_by_trip"]
    assert_same_rows(spark_rows(together["agg_by_trip"]), spark_rows(ops.trip_summary(trips)))


def test_nan_distance_and_text_numbers_band_by_value(spark):
    from tallyframe.functions import distance_band

    df = spark.createDataFrame([(float("nan"),), (-0.0,), (8.0000001,)], "d double")
    assert [r[0] for r in df.select(distance_band("d")).collect()] == ["Long", "Short", "Long"]
    text = spark.createDataFrame([("8.5",), ("10",), ("abc",), ("1.5",)], "d string")
    assert [r[0] for r in text.select(distance_band("d")).collect()] == ["Long", "Long", "Long", "Short"]


@pytest.mark.parametrize("report", ["trip_quality_report", "weekly_hour_profile", "trip_quarantine", "trips_under_way", "zone_taxi_balance"])
def test_span_checks_ignore_the_session_time_zone(spark, small_dir, report):
    run = REPORTS[report][0] if report in REPORTS else getattr(tr, report)
    utc = spark_rows(run(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = spark_rows(run(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(local, utc)
