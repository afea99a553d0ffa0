"""Fleet and audit jobs, shifts of distributions and current reviews, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.running import running_sums
from tallyframe.operators.shift import distribution_shift
from tallyframe.plans import monthly_jobs, review_jobs
from tallyframe.sources.ingest import MissingSourceError, read_landed

TRIPS = "{} timestamp_ntz, passenger_count double, trip_distance double, Fare_Amount double"


def _month(spark, path, month, fares, pickup="tpep_pickup_datetime"):
    rows = [(dt.datetime(2026, month, 2, k % 24), 1.0, 3.0, fare) for k, fare in enumerate(fares)]
    spark.createDataFrame(rows, TRIPS.format(pickup)).write.parquet(path)
    return path


def test_running_sums_with_a_hot_and_a_null_group(spark):
    draw = np.random.default_rng(1)
    rows = [("hot" if k % 3 else None if k % 2 else f"g{k % 5}", k, int(v)) for k, v in enumerate(draw.integers(-9, 9, 4000))]
    got = running_sums(spark.createDataFrame(rows, "name string, at long, v long").repartition(7), ["name"], ["at"], ["v"])
    total, expected = {}, {}
    for name, at, v in rows:
        total[name] = total.get(name, 0) + v
        expected[name, at] = total[name]
    assert {(r["name"], r["at"]): r["v"] for r in got.collect()} == expected


def test_shift_equals_comparison_at_every_value(spark):
    draw = np.random.default_rng(2)
    odd = [None, math.nan, -math.inf, 0.0, -0.0]

    def values(n, mean):
        return [float(round(x)) if k % 7 else odd[k % 5] for k, x in enumerate(draw.normal(mean, 3, n))]

    old, new = values(300, 0), values(500, 2)

    def share(rows, v):
        return sum(x is None or (not math.isnan(x) and x <= v) for x in rows) / len(rows)

    expected = max(abs(share(old, v) - share(new, v)) for v in [-math.inf, math.inf, *np.arange(-20, 20)])
    frames = [spark.createDataFrame([(x, 1.0) for x in rows], "a double, b double") for rows in (old, new)]
    got = {r["column"]: r["shift"] for r in distribution_shift(*frames, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx(expected) and got["b"] == 0
    assert {r["shift"] for r in distribution_shift(frames[0].limit(0), frames[1], ["a"]).collect()} == {None}


def test_refused_month_leaves_trips_and_summaries(spark, tmp_path):
    fares = [float(k % 50) for k in range(200)]
    months = {"2026-01": fares, "2026-02": [f * 100 for f in fares], "2026-03": [], "2026-04": fares}
    sources = {m: _month(spark, f"{tmp_path}/{m}", int(m[-1]), f) for m, f in months.items()}
    out = f"{tmp_path}/out"
    for _ in range(2):  # a rerun judges and stores the same
        got = {(r["month"], r["column"]): (r["shift"], r["accepted"]) for r in monthly_jobs.audited_trip_job(spark, sources, out).collect()}
        assert got["2026-01", "Fare_Amount"] == (None, True)
        assert got["2026-02", "Fare_Amount"][0] > 0.9 and not got["2026-02", "trip_distance"][1]
        assert got["2026-03", "Fare_Amount"] == (None, False) and got["2026-04", "Fare_Amount"] == (0.0, True)
        assert {r["period"] for r in read_landed(spark, f"{out}/trips").select("period").distinct().collect()} == {"2026-01", "2026-04"}
        assert spark.read.parquet(f"{out}/aggregated/agg_by_trip").agg(F.sum("count")).head()[0] == 400
    assert read_landed(spark, f"{out}/refused").count() == 200


def test_fleets_with_other_column_names(spark, tmp_path):
    fleets = {
        "green": {"2026-01": _month(spark, f"{tmp_path}/g", 1, [5.0, 60.0], "lpep_pickup_datetime")},
        "yellow": {"2026-01": _month(spark, f"{tmp_path}/y", 1, [7.0])},
    }
    out = f"{tmp_path}/out"
    report = monthly_jobs.mixed_fleet_trip_job(spark, fleets, out)
    assert {(r["summary"], r["row_count"]) for r in report.collect()} == {("agg_by_trip", 2), ("agg_by_fare", 3), ("agg_by_time", 3)}
    fares = spark.read.parquet(f"{out}/aggregated/agg_by_fare").collect()
    assert {(r["fleet"], r["fare_category"], r["count"]) for r in fares} == {("green", "Low", 1), ("green", "High", 1), ("yellow", "Low", 1)}
    fleets["yellow"]["2026-02"] = f"{tmp_path}/absent"
    with pytest.raises(MissingSourceError):
        monthly_jobs.mixed_fleet_trip_job(spark, fleets, f"{tmp_path}/new")
    assert not (tmp_path / "new").exists()


def test_current_reviews_in_any_order_and_after_a_stop(spark, tmp_path):
    schema = "user_id string, asin string, timestamp long, rating double, helpful_vote long, title string, text string, asked boolean"
    # Made-up versions: a later one, ties down to the text, a null title, and exact copies.
    rows = [
        ("u", "a", 1, 5.0, 9, "old", "x", True), ("u", "a", 2, 1.0, 0, None, "new", False),
        ("u", "b", 3, 4.0, 1, "t", "É", True), ("u", "b", 3, 4.0, 1, "t", "z", False), ("u", "b", 3, 4.0, 1, None, "zz", False),
        ("v", "a", 0, 2.0, 0, "", None, None), ("v", "a", 0, 2.0, 0, "", None, None),
    ]
    expected = {rows[1], rows[2], rows[5]}
    for name, order in {"one": [0, 1, 2, 3, 4, 5, 6], "two": [6, 5, 4, 3, 2, 1, 0, 1]}.items():
        path = tmp_path / name
        for k in order:
            review_jobs.apply_review_feed(spark, spark.createDataFrame([rows[k]], schema), str(path))
        assert {tuple(r) for r in review_jobs.read_current_reviews(spark, str(path)).collect()} == expected
    # A merge that stopped has no success marker; the other slot stays current.
    latest = review_jobs._current_slot(spark, str(path))
    (path / latest / "_SUCCESS").unlink()
    review_jobs.apply_review_feed(spark, spark.createDataFrame(rows, schema), str(path))
    assert {tuple(r) for r in review_jobs.read_current_reviews(spark, str(path)).collect()} == expected
