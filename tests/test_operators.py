"""Operators on small made-up tables: schema discovery, ranking, slicing and quantiles."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.columns import MissingColumnsError, normalize_names, rename_columns, require_columns, with_time_parts
from tallyframe.operators.profile import profile_table, value_counts
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.operators.slicing import global_rank, leading_fraction


def test_normalize_names_lowercases_ascii_only_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "VendorID bigint, Airport_fee double, `ÄBC` string")
    once = normalize_names(df)
    assert once.columns == ["vendorid", "airport_fee", "Äbc"]
    assert normalize_names(once).columns == once.columns
    assert [f.dataType for f in once.schema.fields] == [f.dataType for f in df.schema.fields]


def test_rename_ignores_absent_and_keeps_order(spark):
    df = spark.createDataFrame([(1, "0", "t")], "id bigint, label string, tweet string")
    out = rename_columns(df, {"tweet": "text", "label": "sentiment_label", "absent": "x", "Tweet": "y"})
    assert out.columns == ["id", "sentiment_label", "text"]


def test_time_parts_use_first_matching_column_in_schema_order(spark):
    df = spark.createDataFrame(
        [("2024-05-01 13:00:00", dt.datetime(2024, 1, 1, 1, 0)), ("junk", None)],
        "lpep_pickup_datetime string, tpep_pickup_datetime timestamp_ntz",
    )
    rows = with_time_parts(df).select("trip_date", "trip_hour").collect()
    assert [(r.trip_date, r.trip_hour) for r in rows] == [("2024-05-01", 13), (None, None)]
    plain = spark.createDataFrame([(1,)], "x int")
    assert with_time_parts(plain).columns == ["x"]
    upper = spark.createDataFrame([(1,)], "Pickup_DateTime int")
    assert with_time_parts(upper).columns == ["Pickup_DateTime"]


def test_require_columns_names_all_missing(spark):
    df = spark.createDataFrame([(1,)], "passenger_count int")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["trip_distance", "passenger_count", "fare_amount"])
    assert err.value.missing == ["trip_distance", "fare_amount"]


def test_value_counts_candidate_order_and_ties(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", None), (None, None)], "sentiment string, polarity string")
    got = [(r.value, r["count"]) for r in value_counts(df).collect()]
    assert got == [(None, 2), ("x", 1), ("y", 1)]
    assert value_counts(spark.createDataFrame([(1,)], "z int")).count() == 0


def test_profile_flags_missing_expected(spark):
    df = spark.createDataFrame([(1.0, "a")], "fare_amount double, note string")
    rows = {r.column: (r.dtype, r.present, r.expected, r.row_count) for r in profile_table(df, ["fare_amount", "trip_distance"]).collect()}
    assert rows == {"fare_amount": ("double", True, True, 1), "note": ("string", True, False, 1), "trip_distance": (None, False, True, 1)}


def test_leading_fraction_keeps_ties_with_the_cutoff(spark):
    # Made-up feed: 200 rows, keys 0..99 each twice; 1% is 2 rows, the cutoff key is 0.
    rows = [(k // 2, f"u{k % 2}") for k in range(200)]
    df = spark.createDataFrame(rows, "ts bigint, user string").repartition(7)
    got = sorted(tuple(r) for r in leading_fraction(df, ["ts", "user"], 1.0).collect())
    assert got == [(0, "u0"), (0, "u1")]
    tied = spark.createDataFrame([(1, "a")] * 150 + [(2, "b")] * 50, "ts bigint, user string")
    assert leading_fraction(tied, ["ts", "user"], 1.0).count() == 150
    assert leading_fraction(spark.createDataFrame([(1, "a")] * 40, "ts bigint, user string"), ["ts"], 1.0).count() == 0


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1000), ("d", 0), (None, 37)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(-50, 50), rng.random() * 100]))))
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], ["q0", "q25", "q50", "q90", "q100"], mean_name="m").collect()}
    for g in ("a", "b", "c", "d", None):
        values = np.array([v for k, v in rows if k == g and v is not None])
        r = got[g]
        assert r.n_values == len(values)
        if len(values) == 0:
            assert r.q50 is None and r.m is None
            continue
        for name, q in (("q0", 0.0), ("q25", 0.25), ("q50", 0.5), ("q90", 0.9), ("q100", 1.0)):
            assert abs(getattr(r, name) - np.quantile(values, q)) < 1e-9
        assert abs(r.m - values.mean()) < 1e-9


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 2, 4, 4]], "v double")
    r = exact_quantiles(df, [], "v", [0.5], ["median"]).collect()[0]
    assert r.n_values == 6 and r.median == 3.5


def test_global_rank_orders_whole_table(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(500)], "id int, score double").repartition(9)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    expected = sorted(range(500), key=lambda i: (-(i % 17), i))
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected


def test_cluster_settings_scale_with_input():
    from tallyframe.session import cluster_settings

    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) > 16_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
