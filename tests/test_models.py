"""Models: held-out quality, with nothing from the held-out fold used in training."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
from pyspark.sql import functions as F

from tallyframe.operators import learn
from tallyframe.plans import models


def _auc(pairs):
    """Area under the ROC curve by the rank-sum formula (ties count half)."""
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_post_sentiment_auc_on_held_out_fold(spark, mid_dir):
    scored = models.post_sentiment_model(spark, mid_dir).collect()
    assert scored and all(r.id % 5 == 0 for r in scored)
    assert all(0.0 <= r.p_positive <= 1.0 for r in scored)
    assert len({r.id for r in scored}) == len(scored)
    assert _auc([(r.p_positive, int(r.label)) for r in scored]) >= 0.80


def test_text_classifier_matches_naive_bayes_by_hand(spark, tmp_path):
    train = [("good fine", 1), ("Good, good day", 1), ("bad day", 0), (None, 0), ("", 1)]
    model = learn.fit_word_classes(spark.createDataFrame(train, "t string, y int"), str(tmp_path / "m"), "t", "y", 2)
    asked = [("good", 0), ("bad day bad", 1), ("never seen", 2), ("", 3), (None, 4)]
    got = learn.class_probabilities(model, spark.createDataFrame(asked, "t string, i int"), "t", 2).collect()

    def split(text):
        return set(re.findall("[a-z]+", (text or "").lower()))

    size = [sum(y == k for _, y in train) for k in (0, 1)]
    known = set().union(*(split(t) for t, _ in train))
    for row in got:
        odds = []
        for k in (0, 1):
            # Buckets that no training text hit differ between the classes too.
            odds.append(math.log((size[k] + 1) / (len(train) + 2)))
            unseen = len(split(row.t) - known)
            odds[k] += unseen * math.log(1 / (size[k] + 2))
            odds[k] += (learn.TEXT_FEATURES - len(known) - unseen) * math.log((size[k] + 1) / (size[k] + 2))
            for word in known:
                p = (sum(y == k and word in split(t) for t, y in train) + 1) / (size[k] + 2)
                odds[k] += math.log(p if word in split(row.t) else 1 - p)
        top = max(odds)
        expected = [math.exp(o - top) / sum(math.exp(x - top) for x in odds) for o in odds]
        assert np.allclose(row.probability, expected, rtol=1e-6), (row, expected)


def test_text_classifier_without_training_rows_is_undecided(spark, tmp_path):
    none = spark.createDataFrame([], "t string, y int")
    model = learn.fit_word_classes(none, str(tmp_path / "m"), "t", "y", 2)
    row = learn.class_probabilities(model, spark.createDataFrame([("a b",)], "t string"), "t", 2).first()
    assert row.probability == [0.5, 0.5]


def test_fare_model_beats_the_mean_on_unseen_trips(spark, mid_dir):
    scored = models.fare_model(spark, mid_dir)
    unseen = scored.where(~F.col("in_training") & learn.plausible_fare())
    mean = scored.where("in_training").agg(F.avg("fare_amount")).collect()[0][0]
    err = unseen.agg(
        F.avg(F.abs("residual")).alias("model"), F.avg(F.abs(F.col("fare_amount") - F.lit(mean))).alias("mean")
    ).collect()[0]
    assert err.model < 0.5 * err.mean
    flagged = scored.where("is_anomaly").count() / scored.count()
    assert 0.0 < flagged < 0.05
    assert scored.where("is_anomaly AND anomaly_score <= 3").count() == 0


def test_rating_model_beats_the_mean_on_held_out_reviews(spark, mid_dir):
    scored = models.review_rating_model(spark, mid_dir)
    reviews = spark.read.parquet(f"{mid_dir}/reviews.parquet")
    mean = reviews.agg(F.avg("rating")).collect()[0][0]
    err = scored.agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("rating"))).alias("mean"),
    ).collect()[0]
    assert err.model < err.mean


def test_forecast_beats_yesterday_on_a_held_out_day(spark, mid_dir):
    trips = spark.read.parquet(f"{mid_dir}/taxi_trips.parquet")
    day = dt.date(2026, 6, 29)
    forecast = learn.seasonal_forecast(trips.where(F.col("tpep_pickup_datetime") < F.lit(dt.datetime(2026, 6, 30))), day)
    assert forecast.select("forecast_date").distinct().collect()[0][0] == dt.date(2026, 6, 30)
    actual = learn.hourly_zone_counts(trips, dt.date(2026, 6, 30), dt.date(2026, 6, 30)).select(
        "PULocationID", "hour", F.col("trips").alias("actual")
    )
    yesterday = learn.hourly_zone_counts(trips, day, day).select("PULocationID", "hour", F.col("trips").alias("naive"))
    joined = forecast.join(actual, ["PULocationID", "hour"], "full").join(yesterday, ["PULocationID", "hour"], "left")
    err = joined.select(
        F.abs(F.coalesce("forecast_trips", F.lit(0.0)) - F.coalesce("actual", F.lit(0))).alias("f"),
        F.abs(F.coalesce("naive", F.lit(0)) - F.coalesce("actual", F.lit(0))).alias("n"),
    ).agg(F.sum("f"), F.sum("n")).collect()[0]
    assert err[0] < err[1]
