"""Text classifiers, a fare model and a seasonal demand forecast.

Text models are naive Bayes over hashed word presence: one sparse ``groupBy`` over (word,
class) counts, whose small result is the stored model. The fare model is a linear regression fitted by
Spark's distributed optimiser. Every model is saved
and re-loaded before scoring, so what is scored is exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.time import duration_minutes, hour_of_day

# Buckets that words are hashed into; bounds the size of a text model.
TEXT_FEATURES = 1 << 18


def word_buckets(text: str) -> Column:
    """Hash buckets of the different ASCII-letter words of a text, lower-cased; none for NULL."""
    found = F.filter(F.split(F.lower(F.col(text)), "[^a-z]+"), lambda w: w != "")
    buckets = F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(TEXT_FEATURES)).cast("int"))
    return F.coalesce(F.array_distinct(buckets), F.array().cast("array<int>"))


def fit_word_classes(train: DataFrame, path: str, text: str, label: str, classes: int) -> DataFrame:
    """Counts texts per word bucket and class, stores them at ``path`` and returns them read back.

    ``label`` holds classes from 0 to ``classes - 1``. Each row has a ``bucket`` and ``texts``,
    one count per class; bucket -1 counts all texts. Tasks send only the buckets they met,
    spread over all reducers, and the table never exceeds ``TEXT_FEATURES + 1`` rows.
    """
    met = train.select(F.explode(F.array_append(word_buckets(text), F.lit(-1))).alias("bucket"), F.col(label).alias("__y"))
    per_class = [F.count_if(F.col("__y") == k) for k in range(classes)]
    met.groupBy("bucket").agg(F.array(*per_class).alias("texts")).write.mode("overwrite").parquet(path)
    return train.sparkSession.read.parquet(path)


def class_probabilities(model: DataFrame, rows: DataFrame, text: str, classes: int) -> DataFrame:
    """``rows`` with ``probability``, one value per class, by Bernoulli naive Bayes.

    Counts are smoothed by one. The weights are shipped to every task: ``TEXT_FEATURES`` rows
    at most, whatever the training data. A text without words gets the weight of its absences.
    """
    stored = model.toPandas()
    texts = np.zeros((TEXT_FEATURES + 1, classes))
    texts[stored["bucket"].to_numpy(int)] = np.array(stored["texts"].tolist(), dtype=float).reshape(-1, classes)
    texts, total = texts[:-1], texts[-1]
    absent = np.log((total - texts + 1) / (total + 2))
    base = np.log((total + 1) / (total.sum() + classes)) + absent.sum(axis=0)
    shared = rows.sparkSession.sparkContext.broadcast((np.log((texts + 1) / (total + 2)) - absent, base))

    @F.pandas_udf("array<double>")
    def judge(buckets: pd.Series) -> pd.Series:
        weights, base = shared.value
        owner = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
        flat = np.concatenate([np.zeros(0, int), *buckets]).astype(int)
        score = base + np.stack([np.bincount(owner, weights[flat, k], len(buckets)) for k in range(len(base))], axis=1)
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return pd.Series(list(odds / odds.sum(axis=1, keepdims=True)))

    return rows.withColumn("probability", judge(word_buckets(text)))


def sentiment_classifier(train: DataFrame, path: str, text: str = "tweet", label: str = "label") -> DataFrame:
    """Word counts of the classes '0' and '1' of ``label``, stored at ``path``."""
    return fit_word_classes(train.withColumn("__class", F.col(label).cast("int")), path, text, "__class", 2)


def positive_probability(model: DataFrame, rows: DataFrame, text: str = "tweet") -> DataFrame:
    """``rows`` with ``p_positive``, the model's probability of label '1'."""
    return class_probabilities(model, rows, text, 2).withColumn("p_positive", F.col("probability")[1])


def _with_review_text(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("__doc", F.concat_ws(" ", "title", "text"))


def rating_classifier(train: DataFrame, path: str) -> DataFrame:
    """Word counts of title and body for each of the five star ratings, stored at ``path``."""
    stars = _with_review_text(train).where(F.col("rating").isin(1, 2, 3, 4, 5))
    return fit_word_classes(stars.withColumn("__class", F.col("rating") - 1), path, "__doc", "__class", 5)


def predict_rating(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_rating``: the expected star rating under the class
    probabilities (class ``k`` is ``k + 1`` stars)."""
    scored = class_probabilities(model, _with_review_text(rows), "__doc", 5)
    expected = F.aggregate(F.transform("probability", lambda p, i: p * (i + 1)), F.lit(0.0), lambda a, b: a + b)
    return scored.withColumn("predicted_rating", expected)


def fit_and_store(pipeline: Pipeline, train: DataFrame, path: str) -> PipelineModel:
    """Fits ``pipeline``, saves it to ``path`` (replacing), and returns the model loaded back."""
    pipeline.fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


FARE_INPUTS = ("trip_distance", "duration_minutes", "pickup_hour", "pickup_weekday", "PULocationID", "DOLocationID")


def fare_features(trips: DataFrame) -> DataFrame:
    """Model inputs per trip: distance, duration, pickup hour and weekday, both zones."""
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    return trips.withColumns(
        {
            "duration_minutes": duration_minutes(pickup, dropoff),
            "pickup_hour": hour_of_day(pickup),
            "pickup_weekday": F.weekday(F.col(pickup).cast("date")),
        }
    )


def plausible_fare(max_fare: float = 1000, max_distance: float = 200, max_minutes: float = 300):
    """True for trips fit to learn from; NULL-safe (never NULL).

    Inputs are complete, and fare, distance and duration positive and below ``max_fare``
    dollars, ``max_distance`` miles and ``max_minutes``, beyond which meters are mostly wrong.
    """
    cond = F.lit(True)
    for c in FARE_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(
        cond
        & F.col("fare_amount").isNotNull()
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") < max_fare)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < max_distance)
        & (F.col("duration_minutes") > 0)
        & (F.col("duration_minutes") < max_minutes),
        F.lit(False),
    )


def fare_regressor(train: DataFrame, path: str) -> PipelineModel:
    """Linear regression of fare on distance, duration, one-hot hour, weekday and zones."""
    stages = [
        StringIndexer(
            inputCols=["PULocationID", "DOLocationID"], outputCols=["__pu_i", "__do_i"], handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=["__pu_i", "__do_i", "pickup_hour", "pickup_weekday"],
            outputCols=["__pu_v", "__do_v", "__h_v", "__w_v"],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["trip_distance", "duration_minutes", "__pu_v", "__do_v", "__h_v", "__w_v"],
            outputCol="features",
            handleInvalid="keep",
        ),
        LinearRegression(featuresCol="features", labelCol="fare_amount", maxIter=100, regParam=0.01),
    ]
    return fit_and_store(Pipeline(stages=stages), train, path)


def hourly_zone_counts(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Pickups per (zone, date, hour) for pickup dates in ``[start, end]``; empty hours absent."""
    day = F.col("tpep_pickup_datetime").cast("date")
    return (
        trips.where((day >= F.lit(start)) & (day <= F.lit(end)))
        .groupBy("PULocationID", day.alias("trip_date"), hour_of_day("tpep_pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def seasonal_forecast(trips: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Next-day hourly pickups per zone from the ``days`` days up to ``as_of``.

    The forecast for each (zone, hour) blends the mean over all ``days`` days with the mean
    over the same weekday as the target day, both counting days without pickups as zero.
    Zones are those with a pickup in the window; the grid is zones x 24 hours.
    """
    target = as_of + dt.timedelta(days=1)
    start = as_of - dt.timedelta(days=days - 1)
    counts = hourly_zone_counts(trips, start, as_of)
    same_weekday_days = sum(1 for i in range(days) if (start + dt.timedelta(days=i)).weekday() == target.weekday())
    same = F.when(F.weekday("trip_date") == F.lit(target.weekday()), F.col("trips")).otherwise(F.lit(0))
    per_hour = counts.groupBy("PULocationID", "hour").agg(
        (F.sum("trips") / F.lit(float(days))).alias("all_days"),
        (F.sum(same) / F.lit(float(same_weekday_days))).alias("same_weekday"),
    )
    zones = counts.select("PULocationID").distinct()
    grid = zones.select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = grid.join(per_hour, ["PULocationID", "hour"], "left")
    forecast = F.lit(0.5) * F.coalesce(F.col("all_days"), F.lit(0.0)) + F.lit(0.5) * F.coalesce(
        F.col("same_weekday"), F.lit(0.0)
    )
    return out.select(
        "PULocationID", F.lit(target).alias("forecast_date"), F.col("hour").cast("int").alias("hour"), forecast.alias("forecast_trips")
    )
