"""Model reports: post sentiment, fare anomalies, review ratings and zone demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import learn
from tallyframe.session import scratch, table

# Ids whose remainder by this number is zero form the held-out fold.
HOLD_OUT_MODULUS = 5


def post_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on labelled posts outside the held-out fold and scores the fold.

    Exact copies are collapsed; only labels '0' and '1' with text take part. The model is
    saved and the fold is scored with the saved model.
    """
    posts = table(spark, tables_dir, "posts").dropDuplicates()
    usable = posts.where(F.col("label").isin("0", "1") & F.col("tweet").isNotNull())
    held_out = F.col("id") % HOLD_OUT_MODULUS == 0
    model = learn.sentiment_classifier(usable.where(~held_out), scratch(spark, "post_sentiment_model"))
    scored = learn.positive_probability(model, usable.where(held_out))
    return scored.select("id", "label", "p_positive")


def review_sentiment_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every review with a sentiment model learned from labelled posts alone.

    A low ``p_positive`` beside many stars, or the reverse, points at a text that contradicts its
    rating. The model learns from posts labelled '0' or '1' with a text, is saved and scores with
    what was saved. Title and body are judged as one text; without both there is no score.
    """
    posts = table(spark, tables_dir, "posts").dropDuplicates()
    model = learn.sentiment_classifier(posts.where(F.col("label").isin("0", "1") & F.col("tweet").isNotNull()), scratch(spark, "review_sentiment_model"))
    said = F.when(F.col("title").isNotNull() | F.col("text").isNotNull(), F.concat_ws(" ", "title", "text"))
    scored = learn.positive_probability(model, table(spark, tables_dir, "reviews").withColumn("said", said), text="said")
    return scored.select("user_id", "asin", "timestamp", "rating", F.when(F.col("said").isNotNull(), F.col("p_positive")).alias("p_positive"))


# Residuals larger than this many root-mean-square training errors are flagged for review.
ANOMALY_RMSE_MULTIPLE = 3.0


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns fares from plausible trips and scores every trip with complete inputs.

    Returns each scored trip with its predicted fare, its residual, the residual in units of
    the training root-mean-square error (``anomaly_score``) and ``is_anomaly`` when that
    exceeds three; ``in_training`` marks the 80% sample used to fit, so review can focus on
    the rest.
    """
    trips = learn.fare_features(table(spark, tables_dir, "taxi_trips"))
    # Copies of a trip hash alike, so they fall on the same side.
    fold = F.pmod(F.xxhash64(*[c for c in trips.columns if c not in ("duration_minutes", "pickup_hour", "pickup_weekday")]), F.lit(HOLD_OUT_MODULUS))
    in_training = learn.plausible_fare() & (fold != 0)
    model = learn.fare_regressor(trips.where(in_training), scratch(spark, "fare_model"))
    complete = trips
    for c in learn.FARE_INPUTS:
        complete = complete.where(F.col(c).isNotNull())
    scored = model.transform(complete.withColumn("in_training", in_training)).withColumn(
        "residual", F.col("fare_amount") - F.col("prediction")
    )
    rmse = scored.where("in_training").agg(F.sqrt(F.avg(F.col("residual") * F.col("residual")))).collect()[0][0]
    score = F.abs(F.col("residual")) / F.lit(rmse) if rmse else F.lit(None).cast("double")
    return scored.select(
        "tpep_pickup_datetime",
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        "duration_minutes",
        "fare_amount",
        F.col("prediction").alias("predicted_fare"),
        "residual",
        score.alias("anomaly_score"),
        F.coalesce(score > F.lit(ANOMALY_RMSE_MULTIPLE), F.lit(False)).alias("is_anomaly"),
        "in_training",
    )


def review_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns star ratings from review text and scores a held-out fifth of the reviews.

    The fold is chosen by a hash of reviewer, product and time, so copies of a review fall
    on the same side and nothing seen in training is scored.
    """
    reviews = table(spark, tables_dir, "reviews").where(F.col("rating").isNotNull())
    fold = F.pmod(F.xxhash64("user_id", "asin", "timestamp"), F.lit(HOLD_OUT_MODULUS)) == 0
    model = learn.rating_classifier(reviews.where(~fold), scratch(spark, "review_rating_model"))
    scored = learn.predict_rating(model, reviews.where(fold))
    return scored.select("user_id", "asin", "timestamp", "rating", "predicted_rating")


# A date counts as covered when it has this share of the busiest date's pickups.
COVERED_SHARE = 0.1


def zone_demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Hourly pickups per zone forecast for the day after ``as_of``.

    By default that is the last date with at least ``COVERED_SHARE`` of the busiest date's
    pickups, so the forecast follows new data while stray future dates don't move it.
    """
    trips = table(spark, tables_dir, "taxi_trips")
    if as_of is None:
        daily = trips.groupBy(F.col("tpep_pickup_datetime").cast("date").alias("date")).agg(F.count(F.lit(1)).alias("n")).where("date is not null")
        busiest = daily.agg(F.max("n")).first()[0] or 0
        as_of = daily.where(F.col("n") >= COVERED_SHARE * busiest).agg(F.max("date")).first()[0] or dt.date.today()
    return learn.seasonal_forecast(trips, as_of)
