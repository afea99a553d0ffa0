"""Summaries over a product review feed (nested records with an ``images`` list)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_text, text_length
from tallyframe.functions.time import epoch_millis_month
from tallyframe.operators.running import running_sums


def review_product_summary(reviews: DataFrame) -> DataFrame:
    """Per product family: reviews, mean rating, verified share, helpful votes, variants."""
    return reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        (F.count(F.when(F.col("verified_purchase"), 1)) / F.count(F.lit(1))).alias("verified_share"),
        F.sum("helpful_vote").alias("helpful_votes"),
        F.count_distinct("asin").alias("variants"),
    )


def review_monthly_volume(reviews: DataFrame) -> DataFrame:
    """Reviews, mean rating and one-star share per UTC calendar month of review time."""
    return reviews.groupBy(epoch_millis_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        (F.count(F.when(F.col("rating") == 1.0, 1)) / F.count(F.lit(1))).alias("one_star_share"),
    )


def top_reviewed_products(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product families with the most reviews (ties by family), with mean rating."""
    per_family = reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    order = [F.col("reviews").desc(), F.col("parent_asin").asc_nulls_first()]
    top = per_family.orderBy(*order).limit(k)
    # Positions are numbered over the k rows the limit keeps, never over the whole table.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "parent_asin", "reviews", "avg_rating"
    )


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating: reviews, reviews with text and mean cleaned text length."""
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("text").alias("texts"),
        F.avg(text_length(clean_text("text"))).alias("avg_clean_length"),
    )


def review_repeats(reviews: DataFrame) -> DataFrame:
    """Distinct review rows sent at least twice, with how often each occurs.

    Rows are grouped on every column (the image list compared element by element).
    """
    copies = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).select("user_id", "asin", "timestamp", "rating", "copies")


def review_media_summary(reviews: DataFrame) -> DataFrame:
    """Per attachment type: attachments, reviews carrying one, attachments lacking a medium link.

    Every review emits one record per attachment and one per distinct type it carries,
    exploded together and summed by one ``groupBy``.
    """
    per_image = F.transform(
        "images",
        lambda im: F.struct(
            im["attachment_type"].alias("t"),
            F.lit(1).alias("a"),
            F.lit(0).alias("r"),
            F.when(im["medium_image_url"].isNull(), 1).otherwise(0).alias("m"),
        ),
    )
    per_type = F.transform(
        F.array_distinct(F.transform("images", lambda im: im["attachment_type"])),
        lambda t: F.struct(t.alias("t"), F.lit(0).alias("a"), F.lit(1).alias("r"), F.lit(0).alias("m")),
    )
    marks = reviews.select(F.explode(F.concat(per_image, per_type)).alias("x"))
    return marks.groupBy(F.col("x.t").alias("attachment_type")).agg(
        F.sum("x.a").cast("long").alias("attachments"),
        F.sum("x.r").cast("long").alias("reviews"),
        F.sum("x.m").cast("long").alias("missing_medium"),
    )


def most_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per product family, its ``k`` distinct reviews with the most helpful votes.

    Exact copies are collapsed first. The ``row_number`` filter becomes a per-task group limit
    before the shuffle, so a family holding a large share of the feed sends only ``k`` rows
    per task.
    """
    distinct_rows = reviews.dropDuplicates()
    order = Window.partitionBy("parent_asin").orderBy(
        F.col("helpful_vote").desc(), F.col("timestamp").asc(), F.col("user_id").asc(), F.col("asin").asc()
    )
    ranked = distinct_rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "parent_asin", F.col("rank").cast("int").alias("rank"), "helpful_vote", "user_id", "asin", "timestamp"
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct families, first and last review, mean rating, verified."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("parent_asin").alias("products"),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("verified_purchase"), 1)).alias("verified_reviews"),
    )


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.04) -> DataFrame:
    """Exact reviews and a HyperLogLog++ estimate of distinct reviewers per product family.

    The sketch is a fixed-size register array per family, merged across tasks, so memory does
    not grow with a family's reviewer count. Estimates are floored at 1.
    """
    return reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("approx_reviewers"),
    )


# Star ratings of the review feed, one histogram column each.
STAR_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per product family: reviews at each star rating (``stars_1`` to ``stars_5``) and others.

    One aggregate with a conditional count per star: the star values are fixed, so no job
    runs to discover pivot values, and a family holding a large share of the feed costs one
    partial row per task.
    """
    stars = [F.count(F.when(F.col("rating") == F.lit(s), 1)).alias(f"stars_{int(s)}") for s in STAR_RATINGS]
    listed = F.col("rating").isin(*STAR_RATINGS)
    return reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), *stars, F.count(F.when(~listed | F.col("rating").isNull(), 1)).alias("other_ratings")
    )


BURST_MILLIS = 86_400_000


def review_bursts(reviews: DataFrame, span: int = BURST_MILLIS) -> DataFrame:
    """Each product family's fullest span of ``span`` milliseconds, and its rating against the usual.

    Exact copies of a review count once. A span begins with a review and needn't follow calendar
    days; among equally full ones the earliest counts. Reviews are first counted per family and
    moment. Every moment then asks twice for the reviews before it: where its span begins and where
    it ends. Running sums answer, so that no span is counted review by review and a family with
    a large share of all reviews spreads over many tasks.
    """
    moments = reviews.dropDuplicates().groupBy("parent_asin", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    asked = F.array(
        F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("first"), F.col("n"), F.col("stars")),
        F.struct((F.col("timestamp") + span).alias("at"), F.lit(0).alias("first"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("stars")),
    )
    marks = moments.select("parent_asin", "timestamp", F.col("n").alias("own_n"), F.col("stars").alias("own_stars"), F.inline(asked))
    # An end comes before the reviews of its moment, which its span leaves out.
    sums = running_sums(marks, ["parent_asin"], ["at", "first"], ["n", "stars"])
    begins = F.col("first") == 1
    inside = {c: F.sum(F.when(begins, F.col(f"own_{c}") - F.col(c)).otherwise(F.col(c))) for c in ("n", "stars")}
    spans = sums.groupBy("parent_asin", "timestamp").agg(
        inside["n"].alias("n"), inside["stars"].alias("stars"), F.max("own_n").alias("own_n"), F.max("own_stars").alias("own_stars")
    )
    fullest = F.max(F.struct("n", (-F.col("timestamp")).alias("early"), "stars")).alias("burst")
    families = spans.groupBy("parent_asin").agg(F.sum("own_n").alias("reviews"), F.sum("own_stars").alias("stars"), fullest)
    return families.select(
        "parent_asin",
        "reviews",
        (F.col("stars") / F.col("reviews")).alias("avg_rating"),
        F.col("burst.n").alias("burst_reviews"),
        (-F.col("burst.early")).alias("burst_start"),
        (F.col("burst.stars") / F.col("burst.n")).alias("burst_rating"),
    )
