"""Review reports over a folder of tables: ``reviews`` (nested records).

Each report takes ``(spark, tables_dir)``. The SQL constants state the same results over a
view named ``reviews``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph
from tallyframe.operators import profile
from tallyframe.operators import reviews as ops
from tallyframe.operators.joins import sized_broadcast
from tallyframe.operators.slicing import leading_fraction
from tallyframe.operators.together import chosen_together
from tallyframe.session import table

REVIEWS = "reviews"
# Feed order of the review export: review time, then reviewer, product, product family.
FEED_ORDER = ("timestamp", "user_id", "asin", "parent_asin")

_CLEAN_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(text, 'https?://[^ \\t\\n\\x0B\\f\\r]+', '', 'g'), "
    "'[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, REVIEWS)


def review_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product family: reviews, mean rating, verified share, helpful votes, variants."""
    return ops.review_product_summary(_reviews(spark, tables_dir))


REVIEW_PRODUCT_SUMMARY_SQL = """
SELECT parent_asin, count(*) AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE verified_purchase) / count(*) AS verified_share,
       sum(helpful_vote) AS helpful_votes, count(DISTINCT asin) AS variants
FROM reviews GROUP BY parent_asin
"""


def review_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, mean rating and one-star share per UTC month."""
    return ops.review_monthly_volume(_reviews(spark, tables_dir))


REVIEW_MONTHLY_VOLUME_SQL = """
SELECT strftime(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER), '%Y-%m') AS month,
       count(*) AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating = 1.0) / count(*) AS one_star_share
FROM reviews GROUP BY ALL
"""


def top_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty product families with the most reviews."""
    return ops.top_reviewed_products(_reviews(spark, tables_dir))


TOP_REVIEWED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, parent_asin) AS INTEGER) AS rank, parent_asin, reviews, avg_rating
FROM (SELECT parent_asin, count(*) AS reviews, avg(rating) AS avg_rating FROM reviews GROUP BY parent_asin)
ORDER BY reviews DESC, parent_asin LIMIT 20
"""


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating: reviews, reviews with text, mean cleaned text length."""
    return ops.review_length_by_rating(_reviews(spark, tables_dir))


REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT rating, count(*) AS reviews, count(text) AS texts, avg(length({_CLEAN_SQL})) AS avg_clean_length
FROM reviews GROUP BY rating
"""


def review_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows sent more than once, with their copy counts."""
    return ops.review_repeats(_reviews(spark, tables_dir))


REVIEW_REPEATS_SQL = """
SELECT user_id, asin, "timestamp", rating, count(*) AS copies
FROM reviews
GROUP BY rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase
HAVING count(*) >= 2
"""


def review_media_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachments, carrying reviews and missing medium links per attachment type."""
    return ops.review_media_summary(_reviews(spark, tables_dir))


REVIEW_MEDIA_SUMMARY_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, images FROM reviews),
e AS (SELECT rid, unnest(images, recursive := true) FROM r)
SELECT attachment_type, count(*) AS attachments, count(DISTINCT rid) AS reviews,
       count(*) FILTER (WHERE medium_image_url IS NULL) AS missing_medium
FROM e GROUP BY attachment_type
"""


def most_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product family's three most helpful distinct reviews."""
    return ops.most_helpful_reviews(_reviews(spark, tables_dir))


MOST_HELPFUL_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
r AS (SELECT parent_asin,
             CAST(row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC, "timestamp", user_id, asin) AS INTEGER) AS rank,
             helpful_vote, user_id, asin, "timestamp"
      FROM d)
SELECT * FROM r WHERE rank <= 3
"""


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, families, first and last review, mean rating, verified."""
    return ops.reviewer_activity(_reviews(spark, tables_dir))


REVIEWER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS reviews, count(DISTINCT parent_asin) AS products, min("timestamp") AS first_review,
       max("timestamp") AS last_review, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE verified_purchase) AS verified_reviews
FROM reviews GROUP BY user_id
"""


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent reviewers."""
    return profile.top_values(_reviews(spark, tables_dir), "user_id", 20)


TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank, user_id, count
FROM (SELECT user_id, count(*) AS count FROM reviews GROUP BY user_id)
ORDER BY count DESC, user_id ASC NULLS FIRST LIMIT 20
"""


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and estimated distinct reviewers per product family."""
    return ops.approx_distinct_reviewers(_reviews(spark, tables_dir))


def review_leading_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading one percent of the feed in feed order, ties with the last row kept."""
    return leading_fraction(_reviews(spark, tables_dir), FEED_ORDER, 1.0)


REVIEW_LEADING_SLICE_SQL = """
WITH n AS (SELECT CAST(floor(count(*) * 1 / 100.0 + 0.5) AS BIGINT) AS k FROM reviews),
o AS (SELECT "timestamp" AS t, user_id AS u, asin AS a, parent_asin AS p,
             row_number() OVER (ORDER BY "timestamp", user_id, asin, parent_asin) AS rn FROM reviews),
c AS (SELECT t, u, a, p FROM o, n WHERE o.rn = n.k)
SELECT r.* FROM reviews r, c
WHERE r."timestamp" < c.t OR (r."timestamp" = c.t AND (r.user_id < c.u OR (r.user_id = c.u
      AND (r.asin < c.a OR (r.asin = c.a AND r.parent_asin <= c.p)))))
"""


def product_reviewer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product families grouped into components linked by shared reviewers.

    One component may hold nearly all families. Only the sizes of components with several
    families are joined, broadcast while they are few, so that no task gets a whole component.
    """
    links = _reviews(spark, tables_dir).select(F.col("parent_asin").alias("item"), F.col("user_id").alias("via"))
    comps = graph.connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return comps.join(sized_broadcast(sizes), "component", "left").select(
        F.col("item").alias("parent_asin"), "component", F.coalesce("size", F.lit(1)).cast("long").alias("component_size")
    )


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product family: reviews at each star rating from one to five, and any others."""
    return ops.rating_histogram(_reviews(spark, tables_dir))


RATING_HISTOGRAM_SQL = """
SELECT parent_asin, count(*) AS reviews,
       count(*) FILTER (WHERE rating = 1.0) AS stars_1, count(*) FILTER (WHERE rating = 2.0) AS stars_2,
       count(*) FILTER (WHERE rating = 3.0) AS stars_3, count(*) FILTER (WHERE rating = 4.0) AS stars_4,
       count(*) FILTER (WHERE rating = 5.0) AS stars_5,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other_ratings
FROM reviews GROUP BY parent_asin
"""


PRODUCT_REVIEWER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_asin AS a, user_id AS u FROM reviews),
linked AS (SELECT DISTINCT x.a AS a, y.a AS b FROM e x JOIN e y ON x.u = y.u),
reach(a, b) AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a)
SELECT a AS parent_asin, min(b) AS component, count(DISTINCT b) AS component_size FROM reach GROUP BY a
"""


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product family's busiest 24 hours of reviews, and their rating against its usual one."""
    return ops.review_bursts(_reviews(spark, tables_dir))


REVIEW_BURSTS_SQL = """
WITH own AS (SELECT parent_asin, "timestamp" AS t, rating FROM (SELECT DISTINCT * FROM reviews)),
spans AS (
    SELECT parent_asin, t, count(*) OVER span AS n, avg(rating) OVER span AS burst_rating
    FROM own WINDOW span AS (PARTITION BY parent_asin ORDER BY t RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING)
)
SELECT o.*, b.n AS burst_reviews, b.t AS burst_start, b.burst_rating
FROM (SELECT parent_asin, count(*) AS reviews, avg(rating) AS avg_rating FROM own GROUP BY parent_asin) o
JOIN (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY n DESC, t) = 1) b USING (parent_asin)
"""


def products_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product families that at least two reviewers share, and how far above chance."""
    pairs = chosen_together(_reviews(spark, tables_dir), "parent_asin", "user_id")
    return pairs.withColumnsRenamed({"item_a": "family_a", "item_b": "family_b", "shared": "shared_reviewers"})


PRODUCTS_REVIEWED_TOGETHER_SQL = """
WITH links AS (SELECT DISTINCT parent_asin AS family, user_id FROM reviews),
sizes AS (SELECT family, count(*) AS n FROM links GROUP BY family),
pairs AS (
    SELECT a.family AS family_a, b.family AS family_b, count(*) AS shared_reviewers
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.family < b.family
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.*, shared_reviewers * (SELECT count(DISTINCT user_id) FROM links) / (a.n * b.n) AS lift
FROM pairs p JOIN sizes a ON a.family = family_a JOIN sizes b ON b.family = family_b
"""
