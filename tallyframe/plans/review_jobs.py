"""A table of current reviews that arriving feeds keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What tells two versions of a review apart, from the most to the least important.
VERSION_ORDER = ("timestamp", "rating", "helpful_vote", "title", "text")
REVIEW_KEY = ("user_id", "asin")

_SLOTS = ("first", "second")


def _current_slot(spark: SparkSession, table_path: str) -> str | None:
    """The slot whose write finished last; None for a new table."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{table_path.rstrip('/')}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    written = {mark.getPath().getParent().getName(): mark.getModificationTime() for mark in found}
    return max(written, key=written.get, default=None)


def read_current_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored reviews, one row per reviewer and product."""
    return spark.read.parquet(f"{table_path.rstrip('/')}/{_current_slot(spark, table_path)}")


def current_versions(reviews: DataFrame) -> DataFrame:
    """For each reviewer and product the row that is greatest by ``VERSION_ORDER``.

    Nulls rank below everything, text goes by code point, and the other columns settle what is
    left, so that the order in which versions arrive never matters. A task keeps one row per key
    before the shuffle.
    """
    rest = [c for c in reviews.columns if c not in (*REVIEW_KEY, *VERSION_ORDER)]
    newest = reviews.groupBy(*REVIEW_KEY).agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("newest"))
    return newest.select(*REVIEW_KEY, "newest.*").select(*reviews.columns)


def apply_review_feed(spark: SparkSession, feed: DataFrame, table_path: str) -> None:
    """Merges ``feed`` into the table at ``table_path``; a feed applied again changes nothing.

    The table has two slots. A merge reads one and replaces the other, which becomes current when
    its write has finished. So a stop at any point leaves the current reviews as they were.
    """
    slot = _current_slot(spark, table_path)
    if slot is not None:
        feed = spark.read.parquet(f"{table_path.rstrip('/')}/{slot}").unionByName(feed)
    other = _SLOTS[slot == _SLOTS[0]]
    current_versions(feed).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{other}")
