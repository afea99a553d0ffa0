"""Post reports against their SQL statements and the hand-written edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.functions import clean_text, collapse_whitespace, hashtags, keep_letters, strip_urls, text_length
from tallyframe.operators import posts as ops
from tallyframe.plans import post_reports as pr
from tests.helpers import assert_same_rows, duckdb_frame, spark_rows

REPORTS = {
    "strip_urls": (pr.strip_urls_report, pr.STRIP_URLS_SQL),
    "keep_letters": (pr.keep_letters_report, pr.KEEP_LETTERS_SQL),
    "collapse_whitespace": (pr.collapse_whitespace_report, pr.COLLAPSE_WHITESPACE_SQL),
    "clean_text": (pr.clean_text, pr.CLEAN_TEXT_SQL),
    "text_length": (pr.text_length_report, pr.TEXT_LENGTH_SQL),
    "label_counts": (pr.label_counts, pr.LABEL_COUNTS_SQL),
    "raw_length_by_label": (pr.raw_length_by_label, pr.RAW_LENGTH_BY_LABEL_SQL),
    "clean_length_by_label": (pr.clean_length_by_label, pr.CLEAN_LENGTH_BY_LABEL_SQL),
    "length_by_sentiment": (pr.length_by_sentiment, pr.LENGTH_BY_SENTIMENT_SQL),
    "label_names": (pr.label_names, pr.LABEL_NAMES_SQL),
    "public_column_names": (pr.public_column_names, pr.PUBLIC_COLUMN_NAMES_SQL),
    "hashtag_counts": (pr.hashtag_counts, pr.HASHTAG_COUNTS_SQL),
    "top_words_by_label": (pr.top_words_by_label, pr.TOP_WORDS_BY_LABEL_SQL),
    "indicative_words": (pr.indicative_words, pr.INDICATIVE_WORDS_SQL),
    "repeated_post_texts": (pr.repeated_post_texts, pr.REPEATED_POST_TEXTS_SQL),
    "preview": (pr.preview, pr.PREVIEW_SQL),
    "dataset_inspection": (pr.dataset_inspection, pr.DATASET_INSPECTION_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, mid_dir, name):
    run, sql = REPORTS[name]
    ordered = name in {"preview", "dataset_inspection"}
    assert_same_rows(spark_rows(run(spark, mid_dir)), duckdb_frame(mid_dir, sql), ordered=ordered)


@pytest.mark.parametrize("name", ["clean_text", "hashtag_counts", "top_words_by_label", "indicative_words", "repeated_post_texts", "label_counts"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    run, sql = REPORTS[name]
    assert_same_rows(spark_rows(run(spark, odd_dir)), duckdb_frame(odd_dir, sql))


SCHEMA = StructType([StructField("id", LongType()), StructField("label", StringType()), StructField("tweet", StringType())])
# Made-up posts covering links, mentions, apostrophes, no-break and vertical-tab spaces,
# accents, emoji and NULLs.
EDGE = [
    (1, "0", "Nice day http://a.b/c #sunny"),
    (2, "0", " @sam can't  wait!! "),
    (3, "0", "a b\u000bc\U0001F600"),
    (4, "1", "café 12"),
    (5, "1", "HTTP://X.COM"),
    (6, "1", "https://only.link"),
    (7, "1", None),
    (8, None, "a\tb\nc"),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_edge_cleaning(edge):
    got = {r.id: (r.c, r.n, r.raw) for r in edge.select("id", clean_text().alias("c"), text_length(clean_text()).alias("n"), text_length().alias("raw")).collect()}
    assert got == {
        1: ("Nice day sunny", 14, 28), 2: (" sam cant wait ", 15, 20), 3: ("ab c", 4, 6), 4: ("caf ", 4, 7),
        5: ("HTTPXCOM", 8, 12), 6: ("", 0, 17), 7: (None, None, None), 8: ("a b c", 5, 5),
    }


def test_cleaning_is_idempotent_and_never_lengthens(spark, mid_dir):
    posts = spark.read.parquet(f"{mid_dir}/posts.parquet")
    once = posts.select("tweet", clean_text("tweet").alias("c"))
    rows = once.select("tweet", "c", clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        if r.tweet is not None:
            assert len(r.c) <= len(r.tweet)


def test_single_steps(edge):
    got = {r.id: (r.u, r.l, r.w) for r in edge.select("id", strip_urls().alias("u"), keep_letters().alias("l"), collapse_whitespace().alias("w")).collect()}
    assert got[1] == ("Nice day  #sunny", "Nice day httpabc sunny", "Nice day http://a.b/c #sunny")
    assert got[3][0] == "a b\u000bc\U0001F600" and got[3][1] == "ab\u000bc" and got[3][2] == "a b c\U0001F600"


def test_edge_label_summaries(edge):
    counts = {r.label: r.tweet_count for r in ops.label_counts(edge).collect()}
    raw = {r.label: r.avg_tweet_length for r in ops.raw_length_by_label(edge).collect()}
    clean = {r.label: r.avg_tweet_length for r in ops.clean_length_by_label(edge).collect()}
    assert counts == {"0": 3, "1": 4, None: 1}
    assert raw == {"0": 18.0, "1": 12.0, None: 5.0}
    assert clean == {"0": 11.0, "1": 4.0, None: 5.0}


def test_hashtags(spark):
    df = spark.createDataFrame([("#Foo_1 and #foo_1, ## #b-c #",)], "t string")
    assert df.select(hashtags("t")).collect()[0][0] == ["foo_1", "foo_1", "b"]
