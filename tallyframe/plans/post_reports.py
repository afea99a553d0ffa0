"""Post reports over a folder of tables: ``posts`` (id, label, tweet).

Each report takes ``(spark, tables_dir)``. The SQL constants state the same results over a
view named ``posts``; white space in them is spelled out as the six ASCII characters because
the SQL engine's ``\\s`` differs from Java's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.bands import label_names as name_labels
from tallyframe.functions.text import collapse_whitespace, keep_letters, strip_urls, text_length
from tallyframe.operators import columns as cols
from tallyframe.operators import posts as ops
from tallyframe.operators import profile
from tallyframe.session import table

POSTS = "posts"

_WS = "[ \\t\\n\\x0B\\f\\r]"
_STRIP_SQL = f"regexp_replace(tweet, 'https?://[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
_LETTERS_SQL = "regexp_replace({x}, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')"
_COLLAPSE_SQL = "regexp_replace({x}, '" + _WS + "+', ' ', 'g')"
_CLEAN_SQL = _COLLAPSE_SQL.format(x=_LETTERS_SQL.format(x=_STRIP_SQL))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, POSTS)


def strip_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with lower-case links deleted."""
    return _posts(spark, tables_dir).select("id", "tweet", strip_urls("tweet").alias("no_urls"))


STRIP_URLS_SQL = f"SELECT id, tweet, {_STRIP_SQL} AS no_urls FROM posts"


def keep_letters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with all but ASCII letters and white space deleted."""
    return _posts(spark, tables_dir).select("id", "tweet", keep_letters("tweet").alias("letters"))


KEEP_LETTERS_SQL = f"SELECT id, tweet, {_LETTERS_SQL.format(x='tweet')} AS letters FROM posts"


def collapse_whitespace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with white-space runs turned into one space."""
    return _posts(spark, tables_dir).select("id", "tweet", collapse_whitespace("tweet").alias("collapsed"))


COLLAPSE_WHITESPACE_SQL = f"SELECT id, tweet, {_COLLAPSE_SQL.format(x='tweet')} AS collapsed FROM posts"


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's cleaned text with cleaned and raw lengths."""
    cleaned = ops.with_clean_text(_posts(spark, tables_dir))
    return cleaned.select("id", "label", "tweet_clean", "tweet_length", "raw_length")


CLEAN_TEXT_SQL = f"""
SELECT id, label, {_CLEAN_SQL} AS tweet_clean, CAST(length({_CLEAN_SQL}) AS INTEGER) AS tweet_length,
       CAST(length(tweet) AS INTEGER) AS raw_length
FROM posts
"""


def text_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's raw length in code points."""
    return _posts(spark, tables_dir).select("id", text_length("tweet").alias("tweet_length"))


TEXT_LENGTH_SQL = "SELECT id, CAST(length(tweet) AS INTEGER) AS tweet_length FROM posts"


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per label value."""
    return ops.label_counts(_posts(spark, tables_dir))


LABEL_COUNTS_SQL = "SELECT label, count(*) AS tweet_count FROM posts GROUP BY label"


def raw_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw text length per label."""
    return ops.raw_length_by_label(_posts(spark, tables_dir))


RAW_LENGTH_BY_LABEL_SQL = "SELECT label, avg(length(tweet)) AS avg_tweet_length FROM posts GROUP BY label"


def clean_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned text length per label."""
    return ops.clean_length_by_label(_posts(spark, tables_dir))


CLEAN_LENGTH_BY_LABEL_SQL = f"SELECT label, avg(length({_CLEAN_SQL})) AS avg_tweet_length FROM posts GROUP BY label"


def length_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned length per sentiment name."""
    return ops.length_by_sentiment(_posts(spark, tables_dir))


LENGTH_BY_SENTIMENT_SQL = f"""
SELECT CASE WHEN label = '0' THEN 'Negative' WHEN label = '1' THEN 'Positive' ELSE label END AS sentiment,
       avg(length({_CLEAN_SQL})) AS avg_tweet_length
FROM posts GROUP BY ALL
"""


def label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's label with its sentiment name."""
    return _posts(spark, tables_dir).select("id", "label", name_labels("label").alias("sentiment"))


LABEL_NAMES_SQL = """
SELECT id, label, CASE WHEN label = '0' THEN 'Negative' WHEN label = '1' THEN 'Positive' ELSE label END AS sentiment
FROM posts
"""


def public_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with ``tweet`` and ``label`` under their public names."""
    return cols.rename_columns(_posts(spark, tables_dir), {"tweet": "text", "label": "sentiment_label"})


PUBLIC_COLUMN_NAMES_SQL = "SELECT id, label AS sentiment_label, tweet AS text FROM posts"


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences and posts per label."""
    return ops.hashtag_counts(_posts(spark, tables_dir))


HASHTAG_COUNTS_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, label, tweet FROM posts WHERE tweet IS NOT NULL),
t AS (SELECT rid, label, lower(unnest(regexp_extract_all(tweet, '#([A-Za-z0-9_]+)', 1))) AS tag FROM p)
SELECT label, tag, count(*) AS occurrences, count(DISTINCT rid) AS posts FROM t GROUP BY ALL
"""


def top_words_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent cleaned words per label."""
    return ops.top_words_by_label(_posts(spark, tables_dir))


TOP_WORDS_BY_LABEL_SQL = f"""
WITH w AS (SELECT label, unnest(regexp_extract_all(lower({_CLEAN_SQL}), '[a-z]+')) AS word
           FROM posts WHERE tweet IS NOT NULL),
c AS (SELECT label, word, count(*) AS occurrences FROM w GROUP BY ALL),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
             word, occurrences FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def repeated_post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts published under more than one id."""
    return ops.repeated_post_texts(_posts(spark, tables_dir))


REPEATED_POST_TEXTS_SQL = """
SELECT tweet, count(DISTINCT id) AS ids, count(*) AS rows, count(DISTINCT label) AS labels,
       count(DISTINCT label) > 1 AS conflicting
FROM posts WHERE tweet IS NOT NULL GROUP BY tweet HAVING count(DISTINCT id) >= 2
"""


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten posts by id."""
    return profile.preview(_posts(spark, tables_dir).select("id", "label", "tweet"), 10, ["id"])


PREVIEW_SQL = "SELECT id, label, tweet FROM posts ORDER BY id LIMIT 10"


def dataset_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints the post table's schema, ten rows and row count; returns its label column's value counts."""
    report = profile.inspect_dataset(_posts(spark, tables_dir))
    report.show()
    return report.value_counts


DATASET_INSPECTION_SQL = """
SELECT label AS value, count(*) AS count FROM posts GROUP BY label ORDER BY count DESC, value ASC NULLS FIRST
"""


def indicative_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most indicative of each label against the other labels."""
    return ops.indicative_words(_posts(spark, tables_dir))


INDICATIVE_WORDS_SQL = f"""
WITH w AS (SELECT label, unnest(regexp_extract_all(lower({_CLEAN_SQL}), '[a-z]+')) AS word
           FROM posts WHERE tweet IS NOT NULL),
c AS (SELECT label, word, count(*) AS n FROM w GROUP BY ALL),
wt AS (SELECT word, sum(n) AS nw FROM c GROUP BY word),
lt AS (SELECT label, sum(n) AS nl FROM c GROUP BY label),
g AS (SELECT CAST(sum(nw) AS DOUBLE) AS total, CAST(count(*) AS DOUBLE) AS vocab FROM wt),
s AS (SELECT c.label, c.word, c.n,
             ln(((c.n + 1.0) / (lt.nl + g.vocab)) / ((wt.nw - c.n + 1.0) / (g.total - lt.nl + g.vocab))) AS score
      FROM c JOIN wt ON wt.word = c.word JOIN lt ON lt.label IS NOT DISTINCT FROM c.label CROSS JOIN g),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY score DESC, word) AS INTEGER) AS rank,
             word, n AS occurrences, score FROM s)
SELECT * FROM r WHERE rank <= 20
"""
