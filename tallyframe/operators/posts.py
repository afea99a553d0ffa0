"""Summaries over labelled short posts.

Labels are compared exactly as text (``'1'`` and ``'1 '`` differ) and NULL is a group of its
own. Lengths count Unicode code points. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import label_names
from tallyframe.functions.text import clean_text, hashtags, text_length, words
from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage


def label_counts(posts: DataFrame, label: str = "label") -> DataFrame:
    """Posts per label value, NULL tweets included."""
    return posts.groupBy(label).agg(F.count(F.lit(1)).alias("tweet_count"))


def raw_length_by_label(posts: DataFrame, text: str = "tweet", label: str = "label") -> DataFrame:
    """Mean raw text length per label over non-NULL texts."""
    return posts.groupBy(label).agg(F.avg(text_length(text)).alias("avg_tweet_length"))


def raw_summary(posts: DataFrame, text: str = "tweet", label: str = "label") -> DataFrame:
    """Posts and mean raw text length per label, from one aggregate."""
    return posts.groupBy(label).agg(
        F.count(F.lit(1)).alias("tweet_count"), F.avg(text_length(text)).alias("avg_tweet_length")
    )


def clean_length_by_label(posts: DataFrame, text: str = "tweet", label: str = "label") -> DataFrame:
    """Mean cleaned text length per label; text cleaned to nothing counts 0."""
    return posts.groupBy(label).agg(F.avg(text_length(clean_text(text))).alias("avg_tweet_length"))


def length_by_sentiment(
    posts: DataFrame, mapping: Mapping[str, str] | None = None, text: str = "tweet", label: str = "label"
) -> DataFrame:
    """Chart data: mean cleaned length per sentiment name, names attached by label value."""
    return posts.groupBy(label_names(label, mapping).alias("sentiment")).agg(
        F.avg(text_length(clean_text(text))).alias("avg_tweet_length")
    )


def with_clean_text(posts: DataFrame, text: str = "tweet") -> DataFrame:
    """Adds ``tweet_clean``, its length ``tweet_length`` and the raw length ``raw_length``."""
    return posts.withColumns(
        {
            "tweet_clean": clean_text(text),
            "tweet_length": text_length(clean_text(text)),
            "raw_length": text_length(text),
        }
    )


def hashtag_counts(posts: DataFrame, text: str = "tweet", label: str = "label") -> DataFrame:
    """Occurrences of each hashtag and posts containing it, per label.

    Each post emits one record per tag occurrence (weight 1 for ``occurrences``) and one per
    distinct tag (weight 1 for ``posts``), exploded together; one ``groupBy`` sums both, so
    no row identifier and no second pass are needed.
    """
    tags = hashtags(text)
    occurrence = F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(1).alias("o"), F.lit(0).alias("p")))
    presence = F.transform(F.array_distinct(tags), lambda t: F.struct(t.alias("tag"), F.lit(0).alias("o"), F.lit(1).alias("p")))
    # Posts without '#' cannot hold a tag; skipping them saves the regex work.
    marks = posts.where(F.col(text).contains("#")).select(
        F.col(label).alias("label"), F.explode(F.concat(occurrence, presence)).alias("m")
    )
    return marks.groupBy("label", F.col("m.tag").alias("tag")).agg(
        F.sum("m.o").cast("long").alias("occurrences"), F.sum("m.p").cast("long").alias("posts")
    )


def top_words_by_label(posts: DataFrame, k: int = 20, text: str = "tweet", label: str = "label") -> DataFrame:
    """The ``k`` most frequent cleaned, lower-cased words per label, ties by word.

    Word counts are one partial aggregate; the per-label ranking filters ``row_number``, which
    Spark turns into a per-task group limit ahead of the window's shuffle, so no task ever
    holds a label's whole vocabulary.
    """
    counted = (
        posts.where(F.col(text).isNotNull())
        .select(F.col(label).alias("label"), F.explode(words(text)).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    order = Window.partitionBy("label").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "word", "occurrences")


def repeated_post_texts(posts: DataFrame, text: str = "tweet", label: str = "label", key: str = "id") -> DataFrame:
    """Texts published under at least two distinct ids, with ids, rows and distinct labels."""
    per_id = posts.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("tweet"), F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set(label).alias("labels")
    )
    grouped = per_id.groupBy("tweet").agg(
        F.count("id").alias("ids"),
        F.sum("rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_set("labels")))).cast("long").alias("labels"),
    )
    return grouped.where(F.col("ids") >= 2).withColumn("conflicting", F.col("labels") > 1)


def indicative_words(posts: DataFrame, k: int = 20, text: str = "tweet", label: str = "label") -> DataFrame:
    """The ``k`` words most indicative of each label, by smoothed log-odds against the rest.

    With ``c`` a word's occurrences in the label, ``C`` in all posts, ``n`` the label's words,
    ``N`` all words and ``V`` the vocabulary size, the score is
    ``ln(((c + 1) / (n + V)) / ((C - c + 1) / (N - n + V)))``. Posts are read once: their
    word counts are checkpointed and everything else follows from them. The
    per-word totals are joined back by word, the per-label totals (one row per label) are
    broadcast after a size check, and only the two global scalars are collected.
    """
    counted = cut_lineage(
        posts.where(F.col(text).isNotNull())
        .select(F.col(label).alias("label"), F.explode(words(text)).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    per_word = counted.groupBy("word").agg(F.sum("occurrences").alias("__word_total"))
    per_label = counted.groupBy(F.col("label").alias("__label")).agg(F.sum("occurrences").alias("__label_total"))
    totals = per_word.agg(F.sum("__word_total").alias("n"), F.count(F.lit(1)).alias("v")).collect()[0]
    total, vocab = float(totals["n"] or 0), float(totals["v"] or 0)
    scored = (
        counted.join(per_word, "word")
        .join(sized_broadcast(per_label), F.col("label").eqNullSafe(F.col("__label")))
        .select(
            "label",
            "word",
            "occurrences",
            F.ln(
                ((F.col("occurrences") + F.lit(1.0)) / (F.col("__label_total") + F.lit(vocab)))
                / (
                    (F.col("__word_total") - F.col("occurrences") + F.lit(1.0))
                    / (F.lit(total) - F.col("__label_total") + F.lit(vocab))
                )
            ).alias("score"),
        )
    )
    order = Window.partitionBy("label").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "word", "occurrences", "score")
