"""Stages that turn raw documents into training sequences, in the order they run.

Documents have ``doc_id``, ``text`` and ``source``; all other columns pass through unchanged,
whatever their names. Every stage takes an empty table, null texts and null or repeated ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.mixing import mix_sources
from tallyframe.llm.neardup import near_duplicates
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.substrings import remove_repeats
from tallyframe.llm.toxicity import TOXIC_SCORE, learned_toxicity, score_toxicity
from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage, table

# Ids of dropped documents that are sent to every task at most, about 100 MB; more of them are
# joined by a shuffle.
SENT_IDS = 2_000_000


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns besides id and text under numbers, and the columns that undo this."""
    given = {c: c if c in ("doc_id", "text") else f"__{k}" for k, c in enumerate(docs.columns)}
    return docs.select(*[F.col(f"`{c}`").alias(name) for c, name in given.items()]), [F.col(name).alias(c) for c, name in given.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``; the model is learned from the labels table.

    Rows are judged one by one. A null or empty text is kept, as no word speaks against it.
    """
    model = learned_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    held, given = _set_aside(docs)
    return score_toxicity(held, model).where(F.col("score") < TOXIC_SCORE).select(*given)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8.

    Ids that are null or belong to several rows don't tell documents apart. Their rows are named by
    a hash of id and text, a negative number: different texts are judged each for itself, and of
    rows that agree in both one stays. Texts without words are no duplicates of other ids.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    unclear = cut_lineage(unclear.select(F.col("doc_id").alias("__id"), F.lit(True).alias("__unclear")))
    keyed = docs.join(sized_broadcast(unclear), F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    named = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    keyed = keyed.withColumn("__key", F.when(F.col("__unclear"), named).otherwise(F.col("doc_id")))
    groups = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    dropped = cut_lineage(groups.where(~F.col("kept")).select(F.col("doc_id").alias("__dropped")).distinct())
    left = keyed.join(sized_broadcast(dropped, SENT_IDS), F.col("__key") == F.col("__dropped"), "left_anti")
    once = left.where("__unclear").dropDuplicates(["__key"])
    return left.where("__unclear is null").unionByName(once).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds; ``n_chars`` follows the text.

    A document that only repeats others stays as an empty one, and a null text stays null.
    """
    held, given = _set_aside(docs)
    cleaned = remove_repeats(held.withColumn("__null", F.col("text").isNull()))
    cleaned = cleaned.withColumn("text", F.when(~F.col("__null"), F.decode("kept", "UTF-8"))).select(*given)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is one of them."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of token ids, each a power of two long and from one document.

    A null text is an empty one, which has an end mark only.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
