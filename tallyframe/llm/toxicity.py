"""Toxicity scores from logistic regression fitted with FTRL-proximal.

Features are hashed words, pairs of neighbouring words and pairs with one word between
them. Every coordinate has its own learning rate, and the L1 penalty leaves most weights at
zero, so the model that travels to the tasks is a short list of indices and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.folds import held_out
from tallyframe.llm.textbytes import chunks, lean, member_table, mix, prefix_hash, span_hash, spans, text_bytes
from tallyframe.session import table

# Different labelled texts that a model is fitted on at most, about.
FIT_TEXTS = 24_000

# Texts per part; parts are learned side by side and their weights averaged.
PART_TEXTS = 6_000

FEATURE_BITS = 22

# Score from which a document counts as toxic.
TOXIC_SCORE = 0.7

_WORD = member_table(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights of the hashed features, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        out[self.features] = self.weights
        return out


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word, neighbour pair and skip pair, and the text each belongs to."""
    starts, ends = spans(_WORD[data], bounds)
    words = span_hash(prefix_hash(_LOWER[data]), starts, ends)
    text = np.searchsorted(bounds, starts, side="right") - 1
    found, owner = [words], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(5) + np.uint64(gap))[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owner)


def fit_ftrl(
    texts: list[np.ndarray], labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0, passes: int = 10
) -> tuple[np.ndarray, float]:
    """Dense weights and bias after ``passes`` over texts given as arrays of distinct features."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(passes):
        for features, label in zip(texts, labels):
            at = np.append(features, size)
            zs, ns = z[at], n[at]
            penalty = np.full(len(at), l1)
            penalty[-1] = 0.0
            w = np.where(np.abs(zs) <= penalty, 0.0, -(zs - np.sign(zs) * penalty) / ((beta + np.sqrt(ns)) / alpha + l2))
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = (np.sqrt(ns + gradient * gradient) - np.sqrt(ns)) / alpha
            z[at] += gradient - step * w
            n[at] += gradient * gradient
    # Features without a step have no weight; leaving them out saves several arrays of full size.
    at = np.flatnonzero(n)
    penalty = np.where(at < size, l1, 0.0)
    w = np.zeros(size + 1)
    w[at] = np.where(np.abs(z[at]) <= penalty, 0.0, -(z[at] - np.sign(z[at]) * penalty) / ((beta + np.sqrt(n[at])) / alpha + l2))
    return w[:-1], float(w[-1])


def _fit_part(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "toxic"], kind="stable")
    data, bounds = text_bytes(pa.array(rows["text"], pa.string()))
    texts = []
    for first, end, part, edges in chunks(data, bounds):
        features, owner = text_features(part, edges)
        packed = np.unique((owner << FEATURE_BITS) | features)
        owner = packed >> FEATURE_BITS
        texts += np.split((packed & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(owner, np.arange(1, end - first)))
    weights, bias = fit_ftrl(texts, rows["toxic"].to_numpy())
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"feature": np.append(kept, -1), "weight": np.append(weights[kept], bias)})


def text_hash():
    """Tells texts apart. Computed before labels are joined, it lets texts be counted without moving them."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fit_toxicity(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """A model from documents with ``text`` and a 0/1 label ``toxic``; others are left out.

    About ``fit_texts`` different texts at most, chosen by a hash of the text, are learned in
    parts of about ``PART_TEXTS``; Spark averages the parts' weights. Copies of a text with the
    same label are learned once, so that a frequent text neither fills a task nor the model.
    Without labelled rows the model is empty and scores every text 0. A column ``text_hash`` is
    used where there is one (see ``text_hash``).
    """
    if "text_hash" not in labelled.columns:
        labelled = labelled.withColumn("text_hash", text_hash())
    known = labelled.where(F.col("toxic").isin(0, 1))
    known = known.select(F.coalesce("text", F.lit("")).alias("text"), "text_hash", F.col("toxic").cast("int").alias("toxic"))
    total = known.agg(F.approx_count_distinct("text_hash")).first()[0]
    if not total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -35.0)
    spread = 1 << 30
    order = F.xxhash64("text", F.lit(7)).alias("order")
    chosen = known.where(F.pmod("text_hash", F.lit(spread)) < int(spread * min(1.0, fit_texts / total)))
    chosen = chosen.select("text", "toxic").distinct().select("*", order)
    count = max(1, round(min(total, fit_texts) / PART_TEXTS))
    parts = chosen.groupBy(F.pmod(F.shiftright("order", 8), F.lit(count)).alias("part")).applyInPandas(_fit_part, "feature long, weight double")
    rows = parts.groupBy("feature").agg((F.sum("weight") / count).alias("weight")).toPandas().sort_values("feature")
    bias = rows.loc[rows["feature"] == -1, "weight"].sum()
    rows = rows[rows["feature"] >= 0]
    return ToxicityModel(rows["feature"].to_numpy(), rows["weight"].to_numpy(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, judged on the whole text.

    A null or empty text gets the score of a text without words. An existing ``score`` column
    is replaced; all other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = model.dense()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            total = np.full(batch.num_rows, model.bias)
            for first, end, part, edges in chunks(data, bounds):
                features, owner = text_features(part, edges)
                heavy = weights[features] != 0
                packed = np.unique((owner[heavy] << FEATURE_BITS) | features[heavy])
                total[first:end] += np.bincount(packed >> FEATURE_BITS, weights[packed & ((1 << FEATURE_BITS) - 1)], end - first)
            score = 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(score)], names=[*names, "score"])

    schema = docs.select(*names).schema.add("score", "double")
    return docs.select(*names).mapInArrow(lean(judge), schema)


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents outside the held-out third."""
    marks = labels.where(~held_out("doc_id") & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(docs.select("doc_id", "text", text_hash().alias("text_hash")).join(marks, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    model = learned_toxicity(docs, table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
