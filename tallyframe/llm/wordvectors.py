"""Quality scores from word and character n-gram vectors that are learned with the labels.

Every word, every pair of words at most two apart and every run of ``GRAMS`` bytes in a word
hashes to a vector. A text is the mean of its vectors, and a softmax over two outputs, bad and
good, judges it. Vectors and outputs are learned together by stochastic gradient descent. The
mean and the outputs are linear, so that scoring needs only one number per hashed vector: its
share in the difference of the two outputs.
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
from tallyframe.llm.textbytes import BLANKS, chunks, member_table, prefix_hash, span_hash, spans, text_bytes
from tallyframe.session import table

# Different labelled texts that a model is fitted on at most, about, and texts per part. Every
# part learns vectors of its own, and the parts' outputs are averaged before the softmax.
FIT_TEXTS = 8_000
PART_TEXTS = 4_000

VECTOR_BITS = 18
DIMENSIONS = 8
GRAMS = (3, 4, 5)

# Score from which a document counts as good.
GOOD_SCORE = 0.5

# Stands for every pair of equal words, so that what repetition means is learned once for all words.
_AGAIN = np.uint64(0x9E3779B97F4A7C15)

_BLANK = member_table(BLANKS)


@dataclass(frozen=True)
class QualityModel:
    """For every hashed vector its share in the score before the softmax, and the bias."""

    shares: np.ndarray
    bias: float


def text_vectors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed vector of every word, word pair and n-gram, and the text each belongs to.

    An n-gram may begin or end with the blank beside a word, which marks the word's edge.
    """
    rows = len(bounds) - 1
    edges = bounds + np.arange(rows + 1)
    framed = np.full(edges[-1] + 1, 32, dtype=np.uint8)
    framed[np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(bounds)) + 1] = data
    blank = _BLANK[framed]
    framed[blank] = 32
    running = prefix_hash(framed)
    starts, ends = spans(~blank, np.array([0, len(framed)]))
    words, text = span_hash(running, starts, ends), np.searchsorted(edges, starts, side="right") - 1
    found, owner = [words], [text]
    for gap in (1, 2):
        near, far = words[gap:], words[:-gap]
        same = text[gap:] == text[:-gap]
        found.append(np.where(near == far, _AGAIN, near * np.uint64(2 * gap + 1) + far)[same])
        owner.append(text[gap:][same])
    blanks = np.concatenate([[0], np.cumsum(blank)])
    for size in GRAMS:
        begin = np.arange(max(0, len(framed) - size + 1))
        begin = begin[blanks[begin + size - 1] == blanks[begin + 1]]
        found.append(span_hash(running, begin, begin + size) * np.uint64(2 * size + 1))
        owner.append(np.searchsorted(edges, begin, side="right") - 1)
    return (np.concatenate(found) >> np.uint64(64 - VECTOR_BITS)).astype(np.int64), np.concatenate(owner)


def fit_vectors(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.5, passes: int = 3) -> tuple[np.ndarray, float]:
    """Learns from texts given as their distinct vectors and each one's weight in the mean.

    Returns every vector's share in the difference of the two outputs, and that of the biases.
    """
    draw = np.random.default_rng(1)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << VECTOR_BITS, DIMENSIONS)).astype(np.float32)
    seen = np.zeros(1 << VECTOR_BITS, dtype=bool)
    outputs, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = passes * len(texts)
    for step in range(steps):
        at, weight = texts[step % len(texts)]
        mean = weight @ vectors[at]
        score = outputs @ mean + bias
        slope = np.exp(score - score.max())
        slope /= slope.sum()
        slope[labels[step % len(texts)]] -= 1
        slope *= np.float32(rate * (1 - step / steps))
        back = slope @ outputs
        outputs -= np.outer(slope, mean)
        bias -= slope
        if len(at):
            # Scaled to length one, so that a step moves the vectors of short and long texts alike.
            vectors[at] -= np.outer(weight / np.sqrt(weight @ weight), back)
            seen[at] = True
    return np.where(seen, vectors @ (outputs[1] - outputs[0]), 0), float(bias[1] - bias[0])


def _fit_part(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["key", "text"], kind="stable")
    data, bounds = text_bytes(pa.array(rows["text"], pa.string()))
    texts = []
    for first, end, part, edges in chunks(data, bounds):
        vectors, owner = text_vectors(part, edges)
        packed, count = np.unique((owner << VECTOR_BITS) | vectors, return_counts=True)
        cuts = np.searchsorted(packed >> VECTOR_BITS, np.arange(1, end - first))
        for at, times in zip(np.split(packed & ((1 << VECTOR_BITS) - 1), cuts), np.split(count, cuts)):
            texts.append((at, (times / max(1, times.sum())).astype(np.float32)))
    shares, bias = fit_vectors(texts, rows["good"].to_numpy())
    kept = np.flatnonzero(shares)
    return pd.DataFrame({"vector": np.append(kept, -1), "share": np.append(shares[kept], bias).astype(np.float64)})


def learn_quality(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> QualityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0/1 ``quality``).

    About ``fit_texts`` different texts at most are chosen by their hash. Copies of a text count
    as one, however many there are, with the label that most of them have. A null text is an
    empty one; labels other than 0 and 1 and null ids are left out. Without any label the
    model scores every text 0.5.
    """
    marks = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.avg("quality").alias("mark"))
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key")).join(marks, "doc_id")
    different = known.agg(F.approx_count_distinct("key")).head()[0]
    if not different:
        return QualityModel(np.zeros(1 << VECTOR_BITS, np.float32), 0.0)
    spread = 1 << 30
    chosen = known.where(F.pmod("key", F.lit(spread)) < int(spread * min(1.0, fit_texts / different)))
    chosen = chosen.groupBy("key", "text").agg((F.avg("mark") >= 0.5).cast("int").alias("good"))
    count = max(1, round(min(different, fit_texts) / PART_TEXTS))
    part = F.pmod(F.shiftright("key", 30), F.lit(count))
    learned = chosen.groupBy(part.alias("part")).applyInPandas(_fit_part, "vector long, share double")
    rows = learned.groupBy("vector").agg((F.sum("share") / count).alias("share")).toPandas()
    shares = np.zeros((1 << VECTOR_BITS) + 1)
    shares[rows["vector"]] = rows["share"]  # the bias comes as vector -1
    return QualityModel(shares[:-1].astype(np.float32), float(shares[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, the probability that a text is good, judged on the whole text.

    A null or empty text gets the score of a text without words. An existing ``score`` column is
    replaced; all other columns are kept. A text's score doesn't depend on other rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            total = np.full(batch.num_rows, model.bias)
            for first, end, part, edges in chunks(data, bounds):
                vectors, owner = text_vectors(part, edges)
                size = np.bincount(owner, minlength=end - first)
                total[first:end] += np.bincount(owner, model.shares[vectors], end - first) / np.maximum(size, 1)
            score = 1.0 / (1.0 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(score)], names=[*names, "score"])

    schema = docs.select(*names).schema.add("score", "double")
    return docs.select(*names).mapInArrow(judge, schema)


def document_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; labels of the held-out third are not learned."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels.where(~held_out("doc_id"))))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
