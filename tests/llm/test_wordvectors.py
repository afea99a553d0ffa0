"""The learned quality score: held-out accuracy, odd rows and independence of other rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import wordvectors


def _made_up(seed: int, good: bool) -> str:
    """Made-up words; in a bad text one of them is repeated."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(40)]
    return " ".join(words if good else [words[0]] * 40)


def test_held_out_texts_are_judged_right(spark):
    known = [(k, _made_up(k, k % 3 > 0)) for k in range(900)]
    copies = [(10_000 + k, "the same text again and another one") for k in range(600)]  # a hot text, with labels of both kinds
    docs = spark.createDataFrame([*known, *copies, (None, "x"), (-1, None)], "doc_id long, text string")
    labels = [(k, int(k % 3 > 0)) for k in range(600)] + [(k, int(k % 4 > 0)) for k, _ in copies] + [(None, 1), (-1, None), (5, 7)]
    model = wordvectors.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r["doc_id"]: r["score"] for r in wordvectors.score_quality(docs, model).collect()}
    unseen = range(600, 900)
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in unseen]) > 0.97
    assert scores[10_001] >= 0.5


def test_odd_rows_and_neighbours(spark):
    texts = ["", None, "word", " \n", "ü" * 70_000, _made_up(1, True), _made_up(1, True)]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    model = wordvectors.QualityModel(np.random.default_rng(2).normal(size=1 << wordvectors.VECTOR_BITS).astype(np.float32), 0.25)
    together = {r["doc_id"]: r["score"] for r in wordvectors.score_quality(docs.coalesce(1), model).collect()}
    alone = {r["doc_id"]: r["score"] for r in wordvectors.score_quality(docs.repartition(7, "doc_id"), model).collect()}
    assert together == alone
    assert together[0] == together[1] == together[3] and together[5] == together[6]
    assert all(0 <= s <= 1 for s in together.values())


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = wordvectors.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in wordvectors.score_quality(docs, model).collect()] == [0.5]
    assert wordvectors.score_quality(docs.where(F.lit(False)), model).collect() == []
