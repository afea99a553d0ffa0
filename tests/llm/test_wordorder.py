"""The word model against a brute-force version, and texts in random order against natural ones."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import quality, wordorder

# Made-up sentences: each word class draws from its own words, so that order carries meaning.
CLASSES = [["the", "a", "this", "every"], [f"adj{k}" for k in range(12)], [f"noun{k}" for k in range(15)], ["sees", "hears", "finds", "likes"]]


def _prose(seed: int, sentences: int, shuffled: bool = False) -> str:
    draw = random.Random(seed)
    words = [draw.choice(CLASSES[k]) for _ in range(sentences) for k in (0, 1, 2, 3, 0, 2)]
    if shuffled:
        draw.shuffle(words)
    return " ".join(words)


def _brute_force(texts: list[tuple[str, str]]) -> list[float]:
    """Bits of each text; a text's own pairs don't count for it."""
    each = [Counter(zip([(lang, None), *[(lang, w) for w in text.lower().split()]], [(lang, w) for w in text.lower().split()])) for lang, text in texts]
    seen = sum(each, Counter())
    kinds = [max(1, sum(n == k for n in seen.values())) for k in (1, 2, 3, 4)]
    y = kinds[0] / (kinds[0] + 2 * kinds[1])
    cuts = [0, *[min(k, max(0.1, k - (k + 1) * y * kinds[k] / kinds[k - 1])) for k in (1, 2, 3)]]
    total, removed, preceding = defaultdict(float), defaultdict(float), Counter(w for _, w in seen)
    for (before, _), n in seen.items():
        total[before] += n
        removed[before] += cuts[min(n, 3)]
    bits = []
    for pairs in each:
        bits.append(0.0)
        for (before, word), n in pairs.items():
            share, context, others = preceding[word] / len(seen), total[before] - n, seen[before, word] - n
            if context:
                share = (others - cuts[min(others, 3)]) / context + removed[before] / total[before] * share
            bits[-1] -= n * math.log2(share)
    return bits


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_code_lengths_equal_brute_force(spark, batch):
    texts = [("xx" if k % 3 else "yy", _prose(k, 1 + k)) for k in range(25)]
    texts += [("xx", "Once"), ("xx", "the THE the the"), ("yy", _prose(5, 4000)), texts[7], ("xx", "é ü\n\t日本 é")]
    rows = [(k, *row) for k, row in enumerate([*texts, ("xx", None), ("yy", ""), ("xx", " \n")])]
    docs = spark.createDataFrame(rows, "digest long, language string, text string").repartition(3, "digest")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r["digest"]: r["word_bits"] for r in wordorder.word_order(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == pytest.approx(dict(enumerate(_brute_force(texts))), rel=1e-4)


def test_words_in_random_order_are_rejected(spark):
    rows = [(k, _prose(k, 60, shuffled=k >= 200), "xx") for k in range(210)]
    rows += [(k, _prose(0, 60), "xx") for k in range(300, 400)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where(~F.col("base_failed"))
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert not any(kept[k] for k in range(200, 210) if k in kept) and sum(k in kept for k in range(200, 210)) > 5
    assert all(good for k, good in kept.items() if not 200 <= k < 210)


def test_no_texts(spark):
    assert wordorder.word_order(spark.createDataFrame([], "digest long, language string, text string")).collect() == []
