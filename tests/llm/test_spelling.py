"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    draw = np.random.default_rng(5)
    words = {"".join(draw.choice(list("abcéß"), int(draw.integers(6, 9)))): int(draw.integers(1, 400)) for _ in range(500)}
    words |= {"ab" * 3000: 9, "ab" * 3000 + "c": 90, "short": 50, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125}
    return words


@pytest.mark.parametrize("held", [spelling.HELD_WORDS, 3])
def test_forms_equal_comparison_of_all_words(spark, counts, held, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", held)  # blocks of more words are dealt out
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    got = spelling.spelling_forms(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).repartition(4)).collect()
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if _one_edit(w, x)] for w in known}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 5 * known[word]:
            forms[word] = best
    expected = set()
    for word, n in known.items():
        root = word
        while root in forms:
            root = forms[root]
        expected.add((word, forms.get(word), root, n, len(near[word]), known.get(forms.get(word))))
    assert len(got) == len(known)
    assert {tuple(r) for r in got} == expected


def test_letter_runs(spark):
    rows = [(1, "ÉCOLE-Straßen xy abcdefG7hijklm"), (2, None), (3, ""), (None, "Zürich×÷ 12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["run"]) for r in spelling.letter_runs(docs).collect()) == [
        (0, "zürich×÷"), (1, "abcdefg"), (1, "hijklm"), (1, "straßen"),
    ]
    assert spelling.spelling_forms(docs.limit(0).select(F.col("text").alias("word"))).collect() == []
