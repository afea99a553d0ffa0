"""Code lengths of the language trees against a direct count of contexts; texts are made up."""

from __future__ import annotations

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import languages
from tallyframe.llm.textbytes import text_bytes

TEXTS = {"xx": ["abracadabra abra", "a cad", "ab", "barbara bad"], "yy": ["éa zebra zzz", "zabe zabe zebra"]}


def _bits(text: bytes, counts: Counter) -> float:
    """Bits of a text when every byte is coded in its longest known context, or a shorter one after an escape."""
    total = 0.0
    for at in range(len(text)):
        for size in range(min(languages.CONTEXT_BYTES, at), -1, -1):
            context = text[at - size : at]
            seen = {s: n for s, n in counts.items() if len(s) == size + 1 and s[:size] == context}
            if not seen:
                continue
            mass = sum(seen.values()) + len(seen)
            here = seen.get(text[at - size : at + 1])
            total -= log2((here or len(seen)) / mass)
            if here:
                break
        else:
            total += 8
    return total


def test_code_lengths_equal_a_direct_count(spark):
    rows = [(text, lang) for lang, texts in TEXTS.items() for text in texts]
    trees = languages.fit_language_trees(spark.createDataFrame(rows, "text string, lang string"))
    order = languages.CONTEXT_BYTES + 1
    asked = ["abra zebra", "", "q", "zz?é", "cadabra bar", "a"]
    got = trees.code_lengths(*text_bytes(pa.array(asked)))
    for column, lang in enumerate(trees.languages):
        counts = Counter()
        for text in (t.encode() for t in TEXTS[lang]):
            for end in range(order, len(text) + 1):
                counts.update(text[end - size : end] for size in range(1, order + 1))
        assert got[:, column] == pytest.approx(np.array([_bits(t.encode(), counts) for t in asked]), rel=1e-4)
