"""Array work on many texts at once stays small, however many texts arrive together."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tallyframe.llm.neardup import shingle_sets
from tallyframe.llm.textbytes import chunks
from tallyframe.llm.toxicity import text_features


@pytest.mark.parametrize("work", [lambda part, edges: shingle_sets(part, edges, 5), text_features])
def test_memory_for_many_texts_is_bounded(work):
    text = b"few words make long texts " * 40
    data, bounds = np.frombuffer(text * 4000, dtype=np.uint8), np.arange(4001) * len(text)
    tracemalloc.start()
    try:
        for _, _, part, edges in chunks(data, bounds):
            work(part, edges)
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()
