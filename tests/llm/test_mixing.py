"""Mixed sources against their targets, also when one row is repeated; texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import mixing


def _expected_targets(sizes):
    """Targets by pouring out the whole mix in small steps, each shared by weight among open sources."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weights = {n: (3, 1, 2)[k % 3] for k, n in enumerate(names)}
    filled, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        free = [n for n in names if filled[n] < 2 * sizes[n] - 1e-9]
        if not free:
            break
        total = sum(weights[n] for n in free)
        step = min(left, *((2 * sizes[n] - filled[n]) * total / weights[n] for n in free))
        for n in free:
            filled[n] += step * weights[n] / total
        left -= step
    return filled


def test_every_source_meets_its_target(spark):
    draw = np.random.default_rng(4)
    rows = [(k, "word " * int(draw.integers(0, 60)), ("a", "b", "c", "d", None)[k % 5]) for k in range(1500)]
    rows += [(7, "one long text that many rows repeat " * 40, "b")] * 300 + [(None, None, "a"), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = _expected_targets(sizes)
    taken = Counter()
    mixed = Counter((r["doc_id"], r["text"], r["source"]) for r in mixing.mix_sources(docs).collect())
    for (_, text, source), times in mixed.items():
        taken[source] += times * len((text or "").split())
    longest = 300
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest, source
    given = Counter(rows)
    assert all(times <= 2 * given[row] for row, times in mixed.items())
    plan = mixing.plan_mix(docs).select("source", "target").distinct().collect()
    assert {r["source"]: r["target"] for r in plan} == pytest.approx(targets)
    assert mixing.mix_sources(docs.where(F.lit(False))).count() == 0
