"""Neighbour search over many lists and among near copies, against full comparison; vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import neighbours


def _nearest(vectors: np.ndarray, query: int, k: int) -> set[int]:
    scores = (vectors * vectors[query]).sum(axis=1)
    scores[query] = -np.inf
    return set(np.lexsort((np.arange(len(vectors)), -scores))[:k].tolist())


def test_probing_some_of_many_lists_reaches_the_recall(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 24))
    vectors = centres[draw.integers(0, 40, 4000)] + 0.4 * draw.standard_normal((4000, 24))
    probes = []
    needed = neighbours.needed_probes

    def watched(left_out, learned, k):
        probes.append((needed(left_out, learned, k), len(learned)))
        return probes[-1][0]

    monkeypatch.setattr(neighbours, "LIST_VECTORS", 100)
    monkeypatch.setattr(neighbours, "needed_probes", watched)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("id") % 20 == 0).toPandas()
    assert probes[0][1] == 40 and probes[0][0] < 30
    assert len(found) == 200 * 20
    hits = sum(len(set(part["vec_id"]) & _nearest(vectors, query, 20)) for query, part in found.groupby("query_id"))
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("length", [1.0, 1000.0])
def test_near_copies_of_a_query_are_not_given_up(length):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 64))
    vectors[1:60] = vectors[0] + 0.02 * draw.standard_normal((59, 64))
    vectors[60:90] = vectors[0]
    vectors *= length / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotation = np.linalg.qr(draw.standard_normal((64, 64)))[0]
    asked = np.arange(0, 100, 5)
    row, found, _ = neighbours.scan(vectors[asked], asked, np.full(len(asked), -np.inf), vectors, np.arange(3000), rotation, 20)
    hits = sum(len(set(found[row == k].tolist()) & _nearest(vectors, query, 20)) for k, query in enumerate(asked))
    assert len(row) == 20 * len(asked) and hits >= 0.97 * len(row)


def test_tables_without_neighbours_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, None), (2, [0.0])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert neighbours.nearest_neighbours(table, F.col("id") >= 0).count() == 0
