"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are filed in lists around learned centres. Within a probed list, randomly rotated
vectors are read in blocks of columns. After each block a hypothesis test drops the candidates
whose partial distance makes a place among the nearest unlikely, so that few are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage, table

# Vectors sampled at most, about, and vectors per list. One in ``LEFT_OUT`` sampled vectors is kept
# from the centres, to measure how many lists a query must probe.
FIT_VECTORS = 60_000
LEFT_OUT = 4
LIST_VECTORS = 1_500
MAX_LISTS = 4_096

# Recall that the number of probed lists is chosen for, and the queries it is measured on.
WANTED_RECALL = 0.97
TRIAL_QUERIES = 500

# Columns per block, and standard deviations by which a partial distance may exceed its expected share.
BLOCK_COLUMNS = 16
TEST_WIDTH = 3.0

# Vectors and queries that one task compares at a time.
PART_VECTORS = 20_000
PART_QUERIES = 20_000


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the lists and the rotation applied before a scan."""

    centres: np.ndarray
    rotation: np.ndarray


def learn_centres(vectors: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """k-means centres of a bounded sample."""
    draw = np.random.default_rng(seed)
    centres = vectors[draw.choice(len(vectors), min(lists, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([nearest_centre(part, centres) for part in np.array_split(vectors, max(1, len(vectors) // 10_000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        filled = np.bincount(nearest, minlength=len(centres))
        centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centres)
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centres.T - (centres * centres).sum(axis=1)).argmax(axis=1)


def needed_probes(vectors: np.ndarray, centres: np.ndarray, k: int) -> int:
    """The lists a query must probe to find ``WANTED_RECALL`` of its ``k`` nearest ``vectors``, measured by brute force.

    ``vectors`` have taken no part in learning the centres, which fit their own vectors better than
    others. Trial queries are compared with all of them. Vectors without clusters need most lists.
    """
    asked = np.arange(0, len(vectors), max(1, len(vectors) // TRIAL_QUERIES))[:TRIAL_QUERIES]
    if len(centres) == 1 or len(vectors) <= k:
        return len(centres)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    near = np.argpartition(-products, k - 1, axis=1)[:, :k]
    order = np.argsort(-(vectors[asked] @ centres.T), axis=1, kind="stable")
    place = np.take_along_axis(np.argsort(order, axis=1), nearest_centre(vectors, centres)[near], axis=1)
    reached = np.cumsum(np.bincount(place.ravel(), minlength=len(centres))) / place.size
    return int(np.searchsorted(reached, WANTED_RECALL)) + 1


def unpack(column) -> np.ndarray:
    """Rows of packed doubles as a matrix."""
    return np.frombuffer(b"".join(column), dtype=np.float64).reshape(len(column), -1)


def scan(
    queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """For each query the ``k`` largest inner products among ``vectors``: query row, id, score.

    ``own`` holds the queries' ids, which are no candidates of their own, and ``floors`` the
    scores that ``k`` other rows reach already; lower ones are left out. Scores are summed from
    the original vectors.

    A score of at least the floor means a squared distance of at most ``reach``, the squared lengths
    less twice the floor. Some columns of a random rotation hold their share of it, give or take a known deviation,
    however close the two vectors are.
    """
    size = vectors.shape[1]
    turned, asked = vectors @ rotation, queries @ rotation
    edges = [*range(0, size, BLOCK_COLUMNS), size]
    blocks = [np.ascontiguousarray(turned[:, a:b]) for a, b in zip(edges, edges[1:])]
    held, sent = ([(rows[:, :b] ** 2).sum(axis=1) for b in edges[1:]] for rows in (turned, asked))
    share = np.array(edges[1:]) / size
    limits = share + TEST_WIDTH * np.sqrt(2 * share * (1 - share) / (size + 2))
    rows, found, scores = [], [], []
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != own[q])
        partial = blocks[0][alive] @ asked[q, : edges[1]]
        floor = floors[q]
        if len(alive) > 4 * k:
            likely = alive[np.argpartition(partial, -2 * k)[-2 * k :]]
            floor = max(floor, np.partition(turned[likely] @ asked[q], k)[k])
        for b in range(1, len(blocks) + 1):
            lengths = sent[-1][q] + held[-1][alive]
            distance = sent[b - 1][q] + held[b - 1][alive] - 2 * partial
            hopeful = distance <= (lengths - 2 * floor) * limits[b - 1] + 1e-9 * lengths
            alive, partial = alive[hopeful], partial[hopeful]
            if b < len(blocks):
                partial = partial + blocks[b][alive] @ asked[q, edges[b] : edges[b + 1]]
        exact = (vectors[alive] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[alive], -exact))[: min(k, np.count_nonzero(exact >= floors[q]))]
        rows.append(np.full(len(best), q))
        found.append(ids[alive][best])
        scores.append(exact[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def usable_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``id`` and packed ``vector`` of the rows that can be compared.

    Left out are rows without an id, null, empty and all-zero vectors, those that hold a null or
    non-finite component, and those whose length isn't the most frequent one. Of rows that
    repeat an id, the smallest vector stays.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) if batch.num_rows else []
            yield pa.record_batch([batch.column("id"), pa.array([row.tobytes() for row in matrix], pa.binary())], names=["id", "vector"])

    return rows.mapInArrow(pack, "id long, vector binary")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every query by largest inner product.

    ``is_query`` is a condition on ``id``; queries are compared with every other usable row of
    the lists they probe (see ``usable_vectors`` and ``needed_probes``). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties by smaller id; fewer than ``k`` rows where there are fewer
    candidates. Centres are fitted on about ``FIT_VECTORS`` rows at most, but every row is
    filed. Large lists and large groups of queries are split into parts of bounded size.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(usable_vectors(vectors, key, column))
    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if total < 2:
        return spark.createDataFrame([], schema)
    spread = 1 << 30
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(spread)) < int(spread * min(1.0, FIT_VECTORS / total))).toPandas().sort_values("id")
    sampled = unpack(sample["vector"] if len(sample) else rows.limit(1).toPandas()["vector"])
    left_out = np.arange(len(sampled)) % LEFT_OUT == LEFT_OUT - 1
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((sampled.shape[1],) * 2))[0]
    centres = learn_centres(sampled[~left_out], max(1, min(MAX_LISTS, total // LIST_VECTORS)))
    # Of a row's k nearest in the whole table, about this many are among the vectors left out.
    expected = max(1, round(k * left_out.sum() / total))
    probed = needed_probes(sampled[left_out], centres, expected)
    index = spark.sparkContext.broadcast(VectorIndex(centres, rotation))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = nearest_centre(unpack(batch.column("vector").to_pylist()), index.value.centres)
                yield pa.record_batch([*batch.columns, pa.array(nearest.astype(np.int32))], names=["id", "vector", "list"])

    filed = cut_lineage(rows.mapInArrow(file, "id long, vector binary, list int"))
    sizes = {r["list"]: r["count"] for r in filed.groupBy("list").count().collect()}
    lists = np.array(sorted(sizes))
    held = np.array([sizes[name] for name in lists])

    def probe(first: int, end: int):
        """Sends queries to the lists at places ``first`` up to ``end`` in their own order of lists."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                order = np.argsort(-(unpack(batch.column("vector").to_pylist()) @ index.value.centres[lists].T), axis=1, kind="stable")
                reached = np.cumsum(held[order], axis=1)
                probes = np.minimum(end, np.maximum(probed, (reached <= k).sum(axis=1) + 1))
                places = np.arange(len(lists))
                row, place = np.nonzero((places >= first) & (places < probes[:, None]))
                sent = [batch.column(c).take(pa.array(row)) for c in ("id", "vector", "floor")]
                yield pa.record_batch([*sent, pa.array(lists[order[row, place]].astype(np.int32))], names=["id", "vector", "floor", "list"])

        return work

    def compare(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = questions["id"].to_numpy()
        row, found, score = scan(
            unpack(questions["vector"]), ids, questions["floor"].to_numpy(), unpack(rows["vector"]), rows["id"].to_numpy(), index.value.rotation, k
        )
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    queries = filed.where(is_query).select("id", "vector")
    best = spark.createDataFrame([], schema)
    names = ["list", "v", "q"]
    first, width = 0, 1
    while first < len(lists):
        # Each round reads about as much as all before it, so few new rows pass the score reached so far.
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
        asking = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        asked = cut_lineage(asking.mapInArrow(probe(first, first + width), "id long, vector binary, floor double, list int"))
        counts = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
        if not counts:
            break
        parts = sized_broadcast(
            spark.createDataFrame([(name, -(-sizes[name] // PART_VECTORS), -(-n // PART_QUERIES)) for name, n in counts.items()], "list int, vp int, qp int")
        )
        blocks = filed.join(parts, "list").selectExpr(
            "list", "cast(pmod(xxhash64(id, 1), vp) as int) as v", "explode(sequence(0, qp - 1)) as q", "id", "vector"
        )
        questions = asked.join(parts, "list").selectExpr(
            "list", "explode(sequence(0, vp - 1)) as v", "cast(pmod(xxhash64(id, 2), qp) as int) as q", "id", "vector", "floor"
        )
        near = questions.groupBy(*names).cogroup(blocks.groupBy(*names)).applyInPandas(compare, "query_id long, vec_id long, score double")
        near = near.unionByName(best.drop("rank"))
        ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
        best = cut_lineage(ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        first, width = first + width, 2 * width
    return best


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
