"""Iterative graph jobs as DataFrame joins and aggregates.

Both jobs keep their state (one row per node) in a DataFrame and advance it with one join
against the edge table and one ``groupBy`` per step. The state is checkpointed to the
shared folder between rounds, which keeps plans short and lets a lost executor re-read the
last round instead of replaying every step. Nothing is collected but a convergence scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS
from tallyframe.session import cut_lineage


class NotConvergedError(RuntimeError):
    """Raised when an iteration has not settled within its step budget."""


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    steps_per_round: int = 3,
    max_steps: int = 2000,
) -> DataFrame:
    """PageRank with weighted links; returns ``(node, score)``, scores summing to 1.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``, ``dst`` and a positive ``weight``
    (parallel links already summed). The fixed point solved is
    ``s(b) = (1 - d) / N + d * (sum_a s(a) * w(a, b) / out(a) + D / N)`` where ``D`` is the
    score held by nodes without outgoing links.

    Dangling mass is routed through one extra node: each dangling node links to it with
    weight 1 and it links to every real node with weight ``1 / N``. Its score is the
    previous step's ``D`` (no damping, no teleport), so every step is a single join and
    aggregate with no separate global sum, and the fixed point is unchanged.
    """
    spark = nodes.sparkSession
    nodes = nodes.select(F.col("node").cast("long").alias("node")).distinct()
    nodes = cut_lineage(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    sink_id = nodes.agg(F.max("node")).collect()[0][0] + 1

    links = edges.groupBy(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")).agg(
        F.sum("weight").cast("double").alias("w")
    )
    out = links.groupBy("src").agg(F.sum("w").alias("out"))
    normalized = links.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("share"))
    dangling = nodes.join(out, nodes["node"] == out["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(sink_id).alias("dst"), F.lit(1.0).alias("share")
    )
    spread = nodes.select(F.lit(sink_id).alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("share"))
    graph = cut_lineage(normalized.unionByName(dangling).unionByName(spread))
    every = nodes.select("node", F.lit(False).alias("is_sink")).unionByName(
        spark.range(1).select(F.lit(sink_id).alias("node"), F.lit(True).alias("is_sink"))
    )

    # The node state has n + 1 rows; it is shipped whole to each task only when that is small.
    ship = F.broadcast if n + 1 <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    scores = every.select("node", "is_sink", F.when(F.col("is_sink"), 0.0).otherwise(1.0 / n).alias("score"))
    scores = cut_lineage(scores)
    teleport = (1.0 - damping) / n
    done = 0
    while True:
        before = scores.select("node", "is_sink", F.col("score").alias("before"))
        current = scores
        for _ in range(steps_per_round):
            state = ship(current.select("node", "score"))
            flow = graph.join(state, graph["src"] == state["node"]).groupBy("dst").agg(
                F.sum(F.col("score") * F.col("share")).alias("inflow")
            )
            current = before.join(flow, before["node"] == flow["dst"], "left").select(
                "node",
                "is_sink",
                "before",
                F.when(F.col("is_sink"), F.coalesce(F.col("inflow"), F.lit(0.0)))
                .otherwise(F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0)))
                .alias("score"),
            )
        current = cut_lineage(current)
        done += steps_per_round
        delta = current.where(~F.col("is_sink")).agg(F.sum(F.abs(F.col("score") - F.col("before")))).collect()[0][0]
        scores = current
        if delta is not None and delta < tol:
            break
        if done >= max_steps:
            raise NotConvergedError(f"PageRank moved {delta} after {done} steps")
    return scores.where(~F.col("is_sink")).select("node", "score")


def connected_components(links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Components of a bipartite graph, named by their smallest item.

    ``links`` has ``item`` and ``via`` columns (here product family and reviewer). Two items
    are connected when they share a ``via`` value, transitively. Returns one row per item:
    ``(item, component)`` where ``component`` is the smallest item of its component.

    Each round sends every item's label to its ``via`` values and back, keeping minima
    (two partial aggregates, never materialising item pairs), then jumps labels to their
    label's label, which halves long chains. It stops when no label changes.
    """
    edges = cut_lineage(links.select("item", "via").where(F.col("item").isNotNull() & F.col("via").isNotNull()).distinct())
    labels = cut_lineage(edges.select("item").distinct().select("item", F.col("item").alias("label")))
    # One label row per item; shipped whole to each task only when that is small.
    ship = F.broadcast if labels.count() <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    for _ in range(max_rounds):
        lab = ship(labels)
        via_min = edges.join(lab, "item").groupBy("via").agg(F.min("label").alias("via_label"))
        item_min = edges.join(via_min, "via").groupBy("item").agg(F.min("via_label").alias("new_label"))
        merged = labels.join(item_min, "item", "left").select(
            "item", F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label"))).alias("label")
        )
        hop = merged.select(F.col("item").alias("hop_item"), F.col("label").alias("hop_label"))
        jumped = merged.join(ship(hop), merged["label"] == hop["hop_item"], "left").select(
            "item", F.least(F.col("label"), F.coalesce(F.col("hop_label"), F.col("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "item").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("item", F.col("label").alias("component"))
    raise NotConvergedError(f"components still changing after {max_rounds} rounds")
