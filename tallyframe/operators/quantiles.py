"""Exact per-group quantiles computed by distributed selection.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one buffer,
so one hot group (a distance band can hold a third of all trips) would sit in one task.
Here the work is spread instead:

1. Equal values are collapsed to ``(group, value, n)`` with a map-side partial aggregate.
2. Those rows are range-partitioned by ``(group, value)`` and checkpointed, so every later
   step sees the same partitioning. A group may span many partitions.
3. Per ``(partition, group)`` totals are tiny; a prefix sum over them gives each slice its
   offset within its group.
4. A running sum inside each ``(partition, group)`` slice places every distinct value at its
   rank interval ``[before, before + n)``.
5. The one or two rows whose interval holds the target positions ``floor((m-1)q)`` and
   ``ceil((m-1)q)`` give the value by linear interpolation.

No step holds a whole group in one task, and only a few scalars per group are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS
from tallyframe.session import cut_lineage


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n_values",
    mean_name: str | None = None,
) -> DataFrame:
    """One row per group that occurs in ``df``: the non-NULL value count, optional mean, and
    the exact ``q``-quantile for each ``q`` in ``probs`` (position ``(m - 1) * q`` of the
    sorted values, interpolated linearly). Groups without a value get NULL quantiles.
    """
    g = list(group_cols)
    v, n = "__value", "__n"
    counts = (
        df.select(*[F.col(c) for c in g], F.col(value).alias(v))
        .groupBy(*g, v)
        .agg(F.count(F.lit(1)).alias(n))
    )
    # The source is scanned once: group statistics and the ranking both read this table.
    counts = cut_lineage(counts)
    stats_aggs = [F.coalesce(F.sum(F.when(F.col(v).isNotNull(), F.col(n))), F.lit(0)).cast("long").alias(count_name)]
    if mean_name:
        stats_aggs.append(
            (F.sum(F.col(v) * F.col(n)) / F.sum(F.when(F.col(v).isNotNull(), F.col(n)))).alias(mean_name)
        )
    stats = counts.groupBy(*g).agg(*stats_aggs)
    # Offsets hold at most one row per (range partition, group) slice and targets two rows per
    # (group, probability); both are shipped whole only when that bound is small.
    groups = stats.count()

    ranged = (
        counts.where(F.col(v).isNotNull())
        .repartitionByRange(*[F.col(c).asc_nulls_first() for c in g], F.col(v).asc())
        .withColumn("__pid", F.spark_partition_id())
    )
    ranged = cut_lineage(ranged)
    slices_bound = groups + ranged.rdd.getNumPartitions()
    ship_offsets = F.broadcast if slices_bound <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    ship_targets = F.broadcast if 2 * len(probs) * groups <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    slice_totals = ranged.groupBy("__pid", *g).agg(F.sum(n).alias("__slice"))
    by_pid = Window.partitionBy(*g).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        *[F.col(c).alias(f"__o_{c}") for c in g],
        F.col("__pid").alias("__o_pid"),
        F.coalesce(F.sum("__slice").over(by_pid), F.lit(0)).alias("__offset"),
    )
    offsets = ship_offsets(offsets)
    on = ranged["__pid"] == offsets["__o_pid"]
    for c in g:
        on = on & ranged[c].eqNullSafe(offsets[f"__o_{c}"])
    placed = ranged.join(offsets, on).select(*g, "__pid", v, n, "__offset")
    within = Window.partitionBy("__pid", *g).orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("__end", F.col("__offset") + F.sum(n).over(within)).withColumn(
        "__start", F.col("__end") - F.col(n)
    )

    prob_rows = F.array(*[F.struct(F.lit(i).alias("__qi"), F.lit(float(q)).alias("__q")) for i, q in enumerate(probs)])
    targets = (
        stats.where(F.col(count_name) > 0)
        .select(*g, F.col(count_name).alias("__m"), F.explode(prob_rows).alias("__p"))
        .select(*g, "__m", "__p.__qi", "__p.__q")
        .withColumn("__pos", (F.col("__m") - 1).cast("double") * F.col("__q"))
        .withColumn("__lo", F.floor("__pos").cast("long"))
        .withColumn("__hi", F.ceil("__pos").cast("long"))
        .select(*g, "__qi", "__pos", "__lo", F.explode(F.array(F.lit("lo"), F.lit("hi"))).alias("__side"), "__hi")
        .withColumn("__k", F.when(F.col("__side") == "lo", F.col("__lo")).otherwise(F.col("__hi")))
        .select(*[F.col(c).alias(f"__t_{c}") for c in g], "__qi", "__pos", "__lo", "__side", "__k")
    )
    targets = ship_targets(targets)
    cond = (targets["__k"] >= placed["__start"]) & (targets["__k"] < placed["__end"])
    for c in g:
        cond = cond & targets[f"__t_{c}"].eqNullSafe(placed[c])
    hits = targets.join(placed, cond).select(*g, "__qi", "__pos", "__lo", "__side", v)
    per_q = hits.groupBy(*g, "__qi").agg(
        F.first("__pos").alias("__pos"),
        F.first("__lo").alias("__lo"),
        F.max(F.when(F.col("__side") == "lo", F.col(v))).alias("__vlo"),
        F.max(F.when(F.col("__side") == "hi", F.col(v))).alias("__vhi"),
    )
    frac = F.col("__pos") - F.col("__lo")
    per_q = per_q.withColumn(
        "__val",
        F.when(frac == 0, F.col("__vlo")).otherwise(F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * frac),
    )
    wide = per_q.groupBy(*g).agg(
        *[F.max(F.when(F.col("__qi") == i, F.col("__val"))).alias(name) for i, name in enumerate(names)]
    )
    if not g:
        return _attach_global(stats, wide, names)
    wide = wide.select(*[F.col(c).alias(f"__w_{c}") for c in g], *names)
    on = None
    for c in g:
        part = stats[c].eqNullSafe(wide[f"__w_{c}"])
        on = part if on is None else on & part
    return stats.join(wide, on, "left").select(*stats.columns, *names)


def _attach_global(stats: DataFrame, wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Both sides hold exactly one row when there are no group columns."""
    key = F.lit(1).alias("__one")
    left = stats.select("*", key)
    right = wide.select("*", key)
    return left.join(right, "__one", "left").select(*stats.columns, *names)
