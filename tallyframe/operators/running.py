"""Running sums over sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import sized_broadcast
from tallyframe.session import cut_lineage


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replaces each of ``values`` by its sum over the group's rows up to and with the current one.

    Rows are ordered by ``order``, ascending with nulls first; rows that tie there get sums in any
    order, so make it unique within a group. The rows are range-partitioned, so that a large group
    spreads over many tasks: each task sums its own range, and the totals of the ranges before it,
    one small row per task and group, are added. Null groups are groups like any other.
    """
    keys = [*group, *order]
    ranged = cut_lineage(df.repartitionByRange(*keys).withColumn("__range", F.spark_partition_id()))
    totals = ranged.groupBy(*group, "__range").agg(*[F.sum(v).alias(f"__{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(c).alias(f"__{c}") for c in group],
        F.col("__range").alias("__at"),
        *[F.coalesce(F.sum(f"__{v}").over(before), F.lit(0)).alias(f"__before_{v}") for v in values],
    )
    same = F.col("__range") == F.col("__at")
    for column in group:
        same &= F.col(column).eqNullSafe(F.col(f"__{column}"))
    within = Window.partitionBy("__range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {v: F.sum(v).over(within) for v in values}
    summed = ranged.withColumns(sums).join(sized_broadcast(totals), same)
    return summed.select(*[(F.col(c) + F.col(f"__before_{c}")).alias(c) if c in values else c for c in df.columns])
