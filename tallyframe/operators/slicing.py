"""The leading fraction of a table in a stated order, found without a global row number.

A global ``row_number`` or a ``limit`` of one percent of a huge table funnels rows through
one task. Instead the order key is range-partitioned (Spark samples the key to pick balanced
bounds), partitions are counted, and only the one partition that holds the cutoff row is
sorted to find it. The cutoff key then filters the table, keeping every row tied with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyframe.session import cut_lineage


def cutoff_key(df: DataFrame, order_by: Sequence[str], k: int) -> tuple | None:
    """The order key of the ``k``-th row (1-based) in ascending ``order_by`` order, NULLs first."""
    if k <= 0:
        return None
    keys = df.select(*order_by).repartitionByRange(*[F.col(c).asc_nulls_first() for c in order_by])
    keys = cut_lineage(keys.withColumn("__pid", F.spark_partition_id()))
    sizes = sorted((r["__pid"], r["n"]) for r in keys.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    before = 0
    for pid, n in sizes:
        if before + n >= k:
            inside = k - before
            top = (
                keys.where(F.col("__pid") == pid)
                .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
                .limit(inside)
            )
            # The rows are the first ``inside`` of this partition, so the largest key is the k-th.
            last = top.agg(F.max(F.struct(*order_by)).alias("k")).collect()
            return tuple(last[0]["k"])
        before += n
    return None


def leading_fraction(df: DataFrame, order_by: Sequence[str], percent: float = 1.0) -> DataFrame:
    """The first ``percent`` % of rows in ``order_by`` order, ties with the last row kept.

    ``k = floor(n * percent / 100 + 0.5)`` rows are wanted; with ``k = 0`` the result is empty.
    """
    first = order_by[0]
    bound = F.lit(None)
    if isinstance(df.schema[first].dataType, (NumericType, DateType, TimestampType, TimestampNTZType)):
        # An approximate quantile a little beyond the cutoff spares ranking the keys behind it.
        bound = F.percentile_approx(first, min(1.0, 1.05 * percent / 100 + 0.001), 10_000)
    n, bound = df.agg(F.count(F.lit(1)), bound).first()
    k = math.floor(n * percent / 100 + 0.5)
    head = df
    if k and bound is not None:
        near = df.where(F.col(first).isNull() | (F.col(first) <= F.lit(bound)))
        if near.count() >= k:
            head = near
    cutoff = cutoff_key(head, order_by, k)
    if cutoff is None:
        return df.limit(0)
    prefilter = F.col(first).isNull() if cutoff[0] is None else (F.col(first).isNull() | (F.col(first) <= F.lit(cutoff[0])))
    return df.where(prefilter).where(at_or_before_typed(df, order_by, cutoff))


def at_or_before_typed(df: DataFrame, order_by: Sequence[str], cutoff: tuple):
    """Boolean column: the row's key sorts at or before ``cutoff`` (ascending, NULLs first)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c) for c in order_by])
    bound = F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order_by, cutoff)])
    return key <= bound


def global_rank(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """Adds a 1-based position over the whole table in ``order`` (Column sort expressions).

    Rows are range-partitioned by the order and checkpointed; the per-partition row counts
    (one scalar per partition) give each partition its offset, and a ``row_number`` inside
    each partition completes the position. No task ever holds more than one range partition.
    """
    spark = df.sparkSession
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()))
    sizes = sorted((r["__pid"], r["n"]) for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, before = [], 0
    for pid, n in sizes:
        offsets.append((pid, before))
        before += n
    table = spark.createDataFrame(offsets, "__pid int, __offset long")
    inside = Window.partitionBy("__pid").orderBy(*order)
    placed = ranged.join(F.broadcast(table), "__pid")
    return placed.withColumn(name, (F.col("__offset") + F.row_number().over(inside)).cast("int")).drop("__pid", "__offset")
