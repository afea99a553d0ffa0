"""How far the values of columns moved between two batches of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.running import running_sums


def distribution_shift(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column`` and ``shift`` for every column that both tables have as numbers.

    The shift is the largest difference, over all values v, between the two tables' shares of rows
    whose value is at most v: 0 for equal distributions, 1 for separate ones. Nulls count as below
    every number and NaN as above; repeated rows count each time. It is null if a table has no rows.
    Values are counted per column first, so that only different values are put in order.
    """

    def cells(df: DataFrame, old: int) -> DataFrame:
        held = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns]
        return df.select(F.inline(F.array(*held)), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    counted = cells(before, 1).unionByName(cells(after, 0)).groupBy("column", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    summed = running_sums(counted, ["column"], ["value"], ["old", "new"])
    # The last sums of a column are the tables' rows.
    olds, news = before.count(), after.count()
    if not olds or not news:
        return summed.select("column", F.lit(None).cast("double").alias("shift")).distinct()
    return summed.groupBy("column").agg(F.max(F.abs(F.col("old") / F.lit(olds) - F.col("new") / F.lit(news))).alias("shift"))
