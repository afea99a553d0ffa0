"""Lookup joins that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def sized_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks ``lookup`` for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a large table. A
    larger lookup is returned unmarked and the join falls back to a shuffle join that
    adaptive execution can still convert at run time.
    """
    seen = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if seen <= max_rows else lookup


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    columns: dict[str, str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-joins selected lookup columns onto ``facts``; every fact row is kept exactly once.

    ``columns`` maps lookup column names to output names. The lookup is reduced to its key and
    those columns, one row per key (the smallest, so the choice never depends on the run), so
    a repeated key in the lookup can never multiply fact rows.
    """
    key_alias = f"__lookup_{lookup_key}"
    picked = F.min(F.struct(*[F.col(src).alias(dst) for src, dst in columns.items()])).alias("__row")
    side = (
        lookup.groupBy(F.col(lookup_key).alias(key_alias))
        .agg(picked)
        .select(key_alias, *[F.col(f"__row.{dst}").alias(dst) for dst in columns.values()])
    )
    side = sized_broadcast(side, max_rows)
    return facts.join(side, facts[fact_key] == side[key_alias], "left").drop(key_alias)
