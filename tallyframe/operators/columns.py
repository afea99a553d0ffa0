"""Schema-driven column transforms: time parts, name alignment, public names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tallyframe.functions.time import date_key, hour_of_day, parse_timestamp

PICKUP_TOKENS = ("pickup", "datetime")


class MissingColumnsError(ValueError):
    """Raised once, naming every required column that a table lacks."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        super().__init__(
            f"missing required columns {', '.join(self.missing)}; table has {', '.join(available)}"
        )


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Returns ``df`` unchanged, or raises one error naming all absent columns (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, df.columns)
    return df


def find_column(df: DataFrame, tokens: Sequence[str] = PICKUP_TOKENS) -> str | None:
    """First column, in schema order, whose name contains every token (case-sensitive)."""
    for name in df.columns:
        if all(t in name for t in tokens):
            return name
    return None


def with_time_parts(df: DataFrame, tokens: Sequence[str] = PICKUP_TOKENS) -> DataFrame:
    """Adds ``pickup_ts``, ``trip_date`` and ``trip_hour`` from the discovered pickup column.

    Timestamp columns are used as they are; anything else is parsed with ``try_cast`` so that
    bad text becomes NULL instead of failing the job. Without a pickup column the table is
    returned unchanged.
    """
    name = find_column(df, tokens)
    if name is None:
        return df
    source = F.col(name)
    if not isinstance(df.schema[name].dataType, (TimestampNTZType, TimestampType)):
        source = parse_timestamp(source)
    return df.withColumns(
        {
            "pickup_ts": source,
            "trip_date": date_key(source),
            "trip_hour": hour_of_day(source),
        }
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-cases every column name (ASCII letters only), keeping order and types."""
    lowered = [
        "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in name) for name in df.columns
    ]
    return df.toDF(*lowered)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Gives columns their public names; entries for absent columns are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df
