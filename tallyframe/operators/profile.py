"""Profiling and inspection: row counts, value counts, schema reports, column statistics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

log = logging.getLogger(__name__)

# Label-like columns looked for by value_counts, in order.
LABEL_CANDIDATES = ("label", "polarity", "sentiment")


def row_count(df: DataFrame) -> DataFrame:
    """Total rows as a one-row table ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def first_present(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate, in candidate order, that is a column of ``df`` (case-sensitive)."""
    present = set(df.columns)
    return next((c for c in candidates if c in present), None)


def value_counts(df: DataFrame, candidates: Sequence[str] = LABEL_CANDIDATES) -> DataFrame:
    """Rows per value of the first candidate column present, most frequent first.

    Ties go by value ascending with NULL first. With no candidate present the result is an
    empty ``(value, count)`` table.
    """
    col = first_present(df, candidates)
    if col is None:
        schema = StructType([StructField("value", StringType()), StructField("count", LongType())])
        return df.sparkSession.createDataFrame([], schema)
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())


def profile_table(df: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """One row per column (and per absent expected column): name, SQL type, presence, size.

    The schema entries are literals taken from ``df.schema`` (metadata only) and exploded out
    of the one-row count, so the data is scanned once and nothing is joined.
    """
    expected_set = set(expected)
    rows = [(f.name, f.dataType.simpleString(), True, f.name in expected_set) for f in df.schema.fields]
    rows += [(name, None, False, True) for name in expected if name not in df.columns]
    missing = [r[0] for r in rows if not r[2]]
    if missing:
        log.warning("expected columns missing: %s", ", ".join(missing))
    entries = [
        F.struct(
            F.lit(name).alias("column"),
            F.lit(dtype).cast("string").alias("dtype"),
            F.lit(present).alias("present"),
            F.lit(is_expected).alias("expected"),
        )
        for name, dtype, present, is_expected in rows
    ]
    return row_count(df).select(F.explode(F.array(*entries)).alias("p"), "row_count").select(
        "p.column", "p.dtype", "p.present", "p.expected", "row_count"
    )


def _typed_slots(df: DataFrame, name: str) -> tuple[Column, Column, Column]:
    """The column as one of three typed slots ``(long, double, text)``, the other two NULL.

    Integral, boolean, date and timestamp values go to the long slot (timestamps as
    microseconds of their wall clock), floating values to the double slot (Spark's grouping
    folds -0.0 into 0.0 and keeps NaN one value), everything else to the text slot, nested
    values as JSON. Equal slots mean equal values, and no number is formatted as text.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    none_long, none_double, none_text = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, BooleanType)):
        return c.cast("long"), none_double, none_text
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long"), none_double, none_text
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c), none_double, none_text
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c), none_double, none_text
    if isinstance(dtype, (DoubleType, FloatType)):
        return none_long, c.cast("double"), none_text
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return none_long, none_double, F.when(c.isNotNull(), F.to_json(F.struct(c)))
    return none_long, none_double, c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, exact distinct non-NULL count and the table's row count.

    One scan emits a narrow ``(column index, typed value)`` cell per value; a first aggregate
    collapses equal cells inside each task before the shuffle, a second counts per column.
    The keys stay five fields wide however many columns the table has.
    """
    names = df.columns
    cells = []
    for i, n in enumerate(names):
        lv, dv, sv = _typed_slots(df, n)
        cells.append(
            F.struct(F.lit(i).alias("i"), F.col(n).isNull().alias("z"), lv.alias("l"), dv.alias("d"), sv.alias("s"))
        )
    exploded = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = exploded.groupBy("i", "z", "l", "d", "s").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("i").agg(
        F.coalesce(F.sum(F.when(F.col("z"), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count(F.when(~F.col("z"), F.lit(1))).alias("distinct_count"),
        F.sum("n").cast("long").alias("row_count"),
    )
    listed = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("null_count", "distinct_count", "row_count")]
    return listed.join(per_column, "i", "left").select("column", *counts)


def top_values(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts and a 1-based rank.

    Ties go by value ascending, NULL first. The top-k is planned as a bounded
    ``TakeOrderedAndProject``: each task keeps only its ``k`` best rows.
    """
    counts = df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(col).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    # Positions are numbered over the k rows the limit keeps, never over the whole table.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), col, "count")


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (bounded top-n, no full sort)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


@dataclass
class Inspection:
    """What ``inspect_dataset`` reports about a stored table."""

    schema: StructType
    preview: DataFrame
    row_count: int
    label_column: str | None
    value_counts: DataFrame

    def show(self) -> None:
        """Prints the schema, the preview rows and the row count."""
        self.preview.printSchema()
        self.preview.show(truncate=False)
        print(f"rows: {self.row_count}; label column: {self.label_column}")


def inspect_dataset(df: DataFrame, n: int = 10, candidates: Sequence[str] = LABEL_CANDIDATES) -> Inspection:
    """Schema, an ``n``-row preview, the row count and the label column's value counts.

    The preview and the value counts stay lazy DataFrames; ``show`` prints the report.
    """
    return Inspection(df.schema, df.limit(n), df.count(), first_present(df, candidates), value_counts(df, candidates))
