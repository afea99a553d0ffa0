"""Value bands and label names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Names of the three trip distance bands, bottom to top.
DISTANCE_LABELS = ("Short", "Medium", "Long")
# Names of the three fare bands, bottom to top.
FARE_LABELS = ("Low", "Medium", "High")
# Sentiment names for the label codes of the post feed.
SENTIMENT_NAMES = {"0": "Negative", "1": "Positive"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: ColumnOrName, low: float, high: float, labels: Sequence[str]) -> Column:
    """Three-way band: below ``low``, ``low`` to ``high`` inclusive, everything else.

    Text that holds a number is read as a double first (``try_cast``), so a numeric string
    bands by value rather than by string order. NULL and NaN fail both comparisons and land
    in the top band; ``width_bucket`` would be half-open at ``high`` and is not used.
    """
    bottom, middle, top = labels
    v = _col(value).try_cast("double")
    return (
        F.when(v < F.lit(float(low)), F.lit(bottom))
        .when((v >= F.lit(float(low))) & (v <= F.lit(float(high))), F.lit(middle))
        .otherwise(F.lit(top))
    )


def distance_band(value: ColumnOrName = "trip_distance", low: float = 2, high: float = 8) -> Column:
    """``Short`` below 2 miles, ``Medium`` from 2 to 8 inclusive, otherwise ``Long``."""
    return band(value, low, high, DISTANCE_LABELS)


def fare_band(value: ColumnOrName = "fare_amount", low: float = 10, high: float = 50) -> Column:
    """``Low`` below 10 dollars, ``Medium`` from 10 to 50 inclusive, otherwise ``High``."""
    return band(value, low, high, FARE_LABELS)


def label_names(label: ColumnOrName = "label", mapping: Mapping[str, str] | None = None) -> Column:
    """Names label codes by value; codes without a name pass through as text.

    Matching is exact on the label cast to text: ``'1 '`` is not ``'1'``. NULL stays NULL.
    """
    mapping = SENTIMENT_NAMES if mapping is None else mapping
    code = _col(label).cast("string")
    expr = None
    for key, name in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return code if expr is None else expr.otherwise(code)
