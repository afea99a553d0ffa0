"""The fold that models are judged on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str) -> Column:
    """True for the third of the keys that no model learns from; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))
