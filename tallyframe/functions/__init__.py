"""Column expressions: value bands, time parts and text cleaning.

Every function takes and returns a ``pyspark.sql.Column`` (or a column name) and uses
built-in Spark functions only, so it stays inside whole-stage code generation.
"""

from tallyframe.functions.bands import band, distance_band, fare_band, label_names
from tallyframe.functions.text import (
    clean_text,
    collapse_whitespace,
    hashtags,
    keep_letters,
    strip_urls,
    text_length,
    words,
)
from tallyframe.functions.time import (
    date_key,
    duration_minutes,
    hour_of_day,
    month_key,
    parse_timestamp,
)

__all__ = [
    "band",
    "distance_band",
    "fare_band",
    "label_names",
    "clean_text",
    "collapse_whitespace",
    "hashtags",
    "keep_letters",
    "strip_urls",
    "text_length",
    "words",
    "date_key",
    "duration_minutes",
    "hour_of_day",
    "month_key",
    "parse_timestamp",
]
