"""Time parts of zone-less pickup times.

Trip clocks are local wall-clock times without a zone (``TIMESTAMP_NTZ``). Date, hour and
month are read from the value as written, so the session time zone never shifts them and a
time inside a daylight-saving gap keeps its written hour. ``date_format`` and
``to_timestamp`` would go through the session zone and are not used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(value: ColumnOrName) -> Column:
    """Text or timestamp to a zone-less timestamp. Unparsable text and impossible dates give NULL.

    ``try_cast`` never raises, whatever the ANSI setting, and accepts the usual ISO forms
    (``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss[.ffffff]``, a ``T`` separator).
    """
    return _col(value).try_cast("timestamp_ntz")


def date_key(ts: ColumnOrName) -> Column:
    """Calendar day of a zone-less timestamp as ``yyyy-MM-dd`` text."""
    return _col(ts).cast("date").cast("string")


def hour_of_day(ts: ColumnOrName) -> Column:
    """Hour field, 0 to 23, of a zone-less timestamp."""
    return F.hour(_col(ts))


def hour_start(ts: ColumnOrName) -> Column:
    """The beginning of a zone-less timestamp's clock hour, zone-less too.

    ``date_trunc`` would go through the session's time zone and move hours that it skips.
    """
    return F.timestamp_add("HOUR", hour_of_day(ts), _col(ts).cast("date").cast("timestamp_ntz"))


def month_key(ts: ColumnOrName) -> Column:
    """Year and month of a zone-less timestamp as ``yyyy-MM`` text."""
    return F.substring(date_key(ts), 1, 7)


def epoch_millis_month(ms: ColumnOrName) -> Column:
    """``yyyy-MM`` of milliseconds since 1970-01-01 UTC, whatever the session time zone.

    The UTC day number is plain integer arithmetic, so no zone rule is consulted.
    """
    day = F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes from ``start`` to ``end`` as a double; negative when ``end`` is earlier."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(60_000_000.0)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: ColumnOrName) -> Column:
    """A zone-less wall-clock time as the instant it names in UTC.

    Event-time operators (watermarks, windows) need zoned timestamps; reading the wall clock
    as UTC keeps every local minute distinct and in order, even across daylight-saving gaps.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def instant_wall_clock(ts: ColumnOrName) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall clock of an instant, zone-less."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def wall_clock(value: dt.datetime) -> Column:
    """A zone-less timestamp literal for a wall-clock time.

    A plain ``datetime`` literal becomes a zoned timestamp, and comparing it with a zone-less
    column shifts one side by the session time zone; this literal compares as written.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
