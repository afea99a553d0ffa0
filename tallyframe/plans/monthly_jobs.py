"""Monthly trip jobs for several fleets, and for feeds that must be audited before they count."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.columns import normalize_names, with_time_parts
from tallyframe.operators.shift import distribution_shift
from tallyframe.plans.jobs import land_trips, publish_summaries
from tallyframe.sources.ingest import finished_periods, ingest_periods, read_landed, read_sources

_SUMMARISED = ("passenger_count", "trip_distance", "fare_amount", "trip_date", "trip_hour")


def mixed_fleet_trip_job(spark: SparkSession, fleets: Mapping[str, Mapping[str, str]], out: str) -> DataFrame:
    """Lands the months of several fleets and publishes the trip summaries per fleet.

    ``fleets`` maps a fleet's name to its sources (period -> path). Fleets may name their pickup
    column differently and lack columns that others have, so each has its own landed table,
    ``out/trips/<fleet>``. All sources are checked before anything is written. Returns what
    ``publish_summaries`` does; its summaries have a ``fleet`` column in front.
    """
    base = out.rstrip("/")
    for sources in fleets.values():
        read_sources(spark, sources)
    for fleet, sources in fleets.items():
        land_trips(spark, sources, f"{base}/trips/{fleet}")
    landed = [with_time_parts(read_landed(spark, f"{base}/trips/{fleet}")).select(F.lit(fleet).alias("fleet"), *_SUMMARISED) for fleet in fleets]
    return publish_summaries(spark, reduce(DataFrame.unionByName, landed), base, by=["fleet"])


def audited_trip_job(spark: SparkSession, sources: Mapping[str, str], out: str, most_shift: float = 0.2) -> DataFrame:
    """Takes each month only if its numbers are spread like those of the last accepted month.

    Months are offered in the order of ``sources``. Where no ``double`` column's distribution
    moved by more than ``most_shift`` since the latest earlier month in ``out/trips``, the month is
    landed there and the summaries are renewed. Otherwise, or without rows, it is stored in
    ``out/refused``, and trips and summaries stay as they were. The first month has nothing to be
    compared with. Returns ``month``, ``column`` (named as in the source), ``shift`` and
    ``accepted``, which is also stored in ``out/audit``.
    """
    base, report = out.rstrip("/"), []
    for month, path in sources.items():
        source = spark.read.parquet(path)
        offered = normalize_names(source)
        landed_as = {f.name: name for f, name in zip(source.schema.fields, offered.columns) if f.dataType.typeName() == "double"}
        earlier = [p for p in finished_periods(spark, f"{base}/trips") if p < month]
        moved = {}
        if earlier:
            last = read_landed(spark, f"{base}/trips").where(F.col("period") == earlier[-1])
            known = [name for name in landed_as.values() if name in last.columns]
            moved = {r["column"]: r["shift"] for r in distribution_shift(last, offered, known).collect()}
        shifts = {column: moved.get(name) for column, name in landed_as.items()}
        accepted = not offered.isEmpty() and max((s or 0.0 for s in shifts.values()), default=0.0) <= most_shift
        if accepted:
            land_trips(spark, {month: path}, f"{base}/trips")
            publish_summaries(spark, read_landed(spark, f"{base}/trips"), base)
        else:
            ingest_periods(spark, {month: path}, f"{base}/refused")
        report += [(month, column, shift, accepted) for column, shift in shifts.items()]
    rows = spark.createDataFrame(report, "month string, column string, shift double, accepted boolean")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{base}/audit")
    return spark.read.parquet(f"{base}/audit")
