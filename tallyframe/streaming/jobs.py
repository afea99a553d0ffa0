"""Streaming jobs over folders where trip, post and review files arrive.

Every job reads a file source with a declared schema, keeps its progress (and any state) in
a checkpoint folder, and writes through an exactly-once path:

* running summaries keep one state row per group and publish the complete current table
  after each micro-batch (``foreachBatch`` overwrite, idempotent when a batch is replayed);
* landings use the Parquet file sink, whose commit log makes each file land once;
* the review ingest writes each micro-batch to a folder named by its batch id, replaced if
  the batch is replayed after a failure.

A stopped job restarts from its checkpoint and neither loses nor repeats input. Each
function starts the query and returns it; ``trigger`` defaults to processing everything
available and stopping, which suits scheduled catch-up runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.functions.bands import distance_band
from tallyframe.functions.text import clean_text, text_length
from tallyframe.functions.time import (
    date_key,
    hour_of_day,
    instant_wall_clock,
    month_key,
    wall_clock,
    wall_clock_instant,
)

PICKUP = "tpep_pickup_datetime"
CORRUPT_RECORD = "_corrupt_record"
AVAILABLE_NOW = {"availableNow": True}
# State on local disk, of which a checkpoint gets the changes of each batch; keys are not counted,
# which would take one more lookup per row.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over files arriving in ``path``, read with ``schema``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _publish_complete(table: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return publish


def _running_summary(
    stream: DataFrame, keys: list[Column], aggs: list[Column], table: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    summary = stream.groupBy(*keys).agg(*aggs)
    return (
        summary.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(table))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def running_trip_summary(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keeps the trip summary (passenger count x distance band) current in ``table``.

    Means are kept as running sums and non-NULL counts in the state and divided on output.
    """
    keys = [F.col("passenger_count"), distance_band("trip_distance").alias("trip_category")]
    aggs = [
        F.avg(F.col("trip_distance").try_cast("double")).alias("avg_trip_distance"),
        F.avg(F.col("fare_amount").try_cast("double")).alias("avg_fare_amount"),
        F.count(F.lit(1)).alias("count"),
    ]
    return _running_summary(stream, keys, aggs, table, checkpoint, trigger)


def running_hourly_summary(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keeps trips, mean fare and mean distance per pickup date and hour current in ``table``.

    Late trips update their hour whenever they arrive: the state has one row per hour seen.
    """
    keys = [date_key(PICKUP).alias("trip_date"), hour_of_day(PICKUP).alias("trip_hour")]
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("fare_amount").try_cast("double")).alias("avg_fare"),
        F.avg(F.col("trip_distance").try_cast("double")).alias("avg_trip_distance"),
    ]
    return _running_summary(stream, keys, aggs, table, checkpoint, trigger)


def running_label_counts(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keeps posts and mean cleaned length per label current in ``table``."""
    keys = [F.col("label")]
    aggs = [F.count(F.lit(1)).alias("tweet_count"), F.avg(text_length(clean_text("tweet"))).alias("avg_tweet_length")]
    return _running_summary(stream, keys, aggs, table, checkpoint, trigger)


def land_trips_by_month(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Lands arriving trips in ``table`` partitioned by pickup month ``period`` (NULL pickups
    in the NULL period). The file sink's commit log makes every row land exactly once."""
    landed = stream.withColumn("period", month_key(PICKUP))
    return (
        landed.writeStream.format("parquet")
        .partitionBy("period")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(table)
    )


def _row_digest(rows: DataFrame) -> Column:
    """SHA-256 of all values of a row of plain columns, each as exact text and NULL apart from any
    text. 0.0 and -0.0 are equal, as they are when a table is grouped."""
    values = []
    for field in rows.schema.fields:
        value, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        if kind in ("float", "double"):
            value = F.when(value == 0, 0.0).otherwise(value)
        elif kind == "timestamp":  # as text, an hour comes twice when clocks are put back
            value = F.unix_micros(value)
        values.append(value.cast("string"))
    return F.unhex(F.sha2(F.to_json(F.array(*values)), 256))


def dedupe_trip_stream(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Lands each distinct trip row once, however far apart its repeats arrive.

    The set of rows seen is streaming state that no time limit clears. It holds a digest of 32
    bytes per distinct row, and RocksDB keeps it on local disk, so that it may outgrow the memory of
    the executors. The session's own state store settings are put back once the query has started.
    """
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in _LARGE_STATE}
    distinct = stream.withColumn("__row", _row_digest(stream)).dropDuplicates(["__row"]).drop("__row")
    try:
        for name, value in _LARGE_STATE.items():
            conf.set(name, value)
        return distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**trigger).start(table)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def zone_window_counts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    window: str = "15 minutes",
    lateness: str = "1 hour",
    trigger: dict = AVAILABLE_NOW,
    span: tuple[dt.datetime, dt.datetime] | None = None,
) -> StreamingQuery:
    """Pickups per zone per ``window`` of pickup time, closed ``lateness`` after the latest
    pickup seen; rows for a closed window are dropped. Finished windows are appended.

    Pickups outside ``span`` (start included, end not) are set aside first, so that one meter
    with a clock in the future cannot close the windows of all others.

    Pickup wall clocks are mapped to instants read as UTC for the watermark and back for
    output, so no daylight-saving rule moves a trip between windows.
    """
    if span:
        stream = stream.where((F.col(PICKUP) >= wall_clock(span[0])) & (F.col(PICKUP) < wall_clock(span[1])))
    timed = stream.where(F.col(PICKUP).isNotNull()).withColumn("__event", wall_clock_instant(PICKUP))
    counts = (
        timed.withWatermark("__event", lateness)
        .groupBy(F.window("__event", window).alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    out = counts.select(
        instant_wall_clock("w.start").alias("window_start"),
        instant_wall_clock("w.end").alias("window_end"),
        "PULocationID",
        "trips",
    )
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(table)
    )


def ingest_review_lines(
    lines: DataFrame,
    schema: StructType,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parses arriving JSON Lines (``lines`` has one ``value`` per line) with a fixed schema.

    Well-formed lines go to ``table``; malformed ones go, as their exact text, to
    ``quarantine``. Each micro-batch is written under ``batch=<id>`` in both, replaced if the
    batch is replayed, so a restart never duplicates a line.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT_RECORD, StringType())])
    parsed = lines.select(
        F.from_json("value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}).alias("r"),
        "value",
    )
    names = [f.name for f in schema.fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bad = F.col(f"r.{CORRUPT_RECORD}").isNotNull() | F.col("r").isNull()
        batch.persist()  # both writes use the lines as parsed once
        try:
            batch.where(~bad).select(*[F.col(f"r.{n}").alias(n) for n in names]).write.mode("overwrite").parquet(
                f"{table}/batch={batch_id}"
            )
            batch.where(bad).select(F.col("value").alias("line")).write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id}"
            )
        finally:
            batch.unpersist()

    return (
        parsed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batch folders written by ``ingest_review_lines``, as one table."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*").select(*schema.names)
