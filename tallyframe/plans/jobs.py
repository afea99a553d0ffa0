"""End-to-end jobs: the daily trip job, the two post text jobs, and format conversions.

Jobs take paths and write with ``mode("overwrite")``, so a rerun replaces every output. The
three trip summaries come from one scan (grouping sets); each is written to Parquet once and
its CSV and export are made from that stored copy.

Command line::

    python -m tallyframe.plans.jobs clean-text --input posts.csv --output out/ [--master URL]
    python -m tallyframe.plans.jobs raw-text --input posts.csv --output out/
    python -m tallyframe.plans.jobs reviews-to-parquet --input feed.jsonl --output out/
    python -m tallyframe.plans.jobs trips --input 'raw/yellow_tripdata_{period}.parquet' --periods 2026-01 2026-02 --output out/
    python -m tallyframe.plans.jobs restate-trips --input 'corrected/{period}.parquet' --periods 2026-02 --output out/
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyframe.operators import posts as post_ops
from tallyframe.operators import trips as trip_ops
from tallyframe.operators.columns import find_column
from tallyframe.session import cluster_settings, cut_lineage, scratch, table
from tallyframe.sources.export import export_results
from tallyframe.sources.files import (
    TEXT_CSV_READ,
    scan_csv,
    scan_jsonl,
    sink_csv,
    sink_jsonl,
    sink_parquet,
)
from tallyframe.sources.ingest import finished_periods, ingest_periods, read_landed, read_sources, sources_for_periods

# Stable names of the three trip summaries, and the columns they need; the first stands for any
# pickup time column.
TRIP_SUMMARY_NAMES = ("agg_by_trip", "agg_by_fare", "agg_by_time")
TRIP_SUMMARY_COLUMNS = ("tpep_pickup_datetime", "passenger_count", "trip_distance", "fare_amount")
CORRUPT_RECORD = "_corrupt_record"


def land_trips(spark: SparkSession, sources: Mapping[str, str], table_path: str) -> None:
    """Lands months of trips after checking that each has what the summaries need.

    The pickup time is the first column whose name holds ``pickup`` and ``datetime``, as
    ``tpep_pickup_datetime`` does. Where months name it differently, it takes the name that the
    table or else the first month has. Fails before anything is written.
    """
    found = read_sources(spark, sources)
    missing = {c for df in found.values() for c in TRIP_SUMMARY_COLUMNS[1:] if c not in df.columns}
    missing |= {TRIP_SUMMARY_COLUMNS[0] for df in found.values() if find_column(df) is None}
    if missing:
        raise ValueError("missing required columns: " + ", ".join(sorted(missing)))
    landed = [read_landed(spark, table_path)] if finished_periods(spark, table_path) else []
    name = next((c for c in map(find_column, [*landed, *found.values()]) if c), None)
    ingest_periods(spark, sources, table_path, lambda df: df.withColumnRenamed(find_column(df), name))


def publish_summaries(spark: SparkSession, trips: DataFrame, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Writes the three trip summaries and replaces earlier ones.

    Layout under ``out``: ``aggregated/<name>`` (Parquet), ``csv/<name>`` (one CSV part each) and
    ``export/<name>`` (published copies). Returns ``(summary, exported, row_count)`` per name.
    """
    for name, summary in trip_ops.summaries_in_one_pass(trips, by).items():
        stored = sink_parquet(summary, f"{out}/aggregated/{name}")
        sink_csv(spark.read.parquet(stored), f"{out}/csv/{name}", single_part=True)
    report = export_results(spark, TRIP_SUMMARY_NAMES, f"{out}/aggregated", f"{out}/export")
    return report.select(F.col("name").alias("summary"), "exported", "row_count")


def trip_summary_job(spark: SparkSession, sources: Mapping[str, str], out: str) -> DataFrame:
    """Daily trip job: land months in ``out/trips``, then summarise and publish all landed trips.

    A source that lacks a column the summaries need fails the job before anything is written.
    Corrected months are sent again the same way: only they are replaced, and the summaries are
    made anew over all months. See ``publish_summaries`` for the files and the rows returned.
    """
    base = out.rstrip("/")
    land_trips(spark, sources, f"{base}/trips")
    return publish_summaries(spark, read_landed(spark, f"{base}/trips"), base)


def restate_trips_job(spark: SparkSession, sources: Mapping[str, str], out: str) -> DataFrame:
    """Lands corrected months again, renews all summaries and reports how the trip summary changed.

    ``out`` is the folder of an earlier ``trip_summary_job``. Only the months named are replaced.
    Returns, and stores in ``out/restated``, one row per passenger count and distance band found
    before or after: the trips and mean fare of both states, with a count of 0 where one has none.
    """
    base = out.rstrip("/")

    def state(name: str) -> DataFrame:
        stored = spark.read.parquet(f"{base}/aggregated/{TRIP_SUMMARY_NAMES[0]}")
        # 0 for counts of the other state, so that one aggregate joins both without matching keys.
        of = {s: F.lit(s == name) for s in ("before", "after")}
        counts = [F.when(of[s], F.col("count")).otherwise(0).alias(f"count_{s}") for s in of]
        fares = [F.when(of[s], F.col("avg_fare_amount")).alias(f"avg_fare_{s}") for s in of]
        return stored.select("passenger_count", "trip_category", *counts, *fares)

    before = cut_lineage(state("before"))  # its files are about to be replaced
    trip_summary_job(spark, sources, base)
    both = before.unionByName(state("after")).groupBy("passenger_count", "trip_category")
    changes = both.agg(*[F.max(c).alias(c) for c in ("count_before", "count_after", "avg_fare_before", "avg_fare_after")])
    sink_parquet(changes, f"{base}/restated")
    return spark.read.parquet(f"{base}/restated")


def clean_text_job(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Post CSV to a Parquet summary of mean cleaned length per label; returns the summary."""
    posts = scan_csv(spark, src)
    sink_parquet(post_ops.clean_length_by_label(posts), out)
    return spark.read.parquet(out)


LABEL_COUNT_SCHEMA = StructType([StructField("label", StringType()), StructField("tweet_count", LongType())])
AVG_LENGTH_SCHEMA = StructType([StructField("label", StringType()), StructField("avg_tweet_length", DoubleType())])


def raw_text_job(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Post CSV to two single-file CSV summaries, ``label_count`` and ``avg_length``.

    Labels are written with the lossless text options so ``'1 '`` keeps its blank and a NULL
    label stays apart from an empty one. Returns both summaries joined on label, as read
    back from the written files.
    """
    posts = scan_csv(spark, src)
    base = out.rstrip("/")
    summary = post_ops.raw_summary(posts).persist()  # one row per label, so the posts are read once
    try:
        sink_csv(summary.select("label", "tweet_count"), f"{base}/label_count", single_part=True, text=True)
        sink_csv(summary.select("label", "avg_tweet_length"), f"{base}/avg_length", single_part=True, text=True)
    finally:
        summary.unpersist()
    counts = spark.read.options(header="true", **TEXT_CSV_READ).schema(LABEL_COUNT_SCHEMA).csv(f"{base}/label_count")
    lengths = spark.read.options(header="true", **TEXT_CSV_READ).schema(AVG_LENGTH_SCHEMA).csv(f"{base}/avg_length")
    joined = counts.join(lengths, counts["label"].eqNullSafe(lengths["label"]), "full")
    return joined.select(F.coalesce(counts["label"], lengths["label"]).alias("label"), "tweet_count", "avg_tweet_length")


def jsonl_to_parquet(spark: SparkSession, src: str, out: str) -> DataFrame:
    """JSON Lines to Parquet with an inferred nested schema; malformed lines are kept whole
    in ``_corrupt_record``. Returns the Parquet as read back."""
    feed = scan_jsonl(spark, src, corrupt_column=CORRUPT_RECORD)
    if CORRUPT_RECORD not in feed.columns:
        feed = feed.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    sink_parquet(feed, out)
    return spark.read.parquet(out)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts written as one CSV file with a header and read back as text, values intact."""
    posts = table(spark, tables_dir, "posts")
    path = sink_csv(posts, scratch(spark, "posts_csv"), single_part=True, text=True)
    return scan_csv(spark, path).select("id", "label", "tweet")


CSV_ROUND_TRIP_SQL = "SELECT CAST(id AS VARCHAR) AS id, label, tweet FROM posts"


def jsonl_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written as JSON Lines and read back with the source schema."""
    reviews = table(spark, tables_dir, "reviews")
    path = sink_jsonl(reviews, scratch(spark, "reviews_jsonl"))
    return scan_jsonl(spark, path, schema=reviews.schema).select(*reviews.columns)


JSONL_ROUND_TRIP_SQL = "SELECT * FROM reviews"


_JOBS = {
    "clean-text": clean_text_job,
    "raw-text": raw_text_job,
    "reviews-to-parquet": jsonl_to_parquet,
    "trips": trip_summary_job,
    "restate-trips": restate_trips_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=[*_JOBS])
    parser.add_argument("--input", required=True, help="source file or folder; for trips a path with {period}")
    parser.add_argument("--periods", nargs="+", default=[], help="months to land, as yyyy-MM (trips and restate-trips only)")
    parser.add_argument("--output", required=True, help="destination folder, replaced")
    parser.add_argument("--master", default=None, help="cluster master URL; the launcher's when omitted")
    parser.add_argument("--input-bytes", type=int, default=0, help="approximate input size, to size partitions")
    parser.add_argument("--cores", type=int, default=8, help="task slots in the cluster, to size partitions")
    args = parser.parse_args(argv)
    monthly = args.job in ("trips", "restate-trips")
    if monthly != bool(args.periods):
        parser.error("the two jobs on trips, and no others, need --periods")
    builder = SparkSession.builder.appName(f"tallyframe-{args.job}")
    if args.input_bytes:
        builder = builder.config(map=cluster_settings(args.input_bytes, args.cores))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    source = sources_for_periods(args.input, args.periods) if monthly else args.input
    _JOBS[args.job](spark, source, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
