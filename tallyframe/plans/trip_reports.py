"""Trip reports over a folder of tables: ``taxi_trips`` and the ``taxi_zones`` lookup.

Each report takes ``(spark, tables_dir)``. The SQL constants state the same results in plain
SQL over views named after the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import distance_band, fare_band
from tallyframe.functions.time import date_key, duration_minutes, hour_of_day, parse_timestamp
from tallyframe.operators import columns as cols
from tallyframe.operators import flows
from tallyframe.operators import profile
from tallyframe.operators import trips as ops
from tallyframe.operators.graph import weighted_pagerank
from tallyframe.operators.slicing import global_rank
from tallyframe.session import cut_lineage, scratch, table
from tallyframe.sources.files import sink_csv, sink_parquet

TRIPS = "taxi_trips"
ZONES = "taxi_zones"

_DISTANCE_BAND_SQL = (
    "CASE WHEN trip_distance < 2 THEN 'Short' "
    "WHEN trip_distance >= 2 AND trip_distance <= 8 THEN 'Medium' ELSE 'Long' END"
)
_FARE_BAND_SQL = (
    "CASE WHEN fare_amount < 10 THEN 'Low' "
    "WHEN fare_amount >= 10 AND fare_amount <= 50 THEN 'Medium' ELSE 'High' END"
)


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, TRIPS)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, ZONES)


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance, mean fare and trips per passenger count and distance band."""
    return ops.trip_summary(_trips(spark, tables_dir))


TRIP_SUMMARY_SQL = f"""
SELECT passenger_count, {_DISTANCE_BAND_SQL} AS trip_category,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_amount,
       count(*) AS count
FROM taxi_trips GROUP BY ALL
"""


def fare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare per fare band."""
    return ops.fare_summary(_trips(spark, tables_dir))


FARE_SUMMARY_SQL = f"""
SELECT {_FARE_BAND_SQL} AS fare_category, count(*) AS count, avg(fare_amount) AS avg_fare
FROM taxi_trips GROUP BY ALL
"""


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per pickup date and hour."""
    return ops.hourly_summary(_trips(spark, tables_dir))


HOURLY_SUMMARY_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS trip_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance
FROM taxi_trips GROUP BY ALL
"""


def distance_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's distance with its band."""
    return _trips(spark, tables_dir).select("trip_distance", distance_band("trip_distance").alias("trip_category"))


DISTANCE_BAND_SQL = f"SELECT trip_distance, {_DISTANCE_BAND_SQL} AS trip_category FROM taxi_trips"


def fare_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's fare with its band."""
    return _trips(spark, tables_dir).select("fare_amount", fare_band("fare_amount").alias("fare_category"))


FARE_BAND_SQL = f"SELECT fare_amount, {_FARE_BAND_SQL} AS fare_category FROM taxi_trips"


def trip_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's pickup with the derived timestamp, date text and hour."""
    parts = cols.with_time_parts(_trips(spark, tables_dir))
    return parts.select(ops.PICKUP, "pickup_ts", "trip_date", "trip_hour")


TRIP_TIME_PARTS_SQL = """
SELECT tpep_pickup_datetime, tpep_pickup_datetime AS pickup_ts,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS trip_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour
FROM taxi_trips
"""


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table with lower-cased column names."""
    return cols.normalize_names(_trips(spark, tables_dir))


def date_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pickup with its calendar day as text."""
    return _trips(spark, tables_dir).select(ops.PICKUP, date_key(ops.PICKUP).alias("trip_date"))


DATE_KEY_SQL = "SELECT tpep_pickup_datetime, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS trip_date FROM taxi_trips"


def hour_of_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pickup with its hour of day."""
    return _trips(spark, tables_dir).select(ops.PICKUP, hour_of_day(ops.PICKUP).alias("trip_hour"))


HOUR_OF_DAY_SQL = "SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour FROM taxi_trips"


def trip_duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's pickup and drop-off with the minutes between them."""
    return _trips(spark, tables_dir).select(
        ops.PICKUP, ops.DROPOFF, duration_minutes(ops.PICKUP, ops.DROPOFF).alias("duration_minutes")
    )


TRIP_DURATION_MINUTES_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000.0 AS duration_minutes
FROM taxi_trips
"""


def avg_fare_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: mean fare per distance band."""
    return ops.avg_fare_by_category(_trips(spark, tables_dir))


AVG_FARE_BY_CATEGORY_SQL = f"SELECT {_DISTANCE_BAND_SQL} AS trip_category, avg(fare_amount) AS avg_fare_amount FROM taxi_trips GROUP BY ALL"


def avg_distance_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: mean distance per distance band."""
    return ops.avg_distance_by_category(_trips(spark, tables_dir))


AVG_DISTANCE_BY_CATEGORY_SQL = f"SELECT {_DISTANCE_BAND_SQL} AS trip_category, avg(trip_distance) AS avg_trip_distance FROM taxi_trips GROUP BY ALL"


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: total fare per distance band."""
    return ops.revenue_by_category(_trips(spark, tables_dir))


REVENUE_BY_CATEGORY_SQL = f"SELECT {_DISTANCE_BAND_SQL} AS trip_category, sum(fare_amount) AS total_revenue FROM taxi_trips GROUP BY ALL"


def trip_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart table per distance band, also written as one CSV with a header."""
    chart = ops.trip_chart_data(_trips(spark, tables_dir))
    path = sink_parquet(chart, scratch(spark, "trip_chart_data"))
    stored = spark.read.parquet(path)
    sink_csv(stored, path + "_csv")
    return stored


TRIP_CHART_DATA_SQL = f"""
SELECT {_DISTANCE_BAND_SQL} AS trip_category, avg(fare_amount) AS avg_fare_amount,
       avg(trip_distance) AS avg_trip_distance, sum(fare_amount) AS total_revenue
FROM taxi_trips GROUP BY ALL
"""


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips, passengers, fare and revenue totals, mean distance."""
    return ops.monthly_trip_summary(_trips(spark, tables_dir))


MONTHLY_TRIP_SUMMARY_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(fare_amount) AS fare_total,
       sum(total_amount) AS revenue_total, avg(trip_distance) AS avg_trip_distance
FROM taxi_trips GROUP BY ALL
"""


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare per pickup zone, date and hour, with zone names."""
    return ops.zone_hourly_demand(_trips(spark, tables_dir), _zones(spark, tables_dir))


ZONE_HOURLY_DEMAND_SQL = """
SELECT t.PULocationID, t.trip_date, t.trip_hour, z.Borough AS borough, z.Zone AS zone, t.trips, t.avg_fare
FROM (SELECT PULocationID, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS trip_date,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
             count(*) AS trips, avg(fare_amount) AS avg_fare
      FROM taxi_trips GROUP BY ALL) t
LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
"""


def borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue, fare and mean tip share per pickup borough and payment type."""
    return ops.borough_revenue(_trips(spark, tables_dir), _zones(spark, tables_dir))


BOROUGH_REVENUE_SQL = """
SELECT z.Borough AS borough, t.payment_type, count(*) AS trips, sum(t.total_amount) AS revenue_total,
       sum(t.fare_amount) AS fare_total,
       avg(CASE WHEN t.fare_amount > 0 THEN t.tip_amount / t.fare_amount END) AS avg_tip_share
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY ALL
"""


def trip_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip summary with passenger-count subtotals and a grand total."""
    return ops.trip_summary_rollup(_trips(spark, tables_dir))


TRIP_SUMMARY_ROLLUP_SQL = f"""
SELECT CAST(2 - grouping(passenger_count) - grouping(trip_category) AS INTEGER) AS level,
       passenger_count, trip_category,
       avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_amount, count(*) AS count
FROM (SELECT passenger_count, {_DISTANCE_BAND_SQL} AS trip_category, trip_distance, fare_amount FROM taxi_trips)
GROUP BY ROLLUP (passenger_count, trip_category)
"""


def payment_tip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type: trips, share of trips, tips."""
    return ops.payment_tip_summary(_trips(spark, tables_dir))


PAYMENT_TIP_SUMMARY_SQL = """
SELECT payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       sum(tip_amount) AS tip_total, avg(CASE WHEN fare_amount > 0 THEN tip_amount END) AS avg_tip_on_paid
FROM taxi_trips GROUP BY ALL
"""


def airport_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: trips, airport trips and their share."""
    return ops.airport_daily_share(_trips(spark, tables_dir), _zones(spark, tables_dir))


AIRPORT_DAILY_SHARE_SQL = """
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trips,
       count(*) FILTER (WHERE z.service_zone IN ('Airports', 'Outer Airport')) AS airport_trips,
       count(*) FILTER (WHERE z.service_zone IN ('Airports', 'Outer Airport')) / count(*) AS airport_share
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
"""


def vendor_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month and vendor: trips, share of the month, store-and-forward trips."""
    return ops.vendor_monthly_share(_trips(spark, tables_dir))


VENDOR_MONTHLY_SHARE_SQL = """
SELECT month, VendorID, trips, trips / sum(trips) OVER (PARTITION BY month) AS trip_share, store_forward_trips
FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, VendorID, count(*) AS trips,
             count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS store_forward_trips
      FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
"""


def daily_trip_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and fare per pickup day with a trailing seven-day mean of trips."""
    return ops.daily_trip_trend(_trips(spark, tables_dir))


DAILY_TRIP_TREND_SQL = """
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trips, sum(fare_amount) AS fare_total
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.trip_date, a.trips, a.fare_total,
       (SELECT sum(b.trips) FROM d b WHERE b.trip_date BETWEEN a.trip_date - INTERVAL 6 DAY AND a.trip_date) / 7.0
         AS trips_7d_avg
FROM d a
"""


def weekly_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per weekday-hour occurrence within the feed's span; all 168 pairs."""
    return ops.weekly_hour_profile(_trips(spark, tables_dir))


WEEKLY_HOUR_PROFILE_SQL = """
WITH grid AS (
  SELECT w AS weekday, h AS hour FROM range(1, 8) r(w), range(0, 24) s(h)),
cal AS (
  SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS occurrences
  FROM (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS d) GROUP BY ALL),
t AS (
  SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         count(*) AS trips, avg(fare_amount) AS avg_fare
  FROM taxi_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-07-01'
  GROUP BY ALL)
SELECT CAST(g.weekday AS INTEGER) AS weekday, CAST(g.hour AS INTEGER) AS hour, coalesce(t.trips, 0) AS trips,
       c.occurrences, coalesce(t.trips, 0) / c.occurrences AS avg_trips, t.avg_fare
FROM grid g JOIN cal c ON c.weekday = g.weekday
LEFT JOIN t ON t.weekday = g.weekday AND t.hour = g.hour
"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-drop-off zone pairs."""
    return ops.top_routes(_trips(spark, tables_dir), _zones(spark, tables_dir))


TOP_ROUTES_SQL = """
WITH r AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips, avg(fare_amount) AS avg_fare
  FROM taxi_trips GROUP BY ALL
  ORDER BY trips DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST) AS INTEGER) AS rank,
       r.PULocationID, r.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, r.trips, r.avg_fare
FROM r LEFT JOIN taxi_zones p ON p.LocationID = r.PULocationID
       LEFT JOIN taxi_zones d ON d.LocationID = r.DOLocationID
"""


def duration_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distance band: timed trips, mean and exact median minutes."""
    return ops.duration_by_category(_trips(spark, tables_dir))


DURATION_BY_CATEGORY_SQL = f"""
SELECT trip_category, count(m) AS timed_trips, avg(m) AS avg_minutes, quantile_cont(m, 0.5) AS median_minutes
FROM (SELECT {_DISTANCE_BAND_SQL} AS trip_category,
             CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000.0 AS m
      FROM taxi_trips)
GROUP BY ALL
"""


def fare_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fare quartiles per distance band."""
    return ops.fare_percentiles_by_category(_trips(spark, tables_dir))


FARE_PERCENTILES_BY_CATEGORY_SQL = f"""
SELECT {_DISTANCE_BAND_SQL} AS trip_category, count(fare_amount) AS fares,
       quantile_cont(fare_amount, 0.25) AS p25, quantile_cont(fare_amount, 0.5) AS p50,
       quantile_cont(fare_amount, 0.75) AS p75
FROM taxi_trips GROUP BY ALL
"""


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per distance band."""
    return ops.approx_fare_quantiles(_trips(spark, tables_dir))


def approx_busy_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of all trips."""
    return ops.busy_zones(_trips(spark, tables_dir))


APPROX_BUSY_ZONES_SQL = """
SELECT PULocationID, approx_trips
FROM (SELECT PULocationID, count(*) AS approx_trips, sum(count(*)) OVER () AS total
      FROM taxi_trips GROUP BY PULocationID)
WHERE approx_trips >= 0.01 * total
"""


def zone_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten pickup zones by fare revenue in each month."""
    return ops.zone_monthly_rank(_trips(spark, tables_dir))


ZONE_MONTHLY_RANK_SQL = """
WITH z AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, PULocationID, sum(fare_amount) AS revenue
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, PULocationID) AS INTEGER) AS rank,
         PULocationID, revenue,
         CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS revenue_share
  FROM z)
SELECT * FROM r WHERE rank <= 10
"""


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips failing each plausibility check, with their share of all trips."""
    return ops.trip_quality_report(_trips(spark, tables_dir))


TRIP_QUALITY_REPORT_SQL = """
WITH n AS (SELECT count(*) AS total FROM taxi_trips),
c AS (
  SELECT 'null_pickup' AS "check", count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS rows FROM taxi_trips
  UNION ALL SELECT 'pickup_outside_span', count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2026-01-01'
                    OR tpep_pickup_datetime >= TIMESTAMP '2026-07-01') FROM taxi_trips
  UNION ALL SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM taxi_trips
  UNION ALL SELECT 'negative_fare', count(*) FILTER (WHERE fare_amount < 0) FROM taxi_trips
  UNION ALL SELECT 'zero_distance', count(*) FILTER (WHERE trip_distance = 0) FROM taxi_trips
  UNION ALL SELECT 'null_passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM taxi_trips
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM taxi_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)))
SELECT c."check", c.rows, c.rows / n.total AS share FROM c, n
"""


def write_quarantine(trips: DataFrame, out: str) -> tuple[str, str]:
    """Flags every trip and writes them in one pass, partitioned by ``accepted``.

    Returns the paths of the clean table (``accepted=true``) and of the quarantine table
    (``accepted=false``, each row with its first failed check in ``reason``); each path is a
    Parquet table of its own.
    """
    flagged = ops.flag_trips(trips)
    sink_parquet(flagged, out, partition_by=["accepted"])
    return f"{out}/accepted=true", f"{out}/accepted=false"


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip flagged accepted or with its first failed check, read back from the clean
    and quarantine tables."""
    trips = _trips(spark, tables_dir).select(ops.PICKUP, ops.DROPOFF, "PULocationID", "fare_amount", "total_amount")
    out = scratch(spark, "trip_quarantine")
    write_quarantine(trips, out)
    stored = spark.read.option("basePath", out).parquet(out)
    return stored.select(
        ops.PICKUP, ops.DROPOFF, "PULocationID", "fare_amount", "total_amount", F.col("accepted").cast("boolean"), "reason"
    )


TRIP_QUARANTINE_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, total_amount,
       reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
                     WHEN tpep_pickup_datetime < TIMESTAMP '2026-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-07-01'
                       THEN 'pickup_outside_span'
                     WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
                     WHEN fare_amount < 0 THEN 'negative_fare'
                     WHEN fare_amount IS NULL THEN 'null_fare' END AS reason
      FROM taxi_trips)
"""


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct trip record."""
    return ops.dedupe_trips(_trips(spark, tables_dir))


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"


def trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of trips, each kept independently."""
    sample = ops.trip_sample(_trips(spark, tables_dir))
    return sample.select(
        "VendorID", ops.PICKUP, "passenger_count", "trip_distance", "PULocationID", "DOLocationID", "fare_amount", "total_amount"
    )


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the trip table as a one-row table."""
    return profile.row_count(_trips(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM taxi_trips"


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table's columns and size, flagging expected columns that are missing."""
    expected = ["passenger_count", "trip_distance", "fare_amount", "total_revenue"]
    return profile.profile_table(_trips(spark, tables_dir), expected)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and exact distinct count per trip column."""
    return profile.column_profile(_trips(spark, tables_dir))


def parse_timestamp_report(texts: DataFrame) -> DataFrame:
    """``pickup_text`` next to the zone-less timestamp it names (NULL if it names none)."""
    return texts.select("pickup_text", parse_timestamp("pickup_text").alias("pickup_ts"))



def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by weighted PageRank over the pickup-to-drop-off trip graph."""
    trips, zones = _trips(spark, tables_dir), _zones(spark, tables_dir)
    # The trips are read once; nodes and links both come from the stored zone pairs.
    edges = cut_lineage(
        trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    )
    nodes = (
        zones.select(F.col("LocationID").alias("node"))
        .unionByName(edges.select(F.explode(F.array("src", "dst")).alias("node")))
        .where(F.col("node").isNotNull())
    )
    scores = weighted_pagerank(nodes, edges)
    ranked = global_rank(scores, [F.col("score").desc(), F.col("node").asc()])
    return ranked.select(F.col("node").alias("zone_id"), "score", "rank")


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month and vendor: timed trips, mean implied speed, implausibly fast trips."""
    return ops.trip_speed_outliers(_trips(spark, tables_dir))


TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, VendorID,
         CASE WHEN epoch_us(tpep_dropoff_datetime) > epoch_us(tpep_pickup_datetime) AND trip_distance IS NOT NULL
              THEN trip_distance / ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 / 60.0)
         END AS mph
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL)
SELECT month, VendorID, count(*) AS trips, count(mph) AS timed_trips, avg(mph) AS avg_mph,
       count(*) FILTER (WHERE mph > 80) AS fast_trips,
       CASE WHEN count(mph) > 0 THEN (count(*) FILTER (WHERE mph > 80)) / count(mph) END AS fast_share
FROM t GROUP BY ALL
"""


# Columns of the trip table, in stored order.
TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
)

NORMALIZE_NAMES_SQL = "SELECT " + ", ".join(f'"{c}" AS "{c.lower()}"' for c in TRIP_COLUMNS) + " FROM taxi_trips"

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS null_count, """
    f"""count(DISTINCT "{c}") AS distinct_count, count(*) AS row_count FROM taxi_trips"""
    for c in TRIP_COLUMNS
)


PROFILE_TABLE_SQL = """
WITH expected(name) AS (VALUES ('passenger_count'), ('trip_distance'), ('fare_amount'), ('total_revenue')),
cols AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'taxi_trips'),
n AS (SELECT count(*) AS row_count FROM taxi_trips)
SELECT column_name AS "column",
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS dtype,
       true AS present, column_name IN (SELECT name FROM expected) AS expected, n.row_count
FROM cols, n
UNION ALL
SELECT name, CAST(NULL AS VARCHAR), false, true, n.row_count
FROM expected, n WHERE name NOT IN (SELECT column_name FROM cols)
"""


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and mean number of trips under way at once in each hour, for fleet sizing."""
    return flows.trips_under_way(_trips(spark, tables_dir))


# The peak is looked for at the start of each hour and at every pickup in it.
TRIPS_UNDER_WAY_SQL = """
WITH driven AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
    FROM (SELECT DISTINCT * FROM taxi_trips) WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), hours AS (
    SELECT h, sum(epoch(least(d, h + INTERVAL 1 HOUR)) - epoch(greatest(p, h))) / 3600 AS avg_trips
    FROM (SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM driven)
    GROUP BY h
), changes AS (
    SELECT t, sum(x) AS x FROM (
        SELECT p AS t, 1 AS x FROM driven UNION ALL SELECT d, -1 FROM driven UNION ALL SELECT h, 0 FROM hours
    ) GROUP BY t
), levels AS (SELECT t, sum(x) OVER (ORDER BY t) AS level FROM changes)
SELECT h AS hour_start, CAST(max(level) AS BIGINT) AS peak_trips, any_value(avg_trips) AS avg_trips
FROM hours JOIN levels ON date_trunc('hour', t) = h GROUP BY h
"""


def zone_taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis leaving and arriving per zone and hour, and the surplus built up since midnight."""
    return flows.zone_taxi_balance(_trips(spark, tables_dir))


ZONE_TAXI_BALANCE_SQL = """
WITH ends AS (
    SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS l, 0 AS c FROM taxi_trips
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM taxi_trips
), hours AS (
    SELECT LocationID, hour_start, CAST(sum(l) AS BIGINT) AS departures, CAST(sum(c) AS BIGINT) AS arrivals
    FROM ends WHERE hour_start IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY LocationID, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS surplus
FROM hours
"""
