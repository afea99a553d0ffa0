"""Summaries and reports over trip records.

Every summary is one ``groupBy`` with built-in aggregates, which Spark runs as a map-side
partial aggregate, one shuffle of partial rows and a final aggregate. A hot key (one
passenger count holds ~40% of trips, one pickup zone ~10%) costs nothing extra because each
task ships one partial row per key. Lookups against the zone table are joined after
aggregation where the result allows it, and broadcast only after a size check.

Counts include rows whose measures are NULL; means and sums skip NULLs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import distance_band, fare_band
from tallyframe.functions.time import date_key, duration_minutes, hour_of_day, month_key, wall_clock
from tallyframe.operators.columns import require_columns, with_time_parts
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.quantiles import exact_quantiles
from tallyframe.session import cut_lineage

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
# The half-open pickup span the trip feed is expected to cover.
SPAN_START = dt.datetime(2026, 1, 1)
SPAN_END = dt.datetime(2026, 7, 1)
# Service zones that count as airports.
AIRPORT_SERVICE_ZONES = ("Airports", "Outer Airport")


def _num(name: str) -> Column:
    """A measure read as a double; numeric text is accepted, bad text becomes NULL."""
    return F.col(name).try_cast("double")


def _rows() -> Column:
    return F.count(F.lit(1))


def trip_summary(trips: DataFrame) -> DataFrame:
    """Mean distance, mean fare and trips per passenger count and distance band."""
    require_columns(trips, ["passenger_count", "trip_distance", "fare_amount"])
    return trips.groupBy(
        F.col("passenger_count"), distance_band("trip_distance").alias("trip_category")
    ).agg(
        F.avg(_num("trip_distance")).alias("avg_trip_distance"),
        F.avg(_num("fare_amount")).alias("avg_fare_amount"),
        _rows().alias("count"),
    )


def fare_summary(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per fare band."""
    require_columns(trips, ["fare_amount"])
    return trips.groupBy(fare_band("fare_amount").alias("fare_category")).agg(
        _rows().alias("count"), F.avg(_num("fare_amount")).alias("avg_fare")
    )


def hourly_summary(trips: DataFrame) -> DataFrame | None:
    """Trips, mean fare and mean distance per pickup date and hour, or None without time keys.

    Empty hours have no row; NULL or unparsable pickups form one NULL group. A table that
    already carries ``trip_date`` and ``trip_hour`` is summarised even without a pickup column.
    """
    if not {"trip_date", "trip_hour"} <= set(trips.columns):
        trips = with_time_parts(trips)
    if not {"trip_date", "trip_hour"} <= set(trips.columns):
        return None
    require_columns(trips, ["trip_distance", "fare_amount"])
    return trips.groupBy("trip_date", "trip_hour").agg(
        _rows().alias("trips"),
        F.avg(_num("fare_amount")).alias("avg_fare"),
        F.avg(_num("trip_distance")).alias("avg_trip_distance"),
    )


def trip_chart_data(trips: DataFrame) -> DataFrame:
    """Per distance band: mean fare, mean distance and total fare, all from the trip rows."""
    require_columns(trips, ["trip_distance", "fare_amount"])
    return trips.groupBy(distance_band("trip_distance").alias("trip_category")).agg(
        F.avg(_num("fare_amount")).alias("avg_fare_amount"),
        F.avg(_num("trip_distance")).alias("avg_trip_distance"),
        F.sum(_num("fare_amount")).alias("total_revenue"),
    )


def avg_fare_by_category(trips: DataFrame) -> DataFrame:
    """Chart data: mean fare per distance band."""
    return trip_chart_data(trips).select("trip_category", "avg_fare_amount")


def avg_distance_by_category(trips: DataFrame) -> DataFrame:
    """Chart data: mean distance per distance band."""
    return trip_chart_data(trips).select("trip_category", "avg_trip_distance")


def revenue_by_category(trips: DataFrame, amount: str = "fare_amount") -> DataFrame:
    """Chart data: sum of ``amount`` per distance band, refunds counted negative."""
    require_columns(trips, ["trip_distance", amount])
    return trips.groupBy(distance_band("trip_distance").alias("trip_category")).agg(
        F.sum(_num(amount)).alias("total_revenue")
    )


def trip_summary_rollup(trips: DataFrame) -> DataFrame:
    """The trip summary plus per-passenger-count subtotals and a grand total.

    The trips are aggregated once to (passenger count, band) with sums and non-NULL counts;
    the rollup then runs over that small table, so no trip row is expanded three times.
    ``level`` is 2 for full keys, 1 for a passenger-count subtotal and 0 for the total.
    """
    require_columns(trips, ["passenger_count", "trip_distance", "fare_amount"])
    base = trips.groupBy(
        F.col("passenger_count"), distance_band("trip_distance").alias("trip_category")
    ).agg(
        F.sum(_num("trip_distance")).alias("sum_d"),
        F.count(_num("trip_distance")).alias("n_d"),
        F.sum(_num("fare_amount")).alias("sum_f"),
        F.count(_num("fare_amount")).alias("n_f"),
        _rows().alias("rows"),
    )
    rolled = base.rollup("passenger_count", "trip_category").agg(
        F.grouping_id().alias("gid"),
        (F.sum("sum_d") / F.sum("n_d")).alias("avg_trip_distance"),
        (F.sum("sum_f") / F.sum("n_f")).alias("avg_fare_amount"),
        F.sum("rows").alias("count"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(
        level.alias("level"),
        "passenger_count",
        "trip_category",
        "avg_trip_distance",
        "avg_fare_amount",
        F.col("count").cast("long").alias("count"),
    )


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, passengers, fare and total revenue, mean distance."""
    return trips.groupBy(month_key(PICKUP).alias("month")).agg(
        _rows().alias("trips"),
        F.sum(_num("passenger_count")).alias("passengers"),
        F.sum(_num("fare_amount")).alias("fare_total"),
        F.sum(_num("total_amount")).alias("revenue_total"),
        F.avg(_num("trip_distance")).alias("avg_trip_distance"),
    )


def zone_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup zone, date and hour, named from the zone lookup."""
    agg = trips.groupBy(
        "PULocationID", date_key(PICKUP).alias("trip_date"), hour_of_day(PICKUP).alias("trip_hour")
    ).agg(_rows().alias("trips"), F.avg(_num("fare_amount")).alias("avg_fare"))
    named = lookup_join(agg, zones, "PULocationID", "LocationID", {"Borough": "borough", "Zone": "zone"})
    return named.select("PULocationID", "trip_date", "trip_hour", "borough", "zone", "trips", "avg_fare")


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, total revenue, fare total and mean tip share per pickup borough and payment type.

    Trips are first reduced to (pickup zone, payment type) partial sums; the zone lookup is
    joined to that small table and the sums are regrouped by borough.
    """
    fare = _num("fare_amount")
    share = F.when(fare > 0, _num("tip_amount") / fare)
    per_zone = trips.groupBy("PULocationID", "payment_type").agg(
        _rows().alias("trips"),
        F.sum(_num("total_amount")).alias("revenue_total"),
        F.sum(fare).alias("fare_total"),
        F.sum(share).alias("share_sum"),
        F.count(share).alias("share_n"),
    )
    named = lookup_join(per_zone, zones, "PULocationID", "LocationID", {"Borough": "borough"})
    return named.groupBy("borough", "payment_type").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("revenue_total").alias("revenue_total"),
        F.sum("fare_total").alias("fare_total"),
        (F.sum("share_sum") / F.sum("share_n")).alias("avg_tip_share"),
    )


def payment_tip_summary(trips: DataFrame) -> DataFrame:
    """Per payment type: trips, share of all trips, tip total and mean tip on positive fares.

    The table's row count is a scalar (a column-free count, which Parquet answers from file
    footers), so the share needs no window over all groups.
    """
    fare = _num("fare_amount")
    total = trips.count()
    agg = trips.groupBy("payment_type").agg(
        _rows().alias("trips"),
        F.sum(_num("tip_amount")).alias("tip_total"),
        F.avg(F.when(fare > 0, _num("tip_amount"))).alias("avg_tip_on_paid"),
    )
    return agg.select(
        "payment_type", "trips", (F.col("trips") / F.lit(float(total))).alias("trip_share"), "tip_total", "avg_tip_on_paid"
    )


def airport_daily_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup day: trips, trips from airport service zones and their share."""
    airports = zones.select(
        "LocationID", F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES).alias("is_airport")
    )
    flagged = lookup_join(
        trips.where(F.col(PICKUP).isNotNull()).select(PICKUP, "PULocationID"),
        airports,
        "PULocationID",
        "LocationID",
        {"is_airport": "is_airport"},
    )
    daily = flagged.groupBy(F.col(PICKUP).cast("date").alias("trip_date")).agg(
        _rows().alias("trips"), F.count(F.when(F.col("is_airport"), F.lit(1))).alias("airport_trips")
    )
    return daily.withColumn("airport_share", F.col("airport_trips") / F.col("trips"))


def vendor_monthly_share(trips: DataFrame) -> DataFrame:
    """Each vendor's trips, share of the month's trips and store-and-forward trips."""
    agg = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(month_key(PICKUP).alias("month"), "VendorID")
        .agg(_rows().alias("trips"), F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("store_forward_trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return agg.select(
        "month", "VendorID", "trips", (F.col("trips") / month_total).alias("trip_share"), "store_forward_trips"
    )


def daily_trip_trend(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips and fare per pickup day with a trailing ``days``-day mean of trips.

    Each daily row is sent forward to the ``days`` dates it contributes to and summed there,
    an equi-aggregation instead of a window over the whole calendar, so no single task sees
    every day. Dates without trips count as zero; the divisor is always ``days``. A date's own
    figures travel along with lag 0, so the trips are read once and nothing is joined.
    """
    daily = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.col(PICKUP).cast("date").alias("day"))
        .agg(_rows().alias("n"), F.sum(_num("fare_amount")).alias("fare"))
    )
    spread = daily.select("day", "n", "fare", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("lag"))
    own = F.col("lag") == 0
    trend = spread.groupBy(F.date_add("day", F.col("lag")).alias("trip_date")).agg(
        F.max(F.when(own, F.col("n"))).alias("trips"),
        F.max(F.when(own, F.col("fare"))).alias("fare_total"),
        (F.sum("n") / F.lit(float(days))).alias("trips_7d_avg"),
    )
    return trend.where(F.col("trips").isNotNull())


def weekly_hour_profile(trips: DataFrame, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> DataFrame:
    """Mean trips per occurrence of each weekday-hour in ``[start, end)``; all 168 pairs.

    The weekday-hour grid and the calendar of the span are generated from the span alone
    (bounded by its length), and left-joined to the 168-row aggregate of the trips.
    """
    spark = trips.sparkSession
    in_span = trips.where((F.col(PICKUP) >= wall_clock(start)) & (F.col(PICKUP) < wall_clock(end)))
    day = F.col(PICKUP).cast("date")
    agg = in_span.groupBy(
        (F.weekday(day) + 1).cast("int").alias("weekday"), hour_of_day(PICKUP).alias("hour")
    ).agg(_rows().alias("trips"), F.avg(_num("fare_amount")).alias("avg_fare"))
    calendar = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start.date()), F.date_sub(F.lit(end.date()), 1), F.expr("INTERVAL 1 DAY"))
        ).alias("d")
    )
    occurrences = calendar.groupBy((F.weekday("d") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).cast("int").alias("occurrences")
    )
    grid = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    out = grid.join(occurrences, "weekday", "left").join(agg, ["weekday", "hour"], "left")
    trips_col = F.coalesce(F.col("trips"), F.lit(0)).cast("long")
    return out.select(
        "weekday",
        "hour",
        trips_col.alias("trips"),
        F.coalesce(F.col("occurrences"), F.lit(0)).alias("occurrences"),
        (trips_col / F.col("occurrences")).alias("avg_trips"),
        "avg_fare",
    )


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) pairs with trips, mean fare and names.

    ``orderBy(...).limit(k)`` plans as a bounded top-k (``TakeOrderedAndProject``); only the
    ``k`` winners meet the zone lookup.
    """
    routes = trips.groupBy("PULocationID", "DOLocationID").agg(
        _rows().alias("trips"), F.avg(_num("fare_amount")).alias("avg_fare")
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc_nulls_first(), F.col("DOLocationID").asc_nulls_first()]
    top = routes.orderBy(*order).limit(k)
    # Positions are numbered over the k rows the limit keeps, never over the whole table.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    named = lookup_join(ranked, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"})
    named = lookup_join(named, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"})
    return named.select("rank", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "avg_fare")


def zone_monthly_rank(trips: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zones by fare revenue in each month, with rank and share of the month.

    The filter on ``row_number`` lets Spark insert a partial per-month limit before the
    window's shuffle, so each month's ranking reads at most ``k`` rows per task.
    """
    agg = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(month_key(PICKUP).alias("month"), "PULocationID")
        .agg(F.sum(_num("fare_amount")).alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    with_share = agg.withColumn(
        "revenue_share", F.when(month_total != 0, F.col("revenue") / month_total)
    )
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("PULocationID").asc_nulls_first())
    ranked = with_share.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "PULocationID", "revenue", "revenue_share")


def duration_by_category(trips: DataFrame) -> DataFrame:
    """Per distance band: timed trips, mean and exact median duration in minutes."""
    timed = trips.select(
        distance_band("trip_distance").alias("trip_category"),
        duration_minutes(PICKUP, DROPOFF).alias("duration_minutes"),
    )
    q = exact_quantiles(
        timed, ["trip_category"], "duration_minutes", [0.5], ["median_minutes"], count_name="timed_trips", mean_name="avg_minutes"
    )
    return q.select("trip_category", "timed_trips", "avg_minutes", "median_minutes")


def fare_percentiles_by_category(trips: DataFrame) -> DataFrame:
    """Exact fare quartiles per distance band, interpolated between neighbours."""
    banded = trips.select(distance_band("trip_distance").alias("trip_category"), _num("fare_amount").alias("fare_amount"))
    q = exact_quantiles(banded, ["trip_category"], "fare_amount", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], count_name="fares")
    return q.select("trip_category", "fares", "p25", "p50", "p75")


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile fare per band from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (relative rank error
    ``1 / accuracy``), merged across tasks, so memory does not grow with the band.
    """
    fare = _num("fare_amount")
    agg = trips.groupBy(distance_band("trip_distance").alias("trip_category")).agg(
        F.count(fare).alias("fares"), F.percentile_approx(fare, [0.5, 0.9], accuracy).alias("q")
    )
    return agg.select("trip_category", "fares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def busy_zones(trips: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``threshold`` of all trips, with their trip counts.

    Counting per zone is one partial aggregate (one row per zone per task), so exact counts
    cost no more than a frequency sketch would; the total is a column-free count, which
    Parquet answers from file footers.
    """
    total = trips.count()
    per_zone = trips.groupBy("PULocationID").agg(_rows().alias("approx_trips"))
    return per_zone.where(F.col("approx_trips") >= F.lit(threshold * total))


# Whole trip rows that a task groups at a time; that takes some hundred bytes a row.
GROUPED_ROWS = 500_000


def equal_rows_together(trips: DataFrame) -> DataFrame:
    """The same rows, dealt out so that equal ones meet in a task.

    Hardly any trip repeats, so grouping whole rows before a shuffle keeps nearly all of a scan
    task's rows in memory and saves no traffic. Dealt out first, a task groups about
    ``GROUPED_ROWS``, however large the table is, and its groups need no further shuffle.
    Fractional columns don't take part, as Spark groups them by normalised values.
    """
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // GROUPED_ROWS))
    keys = [f"`{name}`" for name, kind in trips.dtypes if kind not in ("double", "float")]
    return trips.repartition(tasks, *keys) if keys else trips


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL."""
    return equal_rows_together(trips).dropDuplicates()


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def quality_checks(start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> list[tuple[str, Column]]:
    """Named plausibility checks, each a boolean Column that is true when a row fails."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return [
        ("null_pickup", pickup.isNull()),
        ("pickup_outside_span", pickup.isNotNull() & ((pickup < wall_clock(start)) | (pickup >= wall_clock(end)))),
        ("dropoff_before_pickup", pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup)),
        ("negative_fare", _num("fare_amount") < 0),
        ("zero_distance", _num("trip_distance") == 0),
        ("null_passenger_count", F.col("passenger_count").isNull()),
    ]


def trip_quality_report(trips: DataFrame, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> DataFrame:
    """Rows failing each plausibility check, and repeated rows, with their share of all rows.

    One shuffle does everything: rows are grouped on all columns (which finds repeats), and
    since every check depends on the row's own values it is evaluated once per distinct row
    and weighted by that row's multiplicity.
    """
    checks = quality_checks(start, end)
    distinct_rows = equal_rows_together(trips).groupBy(*trips.columns).agg(_rows().alias("__copies"))
    copies = F.col("__copies")
    sums = [F.sum(F.when(cond, copies).otherwise(F.lit(0))).alias(name) for name, cond in checks]
    sums.append(F.sum(copies - 1).alias("repeated_row"))
    sums.append(F.sum(copies).alias("__total"))
    totals = distinct_rows.agg(*sums)
    names = [name for name, _ in checks] + ["repeated_row"]
    stacked = totals.select(
        F.col("__total"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in names])).alias("c"),
    )
    return stacked.select(
        F.col("c.check").alias("check"),
        F.coalesce(F.col("c.rows"), F.lit(0)).cast("long").alias("rows"),
        (F.col("c.rows") / F.col("__total")).alias("share"),
    )


def quarantine_reason(start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> Column:
    """First failed check, in order, or NULL for a row that passes them all."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    ordered = [
        ("null_pickup", pickup.isNull()),
        ("pickup_outside_span", (pickup < wall_clock(start)) | (pickup >= wall_clock(end))),
        ("dropoff_before_pickup", dropoff.isNotNull() & (dropoff < pickup)),
        ("negative_fare", _num("fare_amount") < 0),
        ("null_fare", F.col("fare_amount").isNull()),
    ]
    expr = None
    for name, cond in ordered:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def flag_trips(trips: DataFrame, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> DataFrame:
    """Every trip with ``reason`` (first failed check) and ``accepted`` (no check failed)."""
    reason = quarantine_reason(start, end)
    return trips.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# Implied speed, in miles per hour, above which a timed trip is implausible for a city taxi.
MAX_PLAUSIBLE_MPH = 80.0


def trip_speed_outliers(trips: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Per pickup month and vendor: timed trips, mean implied speed and implausibly fast trips.

    A trip is timed when its duration is positive and its distance is not NULL; its speed is
    distance over duration. Trips above ``max_mph`` point at meter or clock faults, so the
    share of them per vendor and month is a quick check of a vendor's feed.
    """
    minutes = duration_minutes(PICKUP, DROPOFF)
    distance = _num("trip_distance")
    timed = (minutes > 0) & distance.isNotNull()
    speed = F.when(timed, distance / (minutes / F.lit(60.0)))
    agg = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(month_key(PICKUP).alias("month"), "VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(speed).alias("timed_trips"),
            F.avg(speed).alias("avg_mph"),
            F.count(F.when(speed > F.lit(max_mph), 1)).alias("fast_trips"),
        )
    )
    return agg.withColumn("fast_share", F.when(F.col("timed_trips") > 0, F.col("fast_trips") / F.col("timed_trips")))


def summaries_in_one_pass(trips: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The trip, fare and (when time keys exist) hourly summaries from a single scan.

    One ``GROUPING SETS`` aggregate computes all three: every row is expanded once per set
    inside the scan task, partial aggregates are shuffled once, and the small combined result
    is checkpointed and split by grouping set. The source is read once instead of once per
    summary. Keys are ``agg_by_trip``, ``agg_by_fare`` and ``agg_by_time``. With ``by`` each
    summary is made per value of those columns, which come first.
    """
    require_columns(trips, ["passenger_count", "trip_distance", "fare_amount"])
    if not {"trip_date", "trip_hour"} <= set(trips.columns):
        trips = with_time_parts(trips)
    timed = {"trip_date", "trip_hour"} <= set(trips.columns)
    keyed = trips.select(
        *by,
        "passenger_count",
        distance_band("trip_distance").alias("trip_category"),
        fare_band("fare_amount").alias("fare_category"),
        *(["trip_date", "trip_hour"] if timed else []),
        _num("trip_distance").alias("__d"),
        _num("fare_amount").alias("__f"),
    )
    sets = [["passenger_count", "trip_category"], ["fare_category"]] + ([["trip_date", "trip_hour"]] if timed else [])
    keys = [*by, *(c for s in sets for c in s)]
    sets = [[*by, *s] for s in sets]
    combined = keyed.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.avg("__d").alias("__avg_d"),
        F.avg("__f").alias("__avg_f"),
        *[F.grouping(c).alias(f"__g_{c}") for c in ["passenger_count", "fare_category"] + (["trip_date"] if timed else [])],
    )
    combined = cut_lineage(combined)
    by_trip = combined.where(F.col("__g_passenger_count") == 0).select(
        *by, "passenger_count", "trip_category", F.col("__avg_d").alias("avg_trip_distance"),
        F.col("__avg_f").alias("avg_fare_amount"), F.col("__rows").alias("count"),
    )
    by_fare = combined.where(F.col("__g_fare_category") == 0).select(
        *by, "fare_category", F.col("__rows").alias("count"), F.col("__avg_f").alias("avg_fare")
    )
    out = {"agg_by_trip": by_trip, "agg_by_fare": by_fare}
    if timed:
        out["agg_by_time"] = combined.where(F.col("__g_trip_date") == 0).select(
            *by, "trip_date", "trip_hour", F.col("__rows").alias("trips"),
            F.col("__avg_f").alias("avg_fare"), F.col("__avg_d").alias("avg_trip_distance"),
        )
    return out
