"""Taxis on the road and between zones, hour by hour.

Hours are wall-clock hours as the meters record them. Every trip adds at most two small marks,
which are counted per key before anything is sorted, so that busy hours and zones stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.time import hour_start
from tallyframe.operators.trips import DROPOFF, PICKUP


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Peak and mean number of simultaneous trips in each hour that has any.

    Exact copies of a trip count once. A trip lasts from its pickup up to but without its drop-off;
    one without a pickup, or that ends no later than it began, doesn't count. Starts and ends are
    netted per moment and then summed up within each hour. Only the hours, of which a calendar has
    few, are put in one order, to carry over the trips still under way.
    """
    driven = trips.dropDuplicates().where(F.col(DROPOFF) > F.col(PICKUP))
    marks = driven.select(F.inline(F.array(
        F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change")),
    )))
    moments = marks.groupBy("moment").agg(F.sum("change").alias("change")).withColumn("hour", hour_start("moment"))
    gone = (F.minute("moment") * 60 + F.extract(F.lit("SECOND"), F.col("moment")).cast("double")) / 3600
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))
    hours = (
        moments.withColumns({"level": level, "gone": gone})
        .groupBy("hour")
        .agg(
            F.sum("change").alias("net"),
            # Until its first mark, an hour keeps the level it began with.
            F.greatest(F.max("level"), F.when(F.min("gone") > 0, 0)).alias("rise"),
            F.sum(F.col("change") * (1 - F.col("gone"))).alias("added"),
        )
    )
    order = Window.orderBy("hour")
    hours = hours.withColumns({"after": F.sum("net").over(order), "next": F.lead("hour").over(order)})
    began = F.col("after") - F.col("net")
    own = F.struct("hour", (began + F.col("rise")).alias("peak"), (began + F.col("added")).alias("mean"))
    # Hours without a mark lie between two marked ones and keep the level throughout.
    between = F.date_diff("next", "hour") * 24 + F.hour("next") - F.hour("hour") - 1
    steps = F.when((F.col("after") > 0) & (between > 0), F.sequence(F.lit(1), between)).otherwise(F.array().cast("array<int>"))
    quiet = F.transform(steps, lambda k: F.struct(
        F.timestamp_add("HOUR", k, F.col("hour")).alias("hour"), F.col("after").alias("peak"), F.col("after").cast("double").alias("mean")
    ))
    rows = hours.select(F.inline(F.concat(F.array(own), quiet))).where("peak > 0")
    return rows.select(F.col("hour").alias("hour_start"), F.col("peak").alias("peak_trips"), F.col("mean").alias("avg_trips"))


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and hour, and the surplus of taxis since midnight.

    Every row counts, repeated ones too. A trip without a pickup time only arrives. Hours in which
    nothing leaves or arrives have no row; the surplus carries over them.
    """
    ends = F.array(
        F.struct(F.col("PULocationID").alias("LocationID"), hour_start(PICKUP).alias("hour_start"), F.lit(1).alias("left"), F.lit(0).alias("came")),
        F.struct(F.col("DOLocationID").alias("LocationID"), hour_start(DROPOFF).alias("hour_start"), F.lit(0).alias("left"), F.lit(1).alias("came")),
    )
    hours = (
        trips.select(F.inline(ends))
        .where("hour_start is not null")
        .groupBy("LocationID", "hour_start")
        .agg(F.sum("left").alias("departures"), F.sum("came").alias("arrivals"))
    )
    day = Window.partitionBy("LocationID", F.col("hour_start").cast("date")).orderBy("hour_start")
    return hours.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(day))
