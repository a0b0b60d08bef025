"""Forecast taxi pickups per zone and hour from the weeks before a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import TimeLike, add_months, date_lit, to_datetime, ts_ntz
from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import Warehouse
from tripflow.plans.staging import STAGED_TRIPS_WIDE_SQL, stage_trips_wide
from tripflow.session import materialize
from tripflow.sources.tables import read_table, trip_tables

FORECAST_MONTH = "2020-12-01"
# Weeks to learn from, and the weeks of observation that the city-wide pattern is worth.
HISTORY_WEEKS, PATTERN_WEEKS = 8, 8


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone, day and hour of day."""
    return trips.groupBy("pu_location_id", F.to_date("pickup_datetime").alias("day"), F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def forecast_zone_demand(pickups: DataFrame, zones: DataFrame, month: TimeLike = FORECAST_MONTH,
                         weeks: int = HISTORY_WEEKS, pattern_weeks: float = PATTERN_WEEKS) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of a month, with last week's count as a plain forecast.

    ``pickups`` comes from ``hourly_pickups``. The forecast is the mean of the zone's same hour of the week over the last ``weeks``,
    drawn towards the zone's weekly trips spread like those of the whole city. That pattern counts like ``pattern_weeks``
    more weeks, so it decides in quiet zones, and the zone's own counts decide in busy ones. Only days before the month are learned from.
    """
    first = to_datetime(month).date()
    hours = F.sequence(ts_ntz(first), ts_ntz(add_months(first, 1)) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = (zones.select(F.col("LocationID").cast("bigint").alias("pu_location_id"), F.explode(hours).alias("hour_start"))
            .withColumns({"day": F.to_date("hour_start"), "hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")}))

    def since(days: int) -> Column:
        return F.col("day") >= date_lit(first - dt.timedelta(days=days))

    learned = pickups.where(since(7 * weeks) & (F.col("day") < date_lit(first))).withColumn("weekday", F.weekday("day"))
    own = learned.groupBy("pu_location_id", "weekday", "hour").agg(
        F.sum("trips").alias("own"), F.sum(F.when(since(7), F.col("trips"))).alias("last_week"))
    level = learned.groupBy("pu_location_id").agg(F.sum("trips").alias("level"))
    # At most one row for each hour of the week.
    city = learned.groupBy("weekday", "hour").agg(F.sum("trips").alias("city"))
    pattern = city.select("weekday", "hour", (F.col("city") / F.sum("city").over(Window.partitionBy())).alias("share"))
    actual = pickups.select("pu_location_id", "day", "hour", F.col("trips").alias("actual"))

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    expected = known("level") * known("share") / weeks
    return (grid.join(own, ["pu_location_id", "weekday", "hour"], "left").join(level, "pu_location_id", "left")
            .join(pattern, ["weekday", "hour"], "left").join(actual, ["pu_location_id", "day", "hour"], "left")
            .select("pu_location_id", "hour_start", ((known("own") + pattern_weeks * expected) / (weeks + pattern_weeks)).alias("forecast_trips"),
                    known("actual").alias("actual_trips"), known("last_week").alias("naive_trips")))


def forecast_zone_demand_job(spark: SparkSession, data_dir: str, month: TimeLike = FORECAST_MONTH) -> DataFrame:
    """Forecast a month of pickups from staged trips; only the weeks needed are read."""
    first = to_datetime(month).date()
    staged = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)), read_table(spark, data_dir, "payment_types"),
                              first - dt.timedelta(weeks=HISTORY_WEEKS), add_months(first, 1))
    wh = Warehouse.for_run(spark, "forecast")
    return forecast_zone_demand(materialize(hourly_pickups(staged), wh.scratch("pickups")), read_table(spark, data_dir, "taxi_zones"), month)


# The forecast of December 2020, as DuckDB SQL.
FORECAST_ZONE_DEMAND_SQL = f"""
WITH trips AS (SELECT pu_location_id AS zone, date_trunc('hour', pickup_datetime) AS h FROM ({STAGED_TRIPS_WIDE_SQL})),
past AS (SELECT zone, h, isodow(h) AS d, hour(h) AS o FROM trips
         WHERE h < TIMESTAMP '2020-12-01' AND h >= TIMESTAMP '2020-12-01' - INTERVAL {HISTORY_WEEKS} WEEK),
grid AS (SELECT LocationID AS zone, unnest(generate_series(TIMESTAMP '2020-12-01', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR)) AS h
         FROM taxi_zones),
own AS (SELECT zone, d, o, COUNT(*) AS n, COUNT(*) FILTER (h >= TIMESTAMP '2020-11-24') AS last_week FROM past GROUP BY ALL),
level AS (SELECT zone, COUNT(*) AS n FROM past GROUP BY ALL),
city AS (SELECT d, o, COUNT(*) / (SELECT COUNT(*) FROM past) AS share FROM past GROUP BY ALL),
actual AS (SELECT zone, h, COUNT(*) AS n FROM trips GROUP BY ALL)
SELECT g.zone AS pu_location_id, g.h AS hour_start,
       (coalesce(own.n, 0) + {PATTERN_WEEKS} * coalesce(level.n * share, 0) / {HISTORY_WEEKS}) / ({HISTORY_WEEKS} + {PATTERN_WEEKS}) AS forecast_trips,
       coalesce(actual.n, 0) AS actual_trips, coalesce(last_week, 0) AS naive_trips
FROM grid g LEFT JOIN own ON own.zone = g.zone AND own.d = isodow(g.h) AND own.o = hour(g.h)
LEFT JOIN level ON level.zone = g.zone LEFT JOIN city ON city.d = isodow(g.h) AND city.o = hour(g.h)
LEFT JOIN actual ON actual.zone = g.zone AND actual.h = g.h
"""
