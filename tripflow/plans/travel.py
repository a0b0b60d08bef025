"""How fast trips go and what a mile costs: unusual trips, and travel times between zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import seconds_between
from tripflow.operators.conform import conform_trips
from tripflow.operators.joins import lookup_join, zone_names
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.writers import Warehouse
from tripflow.plans.staging import STAGED_FHV_SQL, STAGED_TRIPS_WIDE_SQL, build_staged_trips, stage_fhv
from tripflow.sources.tables import read_table, trip_tables

OUTLIER_COLUMNS = ("taxi_type", "pickup_month", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id",
                   "do_location_id", "trip_distance", "fare_amount", "speed_mph", "fare_per_mile", "speed_outside", "fare_outside")
MEASURES = {"speed_mph": "speed_outside", "fare_per_mile": "fare_outside"}


def with_speed_and_rate(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month``, ``speed_mph`` and ``fare_per_mile``; a measure is NULL where a trip's figures make no sense."""
    hours = seconds_between("pickup_datetime", "dropoff_datetime") / 3600
    far = F.col("trip_distance") > 0
    return trips.withColumns({
        "pickup_month": F.trunc("pickup_datetime", "month"),
        "speed_mph": F.when(far & (hours > 0), F.col("trip_distance") / hours),
        "fare_per_mile": F.when(far & (F.col("fare_amount") > 0), F.col("fare_amount") / F.col("trip_distance"))})


def usual_bounds(trips: DataFrame) -> DataFrame:
    """For each taxi type and month, the lowest and highest usual value of each measure.

    As the measures are ratios, so are the bounds: three times the ratio of the quartiles beyond either of them.
    """
    groups = ["taxi_type", "pickup_month"]
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))
    quartiles = exact_quantiles(trips.select(*groups, F.inline(pairs)), [*groups, "measure"], "value", [0.25, 0.75])
    columns = []
    for measure in MEASURES:
        low, high = (F.max(F.when((F.col("measure") == measure) & (F.col("share") == share), F.col("quantile"))) for share in (0.25, 0.75))
        columns += [(low * F.pow(low / high, 3)).alias(f"{measure}_low"), (high * F.pow(high / low, 3)).alias(f"{measure}_high")]
    return quartiles.groupBy(*groups).agg(*columns)


def trip_speed_outliers(staged: DataFrame) -> DataFrame:
    """Trips whose speed or fare per mile lies outside the usual bounds of their taxi type and month.

    A value within a billionth of a bound is not outside, nor is a missing one.
    """
    trips = with_speed_and_rate(staged)
    joined = trips.join(usual_bounds(trips), ["taxi_type", "pickup_month"])
    for measure, flag in MEASURES.items():
        value = F.col(measure)
        outside = (value < F.col(f"{measure}_low") * (1 - 1e-9)) | (value > F.col(f"{measure}_high") * (1 + 1e-9))
        joined = joined.withColumn(flag, F.coalesce(outside, F.lit(False)))
    return joined.where("speed_outside OR fare_outside").select(*OUTLIER_COLUMNS)


def trip_speed_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual trips among the staged ones."""
    wh = Warehouse.for_run(spark, "outliers")
    staged = build_staged_trips(wh, conform_trips(trip_tables(spark, data_dir)), read_table(spark, data_dir, "payment_types"))
    return trip_speed_outliers(staged)


def fhv_zone_travel_times(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile of the travel time between two zones in each month, interpolated between neighbours.

    Trips that are alike in every column count once. Travel times are counted by value before they move, so a busy pair of
    zones costs no more than its different times.
    """
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    trips = (staged.where("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND dropoff_datetime > pickup_datetime")
             .distinct())
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    times = trips.groupBy(month, "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9))).alias("times"))
    named = lookup_join(times, zone_names(zones, "_pickup", "pickup_zone"), "pickup_location_id", "_pickup")
    named = lookup_join(named, zone_names(zones, "_dropoff", "dropoff_zone"), "dropoff_location_id", "_dropoff")
    return named.select("pickup_month", "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "trips",
                        F.col("times")[0].alias("median_seconds"), F.col("times")[1].alias("p90_seconds"))


def fhv_zone_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times of the landed for-hire trips."""
    return fhv_zone_travel_times(stage_fhv(read_table(spark, data_dir, "fhv_trips")), read_table(spark, data_dir, "taxi_zones"))


def fhv_peak_fleet(staged: DataFrame) -> DataFrame:
    """The most trips that each base had under way at once on each day with a pickup, and when it first had as many.

    A trip ends just before its dropoff. Case and white space around a base's number do not matter, and rows alike in every column
    count once. Starts and ends are counted by moment before they are put in order, and trips from earlier days come in as one number, so a
    busy base costs no more than the moments of a day.
    """
    base = F.upper(F.regexp_replace("dispatching_base_num", r"^\s+|\s+$", "")).alias("base")
    trips = staged.where("dropoff_datetime > pickup_datetime").select(base, *staged.drop("dispatching_base_num").columns).distinct()

    def moment(day: Column, at: str, started: int, change: int) -> Column:
        return F.struct(day.alias("trip_date"), F.col(at).alias("at"), F.lit(started).alias("started"), F.lit(change).alias("change"))

    # A trip that ends at midnight is over when the next day begins.
    last_day = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL '0.000001' SECOND"))
    ends = F.array(moment(F.to_date("pickup_datetime"), "pickup_datetime", 1, 1), moment(last_day, "dropoff_datetime", 0, -1))
    moments = (trips.select("base", F.inline(ends)).groupBy("base", "trip_date", "at")
               .agg(F.sum("started").alias("started"), F.sum("change").alias("change")))
    days = moments.groupBy("base", "trip_date").agg(F.sum("started").alias("trips"), F.sum("change").alias("change"))
    earlier = F.sum("change").over(Window.partitionBy("base").orderBy("trip_date")) - F.col("change")
    so_far = F.sum("change").over(Window.partitionBy("base", "trip_date").orderBy("at"))
    first_most = F.min(F.struct((-F.col("so_far")).alias("fewer"), F.col("at").alias("at"))).alias("most")
    peaks = moments.withColumn("so_far", so_far).groupBy("base", "trip_date").agg(first_most)
    added = -F.col("most.fewer")
    return (days.withColumn("earlier", earlier).where("trips > 0").join(peaks, ["base", "trip_date"])
            .select("base", "trip_date", "trips", (F.col("earlier") + F.greatest(added, F.lit(0))).alias("peak_trips"),
                    F.when(added > 0, F.col("most.at")).otherwise(F.col("trip_date").cast("timestamp_ntz")).alias("peak_at")))


def fhv_peak_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest moments of the bases in the landed for-hire trips."""
    return fhv_peak_fleet(stage_fhv(read_table(spark, data_dir, "fhv_trips")))


# --- DuckDB SQL stating the same results ----------------------------------------------


def _quartile_sql(measure: str, share: float) -> str:
    ranked = f"row_number() OVER (PARTITION BY taxi_type, pickup_month ORDER BY {measure})"
    size = f"COUNT({measure}) OVER (PARTITION BY taxi_type, pickup_month)"
    return f"""(SELECT taxi_type, pickup_month, MIN({measure}) AS q FROM (
      SELECT taxi_type, pickup_month, {measure}, {ranked} AS place, {size} AS n FROM trips WHERE {measure} IS NOT NULL)
      WHERE place >= {share} * n GROUP BY ALL)"""


TRIP_SPEED_OUTLIERS_SQL = f"""
WITH trips AS (
  SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
         CASE WHEN trip_distance > 0 AND dropoff_datetime > pickup_datetime
              THEN trip_distance / (epoch_us(dropoff_datetime - pickup_datetime) / 3.6e9) END AS speed_mph,
         CASE WHEN trip_distance > 0 AND fare_amount > 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM ({STAGED_TRIPS_WIDE_SQL})),
judged AS (
  SELECT t.*, coalesce(speed_mph < s1.q * pow(s1.q / s3.q, 3) * (1 - 1e-9) OR speed_mph > s3.q * pow(s3.q / s1.q, 3) * (1 + 1e-9), false)
           AS speed_outside,
         coalesce(fare_per_mile < f1.q * pow(f1.q / f3.q, 3) * (1 - 1e-9)
                  OR fare_per_mile > f3.q * pow(f3.q / f1.q, 3) * (1 + 1e-9), false) AS fare_outside
  FROM trips t LEFT JOIN {_quartile_sql('speed_mph', 0.25)} s1 USING (taxi_type, pickup_month)
  LEFT JOIN {_quartile_sql('speed_mph', 0.75)} s3 USING (taxi_type, pickup_month)
  LEFT JOIN {_quartile_sql('fare_per_mile', 0.25)} f1 USING (taxi_type, pickup_month)
  LEFT JOIN {_quartile_sql('fare_per_mile', 0.75)} f3 USING (taxi_type, pickup_month))
SELECT {', '.join(OUTLIER_COLUMNS)} FROM judged WHERE speed_outside OR fare_outside
"""

FHV_ZONE_TRAVEL_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, pickup_location_id, dropoff_location_id,
       any_value(p.Zone) AS pickup_zone, any_value(d.Zone) AS dropoff_zone, COUNT(*) AS trips,
       quantile_cont(epoch_us(dropoff_datetime - pickup_datetime) / 1e6, 0.5) AS median_seconds,
       quantile_cont(epoch_us(dropoff_datetime - pickup_datetime) / 1e6, 0.9) AS p90_seconds
FROM (SELECT DISTINCT * FROM ({STAGED_FHV_SQL})) t
LEFT JOIN taxi_zones p ON pickup_location_id = p.LocationID LEFT JOIN taxi_zones d ON dropoff_location_id = d.LocationID
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND dropoff_datetime > pickup_datetime
GROUP BY ALL
"""

# Counts the trips under way at each pickup and each midnight.
FHV_PEAK_FLEET_SQL = rf"""
WITH trips AS (
  SELECT DISTINCT * REPLACE (upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS dispatching_base_num)
  FROM ({STAGED_FHV_SQL}) WHERE dropoff_datetime > pickup_datetime),
numbered AS (SELECT row_number() OVER () AS id, dispatching_base_num AS base, pickup_datetime AS a, dropoff_datetime AS b FROM trips),
days AS (SELECT base, CAST(a AS DATE) AS trip_date, COUNT(*) AS trips FROM numbered GROUP BY ALL),
moments AS (SELECT DISTINCT base, CAST(a AS DATE) AS trip_date, a AS moment FROM numbered
            UNION SELECT base, trip_date, CAST(trip_date AS TIMESTAMP) FROM days),
counted AS (SELECT m.base, m.trip_date, m.moment, COUNT(n.id) AS n FROM moments m
            LEFT JOIN numbered n ON n.base = m.base AND n.a <= m.moment AND n.b > m.moment GROUP BY ALL)
SELECT base, trip_date, trips, n AS peak_trips, moment AS peak_at FROM counted JOIN days USING (base, trip_date)
QUALIFY row_number() OVER (PARTITION BY base, trip_date ORDER BY n DESC, moment) = 1
"""
