"""Reports over staged trips and the monthly zone revenue mart.

Every report is one grouped aggregation: partial aggregates are combined on
the map side, so the shuffle carries at most one row per group and task. The
daily reports are kept by time-window replacement like the staged tables;
they are small (days x services x payment names), so they are stored
unpartitioned and a window rerun rewrites the report in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import exact_mean, exact_sum
from tripflow.functions.time import TimeLike, in_window
from tripflow.operators import checks as C
from tripflow.operators.conform import conform_trips, narrow_trips
from tripflow.operators.dedup import keep_first
from tripflow.operators.joins import lookup_join, zone_names
from tripflow.operators.writers import (Warehouse, ensure_table, replace_table,
                                        replace_time_window)
from tripflow.plans.staging import (CONFORMED_TRIPS_SQL, LATEST_FIRST_SQL, STAGED_TRIPS_NARROW_SQL,
                                    STAGED_TRIPS_WIDE_SQL, VALID_TRIP_SQL, WIDE_KEY, WINDOW_END, WINDOW_START,
                                    build_staged_trips, latest_first, stage_trips_narrow, stage_trips_wide,
                                    valid_trips)
from tripflow.schemas import CANONICAL_TRIP, DAILY_FARE_REPORT, struct
from tripflow.sources.tables import read_table, trip_tables

DAILY_DISTANCE_REPORT = struct(
    "trip_date date, taxi_type string, payment_type_name string, trip_count bigint, "
    "total_passengers bigint, total_distance double, avg_trip_distance double"
)
MONTHLY_ZONE_REVENUE = struct(
    "pickup_zone string, revenue_month date, service_type string, "
    "revenue_monthly_total_amount double, total_monthly_trips bigint"
)


def daily_fare_report(staged: DataFrame, start: TimeLike = WINDOW_START,
                      end: TimeLike = WINDOW_END) -> DataFrame:
    """Trips, fare sum and mean fare per pickup day, service and payment name."""
    inside = staged.where(in_window(F.col("pickup_datetime"), start, end))
    return (inside.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                           F.col("payment_type_name").alias("payment_type"))
                  .agg(F.count(F.lit(1)).alias("trip_count"),
                       F.sum("fare_amount").alias("total_fare"),
                       F.avg("fare_amount").alias("avg_fare")))


def daily_distance_report(staged_narrow: DataFrame, payment_lookup: DataFrame,
                          start: TimeLike = WINDOW_START,
                          end: TimeLike = WINDOW_END) -> DataFrame:
    """Trips, passengers and rounded distances per day, service and payment name."""
    inside = staged_narrow.where(in_window(F.col("pickup_datetime"), start, end))
    lookup = payment_lookup.select(F.col("payment_type_id").cast("bigint").alias("_pid"),
                                   "payment_type_name")
    named = lookup_join(inside, lookup, "payment_type_id", "_pid")
    return (named.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                          "payment_type_name")
                 .agg(F.count(F.lit(1)).alias("trip_count"),
                      F.sum("passenger_count").alias("total_passengers"),
                      exact_sum(F.col("trip_distance")).alias("total_distance"),
                      exact_mean(F.col("trip_distance")).alias("avg_trip_distance")))


def trips_unioned(raw: DataFrame) -> DataFrame:
    """The trip fact: canonical trips with a capitalised ``service_type``."""
    cols = [f.name for f in CANONICAL_TRIP.fields if f.name not in ("taxi_type", "extracted_at")]
    return raw.select(*cols, F.initcap("taxi_type").alias("service_type"))


def monthly_zone_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue and trips per pickup zone name, pickup month and service."""
    named = lookup_join(fact, zone_names(zones, "_zone_id", "pickup_zone"),
                        "pu_location_id", "_zone_id")
    return (named.groupBy("pickup_zone",
                          F.trunc("pickup_datetime", "month").alias("revenue_month"),
                          "service_type")
                 .agg(F.sum("total_amount").alias("revenue_monthly_total_amount"),
                      F.count(F.lit(1)).alias("total_monthly_trips")))


def quarterly_revenue_growth(staged: DataFrame) -> DataFrame:
    """Trips and revenue of each taxi type and quarter, with the growth in percent over the same quarter a year earlier."""
    quarters = staged.groupBy("taxi_type", F.trunc("pickup_datetime", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    earlier = quarters.select("taxi_type", F.add_months("quarter_start", 12).alias("quarter_start"), F.col("revenue").alias("prior_revenue"))
    prior = F.col("prior_revenue")
    growth = F.when(prior != 0, 100 * (F.col("revenue") - prior) / prior)
    return (quarters.join(earlier, ["taxi_type", "quarter_start"], "left")
            .select("taxi_type", "quarter_start", "trips", "revenue", "prior_revenue", growth.alias("growth_pct")))


def fare_report_history(raw: DataFrame, payment_lookup: DataFrame, start: TimeLike = WINDOW_START,
                        end: TimeLike = WINDOW_END) -> DataFrame:
    """Every state of the daily fare report as deliveries came in, one row for each group and change.

    The report at a moment holds the rows with ``valid_from`` at or before it and ``valid_to`` after it or NULL, without those
    of no trips. A row whose group has vanished has a count and sum of 0. No past report is computed: a
    new version of a trip adds to its group and takes the version before it out of that one's group, and running sums of these
    changes are the states. Repeated rows change nothing.
    """
    versions = keep_first(valid_trips(raw, start, end).where("extracted_at IS NOT NULL"), (*WIDE_KEY, "extracted_at"), latest_first())
    state = F.struct(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type", F.col("payment_type").alias("_code"),
                     F.col("fare_amount").cast("decimal(38,9)").alias("fare"))
    steps = versions.select("extracted_at", state.alias("new"), F.lag(state).over(
        Window.partitionBy(*WIDE_KEY).orderBy("extracted_at")).alias("old"))
    effects = F.array(F.struct(F.col("new").alias("of"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("of"), F.lit(-1).alias("sign")))
    changes = (steps.select("extracted_at", F.inline(effects)).where("of IS NOT NULL").select("extracted_at", "of.*", "sign")
               .groupBy("trip_date", "taxi_type", "_code", "extracted_at")
               .agg(F.sum("sign").alias("trips"), F.sum(F.col("fare") * F.col("sign")).alias("fare")))
    lookup = payment_lookup.select(F.col("payment_type_id").cast("bigint").alias("_pid"), F.col("payment_type_name").alias("payment_type"))
    group = ["trip_date", "taxi_type", "payment_type"]
    named = (lookup_join(changes, lookup, "_code", "_pid").groupBy(*group, F.col("extracted_at").alias("valid_from"))
             .agg(F.sum("trips").alias("trips"), F.sum("fare").alias("fare")))
    in_time = Window.partitionBy(*group).orderBy("valid_from")
    return (named.withColumns({"trip_count": F.sum("trips").over(in_time), "total_fare": F.sum("fare").over(in_time).cast("double")})
            .where((F.col("trips") != 0) | (F.abs("fare") >= 0.005))
            .select(*group, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "trip_count", "total_fare"))


def fare_report_checks(report: DataFrame) -> DataFrame:
    return C.run_column_checks(report, "daily_fare_report", [C.non_negative("trip_count")])


def build_daily_fare_report(wh: Warehouse, staged: DataFrame, start: TimeLike = WINDOW_START,
                            end: TimeLike = WINDOW_END,
                            table: str = "daily_fare_report") -> DataFrame:
    """Write the fare report of one window, check it, return the report table."""
    ensure_table(wh, table, DAILY_FARE_REPORT)
    stored = replace_time_window(wh, table, daily_fare_report(staged, start, end),
                                 "trip_date", start, end)
    C.enforce(fare_report_checks(stored))
    return stored


def daily_fare_report_job(spark: SparkSession, data_dir: str, start: TimeLike = WINDOW_START,
                          end: TimeLike = WINDOW_END) -> DataFrame:
    """Stage the window, then build the daily fare report from the staged table."""
    wh = Warehouse.for_run(spark, "fare_report")
    raw = conform_trips(trip_tables(spark, data_dir))
    staged = build_staged_trips(wh, raw, read_table(spark, data_dir, "payment_types"),
                                start, end)
    return build_daily_fare_report(wh, staged, start, end)


def daily_distance_report_job(spark: SparkSession, data_dir: str,
                              start: TimeLike = WINDOW_START,
                              end: TimeLike = WINDOW_END) -> DataFrame:
    """Narrow staging of the window, then the distance report by window replacement."""
    wh = Warehouse.for_run(spark, "distance_report")
    staged = stage_trips_narrow(narrow_trips(trip_tables(spark, data_dir)), start, end)
    report = daily_distance_report(staged, read_table(spark, data_dir, "payment_types"),
                                   start, end)
    ensure_table(wh, "daily_distance_report", DAILY_DISTANCE_REPORT)
    return replace_time_window(wh, "daily_distance_report", report, "trip_date", start, end)


def conform_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green rows in the canonical trip schema."""
    return conform_trips(trip_tables(spark, data_dir))


def trips_unioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow and green trip fact with its service type."""
    return trips_unioned(conform_trips(trip_tables(spark, data_dir)))


def monthly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart as a lazy plan over the landed tables."""
    fact = trips_unioned(conform_trips(trip_tables(spark, data_dir)))
    return monthly_zone_revenue(fact, read_table(spark, data_dir, "taxi_zones"))


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly zone revenue mart."""
    wh = Warehouse.for_run(spark, "revenue_mart")
    return replace_table(wh, "monthly_zone_revenue", monthly_zone_revenue_table(spark, data_dir))


def quarterly_revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)), read_table(spark, data_dir, "payment_types"))
    return quarterly_revenue_growth(staged)


def fare_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the history of the daily fare report."""
    wh = Warehouse.for_run(spark, "report_history")
    raw = conform_trips(trip_tables(spark, data_dir))
    return replace_table(wh, "fare_report_history", fare_report_history(raw, read_table(spark, data_dir, "payment_types")))


# Quarterly revenue with its growth, as DuckDB SQL.
QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (
  SELECT taxi_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter_start, COUNT(*) AS trips, SUM(total_amount) AS revenue
  FROM ({STAGED_TRIPS_WIDE_SQL}) GROUP BY ALL)
SELECT q.*, p.revenue AS prior_revenue, 100 * (q.revenue - p.revenue) / NULLIF(p.revenue, 0) AS growth_pct
FROM q LEFT JOIN q p ON p.taxi_type = q.taxi_type AND p.quarter_start + INTERVAL 1 YEAR = q.quarter_start
"""

# Daily fare report over the full window, as DuckDB SQL.
DAILY_FARE_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       payment_type_name AS payment_type, COUNT(*) AS trip_count,
       SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare
FROM ({STAGED_TRIPS_WIDE_SQL})
GROUP BY 1, 2, 3
"""

# The fare report at the time of every delivery, and the moments at which it changed, as DuckDB SQL.
FARE_REPORT_HISTORY_SQL = f"""
WITH raw AS ({CONFORMED_TRIPS_SQL}), moments AS (SELECT DISTINCT extracted_at AS moment FROM raw),
latest AS (
  SELECT moment, raw.* FROM raw JOIN moments ON extracted_at <= moment WHERE {VALID_TRIP_SQL}
  QUALIFY row_number() OVER (PARTITION BY moment, {', '.join(WIDE_KEY)} ORDER BY {LATEST_FIRST_SQL}) = 1),
reports AS (
  SELECT moment, CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
         COUNT(*) AS trips, SUM(fare_amount) AS fare
  FROM latest LEFT JOIN payment_types ON payment_type = payment_type_id GROUP BY ALL),
states AS (
  SELECT g.*, m.moment, coalesce(trips, 0) AS trips, coalesce(fare, 0) AS fare
  FROM (SELECT DISTINCT trip_date, taxi_type, payment_type FROM reports) g CROSS JOIN moments m
  LEFT JOIN reports r ON r.moment = m.moment AND r.trip_date = g.trip_date AND r.taxi_type = g.taxi_type
    AND r.payment_type IS NOT DISTINCT FROM g.payment_type),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY trip_date, taxi_type, payment_type ORDER BY moment)
  QUALIFY trips <> lag(trips, 1, 0) OVER w OR abs(fare - lag(fare, 1, 0) OVER w) >= 0.005)
SELECT trip_date, taxi_type, payment_type, moment AS valid_from,
       lead(moment) OVER (PARTITION BY trip_date, taxi_type, payment_type ORDER BY moment) AS valid_to,
       trips AS trip_count, fare AS total_fare
FROM changed
"""

# Daily distance report over the full window, as DuckDB SQL.
DAILY_DISTANCE_REPORT_SQL = f"""
SELECT CAST(s.pickup_datetime AS DATE) AS trip_date, s.taxi_type, p.payment_type_name,
       COUNT(*) AS trip_count, CAST(SUM(s.passenger_count) AS BIGINT) AS total_passengers,
       CAST(SUM(CAST(ROUND(s.trip_distance * 100) AS HUGEINT)) AS DOUBLE) / 100
         AS total_distance,
       CAST(sign(SUM(CAST(ROUND(s.trip_distance * 100) AS HUGEINT)))
            * ((2 * abs(SUM(CAST(ROUND(s.trip_distance * 100) AS HUGEINT)))
                + COUNT(s.trip_distance)) // NULLIF(2 * COUNT(s.trip_distance), 0))
            AS DOUBLE) / 100 AS avg_trip_distance
FROM ({STAGED_TRIPS_NARROW_SQL}) s
LEFT JOIN payment_types p ON s.payment_type_id = p.payment_type_id
GROUP BY 1, 2, 3
"""

# The trip fact, as DuckDB SQL.
TRIPS_UNIONED_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee,
       CASE taxi_type WHEN 'yellow' THEN 'Yellow' ELSE 'Green' END AS service_type
FROM ({CONFORMED_TRIPS_SQL})
"""

# The monthly zone revenue mart, as DuckDB SQL.
MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT z.Zone AS pickup_zone, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS revenue_month,
       t.service_type, SUM(t.total_amount) AS revenue_monthly_total_amount,
       COUNT(*) AS total_monthly_trips
FROM ({TRIPS_UNIONED_SQL}) t LEFT JOIN taxi_zones z ON t.pu_location_id = z.LocationID
GROUP BY 1, 2, 3
"""
