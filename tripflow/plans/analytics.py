"""Analytic questions over landed, conformed and staged trips.

Each question is a filter, one grouped aggregation and, for top-k reports, a
sort with a limit (planned as a per-partition top-k followed by a merge, so
no global sort is needed). Lookups are joined by broadcast behind a size
check. Parameters that were literals in ad-hoc SQL are function arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.rowid import SEVEN_FIELDS, rendered_fields, row_id_hex
from tripflow.functions.time import TimeLike, date_lit, file_month, in_window, ts_ntz
from tripflow.operators.conform import conform_trip_layout, conform_trips
from tripflow.operators.dedup import duplicate_groups
from tripflow.operators.joins import bounded_broadcast, lookup_join, zone_names
from tripflow.operators.writers import Warehouse, replace_table
from tripflow.plans.reports import MONTHLY_ZONE_REVENUE_SQL, monthly_zone_revenue_table
from tripflow.plans.staging import (CONFORMED_TRIPS_SQL, STAGED_FHV_SQL, STAGED_TRIPS_WIDE_SQL,
                                    WINDOW_END, WINDOW_START, stage_fhv, stage_trips_wide)
from tripflow.session import new_run_dir
from tripflow.sources.files import write_named_files
from tripflow.sources.tables import read_table, trip_tables

TRIP_KEY = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
            "pu_location_id", "do_location_id")


def ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k.

    The limit runs first (a per-partition top-k, then a merge of k rows per
    partition), so numbering touches at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *df.columns)


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_trip_layout(read_table(spark, data_dir, "green_trips"), "green")


def short_trip_count(trips: DataFrame, start: TimeLike, end: TimeLike,
                     miles: float = 1.0) -> DataFrame:
    """Trips of at most ``miles`` with pickup in ``[start, end)``."""
    return (trips.where(in_window(F.col("pickup_datetime"), start, end)
                        & (F.col("trip_distance") <= miles))
                 .agg(F.count(F.lit(1)).alias("total")))


def longest_trip_days(trips: DataFrame, cap: float = 100.0, k: int = 5) -> DataFrame:
    """Pickup days with the longest single trip under ``cap`` miles."""
    days = (trips.where(F.col("trip_distance") < cap)
                 .groupBy(F.to_date("pickup_datetime").alias("pickup_day"))
                 .agg(F.max("trip_distance").alias("max_distance")))
    return ranked_top(days, k, [F.col("max_distance").desc_nulls_last(),
                                F.col("pickup_day").asc_nulls_last()])


def top_pickup_zones(trips: DataFrame, zones: DataFrame, day: TimeLike,
                     k: int = 5) -> DataFrame:
    """Zone names with the largest total amount of pickups on one day."""
    on_day = trips.where(F.to_date("pickup_datetime") == date_lit(day))
    named = lookup_join(on_day, zone_names(zones, "_zid", "pickup_zone"),
                        "pu_location_id", "_zid", how="inner")
    sums = named.groupBy("pickup_zone").agg(F.sum("total_amount").alias("total_amount"))
    return ranked_top(sums, k, [F.col("total_amount").desc_nulls_last(),
                                F.col("pickup_zone").asc_nulls_last()])


def top_tip_dropoffs(trips: DataFrame, zones: DataFrame, pickup_zone: str, start: TimeLike,
                     end: TimeLike, k: int = 5) -> DataFrame:
    """Dropoff zones with the largest single tip for trips from one named zone."""
    inside = trips.where(in_window(F.col("pickup_datetime"), start, end))
    from_zone = lookup_join(inside, zone_names(zones, "_pid", "_pickup_zone"),
                            "pu_location_id", "_pid", how="inner")
    from_zone = from_zone.where(F.col("_pickup_zone") == pickup_zone)
    named = lookup_join(from_zone, zone_names(zones, "_did", "dropoff_zone"),
                        "do_location_id", "_did", how="inner")
    tips = named.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return ranked_top(tips, k, [F.col("max_tip").desc_nulls_last(),
                                F.col("dropoff_zone").asc_nulls_last()])


def vendors_in_period(yellow: DataFrame, first: TimeLike, last: TimeLike,
                      ts_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendors with a trip whose ``ts_col`` day lies in ``[first, last]``."""
    day = F.to_date(ts_col)
    return (yellow.where(day.between(date_lit(first), date_lit(last)))
                  .select(F.col("VendorID").alias("vendor_id")).distinct())


def vendor_trip_count(yellow: DataFrame, vendor: int, first: TimeLike, last: TimeLike,
                      ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips of one vendor whose pickup day lies in ``[first, last]``."""
    # The day range is also stated on the timestamp so that it reaches the scan.
    upper = dt.datetime.fromisoformat(str(last)[:10]) + dt.timedelta(days=1)
    cond = ((F.col("VendorID") == vendor)
            & (F.col(ts_col) >= ts_ntz(str(first)[:10])) & (F.col(ts_col) < ts_ntz(upper)))
    return yellow.where(cond).agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Rows whose fare is exactly zero (negative zero included)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup zone ids."""
    return trips.agg(F.count_distinct("PULocationID").alias("pickup_locations"))


def best_revenue_zone(mart: DataFrame, service: str, year: int) -> DataFrame:
    """The pickup zone with the highest revenue of one service in one year."""
    yearly = (mart.where((F.col("service_type") == service)
                         & (F.year("revenue_month") == year))
                  .groupBy("pickup_zone")
                  .agg(F.sum("revenue_monthly_total_amount").alias("total_revenue")))
    return yearly.orderBy(F.col("total_revenue").desc_nulls_last(),
                          F.col("pickup_zone").asc_nulls_last()).limit(1)


def monthly_trip_total(mart: DataFrame, service: str, month: TimeLike) -> DataFrame:
    """Trips of one service in one month; NULL when the month has no row."""
    return (mart.where((F.col("service_type") == service)
                       & (F.col("revenue_month") == date_lit(month)))
                .agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Trip keys held by more than one raw row, with rows and deliveries."""
    return duplicate_groups(trips, TRIP_KEY,
                            F.count_distinct("extracted_at").alias("deliveries"))


def row_id_collisions(trips: DataFrame) -> DataFrame:
    """Seven-field ids shared by trips whose rendered fields differ."""
    texts = rendered_fields(SEVEN_FIELDS)
    variant = F.struct(*[t.alias(f"f{i}") for i, t in enumerate(texts)])
    return (trips.select("taxi_type", row_id_hex().alias("unique_row_id"),
                         variant.alias("variant"))
                 .groupBy("taxi_type", "unique_row_id")
                 .agg(F.count_distinct("variant").alias("variants"))
                 .where(F.col("variants") > 1))


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(service, source_file, pickup) of every landed row of the three services."""
    return (read_table(spark, data_dir, "yellow_trips")
            .select(F.lit("yellow").alias("service"), "source_file",
                    F.col("tpep_pickup_datetime").alias("pickup"))
            .unionByName(read_table(spark, data_dir, "green_trips")
                         .select(F.lit("green").alias("service"), "source_file",
                                 F.col("lpep_pickup_datetime").alias("pickup")))
            .unionByName(read_table(spark, data_dir, "fhv_trips")
                         .select(F.lit("fhv").alias("service"), "source_file",
                                 F.col("pickup_datetime").alias("pickup"))))


def late_arrival_report(pickups: DataFrame) -> DataFrame:
    """Per landed file: rows, rows picked up before or after its month, extremes."""
    month = file_month(F.col("source_file"))
    start = month.cast("timestamp_ntz")
    nxt = F.add_months(month, 1).cast("timestamp_ntz")
    return (pickups.groupBy("service", "source_file")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("pickup") < start).alias("late_rows"),
                        F.count_if(F.col("pickup") >= nxt).alias("future_rows"),
                        F.min("pickup").alias("min_pickup"),
                        F.max("pickup").alias("max_pickup"))
                   .select("service", "source_file",
                           file_month(F.col("source_file")).alias("file_month"),
                           "rows", "late_rows", "future_rows", "min_pickup", "max_pickup"))


def fare_correction_audit(trips: DataFrame) -> DataFrame:
    """Trips whose fare changed between deliveries of their file."""
    earliest = F.min(F.struct("extracted_at", "fare_amount"))
    latest = F.max(F.struct("extracted_at", "fare_amount"))
    # Two or more distinct fares is the same as min != max, which needs no
    # second distinct aggregate (and so no row expansion).
    groups = trips.groupBy(*TRIP_KEY).agg(
        F.count_distinct("extracted_at").alias("deliveries"),
        (F.min("fare_amount") != F.max("fare_amount")).alias("_fare_changed"),
        earliest["fare_amount"].alias("first_fare"),
        latest["fare_amount"].alias("last_fare"))
    return (groups.where((F.col("deliveries") >= 2) & F.col("_fare_changed"))
                  .drop("_fare_changed"))


def quarantine_rules() -> list[tuple[str, Column]]:
    """Quarantine rules in the order they are tested: (reason, failed condition)."""
    return [
        ("no_vendor", F.col("vendor_id").isNull()),
        ("no_pickup", F.col("pickup_datetime").isNull()),
        ("negative_fare", F.col("fare_amount") < 0),
        ("outside_window", ~in_window(F.col("pickup_datetime"), WINDOW_START, WINDOW_END)),
        ("dropoff_before_pickup", F.col("dropoff_datetime") < F.col("pickup_datetime")),
    ]


def tag_invalid(trips: DataFrame) -> DataFrame:
    """Every row once, with the first failed rule as ``reason`` (NULL when valid)."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(quarantine_rules()):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return trips.withColumn("reason", reason)


def zone_pair_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per taxi type and (pickup, dropoff) zone pair, with names."""
    pairs = (staged.groupBy("taxi_type", "pu_location_id", "do_location_id")
                   .agg(F.count(F.lit(1)).alias("trips"),
                        F.sum("total_amount").alias("total_amount")))
    named = lookup_join(pairs, zone_names(zones, "_pid", "pickup_zone"), "pu_location_id", "_pid")
    named = lookup_join(named, zone_names(zones, "_did", "dropoff_zone"),
                        "do_location_id", "_did")
    return named.select("taxi_type", "pu_location_id", "do_location_id", "pickup_zone",
                        "dropoff_zone", "trips", "total_amount")


def fhv_monthly_base_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base and pickup month."""
    return (staged_fhv.groupBy("dispatching_base_num",
                               F.trunc("pickup_datetime", "month").alias("pickup_month"))
                      .agg(F.count(F.lit(1)).alias("trips"),
                           F.count("pickup_location_id").alias("located_trips")))


def service_monthly_share(pickups: DataFrame, start: TimeLike = WINDOW_START,
                          end: TimeLike = WINDOW_END) -> DataFrame:
    """Trips per month and service, with the service's share of the month."""
    counts = (pickups.where(in_window(F.col("pickup"), start, end))
                     .groupBy(F.trunc("pickup", "month").alias("pickup_month"), "service")
                     .agg(F.count(F.lit(1)).alias("trips")))
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def unaccepted_payment_codes(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Payment codes absent from the lookup, with their row counts (NULL not checked)."""
    codes = lookup.select(F.col("payment_type_id").cast("bigint").alias("payment_type"))
    offending = staged.where(F.col("payment_type").isNotNull()).join(
        bounded_broadcast(codes), "payment_type", "left_anti")
    return offending.groupBy("payment_type").agg(F.count(F.lit(1)).alias("failures"))


def approx_daily_distinct_trips(trips: DataFrame) -> DataFrame:
    """Distinct row ids per taxi type and pickup day, within 5% of the exact count.

    A sketch of 2**14 registers per group merges on the map side and has a fixed size,
    however many trips the group holds. Its relative standard deviation is below 1%.
    """
    sketch = F.hll_sketch_agg("row_id", 14)
    return (trips.select("taxi_type", F.to_date("pickup_datetime").alias("trip_date"), row_id_hex().alias("row_id"))
            .groupBy("taxi_type", "trip_date")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_distinct_trips")))


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and deliveries per landed monthly file of the three services."""
    def per_file(name: str, service: str, delivered: Column) -> DataFrame:
        return (read_table(spark, data_dir, name)
                .select(F.lit(service).alias("service"), "source_file",
                        delivered.alias("delivery")))
    rows = (per_file("yellow_trips", "yellow", F.col("extracted_at"))
            .unionByName(per_file("green_trips", "green", F.col("extracted_at")))
            .unionByName(per_file("fhv_trips", "fhv", F.lit(None).cast("timestamp_ntz"))))
    return (rows.groupBy("service", "source_file")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.greatest(F.count_distinct("delivery"), F.lit(1)).cast("bigint")
                      .alias("deliveries")))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, NULL count and the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(entries), F.col("_rows").alias("row_count"))


def table_definition(df: DataFrame, table: str) -> str:
    """``CREATE TABLE`` text matching a DataFrame's schema."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in df.schema.fields)
    return f"CREATE TABLE `{table}` ({cols}) USING parquet"


# --- Jobs over the landed tables -------------------------------------------------------

def short_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return short_trip_count(green_trips(spark, data_dir), "2019-10-01", "2019-11-01", 1.0)


def longest_trip_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_days(green_trips(spark, data_dir), 100.0, 5)


def top_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones(green_trips(spark, data_dir),
                            read_table(spark, data_dir, "taxi_zones"), "2019-10-18", 5)


def top_tip_dropoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_dropoffs(green_trips(spark, data_dir),
                            read_table(spark, data_dir, "taxi_zones"),
                            "Belcastle Market North", "2019-10-01", "2019-11-01", 5)


def vendors_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors_in_period(read_table(spark, data_dir, "yellow_trips"),
                             "2019-03-01", "2019-03-15")


def vendor_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_trip_count(read_table(spark, data_dir, "yellow_trips"), 1,
                             "2019-06-01", "2019-12-31")


def zero_fare_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_fare_count(read_table(spark, data_dir, "yellow_trips"))


def distinct_pickup_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on the files read in place and on a native copy; both must agree."""
    external_name = f"yellow_external_{abs(hash(data_dir)) % 10**8}"
    external = spark.read.parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    external.createOrReplaceTempView(external_name)
    wh = Warehouse.for_run(spark, "pickup_locations")
    native = replace_table(wh, "yellow_trips", spark.table(external_name).select("PULocationID"))
    in_place = distinct_pickup_locations(spark.table(external_name)).first()[0]
    copied = distinct_pickup_locations(native)
    if copied.first()[0] != in_place:
        raise AssertionError("external and native tables disagree")
    spark.catalog.dropTempView(external_name)
    return copied


def best_revenue_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_revenue_zone(monthly_zone_revenue_table(spark, data_dir), "Green", 2020)


def monthly_trip_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trip_total(monthly_zone_revenue_table(spark, data_dir), "Green",
                              "2019-10-01")


def model_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = monthly_zone_revenue_table(spark, data_dir)
    fhv = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    return (mart.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit("monthly_zone_revenue").alias("model"), "row_count")
                .unionByName(fhv.agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit("stage_fhv").alias("model"), "row_count")))


def duplicate_trip_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_trip_groups(conform_trips(trip_tables(spark, data_dir)))


def row_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_id_collisions(conform_trips(trip_tables(spark, data_dir)))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(_pickups(spark, data_dir))


def fare_correction_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_correction_audit(conform_trips(trip_tables(spark, data_dir)))


def quarantine_invalid_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every raw row, write the clean and quarantine tables, return both."""
    wh = Warehouse.for_run(spark, "quarantine")
    tagged = tag_invalid(conform_trips(trip_tables(spark, data_dir)))
    # Tag once, then split the stored tagged rows, so the rules run one time.
    stored = replace_table(wh, "tagged_trips", tagged)
    clean = replace_table(wh, "clean_trips",
                          stored.where(F.col("reason").isNull()).drop("reason"))
    quarantine = replace_table(wh, "quarantined_trips", stored.where(F.col("reason").isNotNull()))
    return (clean.withColumn("reason", F.lit(None).cast("string"))
                 .unionByName(quarantine))


def zone_pair_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)),
                              read_table(spark, data_dir, "payment_types"))
    return zone_pair_flows(staged, read_table(spark, data_dir, "taxi_zones"))


def fhv_monthly_base_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_monthly_base_trips(stage_fhv(read_table(spark, data_dir, "fhv_trips")))


def service_monthly_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fhv = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    pickups = (_pickups(spark, data_dir).where(F.col("service") != "fhv")
               .unionByName(fhv.select(F.lit("fhv").alias("service"), "source_file",
                                       F.col("pickup_datetime").alias("pickup"))))
    return service_monthly_share(pickups).select("pickup_month", "service", "trips", "share")


def approx_daily_distinct_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_distinct_trips(conform_trips(trip_tables(spark, data_dir)))


def file_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stats(spark, data_dir)


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed yellow trips, and store the matching table definition as ``yellow_trips.sql``."""
    yellow = read_table(spark, data_dir, "yellow_trips")
    definition = spark.createDataFrame([(table_definition(yellow, "yellow_trips"), "yellow_trips.sql")], "value string, file string")
    write_named_files(definition, new_run_dir(spark, "profile"), "file", "text", {})
    return profile_table(yellow)


# --- DuckDB SQL stating the same results ----------------------------------------------

GREEN_CONFORMED_SQL = f"SELECT * FROM ({CONFORMED_TRIPS_SQL}) WHERE taxi_type = 'green'"

SHORT_TRIP_COUNT_SQL = f"""
SELECT COUNT(*) AS total FROM ({GREEN_CONFORMED_SQL})
WHERE pickup_datetime >= TIMESTAMP '2019-10-01' AND pickup_datetime < TIMESTAMP '2019-11-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_distance DESC, pickup_day) AS INTEGER) AS rank,
       pickup_day, max_distance
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_day, MAX(trip_distance) AS max_distance
      FROM ({GREEN_CONFORMED_SQL}) WHERE trip_distance < 100 GROUP BY 1)
ORDER BY max_distance DESC, pickup_day LIMIT 5
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, pickup_zone NULLS LAST) AS INTEGER)
         AS rank, pickup_zone, total_amount
FROM (SELECT z.Zone AS pickup_zone, SUM(t.total_amount) AS total_amount
      FROM ({GREEN_CONFORMED_SQL}) t JOIN taxi_zones z ON t.pu_location_id = z.LocationID
      WHERE CAST(t.pickup_datetime AS DATE) = DATE '2019-10-18' GROUP BY 1)
ORDER BY total_amount DESC, pickup_zone NULLS LAST LIMIT 5
"""

TOP_TIP_DROPOFFS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_tip DESC, dropoff_zone NULLS LAST) AS INTEGER)
         AS rank, dropoff_zone, max_tip
FROM (SELECT d.Zone AS dropoff_zone, MAX(t.tip_amount) AS max_tip
      FROM ({GREEN_CONFORMED_SQL}) t
      JOIN taxi_zones p ON t.pu_location_id = p.LocationID
      JOIN taxi_zones d ON t.do_location_id = d.LocationID
      WHERE p.Zone = 'Belcastle Market North'
        AND t.pickup_datetime >= TIMESTAMP '2019-10-01'
        AND t.pickup_datetime < TIMESTAMP '2019-11-01'
      GROUP BY 1)
ORDER BY max_tip DESC, dropoff_zone NULLS LAST LIMIT 5
"""

VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID AS vendor_id FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-15'
"""

VENDOR_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE VendorID = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-12-31'
"""

ZERO_FARE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips FROM yellow_trips
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT COUNT(DISTINCT PULocationID) AS pickup_locations FROM yellow_trips
"""

BEST_REVENUE_ZONE_SQL = f"""
SELECT pickup_zone, SUM(revenue_monthly_total_amount) AS total_revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY 1 ORDER BY total_revenue DESC, pickup_zone NULLS LAST LIMIT 1
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

MODEL_ROW_COUNTS_SQL = f"""
SELECT 'monthly_zone_revenue' AS model, COUNT(*) AS row_count FROM ({MONTHLY_ZONE_REVENUE_SQL})
UNION ALL
SELECT 'stage_fhv', COUNT(*) FROM ({STAGED_FHV_SQL})
"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       COUNT(*) AS row_count, COUNT(DISTINCT extracted_at) AS deliveries
FROM ({CONFORMED_TRIPS_SQL})
GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH p AS (
  SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips
), m AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d')
                 AS DATE) AS file_month FROM p
)
SELECT service, source_file, file_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE pickup < file_month) AS late_rows,
       COUNT(*) FILTER (WHERE pickup >= file_month + INTERVAL 1 MONTH) AS future_rows,
       MIN(pickup) AS min_pickup, MAX(pickup) AS max_pickup
FROM m GROUP BY service, source_file, file_month
"""

FARE_CORRECTION_AUDIT_SQL = f"""
SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       COUNT(DISTINCT extracted_at) AS deliveries,
       MIN(fare_amount) FILTER (WHERE extracted_at = first_at) AS first_fare,
       MAX(fare_amount) FILTER (WHERE extracted_at = last_at) AS last_fare
FROM (SELECT *, MIN(extracted_at) OVER k AS first_at, MAX(extracted_at) OVER k AS last_at
      FROM ({CONFORMED_TRIPS_SQL})
      WINDOW k AS (PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                                pu_location_id, do_location_id))
GROUP BY ALL
HAVING COUNT(DISTINCT extracted_at) >= 2 AND COUNT(DISTINCT fare_amount) >= 2
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT *, CASE
    WHEN vendor_id IS NULL THEN 'no_vendor'
    WHEN pickup_datetime IS NULL THEN 'no_pickup'
    WHEN fare_amount < 0 THEN 'negative_fare'
    WHEN NOT (pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01')
      THEN 'outside_window'
    WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
  END AS reason
FROM ({CONFORMED_TRIPS_SQL})
"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT s.taxi_type, s.pu_location_id, s.do_location_id, p.Zone AS pickup_zone,
       d.Zone AS dropoff_zone, COUNT(*) AS trips, SUM(s.total_amount) AS total_amount
FROM ({STAGED_TRIPS_WIDE_SQL}) s
LEFT JOIN taxi_zones p ON s.pu_location_id = p.LocationID
LEFT JOIN taxi_zones d ON s.do_location_id = d.LocationID
GROUP BY 1, 2, 3, 4, 5
"""

FHV_MONTHLY_BASE_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS trips, COUNT(pickup_location_id) AS located_trips
FROM ({STAGED_FHV_SQL}) GROUP BY 1, 2
"""

SERVICE_MONTHLY_SHARE_SQL = f"""
WITH p AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime FROM ({STAGED_FHV_SQL})
), c AS (
  SELECT CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, service, COUNT(*) AS trips
  FROM p WHERE pickup >= TIMESTAMP '2019-01-01' AND pickup < TIMESTAMP '2021-01-01'
  GROUP BY 1, 2
)
SELECT pickup_month, service, trips, trips / SUM(trips) OVER (PARTITION BY pickup_month) AS share
FROM c
"""

CHECK_ACCEPTED_PAYMENT_CODES_SQL = f"""
SELECT payment_type, COUNT(*) AS failures FROM ({STAGED_TRIPS_WIDE_SQL})
WHERE payment_type IS NOT NULL
  AND payment_type NOT IN (SELECT payment_type_id FROM payment_types)
GROUP BY 1
"""

FILE_STATS_SQL = """
SELECT 'yellow' AS service, source_file, COUNT(*) AS rows,
       COUNT(DISTINCT extracted_at) AS deliveries FROM yellow_trips GROUP BY 1, 2
UNION ALL
SELECT 'green', source_file, COUNT(*), COUNT(DISTINCT extracted_at) FROM green_trips GROUP BY 1, 2
UNION ALL
SELECT 'fhv', source_file, COUNT(*), 1 FROM fhv_trips GROUP BY 1, 2
"""


# --- Further questions over staged trips ----------------------------------------------

def hourly_zone_demand(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare per service, pickup zone name and hour of day.

    Aggregated on zone ids first (the zone lookup is joined to the small
    aggregate, not to every trip), then merged by name, since several ids
    can share one name.
    """
    by_id = (staged.groupBy("taxi_type", "pu_location_id",
                            F.hour("pickup_datetime").alias("pickup_hour"))
                   .agg(F.count(F.lit(1)).alias("trips"),
                        F.sum(F.col("fare_amount").cast("decimal(38,9)")).alias("_fares")))
    named = lookup_join(by_id, zone_names(zones, "_zid", "pickup_zone"), "pu_location_id", "_zid")
    return (named.groupBy("taxi_type", "pickup_zone", "pickup_hour")
                 .agg(F.sum("trips").alias("trips"),
                      F.round(F.sum("_fares") / F.sum("trips"), 2).cast("double")
                       .alias("avg_fare")))


def tip_share_by_payment(staged: DataFrame) -> DataFrame:
    """Per service, pickup month and payment name: trips, tipped trips, and tips as a
    share of fares (NULL when the fares sum to zero)."""
    fares = F.sum(F.col("fare_amount").cast("decimal(38,9)"))
    tips = F.sum(F.col("tip_amount").cast("decimal(38,9)"))
    return (staged.groupBy("taxi_type", F.trunc("pickup_datetime", "month").alias("pickup_month"),
                           "payment_type_name")
                  .agg(F.count(F.lit(1)).alias("trips"),
                       F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
                       F.round(F.when(fares != 0, tips / fares), 4).cast("double")
                        .alias("tip_share")))


def hourly_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by zone and hour of day over staged trips of 2019-2020."""
    staged = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)),
                              read_table(spark, data_dir, "payment_types"))
    return hourly_zone_demand(staged, read_table(spark, data_dir, "taxi_zones"))


def tip_share_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping by payment method and month over staged trips of 2019-2020."""
    staged = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)),
                              read_table(spark, data_dir, "payment_types"))
    return tip_share_by_payment(staged)


HOURLY_ZONE_DEMAND_SQL = f"""
SELECT s.taxi_type, z.Zone AS pickup_zone, hour(s.pickup_datetime) AS pickup_hour,
       COUNT(*) AS trips,
       CAST(sign(SUM(CAST(ROUND(s.fare_amount * 100) AS HUGEINT)))
            * ((2 * abs(SUM(CAST(ROUND(s.fare_amount * 100) AS HUGEINT))) + COUNT(*))
               // (2 * COUNT(*))) AS DOUBLE) / 100 AS avg_fare
FROM ({STAGED_TRIPS_WIDE_SQL}) s LEFT JOIN taxi_zones z ON s.pu_location_id = z.LocationID
GROUP BY 1, 2, 3
"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       payment_type_name, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CAST(ROUND(SUM(CAST(tip_amount AS DECIMAL(38,9)))
                  / NULLIF(SUM(CAST(fare_amount AS DECIMAL(38,9))), 0), 4) AS DOUBLE) AS tip_share
FROM ({STAGED_TRIPS_WIDE_SQL}) GROUP BY 1, 2, 3
"""
