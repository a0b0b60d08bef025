"""Staging: clean, deduplicate and enrich raw trips for a pickup window.

The wide staging keeps trips that have a vendor, a pickup time inside the
window and a non-negative fare, then keeps the latest extraction of every
trip and adds the payment name. Filtering comes before deduplication, so an
older valid row beats a newer invalid one. The narrow staging deduplicates the
seven-column layout without fare filter or join. Staged tables are written by
time-window replacement into pickup-month partitions: the partition grain
is the grain of a rerun, so rerunning one month rewrites one partition and
reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import TimeLike, date_lit, in_window, to_datetime
from tripflow.functions.numbers import whole_number
from tripflow.operators import checks as C
from tripflow.operators.conform import conform_trips, narrow_trips
from tripflow.operators.dedup import keep_first, tie_break
from tripflow.operators.joins import lookup_join
from tripflow.operators.writers import Warehouse, ensure_table, replace_table, replace_time_window
from tripflow.schemas import CANONICAL_TRIP_COMMENTS, NARROW_TRIP, STAGED_FHV, STAGED_TRIP, struct
from tripflow.sources.tables import read_table, trip_tables

# The reporting window of the pipeline: all of 2019 and 2020.
WINDOW_START = "2019-01-01 00:00:00"
WINDOW_END = "2021-01-01 00:00:00"

# The wide trip key: one staged row per value. Times come first, because rows are sorted by the key and Spark compares
# rows fast as long as they differ in their first column.
WIDE_KEY = ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
            "vendor_id")
# The narrow trip key.
NARROW_KEY = ("pickup_datetime", "dropoff_datetime", "taxi_type", "payment_type_id")

STAGED_TABLE = "trips"
STAGED_TABLE_SCHEMA = struct(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGED_TRIP.fields)
    + ", pickup_month date"
)


def latest_first() -> list:
    """The order in which the rows of a wide trip key take precedence: the latest extraction first."""
    order = [F.col("extracted_at").desc_nulls_last(),
             F.col("fare_amount").desc_nulls_last(),
             F.col("payment_type").desc_nulls_last()]
    rest = [f.name for f in STAGED_TRIP.fields if f.name != "payment_type_name"]
    return order + tie_break(rest, exclude=(*WIDE_KEY, "extracted_at", "fare_amount",
                                            "payment_type"))


def valid_trips(raw: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Canonical rows that staging accepts: a vendor, a pickup in ``[start, end)`` and no negative fare."""
    return raw.where(
        F.col("vendor_id").isNotNull()
        & F.col("pickup_datetime").isNotNull()
        & (F.col("fare_amount") >= 0)
        & in_window(F.col("pickup_datetime"), start, end)
    )


def stage_trips_wide(raw: DataFrame, payment_lookup: DataFrame,
                     start: TimeLike = WINDOW_START, end: TimeLike = WINDOW_END) -> DataFrame:
    """Staged wide trips of ``[start, end)`` from canonical raw trips."""
    latest = keep_first(valid_trips(raw, start, end), WIDE_KEY, latest_first())
    lookup = payment_lookup.select(
        F.col("payment_type_id").cast("bigint").alias("payment_type_id"),
        F.col("payment_type_name"))
    named = lookup_join(latest, lookup, "payment_type", "payment_type_id")
    return named.select(*[
        F.lit(None).cast("double").alias("airport_fee") if f.name == "airport_fee"
        else F.col(f.name)
        for f in STAGED_TRIP.fields
    ])


def stage_trips_narrow(raw: DataFrame, start: TimeLike = WINDOW_START,
                       end: TimeLike = WINDOW_END) -> DataFrame:
    """Staged narrow trips: latest extraction per narrow key, inside the window."""
    inside = raw.where(in_window(F.col("pickup_datetime"), start, end))
    order = [F.col("extracted_at").desc_nulls_last(),
             F.col("trip_distance").desc_nulls_last(),
             F.col("passenger_count").desc_nulls_last()]
    return keep_first(inside, NARROW_KEY, order).select(*NARROW_TRIP.fieldNames())


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base, in canonical column names."""
    kept = raw.where(F.col("dispatching_base_num").isNotNull())
    return kept.select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        whole_number(F.col("PUlocationID")).alias("pickup_location_id"),
        whole_number(F.col("DOlocationID")).alias("dropoff_location_id"),
        F.col("SR_Flag").cast("bigint").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("source_file"),
    )


def pickup_month(col: str = "pickup_datetime"):
    """The partition value of a staged trip: first day of its pickup month."""
    return F.trunc(F.col(col), "month")


def pickup_month_range(start: TimeLike, end: TimeLike):
    """Partition predicate for the pickup months a window can touch."""
    return F.col("pickup_month").between(F.trunc(date_lit(start), "month"),
                                         F.trunc(date_lit(to_datetime(end)), "month"))


def write_staged_window(wh: Warehouse, staged: DataFrame, start: TimeLike,
                        end: TimeLike, table: str = STAGED_TABLE) -> DataFrame:
    """Replace the staged table's rows of ``[start, end)`` by ``staged``."""
    ensure_table(wh, table, STAGED_TABLE_SCHEMA, partition_by=["pickup_month"],
                 comments=CANONICAL_TRIP_COMMENTS)
    batch = staged.withColumn("pickup_month", pickup_month())
    return replace_time_window(wh, table, batch, "pickup_datetime", start, end,
                               partition_filter=pickup_month_range(start, end))


def staged_trip_checks(table: DataFrame, table_name: str = "stage_trips_wide") -> DataFrame:
    """Declared checks of the staged table: pickup time present, rows present."""
    return C.run_column_checks(table, table_name, [
        C.not_null("pickup_datetime"), C.row_count_above(0, "row_count_greater_than_zero")])


def build_staged_trips(wh: Warehouse, raw: DataFrame, payment_lookup: DataFrame,
                       start: TimeLike = WINDOW_START, end: TimeLike = WINDOW_END,
                       table: str = STAGED_TABLE) -> DataFrame:
    """Stage one window into the warehouse, check it, return the staged rows."""
    staged = stage_trips_wide(raw, payment_lookup, start, end)
    stored = write_staged_window(wh, staged, start, end, table)
    C.enforce(staged_trip_checks(stored))
    return stored.select(*STAGED_TRIP.fieldNames())


def stage_trips_wide_job(spark: SparkSession, data_dir: str, start: TimeLike = WINDOW_START,
                         end: TimeLike = WINDOW_END) -> DataFrame:
    """Stage the landed yellow and green trips of ``[start, end)``."""
    wh = Warehouse.for_run(spark, "stage_wide")
    raw = conform_trips(trip_tables(spark, data_dir))
    return build_staged_trips(wh, raw, read_table(spark, data_dir, "payment_types"),
                              start, end)


def stage_trips_narrow_job(spark: SparkSession, data_dir: str, start: TimeLike = WINDOW_START,
                           end: TimeLike = WINDOW_END) -> DataFrame:
    """Stage the narrow layout of ``[start, end)`` and check its composite key."""
    wh = Warehouse.for_run(spark, "stage_narrow")
    staged = stage_trips_narrow(narrow_trips(trip_tables(spark, data_dir)), start, end)
    schema = struct(", ".join(f"{f.name} {f.dataType.simpleString()}"
                              for f in NARROW_TRIP.fields) + ", pickup_month date")
    ensure_table(wh, "trips_narrow", schema, partition_by=["pickup_month"])
    stored = replace_time_window(wh, "trips_narrow",
                                 staged.withColumn("pickup_month", pickup_month()),
                                 "pickup_datetime", start, end,
                                 partition_filter=pickup_month_range(start, end))
    dupes = stored.groupBy(*NARROW_KEY).count().where("count > 1")
    C.enforce(C.scalar_check(dupes.agg(F.count(F.lit(1))), 0, "stage_trips_narrow",
                             "composite_key_unique"))
    return stored.select(*NARROW_TRIP.fieldNames())


def stage_fhv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed for-hire trips into the staged for-hire table."""
    wh = Warehouse.for_run(spark, "stage_fhv")
    staged = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    return replace_table(wh, "fhv_trips", staged).select(*STAGED_FHV.fieldNames())


# Canonical trips from both landed layouts, as DuckDB SQL over the landed tables.
CONFORMED_TRIPS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(NULL AS DOUBLE) AS airport_fee, 'yellow' AS taxi_type, extracted_at
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(CASE WHEN NOT isnan(passenger_count) THEN passenger_count END AS BIGINT),
       trip_distance,
       CAST(CASE WHEN NOT isnan(RatecodeID) THEN RatecodeID END AS BIGINT),
       store_and_fwd_flag, PULocationID, DOLocationID,
       CAST(CASE WHEN NOT isnan(payment_type) THEN payment_type END AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, CAST(NULL AS DOUBLE), 'green', extracted_at
FROM green_trips
"""

# Which raw rows staging accepts over the full window, and which of a trip's rows comes first, as DuckDB SQL.
VALID_TRIP_SQL = """vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND fare_amount >= 0
    AND pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'"""
LATEST_FIRST_SQL = """
  extracted_at DESC NULLS LAST, fare_amount DESC NULLS LAST,
  payment_type DESC NULLS LAST, passenger_count ASC NULLS LAST,
  trip_distance ASC NULLS LAST, rate_code_id ASC NULLS LAST,
  store_and_fwd_flag ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
  tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
  improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
  congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST,
  taxi_type ASC NULLS LAST"""

# Staged wide trips over the full window, as DuckDB SQL.
STAGED_TRIPS_WIDE_SQL = f"""
WITH raw AS ({CONFORMED_TRIPS_SQL}),
latest AS (
  SELECT * FROM raw
  WHERE {VALID_TRIP_SQL}
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
    ORDER BY {LATEST_FIRST_SQL}) = 1
)
SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance,
       t.rate_code_id, t.store_and_fwd_flag, t.pu_location_id, t.do_location_id, t.payment_type,
       p.payment_type_name, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
       t.improvement_surcharge, t.total_amount, t.congestion_surcharge,
       CAST(NULL AS DOUBLE) AS airport_fee, t.taxi_type, t.extracted_at
FROM latest t LEFT JOIN payment_types p ON t.payment_type = p.payment_type_id
"""

# Narrow trips from both landed layouts, as DuckDB SQL.
NARROW_TRIPS_SQL = """
SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       payment_type AS payment_type_id, extracted_at
FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(CASE WHEN NOT isnan(passenger_count) THEN passenger_count END AS BIGINT),
       trip_distance,
       CAST(CASE WHEN NOT isnan(payment_type) THEN payment_type END AS BIGINT), extracted_at
FROM green_trips
"""

# Staged narrow trips over the full window, as DuckDB SQL.
STAGED_TRIPS_NARROW_SQL = f"""
SELECT * FROM ({NARROW_TRIPS_SQL})
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
QUALIFY row_number() OVER (
  PARTITION BY pickup_datetime, dropoff_datetime, taxi_type, payment_type_id
  ORDER BY extracted_at DESC NULLS LAST, trip_distance DESC NULLS LAST,
           passenger_count DESC NULLS LAST) = 1
"""

# Staged for-hire trips, as DuckDB SQL.
STAGED_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(CASE WHEN NOT isnan(PUlocationID) THEN PUlocationID END AS BIGINT) AS pickup_location_id,
       CAST(CASE WHEN NOT isnan(DOlocationID) THEN DOlocationID END AS BIGINT) AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number, source_file
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""
