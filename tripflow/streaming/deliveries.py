"""Load, deduplicate and report trip file deliveries as they land.

A delivery (rows sharing service, source file and extraction time) lands in one or more files. A file stream per service reads new files
in arrival order, at most ``max_files`` per service and micro-batch, and a
``foreachBatch`` function merges each micro-batch into tables. Progress is
kept in the checkpoint folder; a micro-batch that is replayed after a crash
is harmless because every merge is idempotent:

* the insert-only load stores only ids absent from the table;
* the deduplicated table keeps, per id, the minimum row under a total
  order, and a minimum is unchanged by seeing a row twice;
* the fare report is recomputed from the raw rows for the pickup days a
  batch touches, and the raw rows of a landed file are replaced, not appended.

Streams are triggered with ``availableNow``: they process what has landed and
stop, so a scheduler can run them after each expected arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.rowid import SEVEN_FIELDS, row_id_hex
from tripflow.operators.conform import conform_trip_layout
from tripflow.operators.writers import (Warehouse, append_rows, delete_insert, ensure_table, merge_upsert,
                                        partition_match, partition_values, replace_where)
from tripflow.plans.loading import HASHED_TABLE, LANDED_TRIP, hashed_rows, insert_new_ids
from tripflow.plans.reports import daily_fare_report
from tripflow.plans.staging import WINDOW_END, WINDOW_START, stage_trips_wide
from tripflow.schemas import DAILY_FARE_REPORT, GREEN_FILE, YELLOW_FILE, struct
from tripflow.session import materialize
from tripflow.functions.time import in_window

# Landed file layout of each service: its file columns plus provenance.
LANDED_LAYOUTS = {
    "yellow": struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in YELLOW_FILE.fields)
                     + ", source_file string, extracted_at timestamp_ntz"),
    "green": struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GREEN_FILE.fields)
                    + ", source_file string, extracted_at timestamp_ntz"),
}


# Landed trips with the path of the file that holds them.
ARRIVED_TRIP = struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_TRIP.fields)
                      + ", landed_file string")


def delivery_stream(spark: SparkSession, landing: Mapping[str, str],
                    max_files: int = 1) -> DataFrame:
    """Conformed rows of newly landed files of every service, as one stream."""
    frames = []
    for service, folder in landing.items():
        raw = (spark.readStream.schema(LANDED_LAYOUTS[service])
               .option("maxFilesPerTrigger", max_files)
               .parquet(folder).withColumn("landed_file", F.col("_metadata.file_path")))
        frames.append(conform_trip_layout(raw, service, ARRIVED_TRIP))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> StreamingQuery:
    """Process every landed file not yet in the checkpoint, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


# --- Insert-only load of each arriving delivery ---------------------------------------

# The hashed table also keeps which delivery and file stored a row: an id that another file of
# the same delivery stored is not a repeat.
ARRIVED_HASHED_TABLE = struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HASHED_TABLE.fields[:-1])
                              + ", extracted_at timestamp_ntz, landed_file string, pickup_month date")


def hashed_load_handler(wh: Warehouse, services=("yellow", "green")
                        ) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch into the services' hashed tables, insert-only."""
    for service in services:
        ensure_table(wh, f"{service}_tripdata", ARRIVED_HASHED_TABLE, partition_by=["pickup_month"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Every use of a micro-batch reads its files again, so one pass finds the services and their months.
        found = partition_values(batch.select("taxi_type", F.trunc("pickup_datetime", "month").alias("pickup_month")),
                                 ["taxi_type", "pickup_month"])
        for service in services:
            months = [{"pickup_month": p["pickup_month"]} for p in found if p["taxi_type"] == service]
            if months:
                rows = batch.where(F.col("taxi_type") == service)
                insert_new_ids(wh, f"{service}_tripdata", hashed_rows(rows, "landed_file"),
                               prune_by="pickup_month", touched=months, count=False, part="landed_file")
    return handle


def load_new_files(spark: SparkSession, wh: Warehouse, landing: Mapping[str, str],
                   checkpoint: str) -> list[StreamingQuery]:
    """Load every newly landed delivery into its service's table, in arrival order.

    Services are loaded one after another, each by a stream with its own folder under ``checkpoint``. In a stream of
    several services, the merge of each would read the files of all.
    """
    return [run_available(delivery_stream(spark, {service: folder}, max_files=1),
                          hashed_load_handler(wh, (service,)), f"{checkpoint}/{service}")
            for service, folder in landing.items()]


# --- Deduplication by row id ----------------------------------------------------------

DEDUP_COLUMNS = ("unique_row_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
                 "pu_location_id", "do_location_id", "fare_amount", "trip_distance",
                 "tip_amount", "total_amount", "extracted_at")
DEDUP_TABLE = struct(
    "unique_row_id string, vendor_id bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pu_location_id bigint, do_location_id bigint, "
    "fare_amount double, trip_distance double, tip_amount double, total_amount double, "
    "extracted_at timestamp_ntz, pickup_month date")


def _preference() -> list[str]:
    """Order of preference between rows of one id: earliest extraction, then smallest."""
    rest = [c for c in DEDUP_COLUMNS if c not in ("unique_row_id", "extracted_at")]
    return ["extracted_at", *rest]


def best_per_id(rows: DataFrame) -> DataFrame:
    """The preferred row of every id (a grouped minimum, combined map-side).

    NULL values sort after all others, as the ``_null`` flags come first in
    each pair of the ordering struct.
    """
    pref = _preference()
    parts = []
    for c in pref:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = rows.groupBy("unique_row_id").agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select("unique_row_id", *[F.col(f"_best.{c}").alias(c) for c in pref])


def dedup_handler(wh: Warehouse, table: str = "trips_dedup") -> Callable[[DataFrame, int], None]:
    """Fold each micro-batch into the table of preferred rows per id."""
    # Partitioned by pickup month: the id hashes the pickup time, so every row
    # of an id lives in one month, and a batch rewrites only its own months.
    ensure_table(wh, table, DEDUP_TABLE, partition_by=["pickup_month"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(row_id_hex(SEVEN_FIELDS).alias("unique_row_id"),
                            *[c for c in DEDUP_COLUMNS if c != "unique_row_id"])
        month = F.trunc("pickup_datetime", "month").alias("pickup_month")
        stored = wh.read(table)
        stored = stored.where(partition_match(["pickup_month"], partition_values(batch.select(month), ["pickup_month"])))
        # A stored row extracted before the batch's row of its id stays, so only the other rows of the batch are written.
        known = stored.select("unique_row_id", F.struct(F.col("extracted_at").isNull(), "extracted_at").alias("_stored"))
        fresh = best_per_id(rows).join(known.hint("merge"), "unique_row_id", "left")
        this = F.struct(F.col("extracted_at").isNull(), "extracted_at")
        changes = materialize(fresh.where(F.col("_stored").isNull() | (this <= F.col("_stored")))
                              .select(*DEDUP_COLUMNS, month, F.col("_stored").isNotNull().alias("_known")),
                              wh.scratch(f"{table}-changes"))
        # Rows that may replace a stored one go first: a batch that is stopped in between can then be repeated.
        again = changes.where("_known").drop("_known")
        if not again.limit(1).isEmpty():
            current = stored.join(again.select("unique_row_id"), "unique_row_id", "left_semi")
            merged = best_per_id(current.select(*DEDUP_COLUMNS).unionByName(again.select(*DEDUP_COLUMNS)))
            merge_upsert(wh, table, merged.withColumn("pickup_month", month), ["unique_row_id"], partitions_from_source=True)
        append_rows(wh, table, changes.where("NOT _known").hint("rebalance", "pickup_month"))
    return handle


def dedup_stream(spark: SparkSession, wh: Warehouse, landing: Mapping[str, str],
                 checkpoint: str, max_files: int = 4) -> StreamingQuery:
    return run_available(delivery_stream(spark, landing, max_files), dedup_handler(wh),
                         checkpoint)


# --- Continuously maintained daily fare report ----------------------------------------

RAW_TABLE = struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARRIVED_TRIP.fields)
                   + ", pickup_month date")


def fare_report_handler(wh: Warehouse, lookup: DataFrame
                        ) -> Callable[[DataFrame, int], None]:
    """Store each batch's raw rows, then recompute the report for the days it touches."""
    ensure_table(wh, "raw_trips", RAW_TABLE, partition_by=["pickup_month"])
    ensure_table(wh, "daily_fare_report", DAILY_FARE_REPORT)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("pickup_month", F.trunc("pickup_datetime", "month"))
        files = {r[0] for r in rows.select("landed_file").distinct().collect()}
        if wh.read("raw_trips").where(F.col("landed_file").isin(files)).limit(1).isEmpty():
            append_rows(wh, "raw_trips", rows.hint("rebalance", "pickup_month"))
        else:
            # A repeated batch: its files have rows in the table.
            delete_insert(wh, "raw_trips", rows, ["landed_file"], partitions_from_batch=True)
        inside = in_window(F.col("pickup_datetime"), WINDOW_START, WINDOW_END)
        days = sorted({r[0] for r in rows.where(inside)
                       .select(F.to_date("pickup_datetime")).distinct().collect()})
        if not days:
            return
        months = sorted({d.replace(day=1) for d in days})
        raw = (wh.read("raw_trips").where(F.col("pickup_month").isin(months))
                 .where(F.to_date("pickup_datetime").isin(days)))
        report = daily_fare_report(stage_trips_wide(raw, lookup))
        replace_where(wh, "daily_fare_report", F.col("trip_date").isin(days), report)
    return handle


def fare_report_stream(spark: SparkSession, wh: Warehouse, landing: Mapping[str, str],
                       lookup: DataFrame, checkpoint: str, max_files: int = 2
                       ) -> StreamingQuery:
    return run_available(delivery_stream(spark, landing, max_files),
                         fare_report_handler(wh, lookup), checkpoint)


# Preferred row per id among yellow trips, as DuckDB SQL.
STREAMING_DEDUP_TRIPS_SQL = """
WITH t AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pu_location_id,
         DOLocationID AS do_location_id, fare_amount, trip_distance, tip_amount, total_amount,
         extracted_at
  FROM yellow_trips
)
SELECT md5(concat_ws('', CAST(vendor_id AS VARCHAR),
                     strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                     strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                     CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR),
                     CAST(CAST(ROUND(CAST(fare_amount AS DECIMAL(38,9)), 2) AS DECIMAL(38,2)) AS VARCHAR),
                     CAST(CAST(ROUND(CAST(trip_distance AS DECIMAL(38,9)), 2) AS DECIMAL(38,2)) AS VARCHAR)))
         AS unique_row_id, *
FROM t
QUALIFY row_number() OVER (PARTITION BY unique_row_id
  ORDER BY extracted_at NULLS LAST, vendor_id NULLS LAST, pickup_datetime NULLS LAST,
           dropoff_datetime NULLS LAST, pu_location_id NULLS LAST, do_location_id NULLS LAST,
           fare_amount NULLS LAST, trip_distance NULLS LAST, tip_amount NULLS LAST,
           total_amount NULLS LAST) = 1
"""
