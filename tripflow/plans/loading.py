"""Repeatable loads of monthly file deliveries.

A delivery is the set of rows one fetch of a monthly file produced: rows
sharing service, source file and extraction time. A file can be delivered
again weeks later with corrected rows. The loads here are built to be safe to
repeat:

* insert-only merges keyed by a hash of the trip's fields (seven fields as
  hex text, or five fields as bytes in a day-partitioned table);
* a backfill that loads a whole range of deliveries in one set-based run and
  equals loading them one after another;
* delete-insert by file, upsert by trip key, and month-by-month window
  replacement of the staged table, each equal to a full rebuild.

The list of deliveries is small (one entry per file fetch), so it is the only
thing brought to the driver; all rows stay in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.rowid import FIVE_FIELDS, SEVEN_FIELDS, row_id_binary, row_id_hex
from tripflow.functions.time import TimeLike, month_windows
from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import (Warehouse, append_rows, delete_insert, ensure_table, existing_partitions,
                                        full_refresh, merge_upsert, partition_match, partition_values, replace_table)
from tripflow.plans.reports import build_daily_fare_report
from tripflow.plans.staging import (STAGED_TABLE_SCHEMA, WIDE_KEY, WINDOW_END, WINDOW_START,
                                    pickup_month, pickup_month_range, stage_trips_wide,
                                    write_staged_window)
from tripflow.schemas import CANONICAL_TRIP, CANONICAL_TRIP_DDL, HASHED_TRIP, PARTITIONED_TRIP, STAGED_TRIP, struct
from tripflow.session import materialize, new_run_dir
from tripflow.sources.tables import read_table, trip_tables

SERVICES = ("yellow", "green")
# Canonical trips plus the landed file name.
LANDED_TRIP = struct(CANONICAL_TRIP_DDL + ", source_file string")
DELIVERY = ("taxi_type", "source_file", "extracted_at")


def landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips with the file each row came from."""
    return conform_trips(trip_tables(spark, data_dir), LANDED_TRIP)


def number_deliveries(rows: DataFrame) -> DataFrame:
    """Add ``delivery``, the place of a row's delivery among all by time, and ``turn``, that among those of its file.

    The list of deliveries is written first, so Spark knows how small it is and joins it without moving the rows.
    """
    spark = rows.sparkSession
    by_time = Window.orderBy("extracted_at", "taxi_type", "source_file")
    of_file = Window.partitionBy("taxi_type", "source_file").orderBy("extracted_at")
    listed = rows.select(*DELIVERY).distinct().select(
        *DELIVERY, F.row_number().over(by_time).alias("delivery"), F.row_number().over(of_file).alias("turn"))
    return rows.join(materialize(listed, new_run_dir(spark, "deliveries")), list(DELIVERY), "left")


def first_delivery_flag(rows: DataFrame) -> DataFrame:
    """Add ``is_first_delivery``: the row belongs to its file's earliest delivery."""
    return (number_deliveries(rows).select(*rows.columns, (F.col("turn") == 1).alias("is_first_delivery")))


def stored_deliveries(wh: Warehouse, rows: DataFrame) -> list[DataFrame]:
    """The rows of each delivery, by time. They are written once, so a delivery is read without the others."""
    table = replace_table(wh, "landed_deliveries", number_deliveries(rows).drop("turn"), partition_by=["delivery"])
    numbers = sorted(p["delivery"] for p in existing_partitions(wh, "landed_deliveries"))
    return [table.where(F.col("delivery") == n).drop("delivery") for n in numbers]


def stored_months(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """All rows, written once by pickup month, so that each month can be read without the others."""
    return replace_table(wh, "landed_months", rows.withColumn("pickup_month", pickup_month()), partition_by=["pickup_month"])


# --- Hashed (seven-field id) insert-only loads ----------------------------------------

# The hashed tables are partitioned by pickup month. The id hashes the pickup
# time, so one id always falls in one month, and a load only reads the months
# its own rows fall in.
HASHED_TABLE = struct(", ".join(f"{f.name} {f.dataType.simpleString()}"
                                for f in HASHED_TRIP.fields) + ", pickup_month date")


def hashed_rows(rows: DataFrame, *more: str) -> DataFrame:
    """Delivery rows stamped with the seven-field hex id and their file name, and with columns ``more``."""
    return rows.select(row_id_hex(SEVEN_FIELDS).alias("unique_row_id"),
                       F.col("source_file").alias("filename"),
                       *[c for c in HASHED_TRIP.fieldNames()[2:]],
                       F.trunc("pickup_datetime", "month").alias("pickup_month"),
                       "extracted_at", *more)


def rows_with_new_ids(batch: DataFrame, known: DataFrame, key: str, order: Sequence[str], place: Sequence[str],
                      part: str | None, shares: int) -> DataFrame:
    """The rows of ``batch`` that ``insert_new_ids`` stores in a table that holds the ids of ``known``."""
    rows = (batch.withColumn("_stored", F.lit(False))
                 .unionByName(known.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
                 .withColumn("_share", F.pmod(F.hash(key), F.lit(shares)) if place else F.hash(key))
                 .repartition(*place, "_share"))
    delivery = F.struct(*order)
    of_id = Window.partitionBy(*place, "_share", key)
    if part:
        in_part = Window.partitionBy(*place, "_share", key, part)
        storing = F.when(F.col("_stored"), delivery)
        rows = (rows.withColumn("_known", F.max("_stored").over(in_part))
                    .withColumns({"_from": F.min(storing).over(of_id), "_to": F.max(storing).over(of_id)})
                    .withColumn("_known", F.col("_known") | F.col("_from").isNotNull()
                                & ~(F.col("_from").eqNullSafe(delivery) & F.col("_to").eqNullSafe(delivery))))
    else:
        rows = rows.withColumn("_known", F.max("_stored").over(of_id))
    first = F.min(F.when(~F.col("_stored") & ~F.col("_known"), delivery)).over(of_id)
    return rows.withColumn("_first", first).where(~F.col("_stored") & ~F.col("_known") & F.col("_first").eqNullSafe(delivery))


def insert_new_ids(wh: Warehouse, table: str, batch: DataFrame, key: str = "unique_row_id",
                   order: Sequence[str] = ("extracted_at", "filename"),
                   prune_by: str | None = None, count: bool = True,
                   part: str | None = None, shares: int = 16, touched: list[dict] | None = None) -> int | None:
    """Insert-only merge of one or many deliveries, as if loaded one by one.

    A batch row is stored when its id is absent from the table and no
    earlier delivery of the batch (by ``order``) holds it; every row of the
    earliest delivery holding a new id is stored, repeats included.
    Batch rows and stored ids are shuffled together once, by ``prune_by`` (a partition column the id
    determines, such as the pickup day) and by one of ``shares`` shares of its ids. That brings the rows of
    an id together and leaves each partition of the table to few tasks, so nothing is moved again to be written.
    A delivery may arrive in several parts, named by the column ``part``: an id then only counts as
    stored if another delivery or the same part stored it.
    ``touched`` names the values of ``prune_by`` in the batch, if the caller knows them; otherwise the batch is searched for them.
    The key must not be NULL (a row id never is). Values take the types of the table's columns. The rows are appended
    straight from the plan (an append may read the table it adds to);
    returns the number of rows added, or None without ``count``.
    """
    target = wh.read(table)
    place = [prune_by] if prune_by else []
    named = [] if part else [c for c in order if c in target.columns]
    if touched is None and place and not existing_partitions(wh, table):
        touched = []  # A new table holds no ids.
    looked_for = [*place, *named] if touched is None else []
    listed = partition_values(batch, looked_for) if looked_for else []
    if place:
        # Only the partitions the batch falls in can hold its ids (a bounded list).
        if touched is None:
            touched = [{prune_by: value} for value in {p[prune_by] for p in listed}]
        target = target.where(partition_match(place, touched))
    known = target.select(*place, key, *([*order, part] if part else []))
    if named and listed:
        stored = {tuple(p.values()) for p in partition_values(target, named)}
        if {tuple(p[c] for c in named) for p in listed} <= stored:
            # Probably a repeated load, as all its files have rows here, so the ids alone are compared first.
            if batch.select(key).join(known.select(key).hint("merge"), key, "left_anti").limit(1).isEmpty():
                return 0 if count else None
    kept = rows_with_new_ids(batch, known, key, order, place, part, shares)
    added = Observation()
    if count:
        kept = kept.observe(added, F.count(F.lit(1)).alias("rows"))
    append_rows(wh, table, kept.select(*[F.col(f.name).cast(f.dataType) for f in wh.read(table).schema]))
    return added.get["rows"] if count else None


def load_hashed_deliveries(wh: Warehouse, rows: DataFrame, one_by_one: bool = True) -> dict:
    """Load every delivery into its service's hashed table.

    Returns the rows added per service (None when loaded one by one, where
    counting after every delivery would cost a pass per delivery).

    ``one_by_one`` loads each delivery as its own merge, in extraction order,
    as a monthly scheduled load would; otherwise all deliveries of a service
    go in one ordered merge.
    """
    added = {}
    for service in SERVICES:
        table = f"{service}_tripdata"
        ensure_table(wh, table, HASHED_TABLE, partition_by=["pickup_month"])
        ours = rows.where(F.col("taxi_type") == service)
        if one_by_one:
            for batch in stored_deliveries(wh, ours):
                insert_new_ids(wh, table, hashed_rows(batch), prune_by="pickup_month", count=False)
            added[service] = None
        else:
            added[service] = insert_new_ids(wh, table, hashed_rows(ours), prune_by="pickup_month")
    return added


def hashed_tables(wh: Warehouse) -> DataFrame:
    """Every stored row of the service tables, with its service."""
    frames = [wh.read(f"{s}_tripdata").select(F.lit(s).alias("service"), *HASHED_TRIP.names)
              for s in SERVICES]
    return frames[0].unionByName(frames[1])


class RepeatLoadError(AssertionError):
    """A repeated load added rows."""


def load_month_hashed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in order, then all of them again; the repeat adds nothing."""
    wh = Warehouse.for_run(spark, "hashed_load")
    rows = landed_trips(spark, data_dir)
    load_hashed_deliveries(wh, rows, one_by_one=True)
    again = load_hashed_deliveries(wh, rows, one_by_one=False)
    if any(again.values()):
        raise RepeatLoadError(f"repeat load added rows: {again}")
    return hashed_tables(wh)


def backfill_months(wh: Warehouse, rows: DataFrame, start: TimeLike, end: TimeLike) -> dict:
    """Load all deliveries of the files of ``start``..``end`` months in one run."""
    months = [m.strftime("%Y-%m") for m, _ in month_windows(start, end)]
    in_range = rows.where(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).isin(months))
    return load_hashed_deliveries(wh, in_range, one_by_one=False)


def backfill_months_job(spark: SparkSession, data_dir: str, start: TimeLike = "2019-01-01",
                        end: TimeLike = "2021-01-01") -> DataFrame:
    """One set-based backfill of 2019-2020."""
    wh = Warehouse.for_run(spark, "backfill")
    backfill_months(wh, landed_trips(spark, data_dir), start, end)
    return hashed_tables(wh)


# --- Day-partitioned loads keyed by a binary five-field id ----------------------------

def partitioned_rows(rows: DataFrame) -> DataFrame:
    """Delivery rows with the binary id and day partition. The table stores money as exact decimals."""
    cols = []
    for name in PARTITIONED_TRIP.fieldNames():
        if name == "unique_row_id":
            cols.append(row_id_binary(FIVE_FIELDS).alias(name))
        elif name == "filename":
            cols.append(F.col("source_file").alias(name))
        elif name == "pickup_date":
            cols.append(F.to_date("pickup_datetime").alias(name))
        else:
            cols.append(F.col(name))
    return rows.select(*cols, "extracted_at")


PARTITIONED_TABLE = struct(", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in PARTITIONED_TRIP.fields
    if f.name != "pickup_date") + ", pickup_date date")


def load_partitioned_deliveries(wh: Warehouse, rows: DataFrame) -> dict:
    added = {}
    for service in SERVICES:
        table = f"{service}_tripdata_by_day"
        ensure_table(wh, table, PARTITIONED_TABLE, partition_by=["pickup_date"])
        batch = partitioned_rows(rows.where(F.col("taxi_type") == service))
        added[service] = insert_new_ids(wh, table, batch, prune_by="pickup_date", shares=2)
    return added


def load_month_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into day-partitioned tables, twice; the repeat adds nothing."""
    wh = Warehouse.for_run(spark, "partitioned_load")
    rows = landed_trips(spark, data_dir)
    load_partitioned_deliveries(wh, rows)
    again = load_partitioned_deliveries(wh, rows)
    if any(again.values()):
        raise RepeatLoadError(f"repeat load added rows: {again}")
    frames = [wh.read(f"{s}_tripdata_by_day")
              .select(F.lit(s).alias("service"), *PARTITIONED_TRIP.fieldNames())
              for s in SERVICES]
    out = frames[0].unionByName(frames[1])
    return out.withColumn("unique_row_id", F.lower(F.hex("unique_row_id")))


# --- Queries over first and later deliveries ------------------------------------------

def new_trip_rows(rows: DataFrame) -> DataFrame:
    """Later-delivery rows whose seven-field id is absent from first deliveries."""
    flagged = first_delivery_flag(rows).withColumn("unique_row_id", row_id_hex(SEVEN_FIELDS))
    firsts = flagged.where("is_first_delivery").select("taxi_type", "unique_row_id")
    later = flagged.where(~F.col("is_first_delivery"))
    fresh = later.join(firsts, ["taxi_type", "unique_row_id"], "left_anti")
    return fresh.select("unique_row_id", *CANONICAL_TRIP.fieldNames())


def new_trip_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_trip_rows(landed_trips(spark, data_dir))


RAW_BY_FILE = struct(", ".join(f"{f.name} {f.dataType.simpleString()}"
                               for f in CANONICAL_TRIP.fields if f.name != "taxi_type")
                     + ", taxi_type string, source_file string")


def apply_deliveries_by_file(wh: Warehouse, rows: DataFrame, table: str = "raw_trips") -> DataFrame:
    """Store the first delivery of each file, then let every later one replace the rows of its file.

    Files do not affect each other, so the second deliveries of all files go in together, then the third ones, and so on.
    """
    ensure_table(wh, table, RAW_BY_FILE, partition_by=["taxi_type", "source_file"])
    numbered = number_deliveries(rows)
    append_rows(wh, table, numbered.where("turn = 1").hint("rebalance", "taxi_type", "source_file"))
    turns = numbered.agg(F.max("turn")).first()[0] or 0
    for turn in range(2, turns + 1):
        delete_insert(wh, table, numbered.where(F.col("turn") == turn), keys=["taxi_type", "source_file"])
    return wh.read(table)


def delete_insert_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with each file's rows replaced by those of its newer deliveries, one after another."""
    wh = Warehouse.for_run(spark, "delete_insert")
    stored = apply_deliveries_by_file(wh, landed_trips(spark, data_dir))
    return stored.select(*CANONICAL_TRIP.fieldNames(), "source_file")


def merge_upsert_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage first deliveries, then upsert the staged later deliveries by trip key."""
    wh = Warehouse.for_run(spark, "upsert")
    flagged = first_delivery_flag(landed_trips(spark, data_dir))
    lookup = read_table(spark, data_dir, "payment_types")
    target = stage_trips_wide(flagged.where("is_first_delivery"), lookup)
    write_staged_window(wh, target, WINDOW_START, WINDOW_END)
    source = stage_trips_wide(flagged.where(~F.col("is_first_delivery")), lookup)
    merge_upsert(wh, "trips", source.withColumn("pickup_month", pickup_month()), WIDE_KEY,
                 partitions_from_source=True)
    return wh.read("trips").select(*STAGED_TRIP.fieldNames())


def rebuild_by_month(wh: Warehouse, raw: DataFrame, lookup: DataFrame,
                     windows: Sequence[tuple]) -> DataFrame:
    """Stage each month window in turn by time-window replacement; a window reads only its own months."""
    months = stored_months(wh, raw)
    for start, end in windows:
        landed = months.where(pickup_month_range(start, end))
        write_staged_window(wh, stage_trips_wide(landed, lookup, start, end), start, end)
    return wh.read("trips").select(*STAGED_TRIP.fieldNames())


def replace_time_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2019-2020 month by month, newest first, with one month run twice."""
    wh = Warehouse.for_run(spark, "window_rebuild")
    raw = conform_trips(trip_tables(spark, data_dir))
    lookup = read_table(spark, data_dir, "payment_types")
    windows = list(reversed(month_windows(WINDOW_START, WINDOW_END)))
    windows.append(windows[len(windows) // 2])
    return rebuild_by_month(wh, raw, lookup, windows)


def full_refresh_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage first deliveries incrementally, then rebuild the table from nothing."""
    wh = Warehouse.for_run(spark, "full_refresh")
    rows = first_delivery_flag(landed_trips(spark, data_dir))
    lookup = read_table(spark, data_dir, "payment_types")
    stale = stage_trips_wide(rows.where("is_first_delivery").drop("source_file",
                                                                   "is_first_delivery"),
                             lookup)
    write_staged_window(wh, stale, WINDOW_START, WINDOW_END)
    fresh = stage_trips_wide(conform_trips(trip_tables(spark, data_dir)), lookup)
    full_refresh(wh, "trips", fresh.withColumn("pickup_month", pickup_month()),
                 STAGED_TABLE_SCHEMA, partition_by=["pickup_month"])
    return wh.read("trips").select(*STAGED_TRIP.fieldNames())


def affected_windows(later_rows: DataFrame, start: TimeLike = WINDOW_START,
                     end: TimeLike = WINDOW_END) -> list[tuple]:
    """Month windows of ``[start, end)`` holding a pickup of a later-delivery row."""
    months = {r[0] for r in later_rows.select(pickup_month().alias("m")).distinct().collect()}
    return [(s, e) for s, e in month_windows(start, end) if s.date() in months]


def refresh_reports_after_redelivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the fare report from first deliveries, then refresh only the
    months that later deliveries touch."""
    wh = Warehouse.for_run(spark, "redelivery")
    rows = first_delivery_flag(landed_trips(spark, data_dir))
    lookup = read_table(spark, data_dir, "payment_types")
    first = rows.where("is_first_delivery")
    staged = stage_trips_wide(first, lookup)
    stored = write_staged_window(wh, staged, WINDOW_START, WINDOW_END)
    build_daily_fare_report(wh, stored.select(*STAGED_TRIP.fieldNames()))
    months = stored_months(wh, rows.drop("is_first_delivery"))
    for start, end in affected_windows(rows.where(~F.col("is_first_delivery"))):
        landed = months.where(pickup_month_range(start, end))
        write_staged_window(wh, stage_trips_wide(landed, lookup, start, end), start, end)
        window_rows = wh.read("trips").where(pickup_month_range(start, end))
        build_daily_fare_report(wh, window_rows.select(*STAGED_TRIP.fieldNames()),
                                start, end)
    return wh.read("daily_fare_report")


def rows_by_source_file(loaded: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Stored rows whose file name matches each LIKE pattern."""
    counts = [F.count_if(F.col("filename").like(p)).alias(f"_p{i}")
              for i, p in enumerate(patterns)]
    entries = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"_p{i}").alias("rows"))
                        for i, p in enumerate(patterns)])
    return loaded.agg(*counts).select(F.inline(entries))


def rows_by_source_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of 2020 files among the stored rows of the hashed monthly load."""
    wh = Warehouse.for_run(spark, "rows_by_file")
    load_hashed_deliveries(wh, landed_trips(spark, data_dir), one_by_one=False)
    return rows_by_source_file(hashed_tables(wh),
                               ["yellow_tripdata_2020%", "green_tripdata_2020%"])


# --- DuckDB SQL stating the same results ----------------------------------------------

# Canonical trips with their landed file name.
LANDED_TRIPS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(NULL AS DOUBLE) AS airport_fee, 'yellow' AS taxi_type, extracted_at, source_file
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(CASE WHEN NOT isnan(passenger_count) THEN passenger_count END AS BIGINT),
       trip_distance, CAST(CASE WHEN NOT isnan(RatecodeID) THEN RatecodeID END AS BIGINT),
       store_and_fwd_flag, PULocationID, DOLocationID,
       CAST(CASE WHEN NOT isnan(payment_type) THEN payment_type END AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, CAST(NULL AS DOUBLE), 'green', extracted_at,
       source_file
FROM green_trips
"""

# Field texts of the row ids: digits, whole-second times, two-decimal amounts.
_ID_TEXTS_SQL = """
  CAST(vendor_id AS VARCHAR), strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
  strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), CAST(pu_location_id AS VARCHAR),
  CAST(do_location_id AS VARCHAR)"""
_ID_AMOUNTS_SQL = """,
  CAST(CAST(ROUND(CAST(fare_amount AS DECIMAL(38,9)), 2) AS DECIMAL(38,2)) AS VARCHAR),
  CAST(CAST(ROUND(CAST(trip_distance AS DECIMAL(38,9)), 2) AS DECIMAL(38,2)) AS VARCHAR)"""
SEVEN_FIELD_ID_SQL = f"md5(concat_ws(''{',' + _ID_TEXTS_SQL}{_ID_AMOUNTS_SQL}))"
FIVE_FIELD_ID_SQL = f"md5(concat_ws(''{',' + _ID_TEXTS_SQL}))"

_HASHED_COLUMNS_SQL = """vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge"""

# Final tables of loading every delivery in extraction order, insert-only by id.
HASHED_LOAD_SQL = f"""
SELECT taxi_type AS service, unique_row_id, source_file AS filename, {_HASHED_COLUMNS_SQL}
FROM (SELECT *, {SEVEN_FIELD_ID_SQL} AS unique_row_id FROM ({LANDED_TRIPS_SQL}))
QUALIFY dense_rank() OVER (PARTITION BY taxi_type, unique_row_id
                           ORDER BY extracted_at, source_file) = 1
"""

PARTITIONED_LOAD_SQL = f"""
SELECT taxi_type AS service, unique_row_id, source_file AS filename,
       CAST(pickup_datetime AS DATE) AS pickup_date, vendor_id, pickup_datetime,
       dropoff_datetime, passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
       CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
       CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM (SELECT *, {FIVE_FIELD_ID_SQL} AS unique_row_id FROM ({LANDED_TRIPS_SQL}))
QUALIFY dense_rank() OVER (PARTITION BY taxi_type, unique_row_id
                           ORDER BY extracted_at, source_file) = 1
"""

_FLAGGED_SQL = f"""
SELECT *, extracted_at = MIN(extracted_at) OVER (PARTITION BY taxi_type, source_file)
            AS is_first_delivery
FROM ({LANDED_TRIPS_SQL})
"""

NEW_TRIP_ROWS_SQL = f"""
WITH f AS (SELECT *, {SEVEN_FIELD_ID_SQL} AS unique_row_id FROM ({_FLAGGED_SQL}))
SELECT unique_row_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, taxi_type,
       extracted_at
FROM f later
WHERE NOT later.is_first_delivery
  AND NOT EXISTS (SELECT 1 FROM f first WHERE first.is_first_delivery
                  AND first.taxi_type = later.taxi_type
                  AND first.unique_row_id = later.unique_row_id)
"""

DELETE_INSERT_BY_FILE_SQL = f"""
SELECT * FROM ({LANDED_TRIPS_SQL})
QUALIFY extracted_at = MAX(extracted_at) OVER (PARTITION BY taxi_type, source_file)
"""

ROWS_BY_SOURCE_FILE_SQL = f"""
SELECT 'yellow_tripdata_2020%' AS pattern,
       COUNT(*) FILTER (WHERE filename LIKE 'yellow_tripdata_2020%') AS rows
FROM ({HASHED_LOAD_SQL})
UNION ALL
SELECT 'green_tripdata_2020%', COUNT(*) FILTER (WHERE filename LIKE 'green_tripdata_2020%')
FROM ({HASHED_LOAD_SQL})
"""
