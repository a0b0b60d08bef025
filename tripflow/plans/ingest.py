"""Ingestion: land monthly files of a date range into the raw trip tables.

The manifest lists the files a range should hold; files without a successful
fetch are skipped and reported, and the run fails when no file loads. Loaded
rows are conformed into the canonical (or narrow) layout, with times cut to
whole seconds, and appended to the raw table; duplicates are left for
staging to remove.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.time import TimeLike, file_month
from tripflow.operators.conform import conform_trips, narrow_trips
from tripflow.plans.loading import LANDED_TRIPS_SQL, landed_trips
from tripflow.operators.writers import (Warehouse, append_rows, create_empty_like,
                                        ensure_table, truncate_insert, write_parquet)
from tripflow.schemas import (CANONICAL_TRIP, CANONICAL_TRIP_COMMENTS, NARROW_TRIP, YELLOW_FILE,
                              YELLOW_TEXT_IDS)
from tripflow.session import new_run_dir
from tripflow.sources.files import CSV_FORM, scan_csv_positional, scan_csv_typed, write_named_files
from tripflow.sources.manifest import (TRIP_RANGES, expected_files, missing_files,
                                       month_manifest, reconcile_deliveries, with_fetch_status)
from tripflow.sources.tables import read_table, trip_tables

log = logging.getLogger(__name__)

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


class NothingLoaded(RuntimeError):
    """No file of the range could be loaded."""


@dataclass
class FileSelection:
    """Files of a range split into those to load and those skipped."""

    loaded: list[str]
    skipped: list[str]


def select_files(spark: SparkSession, fetches: DataFrame, services: list[str],
                 start: TimeLike, end: TimeLike) -> FileSelection:
    """Manifest of the range checked against the fetch log (one row per file)."""
    services_df = spark.createDataFrame([(s,) for s in services], "service string")
    manifest = with_fetch_status(month_manifest(services_df, start, end), fetches)
    rows = manifest.select("file_name", "loadable").collect()
    loaded = sorted(r.file_name for r in rows if r.loadable)
    skipped = sorted(r.file_name for r in rows if not r.loadable)
    if skipped:
        log.warning("skipping files without a successful fetch: %s", ", ".join(skipped))
    if not loaded:
        raise NothingLoaded(f"no file of {services} {start}..{end} could be loaded")
    return FileSelection(loaded, skipped)


def whole_seconds(df: DataFrame, columns=TIME_COLUMNS) -> DataFrame:
    """Cut trip times to whole seconds, as wall-clock text that no time zone shifts."""
    return df.withColumns({c: F.substring(F.col(c).cast("string"), 1, 19).cast("timestamp_ntz")
                           for c in columns if c in df.columns})


def landed_files(spark: SparkSession, data_dir: str, selection: FileSelection,
                 services: list[str]) -> dict[str, DataFrame]:
    """Rows of the selected files, per service (a file is its rows' ``source_file``)."""
    tables = trip_tables(spark, data_dir)
    return {s: tables[s].where(F.col("source_file").isin(selection.loaded)) for s in services}


def ingest_trips(spark: SparkSession, data_dir: str, wh: Warehouse,
                 services: list[str], start: TimeLike, end: TimeLike,
                 layout: str = "wide", table: str = "raw_trips") -> tuple[DataFrame, list[str]]:
    """Append the range's loadable files to the raw table; returns (table, skipped)."""
    selection = select_files(spark, read_table(spark, data_dir, "file_fetches"),
                             services, start, end)
    frames = landed_files(spark, data_dir, selection, services)
    if layout == "wide":
        rows, schema = conform_trips(frames), CANONICAL_TRIP
    else:
        rows, schema = narrow_trips(frames), NARROW_TRIP
    ensure_table(wh, table, schema, comments=CANONICAL_TRIP_COMMENTS if layout == "wide"
                 else None)
    append_rows(wh, table, whole_seconds(rows))
    return wh.read(table), selection.skipped


def ingest_trips_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land yellow and green files of 2019-2020 into an empty raw table."""
    wh = Warehouse.for_run(spark, "ingest_wide")
    table, _ = ingest_trips(spark, data_dir, wh, ["yellow", "green"], "2019-01-01",
                            "2020-12-31", "wide")
    return table


def ingest_trips_narrow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land yellow and green files of 2019-2020 into the narrow raw table."""
    wh = Warehouse.for_run(spark, "ingest_narrow")
    table, _ = ingest_trips(spark, data_dir, wh, ["yellow", "green"], "2019-01-01",
                            "2020-12-31", "narrow", table="raw_trips_narrow")
    return table


def reset_table_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land 2019-2020 into the raw table, then replace it by an empty canonical table."""
    wh = Warehouse.for_run(spark, "reset_raw")
    ingest_trips(spark, data_dir, wh, ["yellow", "green"], "2019-01-01", "2020-12-31")
    return create_empty_like(wh, "raw_trips", CANONICAL_TRIP)


def month_manifest_job(spark: SparkSession, data_dir: str, start: TimeLike = "2019-01-31",
                       end: TimeLike = "2020-03-15") -> DataFrame:
    """File names to fetch per service of the fetch log, months of the range inclusive."""
    services = read_table(spark, data_dir, "file_fetches").select("service").distinct()
    return month_manifest(services, start, end)


def missing_month_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files never fetched successfully, with their attempts."""
    return missing_files(expected_files(spark, TRIP_RANGES),
                         read_table(spark, data_dir, "file_fetches"))


def _rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_table(spark, data_dir, f"{s}_trips").select(
        F.lit(s).alias("service"), F.col("source_file").alias("file_name"))
        for s in TRIP_RANGES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.groupBy("service", "file_name").agg(F.count(F.lit(1)).alias("rows"))


def scan_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest entry: loaded or skipped, and the rows it holds."""
    manifest = with_fetch_status(expected_files(spark, TRIP_RANGES),
                                 read_table(spark, data_dir, "file_fetches"))
    counted = manifest.join(_rows_per_file(spark, data_dir), ["service", "file_name"], "left")
    return counted.select(
        "service", "file_month", "file_name",
        F.when(F.col("loadable"), "loaded").otherwise("skipped").alias("status"),
        F.when(F.col("loadable"), F.coalesce(F.col("rows"), F.lit(0))).otherwise(0)
         .cast("bigint").alias("rows"))


def scan_month_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = scan_month_files(spark, data_dir)
    if report.where(F.col("status") == "loaded").limit(1).isEmpty():
        raise NothingLoaded("no file of the manifest could be loaded")
    return report


def reconcile_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of taxi files that were logged but never landed, or landed but were never logged."""
    return reconcile_deliveries(read_table(spark, data_dir, "file_fetches"), trip_tables(spark, data_dir))


def csv_month_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each yellow monthly file as headed gzip CSV, and read all of them back with a declared schema."""
    folder = f"{new_run_dir(spark, 'csv_roundtrip')}/yellow"
    name = F.regexp_replace("source_file", r"\.parquet$", ".csv.gz")
    yellow = read_table(spark, data_dir, "yellow_trips").select(name.alias("file"), *YELLOW_FILE.names)
    write_named_files(yellow, folder, "file", options={**CSV_FORM, "compression": "gzip"})
    return scan_csv_typed(spark, folder, YELLOW_FILE, with_file_name=True)


# The columns of the staging table that copied CSV rows pass through before they get an id.
CSV_STAGING = T.StructType([T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType()),
                            *YELLOW_TEXT_IDS.fields])


def copy_csv_by_position(wh: Warehouse, table: str, paths: str | Sequence[str]) -> DataFrame:
    """Empty the staging table, then copy the fields of yellow CSV files into its trip columns by position.

    The row id and the file name stay NULL. A line or value that does not fit fails the load, which keeps the old rows.
    """
    ensure_table(wh, table, CSV_STAGING)
    none = F.lit(None).cast("string")
    rows = scan_csv_positional(wh.spark, paths, YELLOW_TEXT_IDS)
    return truncate_insert(wh, table, rows.select(none.alias("unique_row_id"), none.alias("filename"), "*"))


def export_monthly_parquet(trips: DataFrame, folder: str) -> None:
    """One Parquet folder per taxi type and file month."""
    out = trips.withColumn("month", F.date_format(file_month(F.col("source_file")), "yyyy-MM"))
    write_parquet(out.drop("source_file").hint("rebalance", "taxi_type", "month"), folder,
                  partition_by=["taxi_type", "month"])


def read_monthly_parquet(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(folder)
    return df.select(F.to_date(F.col("month"), "yyyy-MM").alias("file_month"),
                     *CANONICAL_TRIP.names)


def export_monthly_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "monthly_parquet")
    folder = wh.path("trips_by_month")
    export_monthly_parquet(landed_trips(spark, data_dir), folder)
    return read_monthly_parquet(spark, folder)


# --- DuckDB SQL stating the same results ----------------------------------------------

_OK_FILES_SQL = "SELECT DISTINCT file_name FROM file_fetches WHERE status = 'ok'"

INGEST_TRIPS_WIDE_SQL = f"""
SELECT * EXCLUDE (source_file) FROM ({LANDED_TRIPS_SQL})
WHERE source_file IN ({_OK_FILES_SQL})
  AND regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) BETWEEN '2019-01' AND '2020-12'
"""

INGEST_TRIPS_NARROW_SQL = f"""
SELECT taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       payment_type AS payment_type_id, extracted_at
FROM ({INGEST_TRIPS_WIDE_SQL})
"""

MONTH_MANIFEST_SQL = """
SELECT service, CAST(m AS DATE) AS file_month,
       service || '_tripdata_' || strftime(m, '%Y-%m')
         || CASE WHEN service = 'fhv' THEN '.csv.gz' ELSE '.parquet' END AS file_name
FROM (SELECT DISTINCT service FROM file_fetches),
     generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-03-01', INTERVAL 1 MONTH) AS g(m)
"""

_EXPECTED_SQL = """
SELECT service, CAST(m AS DATE) AS file_month,
       service || '_tripdata_' || strftime(m, '%Y-%m')
         || CASE WHEN service = 'fhv' THEN '.csv.gz' ELSE '.parquet' END AS file_name
FROM (VALUES ('yellow', TIMESTAMP '2020-12-01'), ('green', TIMESTAMP '2020-12-01'),
             ('fhv', TIMESTAMP '2019-12-01')) AS s(service, last_month),
     generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) AS g(m)
WHERE m <= last_month
"""

MISSING_MONTH_FILES_SQL = f"""
SELECT e.service, e.file_month, COUNT(f.fetch_id) AS attempts,
       arg_max(f.status, (f.started_at, f.fetch_id)) AS last_status
FROM ({_EXPECTED_SQL}) e
LEFT JOIN file_fetches f ON f.service = e.service AND f.file_month = e.file_month
GROUP BY e.service, e.file_month
HAVING COUNT(*) FILTER (WHERE f.status = 'ok') = 0
"""

SCAN_MONTH_FILES_SQL = f"""
WITH counts AS (
  SELECT 'yellow' AS service, source_file, COUNT(*) AS n FROM yellow_trips GROUP BY 1, 2
  UNION ALL SELECT 'green', source_file, COUNT(*) FROM green_trips GROUP BY 1, 2
  UNION ALL SELECT 'fhv', source_file, COUNT(*) FROM fhv_trips GROUP BY 1, 2
), ok AS (SELECT DISTINCT service, file_month FROM file_fetches WHERE status = 'ok')
SELECT e.service, e.file_month, e.file_name,
       CASE WHEN ok.service IS NOT NULL THEN 'loaded' ELSE 'skipped' END AS status,
       CASE WHEN ok.service IS NOT NULL THEN COALESCE(c.n, 0) ELSE 0 END AS rows
FROM ({_EXPECTED_SQL}) e
LEFT JOIN ok ON ok.service = e.service AND ok.file_month = e.file_month
LEFT JOIN counts c ON c.service = e.service AND c.source_file = e.file_name
"""

CSV_MONTH_ROUNDTRIP_SQL = """
SELECT replace(source_file, '.parquet', '.csv') AS filename, * EXCLUDE (source_file, extracted_at)
FROM yellow_trips
"""

EXPORT_MONTHLY_PARQUET_SQL = f"""
SELECT CAST(strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01', '%Y-%m-%d')
            AS DATE) AS file_month, * EXCLUDE (source_file)
FROM ({LANDED_TRIPS_SQL})
"""

RECONCILE_DELIVERIES_SQL = """
WITH logged AS (
  SELECT service, file_name, finished_at AS delivered_at, COUNT(*) AS n FROM file_fetches
  WHERE status = 'ok' AND service IN ('yellow', 'green') GROUP BY ALL),
landed AS (
  SELECT 'yellow' AS service, source_file AS file_name, extracted_at AS delivered_at, COUNT(*) AS n FROM yellow_trips GROUP BY ALL
  UNION ALL SELECT 'green', source_file, extracted_at, COUNT(*) FROM green_trips GROUP BY ALL)
SELECT coalesce(a.service, b.service) AS service, coalesce(a.file_name, b.file_name) AS file_name,
       coalesce(a.delivered_at, b.delivered_at) AS delivered_at, coalesce(a.n, 0) AS ok_fetches, coalesce(b.n, 0) AS landed_rows,
       CASE WHEN b.n IS NULL THEN 'not_landed' WHEN a.n IS NULL THEN 'not_logged' ELSE 'matched' END AS state
FROM logged a FULL JOIN landed b ON a.service = b.service AND a.file_name = b.file_name AND a.delivered_at = b.delivered_at
"""
