"""Monthly file manifests: which files to expect, fetch and load.

A manifest has one row per service and month with the file name that month's
delivery carries. It is built with ``sequence``/``explode`` on the services
frame, so no join produces the service-month grid, and it is checked against
the fetch log with grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import TimeLike, date_lit

# File name pattern of each service's monthly file; fhv files are gzip CSV.
FILE_SUFFIX = {"fhv": ".csv.gz"}
DEFAULT_SUFFIX = ".parquet"


def file_name(service: Column, month: Column) -> Column:
    """``<service>_tripdata_YYYY-MM`` with the service's suffix."""
    suffix = F.lit(DEFAULT_SUFFIX)
    for name, ext in FILE_SUFFIX.items():
        suffix = F.when(service == name, F.lit(ext)).otherwise(suffix)
    return F.concat(service, F.lit("_tripdata_"), F.date_format(month, "yyyy-MM"), suffix)


def months_between(start: TimeLike, end: TimeLike) -> Column:
    """Array of month starts from ``start``'s month to ``end``'s month, both included."""
    return F.sequence(F.trunc(date_lit(start), "month"), F.trunc(date_lit(end), "month"),
                      F.expr("INTERVAL 1 MONTH"))


def month_manifest(services: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """One row per service of ``services`` and month of the range."""
    return (services.select("service", F.explode(months_between(start, end)).alias("file_month"))
                    .withColumn("file_name", file_name(F.col("service"), F.col("file_month"))))


def expected_files(spark: SparkSession, ranges: Mapping[str, tuple[TimeLike, TimeLike]]
                   ) -> DataFrame:
    """Manifest of several services, each with its own month range."""
    frames = [month_manifest(spark.range(1).select(F.lit(s).alias("service")), a, b)
              for s, (a, b) in ranges.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def fetch_summary(fetches: DataFrame) -> DataFrame:
    """Per service and month: attempts, whether one succeeded, the latest status."""
    return (fetches.groupBy("service", "file_month")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.max(F.col("status") == "ok").alias("fetched"),
                        F.max_by("status", F.struct("started_at", "fetch_id"))
                         .alias("last_status")))


def missing_files(expected: DataFrame, fetches: DataFrame) -> DataFrame:
    """Expected files without a successful fetch, with attempts and latest status."""
    summary = fetch_summary(fetches)
    joined = expected.join(summary, ["service", "file_month"], "left")
    return (joined.where(~F.coalesce(F.col("fetched"), F.lit(False)))
                  .select("service", "file_month",
                          F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
                           .alias("attempts"),
                          "last_status"))


def with_fetch_status(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Manifest rows with ``loadable``: the file has a successful fetch."""
    ok = (fetches.where(F.col("status") == "ok")
                 .select("service", F.col("file_month")).distinct()
                 .withColumn("loadable", F.lit(True)))
    return (manifest.join(ok, ["service", "file_month"], "left")
                    .withColumn("loadable", F.coalesce("loadable", F.lit(False))))


# Trip services and their month ranges in the landed data.
TRIP_RANGES = {
    "yellow": ("2019-01-01", "2020-12-01"),
    "green": ("2019-01-01", "2020-12-01"),
    "fhv": ("2019-01-01", "2019-12-01"),
}


def reconcile_deliveries(fetches: DataFrame, trips: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the successful fetches in the log with the rows that landed, delivery by delivery.

    ``trips`` holds the landed table of each service to compare. One row for each service, file and delivery time on either
    side; a fetch without an end time is a delivery of its own.
    """
    logged = fetches.where((F.col("status") == "ok") & F.col("service").isin(list(trips))).select(
        "service", "file_name", F.col("finished_at").alias("delivered_at"), F.lit(1).alias("ok"), F.lit(0).alias("landed"))
    both = reduce(DataFrame.unionByName, [rows.select(
        F.lit(service).alias("service"), F.col("source_file").alias("file_name"), F.col("extracted_at").alias("delivered_at"),
        F.lit(0).alias("ok"), F.lit(1).alias("landed")) for service, rows in trips.items()], logged)
    counted = both.groupBy("service", "file_name", "delivered_at").agg(
        F.sum("ok").alias("ok_fetches"), F.sum("landed").alias("landed_rows"))
    state = F.when(F.col("landed_rows") == 0, "not_landed").when(F.col("ok_fetches") == 0, "not_logged").otherwise("matched")
    return counted.withColumn("state", state)
