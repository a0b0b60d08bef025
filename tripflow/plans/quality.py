"""The pipeline's declared quality checks, run after the writes they guard.

Checks of the payment lookup, the staged trips and the fare report are
evaluated as aggregates over each stored table and reported one row per
check; any failure fails the run after the report is complete.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import checks as C
from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import Warehouse, replace_table
from tripflow.plans.analytics import unaccepted_payment_codes
from tripflow.plans.layouts import load_payment_seed
from tripflow.plans.reports import (DAILY_FARE_REPORT_SQL, build_daily_fare_report,
                                    fare_report_checks)
from tripflow.plans.staging import STAGED_TRIPS_WIDE_SQL, build_staged_trips, staged_trip_checks
from tripflow.sources.tables import read_table, trip_tables

log = logging.getLogger(__name__)


def lookup_checks(lookup: DataFrame) -> DataFrame:
    return C.run_column_checks(lookup, "payment_types", [
        C.not_null("payment_type_id"), C.unique("payment_type_id"),
        C.not_null("payment_type_name")])


def run_staging_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup, staging and report, then report every declared check."""
    wh = Warehouse.for_run(spark, "checks")
    lookup = load_payment_seed(wh, read_table(spark, data_dir, "payment_types"))
    staged = build_staged_trips(wh, conform_trips(trip_tables(spark, data_dir)), lookup)
    report_table = build_daily_fare_report(wh, staged)
    report = C.combine_reports([lookup_checks(lookup), staged_trip_checks(staged),
                                fare_report_checks(report_table)])
    stored = replace_table(wh, "check_results", report)
    C.enforce(stored)
    return stored


def enforce_payment_codes(wh: Warehouse, staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Store how many staged trips have a payment code that the lookup lacks; fail once that is stored, if there are any."""
    report = replace_table(wh, "payment_code_report", unaccepted_payment_codes(staged, lookup))
    if not report.isEmpty():
        raise C.DataQualityError(f"staged trips have unknown payment codes; see {wh.name('payment_code_report')}")
    return report


def build_checked_trips(wh: Warehouse, raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stage trips into the warehouse; the run fails if a payment code is not in the lookup."""
    staged = build_staged_trips(wh, raw, lookup)
    enforce_payment_codes(wh, staged, lookup)
    return staged


def check_accepted_payment_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report of a staging run, whether the run passed or failed."""
    wh = Warehouse.for_run(spark, "payment_codes")
    try:
        build_checked_trips(wh, conform_trips(trip_tables(spark, data_dir)), read_table(spark, data_dir, "payment_types"))
    except C.DataQualityError as failure:
        log.error("staging run failed: %s", failure)
    return wh.read("payment_code_report")


# Check results over the staged window, as DuckDB SQL.
RUN_STAGING_CHECKS_SQL = f"""
WITH s AS ({STAGED_TRIPS_WIDE_SQL}), r AS ({DAILY_FARE_REPORT_SQL})
SELECT 'payment_types' AS table_name, 'payment_type_id' AS column_name,
       'not_null' AS check_name, COUNT(*) FILTER (WHERE payment_type_id IS NULL) AS failures
FROM payment_types
UNION ALL SELECT 'payment_types', 'payment_type_id', 'unique',
       COUNT(payment_type_id) - COUNT(DISTINCT payment_type_id) FROM payment_types
UNION ALL SELECT 'payment_types', 'payment_type_name', 'not_null',
       COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types
UNION ALL SELECT 'stage_trips_wide', 'pickup_datetime', 'not_null',
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM s
UNION ALL SELECT 'stage_trips_wide', NULL, 'row_count_greater_than_zero',
       CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END FROM s
UNION ALL SELECT 'daily_fare_report', 'trip_count', 'non_negative',
       COUNT(*) FILTER (WHERE trip_count < 0) FROM r
"""
RUN_STAGING_CHECKS_SQL = f"SELECT *, failures = 0 AS passed FROM ({RUN_STAGING_CHECKS_SQL})"
