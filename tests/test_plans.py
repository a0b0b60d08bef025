"""Physical plans keep the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import Warehouse
from tripflow.plans import analytics, staging
from tripflow.sources.tables import read_table, trip_tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_one_column_query_reads_one_column(spark, small_dir):
    text = plan_text(analytics.zero_fare_count_job(spark, small_dir))
    assert "ReadSchema: struct<fare_amount:double>" in text


def test_time_window_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(analytics.vendor_trip_count_job(spark, small_dir))
    assert "EqualTo(VendorID,1)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-06-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2020-01-01T00:00)" in text


def test_staging_broadcasts_the_lookup_and_limits_before_the_shuffle(spark, small_dir):
    staged = staging.stage_trips_wide(conform_trips(trip_tables(spark, small_dir)),
                                      read_table(spark, small_dir, "payment_types"))
    staged.collect()
    text = plan_text(staged)
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text


def test_relational_paths_stay_in_the_jvm(spark, small_dir):
    for job in (analytics.zone_pair_flows_job, analytics.fare_correction_audit_job,
                staging.stage_trips_narrow_job):
        text = plan_text(job(spark, small_dir))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_staging_sorts_trips_by_time_first(spark, small_dir):
    staged = staging.stage_trips_wide(conform_trips(trip_tables(spark, small_dir)), read_table(spark, small_dir, "payment_types"))
    sorts = [line for line in plan_text(staged).splitlines() if line.startswith("Arguments: [") and " ASC NULLS FIRST" in line]
    assert sorts and all(line.startswith("Arguments: [pickup_datetime#") for line in sorts)
