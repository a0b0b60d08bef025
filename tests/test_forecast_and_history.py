"""Report history, pickup forecasts and scan costs against cases worked out by hand and held-out months."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripflow.operators.writers import Warehouse
from tripflow.plans import forecast, reports
from tripflow.schemas import CANONICAL_TRIP

FIRST, SECOND, THIRD = (dt.datetime(2020, month, 1) for month in (4, 5, 6))


def raw_trip(at, fare, payment=1, vendor=1):
    pickup = dt.datetime(2020, 3, 5, 8)
    known = {"vendor_id": vendor, "pickup_datetime": pickup, "dropoff_datetime": pickup, "payment_type": payment,
             "fare_amount": fare, "taxi_type": "yellow", "extracted_at": at}
    return tuple(known.get(name) for name in CANONICAL_TRIP.names)


def test_a_group_that_vanishes_ends_with_no_trips(spark):
    # The second delivery moves the trip from card to cash, the third repeats it and adds one.
    rows = [raw_trip(FIRST, 10.0), raw_trip(FIRST, 10.0), raw_trip(SECOND, 12.5, 2), raw_trip(THIRD, 12.5, 2),
            raw_trip(THIRD, 3.0, 2, vendor=2), raw_trip(SECOND, -4.0, 1, vendor=3)]
    lookup = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type_name string")
    found = reports.fare_report_history(spark.createDataFrame(rows, CANONICAL_TRIP), lookup)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("card", FIRST, SECOND, 1, 10.0), ("card", SECOND, None, 0, 0.0),
        ("cash", SECOND, THIRD, 1, 12.5), ("cash", THIRD, None, 2, 15.5)]


def test_forecasts_beat_last_week(spark, data_root):
    found = forecast.forecast_zone_demand_job(spark, os.path.join(data_root, "sf0.01"))

    def squares(name):
        return F.sum(F.pow(F.col(name) - F.col("actual_trips"), 2))

    model, naive, expected, actual, least = found.agg(
        squares("forecast_trips"), squares("naive_trips"), F.sum("forecast_trips"), F.sum("actual_trips"), F.min("forecast_trips")).first()
    assert model < 0.6 * naive and 0.7 * actual < expected < 1.4 * actual and least >= 0


def test_later_trips_do_not_change_a_forecast(spark):
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    past = [(1, dt.date(2020, 11, 25), 9, 4), (1, dt.date(2020, 11, 18), 9, 2), (None, dt.date(2020, 11, 18), 9, 2)]
    schema = "pu_location_id long, day date, hour int, trips long"

    def forecasts(rows):
        found = forecast.forecast_zone_demand(spark.createDataFrame(rows, schema), zones).collect()
        assert len(found) == 2 * 31 * 24
        return {(r.pu_location_id, r.hour_start): r.forecast_trips for r in found}

    assert forecasts(past) == forecasts([*past, (2, dt.date(2020, 12, 2), 9, 50)])
    assert set(forecasts([]).values()) == {0.0}
