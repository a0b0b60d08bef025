"""Quantiles, periods, numbered rows and travel times against plain Python and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators import checks as C
from tripflow.operators.conform import conform_trips
from tripflow.operators.history import periods
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.ranking import number_rows
from tripflow.operators.writers import Warehouse
from tripflow.plans import quality, travel
from tripflow.sources.tables import read_table, trip_tables


def test_quantiles_match_sorted_groups(spark):
    rng = random.Random(2)
    groups = {"one": [3.5], "equal": [2.0] * 50, None: [rng.gauss(0, 1) for _ in range(999)],
              "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(700)],
              "tied": [rng.choice([0.1, 0.2, 0.3]) for _ in range(400)]}
    rows = [(name, x) for name, values in groups.items() for x in values]
    rows += [("one", None), ("one", math.nan), ("tied", math.inf), ("none", None)]
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, x double").repartition(5), ["name"], "x", shares).collect()
    assert {(r.name, r.share): r.quantile for r in found} == {
        (name, share): sorted(values)[max(math.ceil(share * len(values)), 1) - 1] for name, values in groups.items() for share in shares}
    assert exact_quantiles(spark.createDataFrame([], "name string, x double"), ["name"], "x", shares).isEmpty()


def test_a_value_that_returns_opens_a_new_period(spark):
    at = [dt.datetime(2020, month, day) for month in (1, 2, 3) for day in (1, 15)]
    rows = spark.createDataFrame(
        [("p", t, x, None) for t, x in zip(at, ["a", "a", "a", "b", "a", None])] + [("q", at[0], None, "z")],
        "key string, at timestamp_ntz, x string, y string")
    assert sorted(map(tuple, periods(rows, "key", "at", ["x", "y"]).collect()), key=str) == sorted([
        ("p", at[0], at[3], "a", None, False), ("p", at[3], at[4], "b", None, False), ("p", at[4], at[5], "a", None, False),
        ("p", at[5], None, None, None, True), ("q", at[0], None, None, "z", True)], key=str)


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(5000).select(F.col("id"), (F.xxhash64("id") % 40).alias("x"), F.lit("kept").alias("_n"))
    rows = rows.withColumn("x", F.when(F.col("x") != 7, F.col("x")))
    order = [F.col("x").desc_nulls_last(), F.col("id").asc()]
    found = number_rows(rows.drop("_n").repartition(6), order).collect()
    expected = sorted(((r.x, r.id) for r in rows.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.x, r.id) for r in sorted(found, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in found) == list(range(1, 5001))


def test_travel_times_between_zones(spark):
    def trip(minutes, pickup=1, dropoff=2, file="a", start="2019-03-10 01:50:00"):
        begin = dt.datetime.fromisoformat(start)
        return ("B1", begin, begin + dt.timedelta(minutes=minutes), pickup, dropoff, None, None, file)

    trips = [trip(10), trip(10), trip(20), trip(20, file="b"), trip(40), trip(5, 3, 9), trip(0), trip(-5), trip(9, None), trip(7, start="2019-04-30 23:59:00")]
    staged = spark.createDataFrame(trips, "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                   "pickup_location_id long, dropoff_location_id long, sr_flag long, affiliated_base_number string, source_file string")
    zones = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None)], "LocationID long, Zone string")
    found = travel.fhv_zone_travel_times(staged, zones).withColumn("p90_seconds", F.round("p90_seconds", 6))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2019, 3, 1), 1, 2, "One", "Two", 4, 1200.0, 2040.0), (dt.date(2019, 3, 1), 3, 9, None, None, 1, 300.0, 300.0),
        (dt.date(2019, 4, 1), 1, 2, "One", "Two", 1, 420.0, 420.0)]


def test_busiest_moments_of_a_fleet(spark):
    trips = [("b1", "2019-03-01 23:00:00", "2019-03-02 00:30:00"), (" B1\t", "2019-03-01 23:30:00", "2019-03-02 00:00:00"),
             ("B1", "2019-03-01 23:40:00", "2019-03-05 10:00:00"), ("B1", "2019-03-01 23:40:00", "2019-03-05 10:00:00"),
             ("B1", "2019-03-02 00:30:00", "2019-03-02 01:00:00"), ("B1", "2019-03-04 08:00:00", "2019-03-04 09:00:00"),
             ("B1", "2019-03-04 09:00:00", "2019-03-04 09:30:00"), ("B1", "2019-03-04 09:00:00", "2019-03-04 08:00:00")]
    staged = spark.createDataFrame([(b, dt.datetime.fromisoformat(x), dt.datetime.fromisoformat(y)) for b, x, y in trips],
                                   "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert sorted(map(tuple, travel.fhv_peak_fleet(staged).collect())) == [
        ("B1", dt.date(2019, 3, 1), 3, 3, dt.datetime(2019, 3, 1, 23, 40)), ("B1", dt.date(2019, 3, 2), 1, 2, dt.datetime(2019, 3, 2)),
        ("B1", dt.date(2019, 3, 4), 2, 2, dt.datetime(2019, 3, 4, 8))]


def test_unknown_payment_codes_fail_the_run_after_the_report(spark, small_dir):
    wh, lookup = Warehouse.for_run(spark, "test_codes"), read_table(spark, small_dir, "payment_types")
    trips = conform_trips(trip_tables(spark, small_dir))
    with pytest.raises(C.DataQualityError, match="payment_code_report"):
        quality.build_checked_trips(wh, trips, lookup)
    assert [r.payment_type for r in wh.read("payment_code_report").collect()] == [7]
    known = Warehouse.for_run(spark, "test_codes")
    assert not quality.build_checked_trips(known, trips.where("payment_type < 7"), lookup).isEmpty()
    assert known.read("payment_code_report").isEmpty()
