"""Loads move each row once and leave stored files alone where nothing in them changes.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators import writers as W
from tripflow.plans import loading
from tripflow.schemas import struct
from tripflow.sources.tables import read_table
from tripflow.streaming import deliveries as D


def arrived(spark, day: int, zones: range):
    """Trips of one pickup day in a file that was extracted on ``day`` of July."""
    base = dict.fromkeys(D.ARRIVED_TRIP.names)
    base.update(vendor_id=1, pickup_datetime=dt.datetime(2019, 5, 1, 8), dropoff_datetime=dt.datetime(2019, 5, 1, 9),
                do_location_id=2, fare_amount=5.0, trip_distance=1.5, taxi_type="yellow", payment_type=1,
                extracted_at=dt.datetime(2019, 7, day), source_file="yellow_tripdata_2019-05.parquet", landed_file=f"f{day}")
    return spark.createDataFrame([tuple({**base, "pu_location_id": z}.values()) for z in zones], D.ARRIVED_TRIP)


def exchanges(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]


@pytest.mark.parametrize("part", [None, "part"])
def test_an_insert_only_merge_sends_nothing_through_the_driver(spark, capsys, monkeypatch, part):
    wh = W.Warehouse.for_run(spark, "test_plan")
    schema = struct("unique_row_id string, filename string, extracted_at timestamp_ntz, part string, day date")
    W.ensure_table(wh, "t", schema, ["day"])
    first = spark.sql("SELECT 'a' AS unique_row_id, 'f' AS filename, timestamp_ntz'2019-01-01' AS extracted_at, 'p' AS part, "
                      "CAST(NULL AS date) AS day")
    later = first.union(first.withColumn("unique_row_id", F.lit("b"))).withColumn("filename", F.lit("g"))
    written, append = [], loading.append_rows

    def keep(wh, table, rows):
        written.append(exchanges(rows, capsys))
        append(wh, table, rows)

    monkeypatch.setattr(loading, "append_rows", keep)
    assert loading.insert_new_ids(wh, "t", first, prune_by="day", part=part) == 1
    assert loading.insert_new_ids(wh, "t", later, prune_by="day", part=part) == 1
    assert [len(plan) for plan in written] == [1, 1] and "Broadcast" not in str(written)


def test_a_repeated_load_writes_nothing(spark, monkeypatch):
    wh = W.Warehouse.for_run(spark, "test_repeat")
    W.ensure_table(wh, "t", loading.HASHED_TABLE, ["pickup_month"])
    rows = loading.hashed_rows(arrived(spark, 1, range(3)))
    assert loading.insert_new_ids(wh, "t", rows, prune_by="pickup_month") == 3
    monkeypatch.setattr(loading, "append_rows", None)
    assert loading.insert_new_ids(wh, "t", rows, prune_by="pickup_month") == 0


def test_a_load_looks_through_its_rows_once_and_through_a_new_table_never(spark, monkeypatch):
    wh = W.Warehouse.for_run(spark, "test_passes")
    W.ensure_table(wh, "t", loading.PARTITIONED_TABLE, ["pickup_date"])
    trips = arrived(spark, 1, range(3))
    rows = loading.partitioned_rows(trips.union(trips.limit(1)).union(trips.withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz"))))
    looked, values = [], loading.partition_values

    def look(df, columns):
        looked.append(columns)
        return values(df, columns)

    monkeypatch.setattr(loading, "partition_values", look)
    assert loading.insert_new_ids(wh, "t", rows, prune_by="pickup_date") == 7
    assert looked == []
    assert loading.insert_new_ids(wh, "t", rows, prune_by="pickup_date") == 0
    assert looked == [["pickup_date", "filename"], ["filename"]]
    assert loading.insert_new_ids(wh, "t", loading.partitioned_rows(arrived(spark, 2, range(2, 5))), prune_by="pickup_date") == 2
    assert wh.read("t").count() == 9


@pytest.mark.parametrize("table", ["trips_dedup", "raw_trips"])
def test_a_new_delivery_leaves_the_stored_files_of_its_month(spark, small_dir, table):
    wh = W.Warehouse.for_run(spark, "test_files")
    handle = D.dedup_handler(wh) if table == "trips_dedup" else D.fare_report_handler(
        wh, read_table(spark, small_dir, "payment_types"))
    handle(arrived(spark, 1, range(3)), 0)
    before = set(wh.read(table).inputFiles())
    handle(arrived(spark, 2, range(2, 5)), 1)
    assert before < set(wh.read(table).inputFiles())
    assert wh.read(table).count() == (5 if table == "trips_dedup" else 6)


def test_a_landed_file_is_read_for_its_own_service_only(spark, monkeypatch, tmp_path):
    late, none = dt.datetime(2019, 6, 2, 8), None
    for service, layout in D.LANDED_LAYOUTS.items():
        pickup = next(c for c in layout.names if c.endswith("pickup_datetime"))
        for day, times in ((1, [late, late, none]), (2, [late, none, late.replace(month=7)])):
            base = {**dict.fromkeys(layout.names), "source_file": f"{service}.parquet", "extracted_at": dt.datetime(2019, 8, day)}
            spark.createDataFrame([tuple({**base, pickup: t}.values()) for t in times], layout).coalesce(1).write.parquet(
                f"{tmp_path}/{service}/delivery={day}")
    wh, batches, handler = W.Warehouse.for_run(spark, "test_services"), [], D.hashed_load_handler

    def seen(wh, services):
        handle = handler(wh, services)

        def see(batch, epoch_id):
            batches.append([r.taxi_type for r in batch.select("taxi_type").distinct().collect()])
            handle(batch, epoch_id)
        return see

    monkeypatch.setattr(D, "hashed_load_handler", seen)
    monkeypatch.setattr(loading, "partition_values", None)  # the months of a batch are looked up once, before the merge
    for _ in range(2):
        D.load_new_files(spark, wh, {s: f"{tmp_path}/{s}/delivery=*" for s in D.LANDED_LAYOUTS}, wh.path("_checkpoint"))
        assert batches == [["yellow"], ["yellow"], ["green"], ["green"]]
        stored = loading.hashed_tables(wh).groupBy("service", "pickup_datetime").count().collect()
        # Repeats inside the first delivery stay, and the second one adds its new id only.
        assert {tuple(r) for r in stored} == {(s, t, n) for s in D.LANDED_LAYOUTS for t, n in ((late, 2), (none, 1), (late.replace(month=7), 1))}
