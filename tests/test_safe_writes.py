"""Writes that fail, deliveries in several files, and times that a zone could shift."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripflow.operators import writers as W
from tripflow.operators.conform import conform_schema
from tripflow.plans.loading import LANDED_TRIP, apply_deliveries_by_file, landed_trips
from tripflow.schemas import struct
from tripflow.sources.tables import read_table
from tripflow.streaming import deliveries as D

MARCH = ("2019-03-01", "2019-04-01")


def failing(df):
    return df.withColumn("n", F.raise_error(F.lit("made to fail")).cast("bigint"))


@pytest.mark.parametrize("write", [
    lambda wh, df: W.replace_table(wh, "t", df),
    lambda wh, df: W.truncate_insert(wh, "t", df),
    lambda wh, df: W.full_refresh(wh, "t", df, df.schema),
    lambda wh, df: W.replace_where(wh, "t", F.col("n") == 1, df),
    lambda wh, df: W.replace_time_window(wh, "t", df, "at", *MARCH),
])
def test_a_failed_write_keeps_the_old_rows(spark, write):
    wh = W.Warehouse.for_run(spark, "test_failed")
    rows = spark.sql("SELECT 1L AS n, timestamp_ntz'2019-03-02 00:00:00' AS at")
    W.replace_table(wh, "t", rows)
    with pytest.raises(Exception, match="made to fail"):
        write(wh, failing(rows))
    assert [r.n for r in wh.read("t").collect()] == [1]
    write(wh, rows.withColumn("n", F.lit(5).cast("bigint")))
    assert [r.n for r in wh.read("t").collect()] == [5]


def test_a_window_replacement_keeps_rows_without_a_time_and_drops_odd_partition_names(spark):
    wh = W.Warehouse.for_run(spark, "test_window")
    W.ensure_table(wh, "t", struct("n bigint, at timestamp_ntz, part string"), ["part"])
    rows = spark.sql("""SELECT 1L AS n, timestamp_ntz'2019-03-02 00:00:00' AS at, 'a:b' AS part
                        UNION ALL SELECT 2L, timestamp_ntz'2019-03-03 00:00:00', 'c'
                        UNION ALL SELECT 3L, NULL, 'c'""")
    W.append_rows(wh, "t", rows)
    new = spark.sql("SELECT 9L AS n, timestamp_ntz'2019-03-05 00:00:00' AS at, 'c' AS part")
    W.replace_time_window(wh, "t", new, "at", *MARCH)
    assert sorted(r.n for r in wh.read("t").collect()) == [3, 9]


def test_a_view_shows_files_that_came_later(spark, tmp_path):
    wh = W.Warehouse.for_run(spark, "test_view")
    spark.range(3).write.parquet(f"{tmp_path}/x")
    view = W.create_view(wh, "v", f"SELECT id FROM parquet.`{tmp_path}/x`")
    assert view.count() == 3
    spark.range(2).write.mode("append").parquet(f"{tmp_path}/x")
    assert wh.read("v").count() == 5


def test_a_delivery_may_arrive_in_several_files_and_twice(spark, small_dir):
    trips = (landed_trips(spark, small_dir).where("taxi_type = 'yellow' AND source_file LIKE '%2019-03%'")
             .withColumn("number", F.monotonically_increasing_id() % 3).checkpoint())
    trips = trips.union(trips.where("number = 1").withColumn("number", F.lit(2).cast("bigint")))
    lookup = read_table(spark, small_dir, "payment_types")
    stored = []
    for files in ([F.lit("all")], [F.when(F.col("number") == k, str(k)) for k in range(3)]):
        wh = W.Warehouse.for_run(spark, "test_parts")
        load, report = D.hashed_load_handler(wh, ("yellow",)), D.fare_report_handler(wh, lookup)
        for at in sorted(r[0] for r in trips.select("extracted_at").distinct().collect()):
            for file in [*files, files[-1]]:
                batch = (trips.where(F.col("extracted_at") == F.lit(at).cast("timestamp_ntz"))
                         .withColumn("landed_file", F.concat(F.lit(f"{at}/"), file)).where("landed_file IS NOT NULL"))
                load(batch, 0)
                report(batch, 0)
        stored.append((wh.read("yellow_tripdata").groupBy("unique_row_id").count(), wh.read("raw_trips").count(),
                       wh.read("daily_fare_report")))
    (ids, raw, days), (ids_in_parts, raw_in_parts, days_in_parts) = stored
    assert raw == raw_in_parts > 0
    assert ids.exceptAll(ids_in_parts).isEmpty() and ids_in_parts.exceptAll(ids).isEmpty()
    assert days.exceptAll(days_in_parts).isEmpty() and days_in_parts.exceptAll(days).isEmpty()


@pytest.mark.parametrize("partitions", [[], ["part"]])
def test_a_swap_that_was_stopped_is_finished_at_the_next_use(spark, monkeypatch, partitions):
    wh = W.Warehouse.for_run(spark, "test_swap")
    rows = spark.sql("SELECT 1L AS n, 'a' AS part UNION ALL SELECT 2L, 'b'")
    W.replace_table(wh, "t", rows, partitions)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("forget_successors", "settle", "partition_columns"):
        with monkeypatch.context() as stopped:
            stopped.setattr(W.Warehouse, step, stop)
            with pytest.raises(KeyboardInterrupt):
                W._swap_in(wh, "t", lambda fresh: rows.selectExpr("n + 2 AS n", "part").write.saveAsTable(
                    wh.name(fresh), partitionBy=partitions or None))
        again = W.Warehouse(spark, wh.root, wh.database)
        kept = sorted(r.n for r in again.read("t").collect())
        assert kept == ([1, 2] if step == "forget_successors" else [3, 4]), step
    W.replace_table(again, "t", rows, partitions)
    again.drop("t")
    assert not W.Warehouse(spark, wh.root, wh.database).exists("t")


def test_a_stopped_report_stream_keeps_all_days(spark, small_dir, monkeypatch):
    lookup = read_table(spark, small_dir, "payment_types")
    trips = (landed_trips(spark, small_dir).where("taxi_type = 'green' AND source_file LIKE '%2019-0%'")
             .withColumn("landed_file", F.col("source_file")).checkpoint())
    early, late = trips.where("source_file < 'green_tripdata_2019-04'"), trips.where("source_file >= 'green_tripdata_2019-04'")
    wh = W.Warehouse.for_run(spark, "test_stream")
    D.fare_report_handler(wh, lookup)(early, 0)
    days = wh.read("daily_fare_report").where("trip_date < '2019-03-20'").checkpoint()
    settle = W.Warehouse.settle

    def stop(self, table):
        if table == "daily_fare_report" and table not in self._settled:
            raise KeyboardInterrupt
        settle(self, table)

    with monkeypatch.context() as stopped:
        stopped.setattr(W.Warehouse, "settle", stop)
        with pytest.raises(KeyboardInterrupt):
            D.fare_report_handler(wh, lookup)(late, 1)
    assert not spark.catalog.tableExists(wh.name("daily_fare_report"))
    again = W.Warehouse(spark, wh.root, wh.database)
    D.fare_report_handler(again, lookup)(late, 1)
    assert not days.isEmpty() and days.exceptAll(again.read("daily_fare_report")).isEmpty()


def test_the_last_of_three_deliveries_stays(spark):
    wh = W.Warehouse.for_run(spark, "test_three")
    rows = spark.sql("""SELECT col1 AS vendor_id, 'yellow' AS taxi_type, col2 AS source_file,
                        CAST(col3 AS timestamp_ntz) AS extracted_at FROM VALUES
                        (1L, 'a', '2020-01-01'), (2L, 'a', '2020-02-01'), (3L, 'a', '2020-03-01'), (4L, 'a', '2020-03-01'),
                        (5L, 'b', '2020-01-01'), (6L, 'c', '2020-01-01'), (7L, 'c', '2020-04-01')""")
    stored = apply_deliveries_by_file(wh, conform_schema(rows, LANDED_TRIP))
    assert sorted(r.vendor_id for r in stored.collect()) == [3, 4, 5, 7]
