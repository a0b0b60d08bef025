"""Small hand-built cases for the operators' edge behaviour.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException
from tripflow.functions.time import month_starts, month_windows
from tripflow.operators import checks as C
from tripflow.operators.conform import conform_schema, conform_trips, normalize_names
from tripflow.operators.writers import (DuplicateKeyError, Warehouse, WindowViolation,
                                        ensure_table, merge_upsert, replace_time_window)
from tripflow.plans.catalog import brand_average_price, extract_product_records
from tripflow.plans.loading import insert_new_ids
from tripflow.plans.staging import stage_trips_wide
from tripflow.schemas import CANONICAL_TRIP, YELLOW_FILE, struct
from tripflow.sources.files import scan_by_extension, scan_csv_typed

T0 = dt.datetime(2019, 10, 5, 8, 30, 0)


def trip(**values):
    """A canonical trip row with defaults for every unspecified column."""
    row = {f.name: None for f in CANONICAL_TRIP.fields}
    row.update(vendor_id=1, pickup_datetime=T0, dropoff_datetime=T0 + dt.timedelta(minutes=9),
               pu_location_id=10, do_location_id=20, fare_amount=9.5, trip_distance=1.25,
               payment_type=1, taxi_type="yellow", extracted_at=dt.datetime(2019, 11, 1))
    row.update(values)
    return tuple(row[f.name] for f in CANONICAL_TRIP.fields)


def trips(spark, *rows):
    return spark.createDataFrame(list(rows), CANONICAL_TRIP)


# --- Row ids ---------------------------------------------------------------------------


# --- Insert-only merge -----------------------------------------------------------------


# --- Window replacement ----------------------------------------------------------------

STAGE = struct("id bigint, ts timestamp_ntz, month date")


def _rows(spark, *pairs):
    data = [(i, ts, dt.date(ts.year, ts.month, 1)) for i, ts in pairs]
    return spark.createDataFrame(data, STAGE)


def test_window_bounds_and_untouched_rows(spark):
    wh = Warehouse.for_run(spark, "test_window")
    ensure_table(wh, "w", STAGE, partition_by=["month"])
    start, end = dt.datetime(2019, 10, 1), dt.datetime(2019, 11, 1)
    replace_time_window(wh, "w", _rows(spark, (1, dt.datetime(2019, 9, 30, 23, 59)),
                                       (2, dt.datetime(2019, 11, 1))),
                        "ts", "2019-09-01", "2019-12-01")
    out = replace_time_window(wh, "w", _rows(spark, (3, start), (4, end - dt.timedelta(seconds=1))),
                              "ts", start, end)
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4]
    # Rerunning the window with fewer rows deletes the old ones and empties nothing else.
    out = replace_time_window(wh, "w", _rows(spark, (5, start)), "ts", start, end)
    assert sorted(r.id for r in out.collect()) == [1, 2, 5]
    # An empty result for a window drops its emptied partition.
    out = replace_time_window(wh, "w", _rows(spark).limit(0), "ts", start, end)
    assert sorted(r.id for r in out.collect()) == [1, 2]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name('w')}").collect()]
    assert "month=2019-10-01" not in parts


def test_batch_row_outside_window_is_rejected(spark):
    wh = Warehouse.for_run(spark, "test_reject")
    ensure_table(wh, "w", STAGE, partition_by=["month"])
    with pytest.raises(WindowViolation):
        replace_time_window(wh, "w", _rows(spark, (1, dt.datetime(2019, 11, 1))), "ts",
                            "2019-10-01", "2019-11-01")
    assert wh.read("w").count() == 0


def test_upsert_rejects_repeated_keys_and_moves_rows(spark):
    wh = Warehouse.for_run(spark, "test_upsert")
    ensure_table(wh, "u", STAGE, partition_by=["month"])
    merge_upsert(wh, "u", _rows(spark, (1, dt.datetime(2019, 10, 3)),
                                (2, dt.datetime(2019, 10, 4))), ["id"])
    with pytest.raises(DuplicateKeyError):
        merge_upsert(wh, "u", _rows(spark, (3, T0), (3, T0)), ["id"])
    out = merge_upsert(wh, "u", _rows(spark, (1, dt.datetime(2019, 12, 3))), ["id"])
    got = sorted((r.id, r.month) for r in out.collect())
    assert got == [(1, dt.date(2019, 12, 1)), (2, dt.date(2019, 10, 1))]


# --- Staging rules ---------------------------------------------------------------------

def test_staging_prefers_latest_valid_row_and_groups_null_keys(spark):
    lookup = spark.createDataFrame([(1, "card"), (2, "cash")],
                                   "payment_type_id bigint, payment_type_name string")
    raw = trips(spark,
                trip(fare_amount=8.0),
                trip(fare_amount=-8.0, extracted_at=dt.datetime(2019, 12, 1)),
                trip(pu_location_id=None, fare_amount=5.0),
                trip(pu_location_id=None, fare_amount=6.0),
                trip(pu_location_id=7, payment_type=9),
                trip(vendor_id=None))
    out = {(r.pu_location_id, r.fare_amount, r.payment_type_name)
           for r in stage_trips_wide(raw, lookup).collect()}
    assert out == {(10, 8.0, "card"), (None, 6.0, "card"), (7, 9.5, None)}


def test_tied_extraction_prefers_larger_fare_then_payment(spark):
    lookup = spark.createDataFrame([(1, "card")], "payment_type_id bigint, payment_type_name string")
    raw = trips(spark, trip(fare_amount=8.0, payment_type=None), trip(fare_amount=8.0,
                                                                      payment_type=1))
    out = stage_trips_wide(raw, lookup).collect()
    assert len(out) == 1 and out[0].payment_type == 1


# --- Months ----------------------------------------------------------------------------

def test_month_ranges_floor_to_month_and_cross_year_end():
    assert month_starts("2019-01-31", "2019-03-15") == [
        dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)]
    assert month_starts("2019-12-15", "2020-01-10")[-1] == dt.date(2020, 1, 1)
    assert len(month_windows("2019-01-01", "2021-01-01")) == 24


# --- Schema drift ----------------------------------------------------------------------

def test_conform_matches_names_by_case_and_fills_missing(spark):
    df = spark.createDataFrame([(1, 2.0, float("nan"))],
                               "VENDORID bigint, PAYMENT_TYPE double, Passenger_Count double")
    out = conform_schema(normalize_names(df), CANONICAL_TRIP).first()
    assert out.vendor_id == 1 and out.payment_type == 2 and out.passenger_count is None
    assert out.airport_fee is None and out.fare_amount is None


def test_conform_stacks_long_and_double_layouts(spark):
    yellow = spark.createDataFrame([(1, 3)], "VendorID bigint, RatecodeID bigint")
    green = spark.createDataFrame([(2, 5.0)], "VendorID bigint, RatecodeID double")
    out = conform_trips({"yellow": yellow, "green": green})
    assert sorted((r.taxi_type, r.rate_code_id) for r in out.collect()) == [
        ("green", 5), ("yellow", 3)]


# --- CSV and mixed folders -------------------------------------------------------------

def test_typed_csv_fails_on_a_bad_number(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("VendorID,passenger_count\n1,2\nx,3\n")
    schema = struct("VendorID bigint, passenger_count bigint")
    with pytest.raises(Exception):
        scan_csv_typed(spark, str(path), schema).collect()


def test_typed_csv_binds_by_header_and_reads_header_only_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("passenger_count,VendorID\n2,1\n")
    (tmp_path / "b.csv").write_text("VendorID,passenger_count\n")
    schema = struct("VendorID bigint, passenger_count bigint")
    rows = scan_csv_typed(spark, str(tmp_path), schema).collect()
    assert [(r.VendorID, r.passenger_count) for r in rows] == [(1, 2)]


def test_mixed_folder_skips_unknown_suffixes(spark, tmp_path):
    (tmp_path / "readme.md").write_text("not data\n")
    header = ",".join(YELLOW_FILE.names)
    (tmp_path / "yellow_tripdata_2019-02.csv").write_text(header + "\n" + ",".join(
        ["1", "2019-02-01 10:00:00", "2019-02-01 10:10:00"] + [""] * 15) + "\n")
    rows, skipped = scan_by_extension(spark, str(tmp_path), YELLOW_FILE)
    assert skipped == ["readme.md"]
    assert [r.filename for r in rows.collect()] == ["yellow_tripdata_2019-02.csv"]


# --- JSON catalogue pages --------------------------------------------------------------

def test_product_fields_missing_null_and_text_prices(spark):
    docs = spark.createDataFrame([
        (1, '{"products":[{"id":1,"brand":"Acme","price":"12.5"},'
            '{"id":2,"brand":null,"price":"N/A"},{"id":"x","price":3}]}'),
        (2, '{"products":[]}'),
        (3, '{"products":[{"id":4,'),
    ], "doc_id bigint, body string")
    out = sorted((r.doc_id, r.position, r.product_id, r.brand, r.price)
                 for r in extract_product_records(docs).collect())
    assert out == [(1, 0, 1, "Acme", 12.5), (1, 1, 2, None, None), (1, 2, None, "N/A", 3.0)]
    ranked = {r.brand: (r.avg_price, r.rank)
              for r in brand_average_price(extract_product_records(docs)).collect()}
    assert ranked["Acme"] == (12.5, 1) and ranked[None] == (None, 3)


# --- Checks ----------------------------------------------------------------------------

def test_checks_pass_on_empty_tables_and_fail_where_they_should(spark):
    empty = spark.createDataFrame([], "id bigint")
    report = C.run_column_checks(empty, "t", [C.not_null("id"), C.unique("id")])
    assert all(r.passed for r in report.collect())
    starter = spark.createDataFrame([(1,), (None,)], "id bigint")
    report = {r.check_name: r.failures for r in C.run_column_checks(
        starter, "starter", [C.not_null("id"), C.unique("id")]).collect()}
    assert report == {"not_null": 1, "unique": 0}
    codes = spark.createDataFrame([(1,), (6,), (None,)], "id bigint")
    accepted = C.run_column_checks(codes, "t", [C.accepted_values("id", [1, 2, 3, 4, 5])])
    assert accepted.first().failures == 1
    one = spark.createDataFrame([(0,)], "n bigint")
    assert C.run_column_checks(one, "t", [C.positive("n")]).first().failures == 1
    assert not C.row_count_check(one, "t", ">", 1).first().passed
    with pytest.raises(C.DataQualityError):
        C.enforce(C.run_column_checks(starter, "starter", [C.not_null("id")]))


def test_unknown_table_raises(spark):
    wh = Warehouse.for_run(spark, "test_missing")
    with pytest.raises(AnalysisException):
        wh.read("nope").collect()


def test_sql_check_compares_one_value(spark):
    ok = C.query_check(spark, "SELECT COUNT(*) > :n FROM range(3)", True, "t", "more_than",
                       args={"n": 1}).first()
    bad = C.query_check(spark, "SELECT COUNT(*) FROM range(3)", 2, "t", "two_rows").first()
    assert ok.passed and ok.failures == 0 and ok.column_name is None
    assert not bad.passed and bad.failures == 1


def test_row_count_check_runs_with_column_checks(spark):
    one = spark.createDataFrame([(5,)], "n bigint")
    report = {r.check_name: (r.column_name, r.failures) for r in C.run_column_checks(
        one, "t", [C.positive("n"), C.row_count_above(1), C.row_count_above(0)]).collect()}
    assert report == {"positive": ("n", 0), "row_count_greater_than_1": (None, 1),
                      "row_count_greater_than_0": (None, 0)}
