"""Tables over files in place, and CSV fields bound by position. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tripflow.operators.writers import Warehouse
from tripflow.plans.ingest import CSV_STAGING, copy_csv_by_position
from tripflow.schemas import struct
from tripflow.session import session_conf
from tripflow.sources import external as E
from tripflow.sources.files import write_named_files

TYPED = struct("id string, at timestamp_ntz, n bigint, amount decimal(38,9)")


def put(path, *lines):
    path.write_text("\n".join(lines) + "\n")


def test_typed_csv_skips_surplus_fields_and_rejects_bad_values(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    put(folder / "a.csv", "x,y,z,w,more,rest", "007,2019-03-10 02:30:00,5,1.0000000005,a,b", ",,,,,", "8,2020-01-01 00:00:00.25,1,-2.5,c,d")
    wh = Warehouse.for_run(spark, "test_typed")
    E.define_typed_csv(wh, "t", str(folder), TYPED)
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = E.read_external(wh, "t").collect()
    assert set(map(tuple, rows)) == {("007", dt.datetime(2019, 3, 10, 2, 30), 5, Decimal("1.000000001")), (None,) * 4,
                                     ("8", dt.datetime(2020, 1, 1, 0, 0, 0, 250000), 1, Decimal("-2.5"))}
    put(folder / "b.csv", "x,y,z,w", "9,,,")
    put(folder / "a.csv", "x,y,z,w", "1,,,", "2,,,")
    assert sorted(r.id for r in E.read_external(wh, "t").collect()) == ["1", "2", "9"]
    put(folder / "b.csv", "x,y,z,w", "9,,five,")
    with pytest.raises(Exception, match="five"):
        E.read_external(wh, "t").collect()
    E.drop_external(wh, "t")
    assert not wh.exists("t") and not wh.exists("t_files") and len(list(folder.glob("*.csv"))) == 2


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_wildcards_show_files_added_later(spark, tmp_path, fmt):
    def add(name, n):
        rows = spark.sql(f"SELECT '{name}.{fmt}' AS file, {n}L AS n, double('NaN') AS x, timestamp_ntz'2019-03-10 02:30:00' AS at")
        write_named_files(rows, str(tmp_path), "file", fmt)

    for n, name in enumerate(("trips_2019-01", "trips_2020-01", "trips_2021-01", "notes_2019-01")):
        add(name, n)
    wh = Warehouse.for_run(spark, "test_wildcards")
    E.define_wildcard_files(wh, "t", str(tmp_path), [f"trips_2019-*.{fmt}", f"trips_2020-*.{fmt}"], fmt)
    assert sorted(r.n for r in E.read_external(wh, "t").collect()) == [0, 1]
    add("trips_2020-02", 7)
    rows = sorted(E.read_external(wh, "t").collect())
    assert [r.n for r in rows] == [0, 1, 7] and rows[2].x != rows[2].x and rows[2].at == dt.datetime(2019, 3, 10, 2, 30)
    E.drop_external(wh, "t")
    assert (tmp_path / f"trips_2020-02.{fmt}").exists()


def test_csv_is_copied_by_position_or_not_at_all(spark, tmp_path):
    line = ["1", "2019-03-10 02:30:00", "2019-03-10 02:40:00", "", "1.5", "1", "N", "161", "9", "1", *["0.5"] * 8]
    wh, good, bad = Warehouse.for_run(spark, "test_copy"), tmp_path / "good.csv", tmp_path / "bad.csv"
    for header in ([f"c{k}" for k in range(1, 19)], ["VendorID"] * 18):
        put(good, ",".join(header), ",".join(line), ",".join(line))
        rows = copy_csv_by_position(wh, "t", str(good)).collect()
        assert len(rows) == 2 and list(rows[0].asDict()) == CSV_STAGING.names
        assert (rows[0].filename, rows[0].VendorID, rows[0].passenger_count, rows[0].PULocationID, rows[0].extra) == (None, "1", None, "161", 0.5)
    for broken in (line[:-1], [*line, "7"], [*line[:-1], "much"]):
        put(bad, ",".join(header), ",".join(line), ",".join(broken))
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
            copy_csv_by_position(wh, "t", [str(good), str(bad)])
        assert wh.read("t").count() == 2


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_one_task_writes_many_named_files_whole(spark, tmp_path, fmt):
    rows = spark.range(6000).selectExpr(f"concat('f', id % 40, '.{fmt}') AS file", "id AS n")
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_named_files(rows, str(tmp_path), "file", fmt)
    assert len(list(tmp_path.glob(f"*.{fmt}"))) == 40
    for k in (0, 39):
        found = spark.read.schema("n long").format(fmt).option("header", True).load(str(tmp_path / f"f{k}.{fmt}"))
        assert sorted(r.n for r in found.collect()) == list(range(k, 6000, 40))
