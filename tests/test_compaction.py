"""Merging small files: every row stays, a second run changes nothing, and a failed run loses nothing."""

from __future__ import annotations

import random

import pytest
from tripflow.operators import compaction as C
from tripflow.operators.writers import Warehouse, append_rows, ensure_table
from tripflow.schemas import struct


def many_files(spark, label):
    """A table with a day of many files, one of a single file, and rows without a day."""
    wh = Warehouse.for_run(spark, label)
    ensure_table(wh, "t", struct("n bigint, day date"), ["day"])
    for k in range(4):
        days = "if(id % 3 = 0, date'2020-01-01', null)" if k else "if(id % 3 = 0, date'2020-01-01', date'2020-01-02')"
        append_rows(wh, "t", spark.range(k * 30, k * 30 + 30, 1, 2 if k else 1).selectExpr("id AS n", f"{days} AS day"))
    return wh


def files(wh):
    return sorted((str(r.day), r.file) for r in C.partition_files(wh, "t").collect())


def test_files_are_merged_once(spark):
    wh = many_files(spark, "test_merge")
    before = files(wh)
    assert C.compact_partitions(wh, "t") == 2
    after = files(wh)
    assert len(after) == 3 and len(before) == 14
    assert [f for f in after if f in before] == [f for f in before if f[0] == "2020-01-02"]
    assert sorted(r.n for r in wh.read("t").collect()) == list(range(120))
    assert C.compact_partitions(wh, "t") == 0 and files(wh) == after
    append_rows(wh, "t", spark.sql("SELECT 500L AS n, date'2020-01-01' AS day"))
    assert C.compact_partitions(wh, "t") == 1
    assert wh.read("t").where("day = '2020-01-01'").count() == 41


def test_a_stopped_run_loses_and_doubles_no_row(spark, monkeypatch):
    wh = many_files(spark, "test_stop")
    switches = []

    def stop_at_the_second(values):
        switches.append(values)
        if len(switches) == 2:
            raise RuntimeError("stopped")
        return spec(values)

    spec = C.partition_spec
    monkeypatch.setattr(C, "partition_spec", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        C.compact_partitions(wh, "t")
    wh.refresh("t")
    assert sorted(r.n for r in wh.read("t").collect()) == list(range(120))
    monkeypatch.undo()
    assert C.compact_partitions(wh, "t") == 1
    assert sorted(r.n for r in wh.read("t").collect()) == list(range(120))


def test_no_two_merged_files_are_small():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([1, 5, 40, 99, 100, 300, rng.randrange(1, 120)]) for _ in range(rng.randrange(1, 30))]
        places = C.pack_files(sizes, 100)
        merged = sorted(sum(s for s, p in zip(sizes, places) if p == k) for k in set(places))
        assert sorted(set(places)) == list(range(len(merged)))
        assert len(merged) == 1 or merged[0] + merged[1] >= 100
