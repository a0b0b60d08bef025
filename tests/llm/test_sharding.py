"""Transfers between shards against all possible ones, and documents before and after resharding."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import sharding


def all_flows(sizes, capacities):
    """Every way to send whole bytes from the old shards to the new ones."""
    if not sizes:
        yield []
        return
    for row in itertools.product(*(range(min(sizes[0], c) + 1) for c in capacities)):
        if sum(row) == sizes[0]:
            for rest in all_flows(sizes[1:], [c - x for c, x in zip(capacities, row)]):
                yield [row, *rest]


@pytest.mark.parametrize("seed", range(30))
def test_no_other_transfers_cost_less(seed):
    rng = np.random.default_rng(seed)
    sizes, costs = rng.integers(0, 5, 3).tolist(), rng.integers(0, 6, (3, 3)).astype(float)
    capacities = rng.multinomial(sum(sizes) + seed % 3, [0.2, 0.3, 0.5]).tolist()
    for cost in (costs, 1 - np.eye(3)):
        flow = sharding.cheapest_transfers(sizes, capacities, cost)
        assert flow.sum(axis=1).tolist() == sizes and (flow.sum(axis=0) <= capacities).all() and (flow >= 0).all()
        assert (flow * cost).sum() == min((np.array(x) * cost).sum() for x in all_flows(sizes, capacities))
    with pytest.raises(ValueError):
        sharding.cheapest_transfers([5], [2, 2])


@pytest.mark.parametrize("files", [1, 3, 20])
def test_every_document_gets_a_slot(spark, tmp_path, monkeypatch, files):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    rows = [(k % 290, None if k % 7 == 0 else "é" * (k * k % 50), k % 3, "x", "y") for k in range(300)] + [(None, "", 1, None, None)]
    path = f"{tmp_path}/docs with spaces"
    spark.createDataFrame(rows, "doc_id long, text string, shard int, file string, document string").repartition(files).write.parquet(path)
    docs = spark.read.parquet(path)
    pieces = sharding.plan_shards(docs, 8)
    found = sharding.apply_plan(docs, pieces, f"{tmp_path}/new").collect()
    assert Counter(tuple(r.document) for r in found) == Counter(rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.document.text or "").encode()) + 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(slots) == 8
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 101
    assert any(not p.cut for p in pieces) == (files == 20)


def test_rewritten_files_hold_only_what_was_cut(spark, tmp_path):
    path = f"{tmp_path}/docs"
    spark.range(0, 1000, 1, 10).select(F.col("id").alias("doc_id"), F.lit("word").alias("text")).write.parquet(path)
    docs = spark.read.parquet(path)
    for shards, rewritten in ((10, 0), (2, 0), (3, 100)):
        pieces = sharding.plan_shards(docs, shards)
        assert sum(p.end - p.first for p in pieces if p.cut) == rewritten
        sizes = sharding.apply_plan(docs, pieces, f"{tmp_path}/{shards}").groupBy("shard").count().collect()
        assert sorted(n for _, n in sizes) == sorted(1000 // shards + (k < 1000 % shards) for k in range(shards))
        if rewritten:
            assert spark.read.parquet(f"{tmp_path}/{shards}").count() == rewritten


def test_an_empty_table_has_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.sharding_job(spark, str(tmp_path)).isEmpty()
