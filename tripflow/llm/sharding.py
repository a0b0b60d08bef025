"""Resharding of stored documents with the fewest bytes moved.

A shard is a list of files. From the sizes of the old shards and the capacities of the new ones, a
minimum-cost flow says how many bytes each shard hands to which other. The files of a shard are laid end to end and
cut where the flow says so. Files that no cut touches only change their place in the list. The others are rewritten.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import new_run_dir
from tripflow.sources.tables import read_table

SHARDS = 8
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class Piece:
    """Rows ``first`` to ``end`` (exclusive) of a file, and the place of the first one in its new shard."""

    file: str
    first: int
    end: int
    shard: int
    slot: int
    cut: bool


def cheapest_transfers(sizes: list[int], capacities: list[int], costs: np.ndarray | None = None) -> np.ndarray:
    """Bytes from each old shard to each new one, at the lowest total cost.

    ``costs`` are those of a byte; by default it is free to stay in the shard of the same number, and moving costs 1.
    Every step sends as much as fits along the cheapest path, which may take back what earlier steps have sent.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards are too small for the documents")
    if costs is None:
        costs = 1.0 - np.eye(len(sizes), len(capacities))
    flow, left, room = np.zeros(costs.shape, dtype=np.int64), np.array(sizes), np.array(capacities)
    while left.any():
        to_old, to_new = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        came_from, taken_back = np.zeros(len(room), dtype=int), np.full(len(left), -1)
        while True:
            ways = to_old[:, None] + costs
            nearer = ways.min(axis=0) < to_new
            to_new[nearer], came_from[nearer] = ways.min(axis=0)[nearer], ways.argmin(axis=0)[nearer]
            ways = np.where(flow > 0, to_new - costs, np.inf)
            nearer = ways.min(axis=1) < to_old
            if not nearer.any():
                break
            to_old[nearer], taken_back[nearer] = ways.min(axis=1)[nearer], ways.argmin(axis=1)[nearer]
        end = new = int(np.where(room > 0, to_new, np.inf).argmin())
        sent, returned = [], []
        while True:
            old = int(came_from[new])
            sent.append((old, new))
            new = int(taken_back[old])
            if new < 0:
                break
            returned.append((old, new))
        amount = min([left[old], room[end], *(flow[x] for x in returned)])
        for x in sent:
            flow[x] += amount
        for x in returned:
            flow[x] -= amount
        left[old] -= amount
        room[end] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (k < total % shards) for k in range(shards)]


def document_size(text: Column) -> Column:
    """Bytes of a document in a shard: those of its text, and one to end it. A missing text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _located(docs: DataFrame) -> DataFrame:
    """The documents with the file and row that each is stored in."""
    stored = docs.metadataColumn("_metadata")
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document"),
                       stored["file_path"].alias("file"), stored["row_index"].alias("row"))


def _rows_before(rows: DataFrame, cuts: list[tuple[str, int, int]]) -> list[int]:
    """How many rows of a block lie before each cut, given as file, block and bytes; the nearest row end is taken."""
    spark = rows.sparkSession
    wanted = spark.createDataFrame(pa.table({
        "cut": pa.array(range(len(cuts)), pa.int64()), "file": pa.array([x[0] for x in cuts], pa.string()),
        "block": pa.array([x[1] for x in cuts], pa.int64()), "bytes": pa.array([x[2] for x in cuts], pa.int64())}))
    so_far = F.sum("size").over(Window.partitionBy("file", "block").orderBy("row"))
    found = (rows.join(wanted.select("file", "block").distinct(), ["file", "block"]).withColumn("so_far", so_far)
             .join(wanted, ["file", "block"]).groupBy("cut")
             .agg(F.count_if(F.col("so_far") - F.col("size") / 2 <= F.col("bytes")).alias("rows")))
    return [n for _, n in sorted(found.collect())]


def plan_shards(docs: DataFrame, shards: int = SHARDS, capacities: list[int] | None = None) -> list[Piece]:
    """Where the rows of each file go, with the fewest bytes moved between shards.

    ``docs`` is read straight from Parquet files. They count as dealt to the old shards in turn, by name. The new shards
    are equally large unless ``capacities`` says otherwise. A shard's size is met up to one document for each cut. Only the sizes of blocks of
    ``BLOCK_ROWS`` rows come to the driver.
    """
    rows = _located(docs).select("file", "row", F.floor(F.col("row") / BLOCK_ROWS).alias("block"),
                                 document_size(F.col("document.text")).alias("size"))
    blocks = sorted(rows.groupBy("file", "block").agg(F.sum("size"), F.count("*")).collect())
    names = {name: k for k, name in enumerate(sorted({b[0] for b in blocks}))}
    lines = [[b for b in blocks if names[b[0]] % shards == k] for k in range(shards)]
    sizes = [sum(b[2] for b in line) for line in lines]
    flow = cheapest_transfers(sizes, capacities or even_capacities(sum(sizes), shards))
    cuts, places = [], []
    for old, line in enumerate(lines):
        ends = np.cumsum([b[2] for b in line])
        receivers = [old, *(k for k in range(flow.shape[1]) if k != old)] if old < flow.shape[1] else range(flow.shape[1])
        at = 0
        for new in receivers:
            if flow[old, new]:
                at += int(flow[old, new])
                block = int(np.searchsorted(ends, at))
                places.append((old, new, block))
                cuts.append((line[block][0], line[block][1], at - int(ends[block] - line[block][2])))
    ends_at = {(old, new): (block, n) for (old, new, block), n in zip(places, _rows_before(rows, cuts) if cuts else [])}
    return _pieces(lines, ends_at, flow.shape[1])


def _pieces(lines: list[list], ends_at: dict[tuple[int, int], tuple[int, int]], shards: int) -> list[Piece]:
    """Pieces of files from the block and row at which each transfer out of a line of blocks ends."""
    spans = []
    for old, line in enumerate(lines):
        block, row = 0, 0
        for (_, new), (last, rows) in [x for x in ends_at.items() if x[0][0] == old]:
            while (block, row) < (last, rows):
                end = rows if block == last else line[block][3]
                file, start = line[block][0], line[block][1] * BLOCK_ROWS
                if end > row:
                    if spans and spans[-1][0] == file and spans[-1][3] == new and spans[-1][2] == start + row:
                        spans[-1][2] = start + end
                    else:
                        spans.append([file, start + row, start + end, new])
                block, row = (block, end) if block == last else (block + 1, 0)
    parts = Counter(span[0] for span in spans)
    filled, out = [0] * shards, []
    for file, first, end, shard in spans:
        out.append(Piece(file, first, end, shard, filled[shard], parts[file] > 1))
        filled[shard] += end - first
    return out


def apply_plan(docs: DataFrame, pieces: list[Piece], folder: str) -> DataFrame:
    """Rewrite the files that are cut, as ``folder``/shard=K, and return all documents in their new shards.

    Returns ``shard``, ``slot`` (the place in the shard, without gaps) and ``document`` with all columns of ``docs``.
    The rows of whole files are read from where they are.
    """
    spark = docs.sparkSession
    fields = {"file": pa.string(), "first": pa.int64(), "end": pa.int64(), "shard": pa.int32(), "slot": pa.int64(), "cut": pa.bool_()}
    plan = spark.createDataFrame(pa.table({k: pa.array([getattr(p, k) for p in pieces], t) for k, t in fields.items()}))

    def placed(part: DataFrame) -> DataFrame:
        part = part.withColumnRenamed("file", "of")
        return _located(docs).join(part, (F.col("file") == F.col("of")) & (F.col("row") >= F.col("first")) & (F.col("row") < F.col("end"))
                                   ).select("shard", (F.col("slot") + F.col("row") - F.col("first")).alias("slot"), "document")

    kept = placed(plan.where("not cut"))
    if not any(p.cut for p in pieces):
        return kept
    placed(plan.where("cut")).write.partitionBy("shard").parquet(folder)
    return kept.unionByName(spark.read.parquet(folder))


def reshard_documents(docs: DataFrame, folder: str, shards: int = SHARDS, capacities: list[int] | None = None) -> DataFrame:
    """Deal stored documents to new shards with the fewest bytes moved; see ``plan_shards`` and ``apply_plan``.

    Every row stays, with missing texts, repeated rows and extra columns as they are. An empty table gives no rows.
    """
    return apply_plan(docs, plan_shards(docs, shards, capacities), folder)


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in eight shards of equally many bytes."""
    sharded = reshard_documents(read_table(spark, data_dir, "documents"), f"{new_run_dir(spark, 'shards')}/rewritten")
    text = F.col("document.text")
    return sharded.select("document.doc_id", document_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
