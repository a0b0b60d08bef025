"""Merge the small files that repeated loads leave in the partitions of a table.

Files are packed by size, the largest first, each into the first merged file that has room. A
partition's rows are written to a new folder, and the catalog then points the partition there. That one
change is the switch, so at any moment a reader finds each row once. The old files stay until the table is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.writers import Warehouse, partition_match, partition_spec

TARGET_BYTES = 128 << 20


def partition_files(wh: Warehouse, table: str) -> DataFrame:
    """The data files of a partitioned table: partition columns, ``file`` and ``bytes``. No data column is read."""
    rows = wh.read(table)
    stored = rows.metadataColumn("_metadata")
    return rows.select(*wh.partition_columns(table), stored["file_path"].alias("file"),
                       stored["file_size"].alias("bytes")).distinct()


def pack_files(sizes: Sequence[int], target: int = TARGET_BYTES) -> list[int]:
    """A merged file for each file, numbered from 0; no two merged files together are under ``target`` bytes.

    A file that starts a new merged file fits into none before it, which keeps any two of them apart.
    """
    room, places = [], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        place = next((n for n, left in enumerate(room) if sizes[k] < left), len(room))
        if place == len(room):
            room.append(target)
        room[place] -= sizes[k]
        places[k] = place
    return places


def _merge_once(wh: Warehouse, table: str, target: int) -> int:
    """Merge the files of every partition that has two under ``target`` bytes together; returns how many had."""
    columns = wh.partition_columns(table)
    partitions: dict[tuple, list] = {}
    for row in partition_files(wh, table).collect():
        partitions.setdefault(tuple(row[c] for c in columns), []).append((row.file, row.bytes))
    files, merged, touched = [], [], []
    for values, found in partitions.items():
        if len(found) > 1 and sum(sorted(size for _, size in found)[:2]) < target:
            first = merged[-1] + 1 if merged else 0
            places = sorted(zip(pack_files([size for _, size in found], target), (file for file, _ in found)))
            merged += [first + place for place, _ in places]
            files += [file for _, file in places]
            touched.append(dict(zip(columns, values)))
    if not touched:
        return 0
    plan = wh.spark.createDataFrame(pa.table({"_file": pa.array(files, pa.string()), "_merged": pa.array(merged, pa.int32())}))
    rows = wh.read(table)
    file = rows.metadataColumn("_metadata")["file_path"]
    folder = f"{wh.location(table)}/_merged-{uuid.uuid4().hex[:12]}"
    (rows.where(partition_match(columns, touched)).withColumn("_in", file).join(plan, F.col("_in") == F.col("_file"))
     .repartitionById(merged[-1] + 1, F.col("_merged")).select(*rows.columns)
     .write.partitionBy(*columns).parquet(folder))
    written = {tuple(row[c] for c in columns): row.folder for row in _folders(wh, folder, rows.schema, columns).collect()}
    for values in touched:
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} {partition_spec(values)} "
                     f"SET LOCATION '{written[tuple(values.values())]}'")
    wh.refresh(table)
    return len(touched)


def _folders(wh: Warehouse, folder: str, schema, columns: Sequence[str]) -> DataFrame:
    """The folder of each partition written under ``folder``."""
    rows = wh.spark.read.schema(schema).parquet(folder)
    path = rows.metadataColumn("_metadata")["file_path"]
    return rows.select(*columns, F.regexp_replace(path, "/[^/]*$", "").alias("folder")).distinct()


def compact_partitions(wh: Warehouse, table: str, target: int = TARGET_BYTES) -> int:
    """Merge files until no partition has two that together are under ``target`` bytes; returns the merges made.

    A merged file can turn out smaller than its parts, so partitions are looked at again until none is left. Partitions
    that are compact already keep their files, and a second run changes nothing. A partition is copied as a whole.
    A run that fails leaves every partition with its old or its merged files.
    """
    merges = 0
    while done := _merge_once(wh, table, target):
        merges += done
    return merges
