"""Vectors as whole numbers, and sums over them that tasks count up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers stay below this, so that sums of squares fit in 64 bits.
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, dimensions: int, *others: str) -> DataFrame:
    """``vec_id``, the columns ``others``, and ``whole``: each component x of ``embedding`` as floor(``scale`` * x).

    Left out are missing vectors, those of another length, and those with a missing or infinite component, one that is
    not a number, or one of at least ``LIMIT`` / ``scale``.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return (vectors.where((F.size("embedding") == dimensions) & fits)
            .select("vec_id", *others, whole.alias("whole")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row for each."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def sum_over_tasks(rows: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up ``count`` of all vectors ``whole``; it turns some vectors into ``size`` whole numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += count(matrix(batch.column("whole")))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "total"])

    sums = (rows.select("whole").mapInArrow(add, "slot long, total long")
            .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(size, dtype=np.int64)
    out[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    return out
