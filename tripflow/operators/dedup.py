"""Keep one row per key, chosen by an explicit order.

``row_number() = 1`` over a window lets the optimizer insert a partial
group limit before the shuffle, so every map task forwards at most one row
per key: a key repeated millions of times costs no more shuffle than a key
seen once. NULL key parts group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value: the first row under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rank", F.row_number().over(window))
              .where(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))


def tie_break(columns: Sequence[str], exclude: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULLs-last order on the remaining columns, for a total order."""
    skip = set(exclude)
    return [F.col(c).asc_nulls_last() for c in columns if c not in skip]


def duplicate_groups(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Key values held by more than one row, with ``row_count`` and extra measures."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("row_count"), *measures)
              .where(F.col("row_count") > 1))
