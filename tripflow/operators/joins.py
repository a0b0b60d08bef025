"""Joins to lookup tables, broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup with at most this many rows is shipped to every task.
LOOKUP_ROW_LIMIT = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast if it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when a misconfigured lookup is large; a large lookup is joined by
    shuffle instead.
    """
    size = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if size <= max_rows else lookup


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                how: str = "left", max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Equi-join a fact to a lookup; the lookup key column is dropped."""
    side = bounded_broadcast(lookup, max_rows)
    joined = df.join(side, df[left_key] == side[right_key], how)
    return joined.drop(side[right_key])


def zone_names(zones: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The zone lookup reduced to (id, name) under caller-chosen names."""
    return zones.select(F.col("LocationID").alias(id_col), F.col("Zone").alias(name_col))
