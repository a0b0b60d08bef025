"""Turn repeated observations into periods during which values stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(rows: DataFrame, key: str, at: str, values: Sequence[str], chunk: str = "month") -> DataFrame:
    """Join successive rows of a key with equal ``values`` into periods; a value that returns opens a new one.

    ``rows`` has one row for each key and time. Changes are first found within each ``chunk`` of time, so a key with very many
    rows is spread over tasks, and only its changes come together. NULL equals NULL. Returns ``key``, ``valid_from``,
    ``valid_to`` (NULL while the period lasts), ``values`` and ``is_current``.
    """
    state = F.struct(*values)

    def changes(part: DataFrame, *within: str) -> DataFrame:
        before = F.lag(state).over(Window.partitionBy(key, *within).orderBy(at))
        return part.withColumn("_changed", ~state.eqNullSafe(before)).where("_changed").drop("_changed")

    starts = changes(changes(rows.select(key, at, *values, F.trunc(at, chunk).alias("_chunk")), "_chunk"))
    end = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return starts.select(key, F.col(at).alias("valid_from"), end.alias("valid_to"), *values, end.isNull().alias("is_current"))
