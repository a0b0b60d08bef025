"""Number the rows of a sorted table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import materialize, new_run_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... along ``order``, which has to put every row in its own place.

    Rows are dealt into sorted ranges. A row's number is its place in its range plus the rows of all earlier ranges, of which only the
    counts come together.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                         new_run_dir(df.sparkSession, "ranges"))
    sizes = ranges.groupBy(F.col("_range").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranges.withColumn("_place", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (placed.join(sizes.select("_of", before.alias("_before")), F.col("_range") == F.col("_of"))
            .select(*df.columns, (F.col("_before") + F.col("_place")).alias(name)))
