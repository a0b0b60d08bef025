"""Exact quantiles of groups of any size, without bringing a group into one task.

Each round cuts the range that holds a wanted value into bins, counts the rows of each bin, and goes on with the bin that
holds the value. Rows are counted where they lie, so only counts move. A range ends once it holds a single value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import materialize, new_run_dir

BINS = 1024


def exact_quantiles(rows: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """For each group and share, the smallest value with at least that share of the group's values at or below it.

    Missing values and those that are no finite number are left out; a group without others gets no row. Returns ``groups``,
    ``share`` and ``quantile``.
    """
    folder = new_run_dir(rows.sparkSession, "quantiles")
    number = F.col(value).cast("double")
    rows = materialize(rows.select(*groups, number.alias("_value")).where(F.abs("_value") < float("inf")), f"{folder}/values")
    whole = rows.groupBy(*groups).agg(F.count("_value").alias("n"), F.min("_value").alias("low"), F.max("_value").alias("high"))
    wanted = whole.select(*groups, "n", "low", "high", F.explode(F.array(*map(F.lit, shares))).alias("share"))
    rank = F.greatest(F.ceil(F.col("share") * F.col("n")), F.lit(1))
    ranges = wanted.select(*groups, "share", rank.alias("rank"), "low", "high")
    found, step = [], 0
    while True:
        ranges = materialize(ranges, f"{folder}/ranges-{step}")
        found.append(ranges.where("low = high").select(*groups, "share", F.col("low").alias("quantile")))
        ranges, step = ranges.where("low < high"), step + 1
        if ranges.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ranges = _narrow(rows, ranges, groups)


def _bin(value: Column, low: Column, high: Column) -> Column:
    """The bin of a value between ``low`` and ``high``, which never share one.

    A range around zero is cut there, one that spans powers of two by ratio, and any other evenly. So even values of very
    different size take few rounds.
    """
    def cut(part: Column, whole: Column) -> Column:
        return F.least(F.floor(part / whole * BINS), F.lit(BINS - 1))

    return (F.when((low <= 0) & (high >= 0), F.signum(value).cast("long"))
            .when(low > 0, F.when(high > 2 * low, cut(F.log(value) - F.log(low), F.log(high) - F.log(low)))
                  .otherwise(cut(value - low, high - low)))
            .otherwise(F.when(low < 2 * high, cut(F.log(-low) - F.log(-value), F.log(-low) - F.log(-high)))
                       .otherwise(cut(value - low, high - low))))


def _narrow(rows: DataFrame, ranges: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The bin of each range that holds the value of the wanted rank, as a new range with the rank in it."""
    named = ranges.select(*(F.col(g).alias(f"_{k}") for k, g in enumerate(groups)), "share", "rank", "low", "high")
    inside = F.col("_value").between(F.col("low"), F.col("high"))
    same = reduce(lambda a, b: a & b, [rows[g].eqNullSafe(named[f"_{k}"]) for k, g in enumerate(groups)], inside)
    bins = (rows.join(named, same).groupBy(*groups, "share", "rank", _bin(F.col("_value"), F.col("low"), F.col("high")).alias("bin"))
            .agg(F.count("_value").alias("n"), F.min("_value").alias("low"), F.max("_value").alias("high")))
    before = F.sum("n").over(Window.partitionBy(*groups, "share").orderBy("bin")) - F.col("n")
    return (bins.withColumn("before", before).where("before < rank AND rank <= before + n")
            .select(*groups, "share", (F.col("rank") - F.col("before")).alias("rank"), "low", "high"))
