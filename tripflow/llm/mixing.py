"""Mixing of sources to target weights by Poisson replication.

A source whose documents should appear r times on average repeats each document by a Poisson
count of mean r. The count inverts the distribution at a number hashed from the document and a
seed, so a rerun or a retried task repeats the same documents. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table

#: Shares of the mix for the sources that need one; the others share the rest by their size.
WEIGHTS = {"src0": 0.15, "src1": 0.10, "src2": 0.10}
MOST_AT_ONCE = 8.0


def poisson_steps(rate: float) -> list[float]:
    """Cumulative chances of 0, 1, 2, ... repeats, up to where a double reaches 1."""
    chance, total, steps = math.exp(-rate), 0.0, []
    while not steps or (total + chance > total and len(steps) < 200):
        total += chance
        steps.append(total)
        chance *= rate / len(steps)
    return steps


def repeat_count(key: Column, rate: float, seed: int) -> Column:
    """A Poisson count of mean ``rate``, fixed by ``key`` and ``seed``.

    A high rate is the sum of independent counts of lower rates.
    """
    parts = max(1, math.ceil(rate / MOST_AT_ONCE))
    steps = F.array(*map(F.lit, poisson_steps(rate / parts)))

    def one(part: Column) -> Column:
        even = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(steps, lambda step: step <= even))

    if parts == 1:
        return one(F.lit(0))
    return F.aggregate(F.sequence(F.lit(0), F.lit(parts - 1)), F.lit(0), lambda total, part: total + one(part))


def repetition_rates(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0) -> dict[str | None, float]:
    """How often documents of each weighted source should appear; None stands for all others.

    Sizes are counted in characters over all documents. A source without documents is left out, and the
    weights of those that are there are scaled to fill the mix.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > 1:
        raise ValueError("weights must not be negative or add up to more than 1")
    group = F.when(F.col("source").isin(list(weights)), F.col("source"))
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    sizes = dict(docs.groupBy(group.alias("group")).agg(size).collect())
    wanted = {name: weights[name] if name is not None else 1 - sum(weights.values()) for name in sizes}
    scale = epochs * sum(sizes.values()) / (sum(wanted.values()) or 1)
    return {name: scale * wanted[name] / sizes[name] for name in sizes}


def mix_sources(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, seed: int = 0,
                copy_column: str | None = None) -> DataFrame:
    """Repeat and drop documents until each source has its weight, in random order.

    ``weights`` gives shares of the resulting text. Sources without one, and rows without a source, share the rest in
    proportion to their size. The result is about ``epochs`` times as large as the input. All columns stay as
    they are; ``copy_column`` names an extra one that numbers the copies of a row from 1, and replaces one of that name. Rows that repeat both
    id and text are repeated alike. A missing text counts as empty.
    """
    docs = docs.drop(copy_column) if copy_column else docs
    rates = repetition_rates(docs, weights, epochs)
    key = F.xxhash64("doc_id", "text")
    count = repeat_count(key, rates.get(None, 0.0), seed)
    for name, rate in rates.items():
        if name is not None:
            count = F.when(F.col("source") == name, repeat_count(key, rate, seed)).otherwise(count)
    copies = (docs.select(F.struct("*").alias("row"), key.alias("key"), count.alias("count")).where("count > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
              .withColumn("order", F.xxhash64("key", "copy", F.lit(seed), F.lit("order"))))
    extra = [F.col("copy").alias(copy_column)] if copy_column else []
    return copies.repartition("order").sortWithinPartitions("order").select("row.*", *extra)


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to ``WEIGHTS``, with the number of each copy."""
    return mix_sources(read_table(spark, data_dir, "documents"), WEIGHTS, copy_column="copy")
