"""Declared data-quality checks, evaluated as Spark aggregates.

Column checks of one table run in a single aggregation pass; each gives one
report row ``(table_name, column_name, check_name, failures, passed)``.
Custom checks compare a one-value query with an expected value. Only the
not-null check fails on NULL; the others ignore NULL values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import CHECK_REPORT


class DataQualityError(RuntimeError):
    """One or more checks failed."""


@dataclass(frozen=True)
class ColumnCheck:
    """A check whose failures are counted by one aggregate expression."""

    check_name: str
    column: str | None
    failures: Column


def not_null(column: str) -> ColumnCheck:
    return ColumnCheck("not_null", column, F.count_if(F.col(column).isNull()))


def unique(column: str) -> ColumnCheck:
    """Rows beyond the first per repeated non-NULL value."""
    col = F.col(column)
    return ColumnCheck("unique", column, F.count(col) - F.count_distinct(col))


def positive(column: str) -> ColumnCheck:
    return ColumnCheck("positive", column, F.count_if(F.col(column) <= 0))


def non_negative(column: str) -> ColumnCheck:
    return ColumnCheck("non_negative", column, F.count_if(F.col(column) < 0))


def accepted_values(column: str, values: Sequence[object]) -> ColumnCheck:
    """Every non-NULL value is one of ``values``; a new code fails."""
    return ColumnCheck("accepted_values", column,
                       F.count_if(~F.col(column).isin(list(values))))


def row_count_above(bound: int, check_name: str | None = None) -> ColumnCheck:
    """The custom check "row count > bound" as an aggregate: 0 or 1 failures."""
    name = check_name or f"row_count_greater_than_{bound}"
    return ColumnCheck(name, None, F.when(F.count(F.lit(1)) > bound, 0).otherwise(1))


def run_column_checks(df: DataFrame, table_name: str,
                      checks: Sequence[ColumnCheck]) -> DataFrame:
    """Evaluate all column checks of one table in one pass over it."""
    aggs = [c.failures.cast("bigint").alias(f"_check_{i}") for i, c in enumerate(checks)]
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c.column).cast("string").alias("column_name"),
            F.lit(c.check_name).alias("check_name"),
            F.col(f"_check_{i}").alias("failures"),
        )
        for i, c in enumerate(checks)
    ])
    return (counted.select(F.inline(rows))
                   .withColumn("passed", F.col("failures") == 0))


def scalar_check(value: DataFrame, expected: object, table_name: str,
                 check_name: str) -> DataFrame:
    """A one-value query must equal ``expected``; true counts as 1.

    ``value`` holds one row and one column. The report row has a NULL column
    name and 0 or 1 failures.
    """
    first = F.col(value.columns[0])
    if dict(value.dtypes)[value.columns[0]] == "boolean":
        first = first.cast("int")
    matched = first.cast("bigint").eqNullSafe(F.lit(expected).cast("bigint"))
    return value.select(
        F.lit(table_name).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(check_name).alias("check_name"),
        F.when(matched, 0).otherwise(1).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def query_check(spark, sql: str, expected: object, table_name: str, check_name: str,
                args: dict | None = None) -> DataFrame:
    """A custom check written as one-value SQL, with named parameters."""
    return scalar_check(spark.sql(sql, args=args), expected, table_name, check_name)


def row_count_check(df: DataFrame, table_name: str, op: str = ">", bound: int = 0,
                    check_name: str | None = None) -> DataFrame:
    """The custom check ``row count <op> bound`` must be true."""
    ops = {">": lambda c: c > bound, ">=": lambda c: c >= bound, "=": lambda c: c == bound}
    value = df.agg(ops[op](F.count(F.lit(1))).alias("ok"))
    name = check_name or f"row_count_{'greater_than' if op == '>' else 'check'}_{bound}"
    return scalar_check(value, 1, table_name, name)


def combine_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Stack check reports in the common report schema."""
    cols = [f.name for f in CHECK_REPORT.fields]
    return reduce(lambda a, b: a.unionByName(b), [r.select(*cols) for r in reports])


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failed checks; the report has one row per check, so it is small."""
    return [f"{r.table_name}.{r.column_name or '*'} {r.check_name}: {r.failures}"
            for r in report.where(~F.col("passed")).collect()]


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` if any check of the report failed."""
    failures = failed_checks(report)
    if failures:
        raise DataQualityError("checks failed: " + "; ".join(failures))
    return report
