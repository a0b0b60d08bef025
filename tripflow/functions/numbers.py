"""Numeric conversions with explicit NULL and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def whole_number(col: Column, source_type: T.DataType | None = None) -> Column:
    """A code stored as a double becomes a ``bigint``; NaN becomes NULL.

    Casting NaN to an integer raises under ANSI rules, so NaN is mapped to NULL
    first. Integral inputs are cast directly.
    """
    if isinstance(source_type, (T.DoubleType, T.FloatType)) or source_type is None:
        return F.when(~F.isnan(col), col).cast("bigint")
    return col.cast("bigint")


def fixed_text(col: Column, places: int = 2) -> Column:
    """Decimal text with exactly ``places`` digits: ``-3.00``, ``14.50``."""
    return F.round(col, places).cast(f"decimal(38,{places})").cast("string")


def exact_sum(col: Column, places: int = 2) -> Column:
    """Sum in decimal arithmetic, rounded half away from zero, as a double.

    Summing doubles makes the last digit depend on the order of addition;
    the decimal sum of values with few decimals is exact in any order.
    """
    return F.round(F.sum(col.cast("decimal(38,9)")), places).cast("double")


def exact_mean(col: Column, places: int = 2) -> Column:
    """Mean in decimal arithmetic, rounded half away from zero, as a double."""
    return F.round(F.avg(col.cast("decimal(38,9)")), places).cast("double")
