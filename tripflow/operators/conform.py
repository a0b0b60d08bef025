"""Conform trip files of differing layouts into one schema, by column name.

Services name the same field differently (``tpep_``/``lpep_`` prefixes,
``VendorID`` against ``vendor_id``) and store codes as integers or doubles.
Conforming is a single projection per input: rename, cast, fill missing
columns with typed NULLs and fix the column order. Inputs are then stacked by
name, so no shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.numbers import whole_number
from tripflow.schemas import CANONICAL_TRIP, NARROW_TRIP

# Lower-cased source names that do not simply keep their lower-case form.
TRIP_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
# Prefixes that distinguish the services' time columns.
TIME_PREFIXES = ("tpep_", "lpep_")


def canonical_name(name: str, renames: Mapping[str, str] = TRIP_RENAMES,
                   prefixes: tuple[str, ...] = TIME_PREFIXES) -> str:
    lowered = name.lower()
    for prefix in prefixes:
        if lowered.startswith(prefix):
            lowered = lowered[len(prefix):]
            break
    return renames.get(lowered, lowered)


def normalize_names(df: DataFrame, renames: Mapping[str, str] = TRIP_RENAMES,
                    prefixes: tuple[str, ...] = TIME_PREFIXES) -> DataFrame:
    """Lower-case every column name, drop service prefixes, then apply renames."""
    return df.select(
        [F.col(f"`{c}`").alias(canonical_name(c, renames, prefixes)) for c in df.columns]
    )


def cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column; fractional codes become whole numbers with NaN as NULL."""
    if source == target:
        return col
    if isinstance(target, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return whole_number(col, source)
    return col.cast(target)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add missing columns as typed NULLs, drop extras and fix the column order."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(cast_to(F.col(field.name), present[field.name], field.dataType)
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column absent from one frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform_trip_layout(df: DataFrame, taxi_type: str,
                        schema: T.StructType = CANONICAL_TRIP) -> DataFrame:
    """One service's file layout in the canonical trip schema, tagged by service."""
    named = normalize_names(df).withColumn("taxi_type", F.lit(taxi_type))
    return conform_schema(named, schema)


def conform_trips(frames: Mapping[str, DataFrame],
                  schema: T.StructType = CANONICAL_TRIP) -> DataFrame:
    """Conform each service's rows and stack them; one row per input row."""
    return union_by_name([conform_trip_layout(df, t, schema) for t, df in frames.items()])


def narrow_trips(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The seven-column narrow layout: the payment code becomes ``payment_type_id``."""
    out = []
    for taxi_type, df in frames.items():
        named = normalize_names(df, renames={**TRIP_RENAMES, "payment_type": "payment_type_id"})
        out.append(conform_schema(named.withColumn("taxi_type", F.lit(taxi_type)), NARROW_TRIP))
    return union_by_name(out)
