"""Caller-supplied Python steps that turn a table into a new table.

The caller's function receives pandas batches of rows and yields pandas
frames of the declared output schema; Spark runs it in every task over Arrow
batches, so the data never passes through the driver, and the result is
stored as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import Warehouse, replace_table
from tripflow.session import ship_package
from tripflow.sources.tables import trip_tables

BatchFn = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def python_table_step(wh: Warehouse, table: str, df: DataFrame, fn: BatchFn,
                      schema: str) -> DataFrame:
    """Run ``fn`` over ``df`` in Arrow batches and store what it returns as ``table``."""
    ship_package(df.sparkSession)
    return replace_table(wh, table, df.mapInPandas(fn, schema))


TRIP_SPEED_SCHEMA = ("taxi_type string, pickup_datetime timestamp_ntz, trip_minutes double, "
                     "miles_per_hour double, fare_per_mile double")


def trip_speeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Duration, speed and fare per mile of every trip (NULL where undefined)."""
    for pdf in batches:
        minutes = (pdf["dropoff_datetime"] - pdf["pickup_datetime"]).dt.total_seconds() / 60.0
        distance = pdf["trip_distance"].astype("float64")
        hours = minutes / 60.0
        speed = np.where(hours > 0, distance / hours.where(hours > 0), np.nan)
        per_mile = np.where(distance > 0, pdf["fare_amount"] / distance.where(distance > 0),
                            np.nan)
        yield pd.DataFrame({
            "taxi_type": pdf["taxi_type"], "pickup_datetime": pdf["pickup_datetime"],
            "trip_minutes": minutes, "miles_per_hour": speed, "fare_per_mile": per_mile})


def python_table_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-trip speed table computed by a pandas step over all trips."""
    wh = Warehouse.for_run(spark, "python_step")
    trips = conform_trips(trip_tables(spark, data_dir)).select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")
    return python_table_step(wh, "trip_speeds", trips, trip_speeds, TRIP_SPEED_SCHEMA)
