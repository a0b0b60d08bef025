"""Access to landed source tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The yellow and green trip tables keyed by taxi type."""
    return {
        "yellow": read_table(spark, data_dir, "yellow_trips"),
        "green": read_table(spark, data_dir, "green_trips"),
    }
