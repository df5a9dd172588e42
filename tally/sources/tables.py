"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``folder``.

    The scan is lazy: filters and column selections applied later are pushed
    into the parquet reader by Catalyst.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
