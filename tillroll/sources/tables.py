"""Parquet tables stored one per file or folder under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Projection and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.parquet(table_path(folder, name))
