"""Staged tables: intermediate results written once and read back.

A staged table cuts lineage (a lost executor recomputes from the Parquet
files, not from the raw input and its shuffles) and lets several passes read
only the columns they need.  Stages live under the shared state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return a DataFrame reading it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
