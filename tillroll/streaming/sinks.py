"""Idempotent table writers for ``foreachBatch``.

``replace_rows`` upserts rows by key into a partitioned Parquet table: it rewrites
only the partitions the batch touches, staging their new contents under the batch
id first, so a replayed batch swaps in the same result again.
``replace_partitions`` keeps what each batch adds in a partition of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import path_exists, remove_own_folder


def read_written(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """A table that a stream writes, without rows as long as nothing has been written."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return spark.read.schema(schema).parquet(table).select(*names)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def replace_rows(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    keys: list[str],
    partition: str,
    work: str,
    batch_id: str,
) -> None:
    """Replace (or add) the rows of ``updates`` by ``keys`` in ``table``."""
    staged = f"{work}/staging/batch={batch_id}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        parts = [r[partition] for r in updates.select(partition).distinct().collect()]
        if not parts:
            return
        if path_exists(spark, table):
            named = [p for p in parts if p is not None]
            cond = F.col(partition).isin(named) if named else F.lit(False)
            if any(p is None for p in parts):
                cond = cond | F.col(partition).isNull()
            stored = spark.read.schema(updates.schema).parquet(table).where(cond)
            kept = _null_safe_join(stored, updates.select(*keys), keys, "left_anti")
            combined = kept.unionByName(updates)
        else:
            combined = updates
        combined.write.mode("overwrite").parquet(staged)
    result = spark.read.schema(updates.schema).parquet(staged)
    (
        result.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table)
    )
    remove_own_folder(spark, staged)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Write ``rows`` in place of the partitions of ``table`` that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a small table whole (used for complete-mode results)."""
    df.write.mode("overwrite").parquet(table)
