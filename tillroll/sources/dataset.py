"""The stored dataset: Parquet partitioned by month.

Writes of rows in any order add a ``rebalance`` hint on the partition column, so adaptive execution
packs each month into few files and splits a month that holds a large share
of the rows instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import OUTPUT_COLUMNS


def write_partitioned(df: DataFrame, path: str, by: str = "year_month", replace: str = "all", dealt: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    ``replace='all'`` replaces the whole target (months absent from ``df``
    disappear); ``replace='partitions'`` replaces only the partitions present
    in ``df`` and keeps the others.  Rows that lie together by month already
    (``dealt``) are written where they are, without a shuffle.
    """
    if replace not in ("all", "partitions"):
        raise ValueError("replace must be 'all' or 'partitions'")
    mode = "static" if replace == "all" else "dynamic"
    (
        (df if dealt else df.hint("rebalance", by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(by)
        .parquet(path)
    )


def read_dataset(spark: SparkSession, path: str, columns: tuple[str, ...] = OUTPUT_COLUMNS) -> DataFrame:
    """Read a month-partitioned dataset back with ``columns`` in their stored order.

    The partition column is discovered as text (a null month reads back as
    null); filters on it prune folders.
    """
    df = (
        spark.read.option("basePath", path)
        .option("recursiveFileLookup", "false")
        .parquet(path)
    )
    if "year_month" in df.columns:
        df = df.withColumn("year_month", F.col("year_month").cast("string"))
    return df.select(*[c for c in columns if c in df.columns])


def partition_sizes(df: DataFrame, by: str = "year_month") -> DataFrame:
    """Rows stored per partition value."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
