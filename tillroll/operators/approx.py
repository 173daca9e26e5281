"""Approximate aggregates for dashboards over wide data.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
percentiles) merge map-side and keep fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_by(df: DataFrame, key: str, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per non-null ``key``: approximate distinct non-null ``column`` (at least 1)."""
    return (
        df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(key)
        .agg(F.greatest(F.approx_count_distinct(column, rsd), F.lit(1)).cast("long").alias(out))
    )


def approx_percentiles(df: DataFrame, column: str = "price", qs: tuple[float, ...] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """One pass: (q, value) for each q; value is an input value with rank error <= 1/accuracy."""
    one = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return one.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def heavy_hitters(df: DataFrame, column: str = "product_id", share: float = 0.005, out: str = "lines_estimate") -> DataFrame:
    """Values holding at least ``share`` of the rows with a non-null ``column``.

    Counts are exact: a grouped count combines map-side and shuffles one row
    per distinct value and task, which is cheaper than a sketch that would
    still need a second pass to name the heavy values.
    """
    counts = materialize(df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out)))
    n = counts.agg(F.sum(out)).first()[0] or 0
    return counts.where(F.col(out) >= F.lit(n * share)).select(column, F.col(out).cast("long").alias(out))
