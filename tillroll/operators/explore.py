"""Exploration of clean rows: samples, quantiles, capping, histogram, shares.

None of these moves rows to the driver: each result is a DataFrame computed by
aggregates.  A single-value statistic (a quantile, a minimum) is computed by
one aggregate and read back as one value, then used as a literal, so Catalyst
can fold it into filters and push them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import SAMPLE_THRESHOLD, half_even_percent, sample_hash_bucket
from tillroll.operators.ranking import top_k


def hash_sample(
    df: DataFrame,
    parts: tuple[str, ...] = ("order_id", "product_id"),
    threshold: int = SAMPLE_THRESHOLD,
) -> DataFrame:
    """Repeatable sample: keep rows whose MD5 bucket of ``parts`` is below ``threshold``.

    The decision depends only on the row's own values, so it does not change
    with partitioning, and rows with equal parts are kept or dropped together.
    """
    return df.where(sample_hash_bucket(*parts) < F.lit(threshold))


def bernoulli_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Spark's random sample without replacement (depends on partitioning)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def exact_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row, ``value``: exact q-quantile with linear interpolation (null if no values).

    Computed by rank selection over range buckets of distinct values, so no
    single task gathers every distinct value.
    """
    from tillroll.operators.ranking import exact_quantile_value

    v = exact_quantile_value(df, column, q)
    return df.sparkSession.range(1).select(F.lit(v).cast("double").alias("value"))


def scalar(df: DataFrame, column: str = "value"):
    """The single value of a one-row aggregate (None when it has no row)."""
    row = df.select(column).first()
    return None if row is None else row[0]


def clip_upper(df: DataFrame, column: str = "price", q: float = 0.99, out: str = "price_capped") -> DataFrame:
    """Add ``out``: the value capped at its exact q-quantile; null stays null."""
    cap = scalar(exact_quantile(df, column, q))
    if cap is None:
        return df.withColumn(out, F.col(column).cast("double"))
    capped = F.when(F.col(column) > F.lit(cap), F.lit(cap)).otherwise(F.col(column))
    return df.withColumn(out, capped.cast("double"))


def histogram(df: DataFrame, column: str, bins: int = 60) -> DataFrame:
    """Equal-width bins from min to max of ``column`` (widened by 0.5 if equal).

    Bins are closed on the left; the last also holds the maximum.  Empty bins
    are listed with count 0; no rows for empty input.
    """
    spark = df.sparkSession
    values = df.where(F.col(column).isNotNull())
    edges_row = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    schema = "bin int, lo_edge double, hi_edge double, count bigint"
    if edges_row is None or edges_row["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(edges_row["lo"]), float(edges_row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(column)

    def edge(b):
        return F.lit(lo) + b * F.lit(width)

    def clamp(b):
        return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))

    # floor() can land one bin off next to an edge; settle it against the
    # same edges that are reported, so a value on an inner edge goes above.
    guess = clamp(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"))
    settled = (
        F.when(x < edge(guess), guess - 1)
        .when((x >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(clamp(settled).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Both sides hold at most ``bins`` rows.
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo_edge"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(edge(F.col("bin") + 1)).alias("hi_edge"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def total_by(df: DataFrame, key: str = "year_month", column: str = "total_amount") -> DataFrame:
    """Sum of ``column`` per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(column).alias(column))


def value_counts(df: DataFrame, column: str = "brand") -> DataFrame:
    """Rows per distinct value of ``column``: (value, count)."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("count"))


def category_share(df: DataFrame, column: str = "category_level1", k: int = 10) -> DataFrame:
    """Top-k values by rows with pct = share of the top-k total (1 decimal, half to even)."""
    top = top_k(df, column, k)
    total = Window.partitionBy()  # k rows at most
    with_total = top.withColumn("_sum", F.sum("count").over(total))
    return with_total.select(
        F.col(column).alias("value"),
        F.col("count").cast("long").alias("count"),
        half_even_percent("count", "_sum", 1).alias("pct"),
    )


def describe_numeric(df: DataFrame, columns: tuple[str, ...] = ("price", "total_amount", "quantity")) -> DataFrame:
    """Rows count, mean, stddev (sample), min, max; one double column per input column."""
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c).cast("double"),
        "stddev": lambda c: F.stddev_samp(c).cast("double"),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
    }
    one = df.agg(*[f(c).alias(f"{s}__{c}") for s, f in stats.items() for c in columns])
    parts = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in stats
    )
    names = ", ".join(columns)
    return one.select(F.expr(f"stack({len(stats)}, {parts}) as (summary, {names})"))
