"""Ranking helpers: top-k by count and exact 'how many are smaller' per value.

Top-k sorts only the per-value counts and keeps k rows per task before the
final merge (Spark's TakeOrderedAndProject), so it never gathers all groups in
one place.  ``count_below`` ranks values without a global sort in one task:
distinct values are cut into range buckets by approximate quantiles, prefix
sums are taken over the buckets (one small row per bucket) and within each
bucket, so every task holds one bucket of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def top_k(
    df: DataFrame,
    column: str,
    k: int,
    measure: Column | None = None,
    measure_name: str = "count",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The k groups of ``column`` with the largest measure (row count by default).

    Ties go to the smaller value (code-point order for text).  Output: rank
    (1 for the largest), the value, the measure and any ``extra`` aggregates.
    """
    aggs = [(measure if measure is not None else F.count(F.lit(1))).alias(measure_name)]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    grouped = df.groupBy(column).agg(*aggs)
    top = grouped.orderBy(F.col(measure_name).desc(), F.col(column).asc()).limit(k)
    w = Window.orderBy(F.col(measure_name).desc(), F.col(column).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        column,
        measure_name,
        *(extra or {}).keys(),
    )


def positions(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df``, stored, with each row's place from 0 in the given order of all rows.

    Rows are dealt into ranges of the order; each task sorts its own range and numbers
    it from where the ranges before it end.  Only the ranges' sizes meet in one place.
    """
    place = F.monotonically_increasing_id()
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place))
    # The upper bits of such an id number the partition, the lower 33 the rows in it.
    part, within = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_before") + within).drop("_part", "_before")


def running_totals(df: DataFrame, value: str, amount: str, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df``, stored, with the sum of ``amount`` over all rows (of the same ``by``) whose ``value`` is not greater.

    ``value`` occurs once per ``by``.  Rows are dealt into ranges of values, and each range is
    summed up from where the ranges before it end, so that no task sees a whole group.
    """
    placed = materialize(df.repartitionByRange(value).withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy(*by, "_part").agg(F.sum(amount).alias("_amount"))
    earlier = F.sum("_amount").over(Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_part").alias("_of"), F.coalesce(earlier, F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.sum(amount).over(Window.partitionBy(*by, "_part").orderBy(value))
    return placed.withColumn(name, within).join(starts, same).withColumn(name, F.col(name) + F.col("_before")).select(*df.columns, name)


def _bucket_of(value: Column, bounds: list) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < value))


def count_below(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller.

    Exact.  Rows with a null value get null.  A value shared by many rows is
    one row of the distinct-value table, so hot values do not skew the work.
    """
    return count_below_many(df, {value: out}, buckets)


def count_below_many(df: DataFrame, columns: dict[str, str], buckets: int = 64) -> DataFrame:
    """``count_below`` for several columns, with one pass to find all bucket bounds."""
    qs = [i / buckets for i in range(1, buckets)]
    bounds_row = df.agg(
        *[F.percentile_approx(c, qs, 1000).alias(f"_b{i}") for i, c in enumerate(columns)]
    ).first()
    out_df = df
    for i, (value, out) in enumerate(columns.items()):
        bounds = sorted(set(bounds_row[f"_b{i}"] or [])) if bounds_row else []
        counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
        bucketed = counts.withColumn("_bk", _bucket_of(F.col(value), bounds))
        per_bucket = bucketed.groupBy("_bk").agg(F.sum("_n").alias("_bn"))
        # One row per bucket: at most ``buckets`` rows.
        prefix = per_bucket.select(
            "_bk",
            F.coalesce(
                F.sum("_bn").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_before"),
        )
        within = F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        ranked = (
            bucketed.withColumn("_within", within)
            .join(F.broadcast(prefix), "_bk")
            .select(value, (F.col("_before") + F.col("_within")).cast("long").alias(out))
        )
        out_df = out_df.join(ranked, on=value, how="left")
    return out_df


def exact_quantile_value(df: DataFrame, value: str, q: float, buckets: int = 256):
    """Exact q-quantile of ``value`` with linear interpolation (None when no values).

    With the n non-null values sorted as x0..x(n-1), p = q*(n-1), i = floor(p):
    the result is xi + (p - i) * (x(i+1) - xi).  Distinct values are counted
    (combined map-side), cut into range buckets by approximate quantiles, and
    only the bucket holding rank i (and i+1) is ordered, so no task holds
    more than one bucket of distinct values.  The driver sees one row per
    bucket and the one or two values it selects.  The counts are stored, so
    ``df`` is computed once.
    """
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    qs = [i / buckets for i in range(1, buckets)]
    summary = counts.agg(
        F.sum("_n").alias("n"), F.percentile_approx(value, qs, 10 * buckets).alias("b")
    ).first()
    n = summary["n"] or 0
    if n == 0:
        return None
    p = q * (n - 1)
    i = int(p)
    frac = p - i
    bounds = sorted(set(summary["b"] or []))
    bucketed = counts.withColumn("_bk", _bucket_of(F.col(value), bounds))
    totals = sorted(
        (r["_bk"], r["_bn"]) for r in bucketed.groupBy("_bk").agg(F.sum("_n").alias("_bn")).collect()
    )
    wanted = [i] if frac == 0 else [i, i + 1]
    before, starts, chosen = 0, {}, set()
    for bk, bn in totals:
        starts[bk] = before
        for rank in wanted:
            if before <= rank < before + bn:
                chosen.add(bk)
        before += bn
    offset = F.create_map(*[x for bk in chosen for x in (F.lit(bk), F.lit(starts[bk]))])
    upto = F.sum("_n").over(Window.partitionBy("_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = (
        bucketed.where(F.col("_bk").isin(list(chosen)))
        .withColumn("_end", upto + offset[F.col("_bk")])
        .withColumn("_start", F.col("_end") - F.col("_n"))
    )
    cond = F.lit(False)
    for rank in wanted:
        cond = cond | ((F.col("_start") <= rank) & (F.lit(rank) < F.col("_end")))
    rows = ranked.where(cond).select("_start", "_end", value).collect()

    def at(rank):
        for r in rows:
            if r["_start"] <= rank < r["_end"]:
                return float(r[value])
        raise RuntimeError(f"rank {rank} not found among {len(rows)} selected values")

    lo = at(i)
    return lo if frac == 0 else lo + frac * (at(i + 1) - lo)
