"""Data-quality reports over raw order lines.

Each report is one aggregate over one scan (the null audit computes all eight
null counts together, not one pass per column) and returns a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import half_even_percent, normalize_text, parse_event_time
from tillroll.operators.cleaning import has_required
from tillroll.schema import DEFAULT_RULES, CleaningRules


def row_count(df: DataFrame) -> DataFrame:
    """One row: rows = number of rows, repeated and all-null rows included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def null_profile(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Per column: null_count and null_pct (2 decimals, halves to even).

    NaN and empty text are values, not nulls.  null_pct is null on empty input.
    """
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
    long_form = counts.select("_n", F.expr(f"stack({len(cols)}, {pairs}) as (column, null_count)"))
    return long_form.select(
        "column",
        F.col("null_count").cast("long").alias("null_count"),
        half_even_percent("null_count", "_n", 2).alias("null_pct"),
    )


def sort_report(profile: DataFrame) -> DataFrame:
    """The null audit worst first (null_pct desc, column asc), numbered from 1.

    The audit has one row per column, so ordering it in one task is bounded.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("null_pct").desc_nulls_last(), F.col("column").asc())
    return profile.select(
        F.row_number().over(w).cast("int").alias("position"), "column", "null_count", "null_pct"
    )


def missing_report(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: rows removed for a missing price or buyer, and rows remaining."""
    ok = has_required(rules)
    return df.agg(
        F.count_if(~ok).cast("long").alias("removed"),
        F.count_if(ok).cast("long").alias("remaining"),
    )


def duplicate_report(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Among usable rows: before, after (distinct keys), removed and dup_pct."""
    per_key = df.where(has_required(rules)).groupBy(*rules.keys).agg(F.count(F.lit(1)).alias("_c"))
    totals = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("before"),
        F.count(F.lit(1)).cast("long").alias("after"),
    )
    return totals.select(
        "before",
        "after",
        (F.col("before") - F.col("after")).alias("removed"),
        F.try_divide((F.col("before") - F.col("after")) * F.lit(100.0), F.col("before")).alias("dup_pct"),
    )


def filter_null(df: DataFrame, column: str = "price") -> DataFrame:
    """Rows whose ``column`` is null (NaN and blank text are not null)."""
    return df.where(F.col(column).isNull())


def time_parse_failures(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Distinct non-null time texts that do not parse, with the rows carrying each.

    Parsing is narrow and failures are rare, so rows are parsed where they are
    read and only the failures are shuffled for counting.
    """
    failed = df.where(F.col(column).isNotNull() & parse_event_time(column).isNull())
    return failed.groupBy(F.col(column).alias("event_time_text")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def parse_audit(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Every distinct time text (null included) with its parsed time and row count."""
    per_text = df.groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    return per_text.select(
        F.col(column).alias("event_time_text"),
        parse_event_time(column).alias("event_time"),
        "lines",
    )


def brand_variants(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per normalised brand: how many distinct filled raw spellings and rows map to it."""
    filled = F.coalesce(F.col("brand"), F.lit(rules.fill["brand"]))
    per_raw = df.groupBy(filled.alias("_raw")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_raw.groupBy(normalize_text("_raw").alias("brand")).agg(
        F.count(F.lit(1)).cast("long").alias("raw_variants"),
        F.sum("_rows").cast("long").alias("rows"),
    )


def duplicate_keys_detail(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every purchase key seen more than once among usable rows, with its copies.

    One shuffle on the key: the distinct prices of a key are gathered as a set
    (combined map-side, so a key copied many times keeps one entry per price).
    """
    grouped = df.where(has_required(rules)).groupBy(*rules.keys).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.size(F.collect_set(rules.price)).cast("long").alias("distinct_prices"),
        F.max(rules.price).alias("kept_price"),
    )
    return grouped.where(F.col("copies") > 1)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, unchanged."""
    return df.limit(n)


__all__ = [
    "brand_variants",
    "duplicate_keys_detail",
    "duplicate_report",
    "filter_null",
    "missing_report",
    "null_profile",
    "parse_audit",
    "preview_rows",
    "row_count",
    "sort_report",
    "time_parse_failures",
]
