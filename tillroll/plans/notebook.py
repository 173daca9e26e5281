"""The interactive profiling flow as two jobs: one-sample exploration and the full profile.

Both return one long table (section, label, position, count, value, ...) so
that every report of the flow is a row set of one DataFrame, computed by
Spark; nothing is collected into driver-side frames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, explore, features, quality
from tillroll.operators.ranking import top_k
from tillroll.plans.cleaning import clean_rows, raw_lines
from tillroll.session import run_folder
from tillroll.sources.dataset import read_dataset, write_partitioned
from tillroll.sources.staging import stage_table

LONG_SCHEMA = ("section", "label", "position", "count", "value", "lo_edge", "hi_edge")


def _long(df: DataFrame, section: str, label, position=None, count=None, value=None, lo=None, hi=None) -> DataFrame:
    def col(x, kind):
        if x is None:
            return F.lit(None).cast(kind)
        return (F.col(x) if isinstance(x, str) else x).cast(kind)

    return df.select(
        F.lit(section).alias("section"),
        col(label, "string").alias("label"),
        col(position, "int").alias("position"),
        col(count, "long").alias("count"),
        col(value, "double").alias("value"),
        col(lo, "double").alias("lo_edge"),
        col(hi, "double").alias("hi_edge"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def sample_reports(sample: DataFrame) -> list[DataFrame]:
    """Histogram of capped prices, top brands, monthly revenue and category shares."""
    capped = explore.clip_upper(sample, "price", 0.99)
    hist = explore.histogram(capped, "price_capped", 60)
    brands = top_k(sample, "brand", 10)
    monthly = explore.total_by(sample, "year_month", "total_amount")
    shares = explore.category_share(sample, "category_level1", 10)
    return [
        _long(hist, "price_histogram", "bin", position="bin", count="count", lo="lo_edge", hi="hi_edge"),
        _long(brands, "top_brands_sampled", "brand", position="rank", count="count"),
        _long(monthly, "monthly_revenue", "year_month", value="total_amount"),
        _long(shares, "category_share", "value", count="count", value="pct"),
    ]


def explore_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the repeatable 5% sample once and compute the four exploration reports from it."""
    state = run_folder(spark, "explore_sample")
    sample = stage_table(explore.hash_sample(clean_rows(spark, folder)), f"{state}/sample")
    return _union(sample_reports(sample))


def notebook_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null audit, funnel, top tens, sample exploration, feature summary, save and read-back."""
    state = run_folder(spark, "notebook_profile_report")
    raw = raw_lines(spark, folder)
    audit = quality.sort_report(quality.null_profile(raw))
    funnel = cleaning.stage_funnel(raw).withColumn(
        "position", F.expr("array_position(array('raw', 'after_missing', 'after_dedup', 'clean'), stage)")
    )
    clean = stage_table(clean_rows(spark, folder, by_month=True), f"{state}/clean")
    model = features.fit_features(clean)
    featurised = features.featurize(model, clean)
    target = f"{state}/dataset"
    write_partitioned(features.as_vector(featurised), target, replace="all", dealt=True)
    stored = read_dataset(spark, target)
    summary = explore.describe_numeric(clean)
    summary_long = summary.select(
        "summary",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in ("price", "total_amount", "quantity")])
        ).alias("p"),
    )
    scaler = features.scaler_statistics(model, spark)
    sample = stage_table(explore.hash_sample(clean), f"{state}/sample")
    parts = [
        _long(audit, "null_audit", "column", position="position", count="null_count", value="null_pct"),
        _long(funnel, "stage_funnel", "stage", position="position", count="rows"),
        _long(top_k(clean, "brand", 10), "top_brands", "brand", position="rank", count="count"),
        _long(top_k(clean, "category_level1", 10), "top_categories", "category_level1", position="rank", count="count"),
        *sample_reports(sample),
        _long(summary_long, "describe", F.concat_ws(".", "summary", "p.c"), value="p.v"),
        _long(scaler, "scaler_mean", "name", position="slot", value="mean"),
        _long(scaler, "scaler_std", "name", position="slot", value="std"),
        _long(stored.agg(F.count(F.lit(1)).alias("n")), "saved_rows", F.lit("rows"), count="n"),
    ]
    return _union(parts)
