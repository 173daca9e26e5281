"""Exploration jobs: top tens, value counts, summary, and the 5% sample reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import explore
from tillroll.operators.ranking import top_k
from tillroll.plans.cleaning import CLEAN_ROWS_SQL, clean_rows
from tillroll.session import run_folder
from tillroll.sources.staging import stage_table


def sampled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return explore.hash_sample(clean_rows(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 5% sample of clean rows, independent of partitioning."""
    return sampled_rows(spark, folder)


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Random 5% sample of clean rows without replacement, seed 42."""
    return explore.bernoulli_sample(clean_rows(spark, folder), 0.05, 42)


def price_quantile(spark: SparkSession, folder: str, q: float = 0.99) -> DataFrame:
    """Exact q-quantile of price over the sample."""
    return explore.exact_quantile(sampled_rows(spark, folder), "price", q)


def clip_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows with price capped at its 99th percentile."""
    sample = stage_table(sampled_rows(spark, folder), run_folder(spark, "price-sample"))
    return explore.clip_upper(sample, "price", 0.99)


def price_histogram(spark: SparkSession, folder: str, bins: int = 60) -> DataFrame:
    """Equal-width bins of capped sample prices."""
    prices = stage_table(sampled_rows(spark, folder).select("price"), run_folder(spark, "price-sample"))
    capped = explore.clip_upper(prices, "price", 0.99)
    return explore.histogram(capped, "price_capped", bins)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month of the sample, not scaled up."""
    return explore.total_by(sampled_rows(spark, folder), "year_month", "total_amount")


def category_share(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of each top-k first-level category among the top k, in the sample."""
    return explore.category_share(sampled_rows(spark, folder), "category_level1", k)


def top_brands_sampled(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k brands with most rows in the sample."""
    return top_k(sampled_rows(spark, folder), "brand", k)


def top_brands(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k brands with most clean rows."""
    return top_k(clean_rows(spark, folder), "brand", k)


def top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k first-level categories with most clean rows."""
    return top_k(clean_rows(spark, folder), "category_level1", k)


def value_counts(spark: SparkSession, folder: str, column: str = "brand") -> DataFrame:
    """Clean rows per value of ``column``."""
    return explore.value_counts(clean_rows(spark, folder), column)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of price, total_amount and quantity."""
    return explore.describe_numeric(clean_rows(spark, folder, labels=False))


SAMPLE_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL})
WHERE ('0x' || substr(md5(concat_ws('|', '42', order_id, product_id)), 1, 8))::BIGINT < 214748364
"""

PRICE_QUANTILE_SQL = f"SELECT quantile_cont(price, 0.99) AS value FROM ({SAMPLE_ROWS_SQL})"

CLIP_UPPER_SQL = f"""
SELECT s.*, CASE WHEN s.price > c.cap THEN c.cap ELSE s.price END AS price_capped
FROM ({SAMPLE_ROWS_SQL}) s, (SELECT quantile_cont(price, 0.99) AS cap FROM ({SAMPLE_ROWS_SQL})) c
"""

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT price_capped AS x FROM ({CLIP_UPPER_SQL}) WHERE price_capped IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
e AS (SELECT i AS bin, lo + i * (hi - lo) / 60.0 AS lo_edge,
             CASE WHEN i = 59 THEN hi ELSE lo + (i + 1) * (hi - lo) / 60.0 END AS hi_edge
      FROM b, range(60) r(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo_edge, e.hi_edge,
       (SELECT count(*) FROM v WHERE v.x >= e.lo_edge AND (v.x < e.hi_edge OR (e.bin = 59 AND v.x <= e.hi_edge))) AS count
FROM e
"""

MONTHLY_REVENUE_SQL = f"""
SELECT year_month, sum(total_amount) AS total_amount FROM ({SAMPLE_ROWS_SQL})
WHERE year_month IS NOT NULL GROUP BY year_month
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category_level1 AS value, count(*) AS count FROM ({SAMPLE_ROWS_SQL}) GROUP BY 1),
t AS (SELECT * FROM c ORDER BY count DESC, value LIMIT 10)
SELECT value, count, round_even(100.0 * count / (SELECT sum(count) FROM t), 1) AS pct FROM t
"""


def _top_sql(source: str, column: str, k: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, {column}) AS INTEGER) AS rank, {column}, count
FROM (SELECT {column}, count(*) AS count FROM ({source}) GROUP BY {column}
      ORDER BY count DESC, {column} LIMIT {k})
"""


TOP_BRANDS_SQL = _top_sql(CLEAN_ROWS_SQL, "brand")
TOP_CATEGORIES_SQL = _top_sql(CLEAN_ROWS_SQL, "category_level1")
TOP_BRANDS_SAMPLED_SQL = _top_sql(SAMPLE_ROWS_SQL, "brand")

VALUE_COUNTS_SQL = f"SELECT brand AS value, count(*) AS count FROM ({CLEAN_ROWS_SQL}) GROUP BY brand"

DESCRIBE_NUMERIC_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ROWS_SQL}))
SELECT 'count' AS summary, CAST(count(price) AS DOUBLE) AS price, CAST(count(total_amount) AS DOUBLE) AS total_amount,
       CAST(count(quantity) AS DOUBLE) AS quantity FROM c
UNION ALL SELECT 'mean', avg(price), avg(total_amount), avg(quantity) FROM c
UNION ALL SELECT 'stddev', stddev_samp(price), stddev_samp(total_amount), stddev_samp(quantity) FROM c
UNION ALL SELECT 'min', min(price), min(total_amount), min(quantity) FROM c
UNION ALL SELECT 'max', max(price), max(total_amount), max(quantity) FROM c
"""
