"""Cleaning jobs over ``purchase_lines``: clean rows, survivors, funnel, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.tables import read_table

RAW_TABLE = "purchase_lines"


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines of ``folder``, bound to the raw schema."""
    return cleaning.bind_raw_schema(read_table(spark, folder, RAW_TABLE).select(*RAW_COLUMNS))


def clean_rows(spark: SparkSession, folder: str, labels: bool = True, by_month: bool = False) -> DataFrame:
    """Clean rows of ``purchase_lines``; ``labels=False`` drops brand and category
    and takes the cheaper price-only deduplication; ``by_month`` is for rows that will be written by month."""
    return cleaning.clean_transactions(raw_lines(spark, folder), labels=labels, by_month=by_month)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines -> clean, deduplicated, typed rows with day, month and category."""
    return clean_rows(spark, folder)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One filled raw row per purchase key, the greatest (price, brand, path, id) surviving."""
    return cleaning.survivors(raw_lines(spark, folder))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each cleaning stage: raw, after_missing, after_dedup, clean."""
    return cleaning.stage_funnel(raw_lines(spark, folder))


def monthly_revenue_of(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("lines"))
    )


def monthly_revenue_full(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per month over all clean rows (rows without a time left out)."""
    return monthly_revenue_of(clean_rows(spark, folder, labels=False))


def survivors_sql(source: str = "purchase_lines") -> str:
    """SQL for the filled raw survivors of deduplication over ``source``."""
    return f"""
SELECT event_time, order_id, product_id, category_id, category_code, brand, price, user_id
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_time, order_id, product_id, user_id
      ORDER BY price DESC, brand DESC, category_code DESC, category_id DESC) AS rn
  FROM (
    SELECT event_time, order_id, product_id,
           coalesce(category_id, '0') AS category_id,
           coalesce(category_code, 'unknown') AS category_code,
           coalesce(brand, 'unknown') AS brand,
           price, user_id
    FROM {source}
    WHERE price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL
  )
)
WHERE rn = 1
"""


def clean_rows_sql(source: str = "purchase_lines", keep: str = "") -> str:
    """SQL for clean rows over ``source``: parsed time, derived columns, positive price.

    ``keep`` names one more column of the survivors to carry along.
    """
    return f"""
SELECT user_id, order_id, product_id, ts AS event_time,
       CAST(ts AS DATE) AS date, strftime(ts, '%Y-%m') AS year_month,
       trim(lower(brand), ' ') AS brand,
       trim(lower(category_code), ' ') AS category,
       split_part(trim(lower(category_code), ' '), '.', 1) AS category_level1,
       price, 1 AS quantity, price * 1 AS total_amount{keep and ', ' + keep}
FROM (
  SELECT *, try_strptime(nullif(regexp_extract(event_time,
      '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''),
      '%Y-%m-%d %H:%M:%S') AS ts
  FROM ({survivors_sql(source)})
)
WHERE price > 0
"""


# The survivors of deduplication: filled raw rows, one per purchase key.
SURVIVORS_SQL = survivors_sql()

DEDUP_BY_KEY_SQL = SURVIVORS_SQL

# Clean rows: survivors with parsed time, derived columns, positive price.
CLEAN_ROWS_SQL = clean_rows_sql()

STAGE_FUNNEL_SQL = f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM purchase_lines) AS rows
UNION ALL SELECT 'after_missing', (SELECT count(*) FROM purchase_lines
    WHERE price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL)
UNION ALL SELECT 'after_dedup', (SELECT count(*) FROM ({SURVIVORS_SQL}))
UNION ALL SELECT 'clean', (SELECT count(*) FROM ({SURVIVORS_SQL}) WHERE price > 0)
"""

MONTHLY_REVENUE_FULL_SQL = f"""
SELECT year_month, sum(total_amount) AS total_amount, count(*) AS lines
FROM ({CLEAN_ROWS_SQL})
WHERE year_month IS NOT NULL
GROUP BY year_month
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_ROWS_SQL
