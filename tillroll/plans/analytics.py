"""Buyer, order, product and category analytics jobs over clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, approx
from tillroll.operators.ranking import exact_quantile_value
from tillroll.plans.cleaning import CLEAN_ROWS_SQL, clean_rows
from tillroll.session import materialize


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines, orders and buyers per UTC day."""
    return analytics.daily_revenue(clean_rows(spark, folder, labels=False))


def user_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-buyer purchase summary."""
    return analytics.user_purchase_summary(clean_rows(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order basket summary."""
    return analytics.order_summary(clean_rows(spark, folder, labels=False))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by number of clean lines per order."""
    return analytics.basket_sizes(clean_rows(spark, folder, labels=False))


def category_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines by category and month with subtotals and a total."""
    return analytics.category_month_rollup(clean_rows(spark, folder))


def brand_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-brand price count, min, max, mean and exact median."""
    return analytics.brand_price_stats(clean_rows(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k products with the most revenue."""
    return analytics.top_products_by_revenue(clean_rows(spark, folder, labels=False), k)


def hot_buyer_share(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k buyers with most lines and their share of all lines."""
    return analytics.hot_buyers(clean_rows(spark, folder, labels=False), k)


def monthly_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new and returning buyers per month."""
    return analytics.monthly_active_buyers(clean_rows(spark, folder, labels=False))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first-purchase month active in each later month."""
    return analytics.cohort_retention(clean_rows(spark, folder, labels=False))


def category_tree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue at every level of the category path."""
    return analytics.category_tree_counts(clean_rows(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows priced above the exact 99th percentile of all clean prices."""
    columns = ["user_id", "order_id", "product_id", "event_time", "brand", "category", "price"]
    clean = materialize(clean_rows(spark, folder).select(*columns))
    # Null when there is no price, and then no row is above it.
    p99 = F.lit(exact_quantile_value(clean, "price", 0.99)).cast("double")
    return clean.where(F.col("price") > p99).select(*columns, p99.alias("p99"), (F.col("price") / p99).alias("ratio"))


def rfm_table(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return analytics.rfm_table(clean_rows(spark, folder, labels=False), as_of)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile scores 1-5 for recency, frequency and monetary value."""
    return analytics.rfm_scores(analytics.rfm_table(clean_rows(spark, folder, labels=False)))


def rfm_kmeans_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Buyer segments by k-means on standardised recency, frequency and money."""
    return analytics.rfm_segments(analytics.rfm_table(clean_rows(spark, folder, labels=False)), k)


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return approx.approx_distinct_by(clean_rows(spark, folder, labels=False), "year_month", "user_id", "buyers_estimate")


def approx_distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products per first-level category."""
    return approx.approx_distinct_by(
        clean_rows(spark, folder), "category_level1", "product_id", "products_estimate"
    )


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles in one pass."""
    return approx.approx_percentiles(clean_rows(spark, folder, labels=False), "price")


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 0.5% of clean lines."""
    return approx.heavy_hitters(clean_rows(spark, folder, labels=False), "product_id", 0.005)


_CLEAN = f"({CLEAN_ROWS_SQL})"

DAILY_REVENUE_SQL = f"""
SELECT date::DATE AS date, sum(total_amount) AS revenue, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM {_CLEAN} WHERE date IS NOT NULL GROUP BY date
"""

USER_PURCHASE_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT product_id) AS products, sum(total_amount) AS revenue,
       min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT brand) AS brands
FROM {_CLEAN} GROUP BY user_id
"""

ORDER_SUMMARY_SQL = f"""
SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       sum(total_amount) AS amount, min(user_id) AS user_id, min(event_time) AS event_time,
       count(DISTINCT user_id) AS buyers
FROM {_CLEAN} WHERE order_id IS NOT NULL GROUP BY order_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines, count(*) AS orders, sum(amount) AS revenue
FROM (SELECT order_id, count(*) AS lines, sum(total_amount) AS amount FROM {_CLEAN}
      WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY lines
"""

CATEGORY_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(category_level1, year_month) WHEN 0 THEN 'category_month'
            WHEN 1 THEN 'category' ELSE 'total' END AS grain,
       category_level1, year_month, sum(total_amount) AS revenue, count(*) AS lines
FROM {_CLEAN} GROUP BY ROLLUP (category_level1, year_month)
"""

BRAND_PRICE_STATS_SQL = f"""
SELECT brand, count(*) AS lines, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price
FROM {_CLEAN} GROUP BY brand
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, lines
FROM (SELECT product_id, sum(total_amount) AS revenue, count(*) AS lines FROM {_CLEAN}
      WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 20)
"""

HOT_BUYER_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank, user_id, lines,
       100.0 * lines / (SELECT count(*) FROM {_CLEAN}) AS share
FROM (SELECT user_id, count(*) AS lines FROM {_CLEAN} GROUP BY user_id
      ORDER BY lines DESC, user_id LIMIT 10)
"""

_BUYER_MONTHS = f"""
(SELECT user_id, year_month, min(year_month) OVER (PARTITION BY user_id) AS first_month
 FROM (SELECT DISTINCT user_id, year_month FROM {_CLEAN} WHERE year_month IS NOT NULL))
"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""
SELECT year_month, count(*) AS buyers, count_if(year_month = first_month) AS new_buyers,
       count(*) - count_if(year_month = first_month) AS returning
FROM {_BUYER_MONTHS} GROUP BY year_month
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT first_month AS cohort,
         CAST((CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER))
            - (CAST(substr(first_month, 1, 4) AS INTEGER) * 12 + CAST(substr(first_month, 6, 2) AS INTEGER)) AS INTEGER)
           AS months_since,
         count(*) AS active
  FROM {_BUYER_MONTHS} GROUP BY 1, 2)
SELECT cohort, months_since, active,
       max(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort) AS cohort_size
FROM a
"""

CATEGORY_TREE_COUNTS_SQL = f"""
WITH c AS (SELECT category, string_split(category, '.') AS segs, total_amount FROM {_CLEAN}
           WHERE category IS NOT NULL)
SELECT array_to_string(segs[1:d], '.') AS path, CAST(d AS INTEGER) AS depth,
       count(*) AS lines, sum(total_amount) AS revenue
FROM c, LATERAL (SELECT unnest(range(1, len(segs) + 1)) AS d)
GROUP BY 1, 2
"""

PRICE_OUTLIERS_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN}), p AS (SELECT quantile_cont(price, 0.99) AS p99 FROM c)
SELECT user_id, order_id, product_id, event_time, brand, category, price, p99, price / p99 AS ratio
FROM c, p WHERE price > p99
"""

RFM_TABLE_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} WHERE date IS NOT NULL),
r AS (SELECT max(date) + INTERVAL 1 DAY AS as_of FROM c)
SELECT user_id, max(date)::DATE AS last_date,
       CAST(date_diff('day', max(date)::DATE, (SELECT as_of FROM r)::DATE) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, count(*) AS lines, sum(total_amount) AS monetary
FROM c GROUP BY user_id
"""

RFM_SCORES_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}), n AS (SELECT count(*) AS n FROM t),
s AS (
  SELECT user_id, recency_days, frequency, monetary,
    CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - count(*) OVER (PARTITION BY recency_days)) / (SELECT n FROM n)) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
  FROM t)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm FROM s
"""
