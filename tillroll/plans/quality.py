"""Data-quality jobs over the raw ``purchase_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.plans.cleaning import raw_lines

# Spelled-out time rule for the SQL below: the leading y-M-d H:m:s group.
_PARSED_TIME_SQL = (
    "try_strptime(nullif(regexp_extract({c}, "
    "'^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''), "
    "'%Y-%m-%d %H:%M:%S')"
)


def parsed_time_sql(column: str) -> str:
    return _PARSED_TIME_SQL.format(c=column)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw order lines."""
    return quality.row_count(raw_lines(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percentage of every raw column, in one scan."""
    return quality.null_profile(raw_lines(spark, folder))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The null audit ordered worst first, numbered."""
    return quality.sort_report(quality.null_profile(raw_lines(spark, folder)))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed for a missing price or buyer, and rows left."""
    return quality.missing_report(raw_lines(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates by purchase key among rows with a price and buyer."""
    return quality.duplicate_report(raw_lines(spark, folder))


def filter_null(spark: SparkSession, folder: str, column: str = "price") -> DataFrame:
    """Raw rows whose ``column`` is null."""
    return quality.filter_null(raw_lines(spark, folder), column)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A handful of raw rows."""
    return quality.preview_rows(raw_lines(spark, folder), n)


def time_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw time texts that do not parse, with how often each occurs."""
    return quality.time_parse_failures(raw_lines(spark, folder))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw time text with its parsed UTC time and row count."""
    return quality.parse_audit(raw_lines(spark, folder))


def brand_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How raw brand spellings collapse under filling and normalisation."""
    return quality.brand_variants(raw_lines(spark, folder))


def duplicate_keys_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase key seen more than once, with copies and prices."""
    return quality.duplicate_keys_detail(raw_lines(spark, folder))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM purchase_lines"

NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) - count(event_time) AS event_time, count(*) - count(order_id) AS order_id,
    count(*) - count(product_id) AS product_id, count(*) - count(category_id) AS category_id,
    count(*) - count(category_code) AS category_code, count(*) - count(brand) AS brand,
    count(*) - count(price) AS price, count(*) - count(user_id) AS user_id
  FROM purchase_lines)
SELECT name AS "column", CAST(v AS BIGINT) AS null_count,
       CASE WHEN n > 0 THEN round_even(100.0 * v / n, 2) END AS null_pct
FROM c, LATERAL (VALUES ('event_time', c.event_time), ('order_id', c.order_id),
  ('product_id', c.product_id), ('category_id', c.category_id),
  ('category_code', c.category_code), ('brand', c.brand), ('price', c.price),
  ('user_id', c.user_id)) AS t(name, v)
"""

SORT_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_pct DESC NULLS LAST, "column") AS INTEGER) AS position,
       "column", null_count, null_pct
FROM ({NULL_PROFILE_SQL})
"""

MISSING_REPORT_SQL = """
SELECT CAST(count_if(price IS NULL OR isnan(price) OR user_id IS NULL) AS BIGINT) AS removed,
       CAST(count_if(NOT (price IS NULL OR isnan(price) OR user_id IS NULL)) AS BIGINT) AS remaining
FROM purchase_lines
"""

DUPLICATE_REPORT_SQL = """
WITH ok AS (SELECT * FROM purchase_lines
            WHERE price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL),
k AS (SELECT (SELECT count(*) FROM ok) AS before,
             (SELECT count(*) FROM (SELECT DISTINCT event_time, order_id, product_id, user_id FROM ok)) AS after)
SELECT before, after, before - after AS removed,
       CASE WHEN before > 0 THEN 100.0 * (before - after) / before END AS dup_pct
FROM k
"""

FILTER_NULL_SQL = "SELECT * FROM purchase_lines WHERE price IS NULL"

TIME_PARSE_FAILURES_SQL = f"""
SELECT event_time AS event_time_text, count(*) AS lines
FROM purchase_lines
WHERE event_time IS NOT NULL AND {parsed_time_sql('event_time')} IS NULL
GROUP BY event_time
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT event_time AS event_time_text, {parsed_time_sql('event_time')} AS event_time, count(*) AS lines
FROM purchase_lines GROUP BY event_time
"""

BRAND_VARIANTS_SQL = """
SELECT trim(lower(b), ' ') AS brand, count(DISTINCT b) AS raw_variants, count(*) AS rows
FROM (SELECT coalesce(brand, 'unknown') AS b FROM purchase_lines)
GROUP BY 1
"""

DUPLICATE_KEYS_DETAIL_SQL = """
SELECT event_time, order_id, product_id, user_id, count(*) AS copies,
       count(DISTINCT price) AS distinct_prices, max(price) AS kept_price
FROM purchase_lines
WHERE price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL
GROUP BY event_time, order_id, product_id, user_id
HAVING count(*) > 1
"""
