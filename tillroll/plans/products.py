"""Product jobs over ``purchase_lines``: what sells together, price history, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, products
from tillroll.operators.categories import repair_categories
from tillroll.operators.demand import weekly_forecast
from tillroll.plans.cleaning import CLEAN_ROWS_SQL, clean_rows, clean_rows_sql, raw_lines


def frequently_bought_together(spark: SparkSession, folder: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products with at least ``min_orders`` common orders, and how strongly one suggests the other."""
    return products.bought_together(clean_rows(spark, folder, labels=False), min_orders)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices with the period in which they held."""
    return products.price_periods(clean_rows(spark, folder, labels=False))


def product_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed brand, category and latest price per product."""
    return products.catalogue(clean_rows(spark, folder))


def category_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with missing categories taken from other lines of the product or category id."""
    rows = cleaning.derive_columns(cleaning.survivors(raw_lines(spark, folder)), keep=("category_id",))
    return repair_categories(cleaning.keep_positive_price(rows))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each product expected per week."""
    return weekly_forecast(clean_rows(spark, folder, labels=False))


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ROWS_SQL}) WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
c AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders, orders / a.n AS a_to_b, orders / b.n AS b_to_a,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM l) / (a.n::DOUBLE * b.n) AS lift
FROM c JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH i AS (SELECT product_id, event_time, max(price) AS price, count(*) AS lines FROM ({CLEAN_ROWS_SQL})
           WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
s AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS new FROM i),
g AS (SELECT *, count_if(new) OVER (PARTITION BY product_id ORDER BY event_time) AS period FROM s),
r AS (SELECT product_id, period, min(event_time) AS valid_from, any_value(price) AS price, sum(lines)::BIGINT AS lines
      FROM g GROUP BY product_id, period)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, price, lines FROM r
"""


def _agreed_sql(column: str) -> str:
    return f"""SELECT product_id, {column}, count(*) OVER (PARTITION BY product_id) AS kinds,
       row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, {column}) AS place
FROM c WHERE {column} NOT IN ('unknown', '') GROUP BY product_id, {column}"""


PRODUCT_CATALOGUE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE product_id IS NOT NULL),
b AS ({_agreed_sql("brand")}), k AS ({_agreed_sql("category")}),
s AS (SELECT product_id, min(event_time) AS first_sold, max(event_time) AS last_sold, count(*) AS lines FROM c GROUP BY product_id),
p AS (SELECT s.product_id, max(price) AS last_price FROM s JOIN c ON c.product_id = s.product_id AND event_time = last_sold GROUP BY 1)
SELECT s.product_id, coalesce(b.brand, 'unknown') AS brand, coalesce(k.category, 'unknown') AS category,
       coalesce(b.kinds, 0) AS brands, coalesce(k.kinds, 0) AS categories, first_sold, last_sold, last_price, lines
FROM s LEFT JOIN b ON b.product_id = s.product_id AND b.place = 1
LEFT JOIN k ON k.product_id = s.product_id AND k.place = 1 LEFT JOIN p ON p.product_id = s.product_id
"""


def _votes_sql(key: str) -> str:
    return f"""SELECT {key} AS id, first(category ORDER BY n DESC, category) AS agreed
FROM (SELECT {key}, category, count(*) AS n FROM c WHERE category NOT IN ('unknown', '') GROUP BY ALL) GROUP BY {key}"""


CATEGORY_REPAIR_SQL = f"""
WITH c AS ({clean_rows_sql(keep="category_id")}), p AS ({_votes_sql("product_id")}), i AS ({_votes_sql("category_id")}),
r AS (SELECT c.*, category NOT IN ('unknown', '') AS own, p.agreed AS of_product, i.agreed AS of_id
      FROM c LEFT JOIN p ON p.id = c.product_id LEFT JOIN i ON i.id = c.category_id AND c.category_id <> '0'),
n AS (SELECT *, CASE WHEN own THEN category ELSE coalesce(of_product, of_id, category) END AS repaired FROM r)
SELECT user_id, order_id, product_id, event_time, date, year_month, brand, repaired AS category, split_part(repaired, '.', 1) AS category_level1,
       price, quantity, total_amount,
       CASE WHEN own THEN 'own' WHEN of_product IS NOT NULL THEN 'product' WHEN of_id IS NOT NULL THEN 'category_id' ELSE 'none' END AS source
FROM n
"""
