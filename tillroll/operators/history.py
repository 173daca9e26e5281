"""Each buyer's orders in pages of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import positions

PAGE_SIZE = 20


def history_pages(clean: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(user_id, page, orders): the buyer's orders, oldest first, ``page_size`` to a page.

    Orders without a time come first, ties go by order id.  A later order changes only the last page or
    opens a new one.  Orders are numbered across all buyers by ranges, so the largest
    buyer is spread over tasks like all others and only single pages are ever gathered.
    """
    lines = clean.where("order_id is not null").groupBy("user_id", "order_id", "product_id").agg(
        F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount")
    )
    orders = lines.groupBy("user_id", "order_id").agg(
        F.min("event_time").alias("event_time"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount"),
        F.sort_array(F.collect_list("product_id")).alias("products"),
    )
    placed = positions(orders, F.col("user_id"), F.col("event_time").asc_nulls_first(), F.col("order_id"))
    first = placed.groupBy("user_id").agg(F.min("position").alias("first"))
    page = F.floor((F.col("position") - F.col("first")) / page_size) + 1
    order = F.struct("position", F.struct("order_id", "event_time", "lines", "amount", "products").alias("order"))
    pages = placed.join(first, "user_id").groupBy("user_id", page.cast("long").alias("page")).agg(F.sort_array(F.collect_list(order)).alias("orders"))
    return pages.select("user_id", "page", F.col("orders.order").alias("orders"))
