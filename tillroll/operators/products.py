"""Reports on products over clean rows: pairs in one order, price periods, the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Products from which an order counts as large and its pairs are not simply listed.
LARGE_ORDER = 200


def _pairs_of_small_orders(lines: DataFrame) -> DataFrame:
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    return first.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))


def _pairs_of_large_orders(lines: DataFrame, parts: int) -> DataFrame:
    """The pairs of each order, its products dealt into ``parts`` that are paired with all of them in separate tasks."""
    own = lines.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), F.lit(parts)).cast("int").alias("part"))
    other = lines.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return own.join(other, ["order_id", "part"]).where("product_a < product_b").select("product_a", "product_b")


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(clean: DataFrame, min_orders: int = 2, large_order: int = LARGE_ORDER) -> DataFrame:
    """Per pair of products in at least ``min_orders`` common orders: their number, both confidences and the lift.

    Products in fewer orders are dropped before any pair is made.  A large order has too many
    pairs to list, and nearly all of them occur nowhere else.  A pair that counts twice is either in
    a smaller order, too, and then looked up in the large ones, or in two large orders; only
    products that are in two of those are paired there.
    """
    lines = materialize(clean.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct())
    n = lines.select("order_id").distinct().count()
    sold = materialize(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("of_product")).where(F.col("of_product") >= min_orders))
    lines = lines.join(sold.select("product_id"), "product_id", "left_semi")
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    sized = lines.join(sizes, "order_id")
    counts = _counted(_pairs_of_small_orders(sized.where(F.col("size") <= large_order)))
    large = materialize(sized.where(F.col("size") > large_order))
    most = large.agg(F.max("size")).first()[0]
    if most is not None:
        again = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= min(min_orders, 2))
        shared = large.join(again, "product_id", "left_semi")
        only_large = _counted(_pairs_of_large_orders(shared, -(-most // large_order)))
        counts = materialize(counts)
        keys = ["product_a", "product_b"]
        places = large.select("order_id", "product_id")
        found = counts.select(*keys).join(places.withColumnRenamed("product_id", "product_a"), "product_a").join(
            places.withColumnRenamed("product_id", "product_b"), ["order_id", "product_b"], "left_semi"
        )
        counts = counts.unionByName(_counted(found)).groupBy(*keys).agg(F.sum("orders").alias("orders")).unionByName(
            only_large.join(counts, keys, "left_anti")
        )
    of = lambda side: sold.select(F.col("product_id").alias(f"product_{side}"), F.col("of_product").cast("double").alias(f"of_{side}"))
    both = counts.where(F.col("orders") >= min_orders).join(of("a"), "product_a").join(of("b"), "product_b")
    return both.select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.col("of_a")).alias("a_to_b"),
        (F.col("orders") / F.col("of_b")).alias("b_to_a"),
        (F.col("orders") * F.lit(float(n)) / (F.col("of_a") * F.col("of_b"))).alias("lift"),
    )


def price_periods(clean: DataFrame) -> DataFrame:
    """Per product the periods of one price: valid_from, valid_to (null for the last), price, lines.

    A product's price at an instant is its greatest one.  Each month of a product is gone
    through on its own (it has no more instants than seconds), and one row per month
    tells how the months join up: whether the first price continues the last one before.
    """
    dated = clean.where("product_id is not null and event_time is not null")
    instants = dated.groupBy("product_id", "year_month", "event_time").agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("lines"))
    in_month = Window.partitionBy("product_id", "year_month").orderBy("event_time")
    # A month's first instant starts a run in any case, which may turn out to continue a period.
    new = F.coalesce(F.col("price") != F.lag("price").over(in_month), F.lit(True))
    runs = (
        instants.withColumn("run", F.sum(new.cast("int")).over(in_month))
        .groupBy("product_id", "year_month", "run")
        .agg(F.min("event_time").alias("valid_from"), F.first("price").alias("price"), F.sum("lines").alias("lines"))
    )
    runs = materialize(runs)
    by_month = Window.partitionBy("product_id").orderBy("year_month")
    months = runs.groupBy("product_id", "year_month").agg(
        F.max("run").alias("runs"), F.max_by("price", "run").alias("last_price"),
        F.min_by(F.struct("price", "lines", "valid_from"), "run").alias("first"), F.min(F.when(F.col("run") == 2, F.col("valid_from"))).alias("second"),
    )
    months = months.withColumn("continues", F.coalesce(F.col("first.price") == F.lag("last_price").over(by_month), F.lit(False)))
    # Where the month's first new period starts, if it has one; later months complete the last period before it.
    months = months.withColumn("opens", F.when(F.col("continues"), F.col("second")).otherwise(F.col("first.valid_from")))
    opened = F.count("opens").over(by_month)
    months = months.withColumn("period", F.when(F.col("continues"), opened - F.col("opens").isNotNull().cast("int")))
    months = months.withColumn("opened", opened)
    carried = months.where("continues").groupBy("product_id", F.col("period").alias("opened")).agg(F.sum("first.lines").alias("carried"))
    following = Window.partitionBy("product_id").orderBy("opened")
    ends = months.where("opens is not null").withColumn("next_opens", F.lead("opens").over(following)).join(carried, ["product_id", "opened"], "left")
    ends = ends.select("product_id", "year_month", "runs", "continues", "next_opens", F.coalesce("carried", F.lit(0)).alias("carried"))
    last = F.col("run") == F.col("runs")
    return (
        runs.join(ends, ["product_id", "year_month"]).withColumn("next_run", F.lead("valid_from").over(Window.partitionBy("product_id", "year_month").orderBy("run")))
        .where("run > 1 or not continues")
        .select(
            "product_id", "valid_from", F.when(last, F.col("next_opens")).otherwise(F.col("next_run")).alias("valid_to"), "price",
            (F.col("lines") + F.when(last, F.col("carried")).otherwise(0)).alias("lines"),
        )
    )


def catalogue(clean: DataFrame) -> DataFrame:
    """One row per product: agreed brand and category, how many it was sold under, first and last sale, latest price, lines.

    The brand and the category are those of most lines ('unknown' and empty ones do not count).
    Lines are first counted per product, brand and category; everything else follows from these counts.
    """
    timed = F.when(F.col("event_time").isNotNull(), F.struct("event_time", "price"))
    kinds = materialize(
        clean.where("product_id is not null").groupBy("product_id", "brand", "category")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("event_time").alias("first_sold"), F.max(timed).alias("last"))
    )

    def agreed(column: str, plural: str) -> DataFrame:
        votes = kinds.where(~F.col(column).isin("unknown", "")).groupBy("product_id", column).agg(F.sum("lines").alias("n"))
        return votes.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column), F.count(F.lit(1)).alias(plural))

    sales = kinds.groupBy("product_id").agg(F.min("first_sold").alias("first_sold"), F.max("last").alias("last"), F.sum("lines").alias("lines"))
    joined = sales.join(agreed("brand", "brands"), "product_id", "left").join(agreed("category", "categories"), "product_id", "left")
    return joined.select(
        "product_id", *[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("brand", "category")], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("brands", "categories")],
        "first_sold", F.col("last.event_time").alias("last_sold"), F.col("last.price").alias("last_price"), "lines",
    )
