"""Recovering the category of clean rows that came without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import category_root
from tillroll.schema import CLEAN_COLUMNS, DEFAULT_RULES
from tillroll.session import materialize

#: The category id of rows that came without one.
NO_ID = dict(DEFAULT_RULES.fill)["category_id"]


def repair_categories(clean: DataFrame) -> DataFrame:
    """Clean rows with a ``category_id`` -> the same rows, each with the best known category and its ``source``.

    A row without a category ('unknown' or empty) takes the one that most rows of its product carry,
    else the one that most rows of its category id carry; ties go to the lesser category.  Only
    rows that came with a category are counted, so a repair never rests on another.
    Rows that need no repair take no part in a join.
    """
    clean = materialize(clean)
    lacking = F.col("category").isin("unknown", "")
    votes = materialize(clean.where(~lacking).groupBy("product_id", "category_id", "category").agg(F.count(F.lit(1)).alias("n")))

    def agreed(key: str, usable: Column) -> DataFrame:
        counts = votes.where(usable).groupBy(key, "category").agg(F.sum("n").alias("n"))
        return counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias(f"by_{key}"))

    repaired = (
        clean.where(lacking)
        .join(agreed("product_id", F.col("product_id").isNotNull()), "product_id", "left")
        .join(agreed("category_id", F.col("category_id") != NO_ID), "category_id", "left")
        .withColumn("source", F.when(F.col("by_product_id").isNotNull(), "product").when(F.col("by_category_id").isNotNull(), "category_id").otherwise("none"))
        .withColumn("category", F.coalesce("by_product_id", "by_category_id", "category"))
        .withColumn("category_level1", category_root("category"))
    )
    columns = [*CLEAN_COLUMNS, "source"]
    return clean.where(~lacking).withColumn("source", F.lit("own")).select(*columns).unionAll(repaired.select(*columns))
