"""How far new rows have moved from the rows that a model was fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import running_totals
from tillroll.session import materialize

LABELS = ("brand", "category")


def _value_counts(rows: DataFrame, *by: str) -> DataFrame:
    """Rows per value of each feature: a ``label``, or a ``price``."""
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("label"), none.cast("double").alias("price")) for c in LABELS]
    values.append(F.struct(F.lit("price").alias("feature"), none.cast("string").alias("label"), F.col("price").alias("price")))
    return materialize(rows.select(*by, F.inline(F.array(*values))).groupBy(*by, "feature", "label", "price").agg(F.count(F.lit(1)).alias("n")))


def monthly_drift(fitted: DataFrame, new: DataFrame) -> DataFrame:
    """Per month of ``new`` and feature: rows, drift and share of unseen values, against all ``fitted`` rows.

    The drift of a label column is half the sum of the differences between the labels' shares on both
    sides (total variation); that of the price is the greatest difference between the shares of rows up
    to any price (Kolmogorov-Smirnov).  Both lie between 0 and 1, and are 1 if nothing was fitted.
    All of it follows from the number of rows per distinct value.
    """
    old, now = _value_counts(fitted), _value_counts(new, "year_month")
    total = old.where("feature = 'price'").agg(F.sum("n")).first()[0] or 0
    rows = now.where("feature = 'price'").groupBy(F.col("year_month").alias("month")).agg(F.sum("n").alias("rows"))

    def with_rows(df: DataFrame) -> DataFrame:
        return df.join(rows, F.col("year_month").eqNullSafe(F.col("month"))).drop("month")

    whole = F.lit(float(max(total, 1)))

    labels = now.where("feature != 'price'").drop("price").join(
        old.where("feature != 'price'").select("feature", "label", F.col("n").alias("old_n")), ["feature", "label"], "left"
    )
    before, after = F.coalesce(F.col("old_n") / whole, F.lit(0.0)), F.col("n") / F.col("rows")
    # Labels that a month lacks add their old share; together with those it has, these come to 1.
    by_label = with_rows(labels).groupBy("year_month", "feature", "rows").agg(
        ((F.sum(F.abs(after - before) - before) + 1) / 2).alias("drift"),
        (F.coalesce(F.sum(F.when(F.col("old_n").isNull(), F.col("n"))), F.lit(0)) / F.col("rows")).alias("unseen"),
    )

    prices = now.where("feature = 'price'").select("year_month", "price", "n")
    steps = old.where("feature = 'price'").select("price", F.col("n").alias("old_n")).unionAll(prices.select("price", F.lit(0).cast("long")))
    upto = running_totals(steps.groupBy("price").agg(F.sum("old_n").alias("old_n")), "price", "old_n", "old_upto")
    both = with_rows(running_totals(prices, "price", "n", "upto", by=("year_month",)).join(upto, "price"))
    # Between two prices of a month only the old share grows, so it differs most at one of the two or just below the second.
    at = F.abs(F.col("upto") / F.col("rows") - F.col("old_upto") / whole)
    below = F.abs((F.col("upto") - F.col("n")) / F.col("rows") - (F.col("old_upto") - F.col("old_n")) / whole)
    outside = (F.col("old_upto") == 0) | (F.col("old_upto") - F.col("old_n") == total)
    by_price = both.groupBy("year_month", "rows").agg(
        F.max(F.greatest(at, below)).alias("drift"), (F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)) / F.col("rows")).alias("unseen")
    ).withColumn("feature", F.lit("price"))

    bounded = lambda c: (F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(c))) if total else F.lit(1.0)).alias(c)
    return by_label.unionByName(by_price).select("year_month", "feature", "rows", bounded("drift"), bounded("unseen"))
