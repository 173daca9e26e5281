"""Weekly demand per product by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

FACTORS = tuple(k / 10 for k in range(1, 10))


def _smoothed(weeks: Column, last: Column, factor: Column) -> Column:
    """(error, factor, level) after smoothing the counts of ``weeks``, the weeks without rows between them included.

    Over k weeks without rows the level only shrinks, by 1 - factor each, and the squared errors are a
    geometric series; so a product that rested for long costs no more than one sold every week.
    """
    rest = F.lit(1.0) - factor

    def idle(state: Column, week: Column) -> tuple[Column, Column]:
        """Level and error after the weeks without rows before ``week``."""
        left = F.pow(rest, (week - state["week"] - 1).cast("double"))
        squares = (F.lit(1.0) - left * left) / (F.lit(1.0) - rest * rest)
        return state["level"] * left, state["error"] + state["level"] * state["level"] * squares

    def step(state: Column, now: Column) -> Column:
        level, error = idle(state, now["week"])
        off = now["lines"] - level
        return F.struct(now["week"].alias("week"), (level + factor * off).alias("level"), (error + off * off).alias("error"))

    def finish(state: Column) -> Column:
        level, error = idle(state, last + 1)
        return F.struct(error.alias("error"), factor.alias("factor"), level.alias("level"))

    first = F.struct(weeks[0]["week"].alias("week"), weeks[0]["lines"].alias("level"), F.lit(0.0).alias("error"))
    return F.aggregate(F.slice(weeks, 2, F.size(weeks)), first, step, finish)


def weekly_forecast(clean: DataFrame, factors: tuple[float, ...] = FACTORS) -> DataFrame:
    """Per product the lines expected in each coming week, the length of its series, and its lines.

    Weeks have seven days and end on the last date of all rows; a series starts with the week of
    the product's first row.  The smoothing factor is the one with the least squared error of
    one-week forecasts, the smallest among equals.  Lines are counted per day before anything else, so a
    product sold very often is no more work than any other.
    """
    days = materialize(clean.where("product_id is not null and date is not null").groupBy("product_id", "date").agg(F.count(F.lit(1)).alias("lines")))
    end = days.agg(F.max("date")).first()[0]
    # Weeks are numbered up to 0, the last one.
    week = -F.floor(F.datediff(F.lit(end), "date") / 7)
    weekly = days.groupBy("product_id", week.cast("long").alias("week")).agg(F.sum("lines").alias("lines"))
    series = weekly.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("week", F.col("lines").cast("double").alias("lines")))).alias("series"), F.sum("lines").alias("lines")
    )
    fits = F.transform(F.array(*map(F.lit, factors)), lambda factor: _smoothed(F.col("series"), F.lit(0).cast("long"), factor))
    fitted = series.withColumn("fits", fits).withColumn("least", F.array_min("fits")["error"])
    best = F.filter("fits", lambda fit: fit["error"] <= F.col("least") * (1 + 1e-9))[0]
    return fitted.select("product_id", best["level"].alias("forecast"), (1 - F.col("series")[0]["week"]).alias("weeks"), "lines")
