"""Reports that watch the stream over months: restated revenue, drift from the fitted features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import event_month, parse_event_time
from tillroll.operators import cleaning
from tillroll.operators.drift import LABELS, monthly_drift
from tillroll.plans.cleaning import CLEAN_ROWS_SQL, clean_rows
from tillroll.schema import DEFAULT_RULES
from tillroll.session import materialize
from tillroll.sources.broker import parse_records
from tillroll.streaming.jobs import PARSED_RECORDS_SQL, STREAM_CLEAN_INGEST_SQL, stream_clean_ingest, stream_records


def restatements(records: DataFrame) -> DataFrame:
    """(known_by, year_month, revenue, lines): each month's revenue as known at the end of each month of ingest.

    A purchase counts with its greatest price so far, so what a month of ingest adds to a month's
    revenue is what the greatest prices grew by.  Purchases are first reduced to one row per month of
    ingest; redelivered records vanish there.
    """
    usable, keys = cleaning.has_required(), DEFAULT_RULES.keys
    good = parse_records(records).where("bad_reason is null")
    best = materialize(
        good.groupBy(event_month("ingest_time").alias("known_by"), usable.alias("usable"), *[F.when(usable, F.col(k)).alias(k) for k in keys])
        .agg(F.max(F.when(usable, F.col("price"))).alias("price"))
    )
    known = sorted(r[0] for r in best.select("known_by").distinct().collect())
    in_time = Window.partitionBy(*keys).orderBy("known_by").rowsBetween(Window.unboundedPreceding, -1)
    # Prices that are not positive count as none.
    before = F.greatest(F.coalesce(F.max("price").over(in_time), F.lit(0.0)), F.lit(0.0))
    grown = best.where("usable").withColumn("before", before).where("price > before")
    changes = (
        grown.groupBy(event_month(parse_event_time("event_time")).alias("year_month"), "known_by")
        .agg(F.sum(F.col("price") - F.col("before")).alias("revenue"), F.count_if(F.col("before") == 0).alias("lines"))
        .where("year_month is not null")
    )
    # One small row per month: what each month of ingest changed in it.
    monthly = changes.groupBy("year_month").agg(F.map_from_entries(F.collect_list(F.struct("known_by", F.struct("revenue", "lines")))).alias("changes"))
    every = monthly.withColumn("known_by", F.explode(F.array(*map(F.lit, known)).cast("array<string>")))
    change, so_far = F.try_element_at("changes", F.col("known_by")), Window.partitionBy("year_month").orderBy("known_by")
    totals = [F.sum(F.coalesce(change[c], F.lit(0))).over(so_far).alias(c) for c in ("revenue", "lines")]
    return every.select("known_by", "year_month", *totals).where("lines > 0")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as it was known at the end of each later month."""
    return restatements(stream_records(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month of the stream has moved from the lines that dictionaries and scaling were fitted on."""
    return monthly_drift(clean_rows(spark, folder), stream_clean_ingest(spark, folder))


REVENUE_RESTATEMENTS_SQL = f"""
WITH p AS (SELECT *, strftime(ingest_time, '%Y-%m') AS ingested,
                  strftime(try_strptime(nullif(regexp_extract(event_time,
                      '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''),
                      '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS year_month
           FROM ({PARSED_RECORDS_SQL})),
k AS (SELECT known_by, year_month, event_time, order_id, product_id, user_id, max(price) AS price
      FROM (SELECT DISTINCT ingested AS known_by FROM p) JOIN p ON ingested <= known_by
      WHERE user_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY ALL)
SELECT known_by, year_month, sum(price) AS revenue, count(*) AS lines
FROM k WHERE price > 0 AND year_month IS NOT NULL GROUP BY known_by, year_month
"""


def _label_drift_sql(column: str) -> str:
    return f"""
SELECT month, '{column}' AS feature, rows, sum(abs(coalesce(a, 0) - coalesce(b, 0))) / 2 AS drift, coalesce(sum(b) FILTER (a IS NULL), 0) AS unseen
FROM m CROSS JOIN (SELECT {column} FROM f UNION SELECT {column} FROM n)
LEFT JOIN (SELECT {column}, count(*) / (SELECT count(*) FROM f) AS a FROM f GROUP BY 1) USING ({column})
LEFT JOIN (SELECT month, {column}, count(*) / any_value(rows) AS b FROM n JOIN m USING (month) GROUP BY 1, 2) USING (month, {column})
GROUP BY month, rows"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH f AS ({CLEAN_ROWS_SQL}), n AS (SELECT *, coalesce(year_month, '') AS month FROM ({STREAM_CLEAN_INGEST_SQL})),
m AS (SELECT month, count(*) AS rows FROM n GROUP BY month),
p AS (SELECT month, rows, price, coalesce(a, 0) AS a, coalesce(b, 0) AS b
      FROM m CROSS JOIN (SELECT price FROM f UNION SELECT price FROM n)
      LEFT JOIN (SELECT price, count(*) AS a FROM f GROUP BY 1) USING (price)
      LEFT JOIN (SELECT month, price, count(*) AS b FROM n GROUP BY 1, 2) USING (month, price)),
s AS (SELECT *, sum(a) OVER w / (SELECT count(*) FROM f) AS old, sum(b) OVER w / rows AS new FROM p WINDOW w AS (PARTITION BY month ORDER BY price)),
d AS ({" UNION ALL ".join(map(_label_drift_sql, LABELS))}
UNION ALL SELECT month, 'price', rows, max(abs(old - new)),
       sum(b) FILTER (price < (SELECT min(price) FROM f) OR price > (SELECT max(price) FROM f)) / rows FROM s GROUP BY month, rows)
SELECT nullif(month, '') AS year_month, feature, rows, drift, coalesce(unseen, 0) AS unseen FROM d
"""
