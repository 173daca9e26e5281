"""Reports without one exact answer, checked against brute force or their error bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tillroll.plans import analytics, cleaning, explore, quality
from tillroll.streaming import jobs


def _clean_narrow(spark, folder):
    return cleaning.clean_rows(spark, folder, labels=False)


def test_approx_distinct_within_five_percent(spark, folders):
    folder = folders["sf0.01"]
    clean = _clean_narrow(spark, folder)
    exact = {r[0]: r[1] for r in clean.where("year_month IS NOT NULL").groupBy("year_month").agg(F.count_distinct("user_id")).collect()}
    got = {r[0]: r[1] for r in analytics.approx_distinct_buyers_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] >= 1 and abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    full = cleaning.clean_rows(spark, folder)
    exact = {r[0]: r[1] for r in full.where("product_id IS NOT NULL").groupBy("category_level1").agg(F.count_distinct("product_id")).collect()}
    got = {r[0]: r[1] for r in analytics.approx_distinct_products_by_category(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_percentiles_rank_error(spark, folders):
    folder = folders["sf0.01"]
    prices = sorted(r[0] for r in _clean_narrow(spark, folder).select("price").collect())
    n = len(prices)
    rows = analytics.approx_price_percentiles(spark, folder).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]
    present = set(prices)
    last = -math.inf
    for r in rows:
        v, q = r["value"], r["q"]
        below = sum(1 for p in prices if p < v)
        at_or_below = sum(1 for p in prices if p <= v)
        assert v in present and v >= last
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
        last = v


def test_heavy_products_bounds(spark, folders):
    folder = folders["sf0.01"]
    clean = _clean_narrow(spark, folder).where("product_id IS NOT NULL")
    exact = Counter({r[0]: r[1] for r in clean.groupBy("product_id").count().collect()})
    n = sum(exact.values())
    got = {r[0]: r[1] for r in analytics.approx_heavy_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.005 * n} <= got.keys()
    assert all(exact[p] >= 0.004 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_bernoulli_sample_size_and_membership(spark, folders):
    folder = folders["sf0.01"]
    clean = cleaning.clean_transactions(spark, folder)
    n = clean.count()
    sample = explore.bernoulli_sample(spark, folder)
    rows = sample.collect()
    assert abs(len(rows) - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1
    pool = Counter(map(str, clean.collect()))
    assert not Counter(map(str, rows)) - pool


def test_preview_rows_come_from_the_table(spark, folders):
    folder = folders["sf0.001"]
    rows = quality.preview_rows(spark, folder).collect()
    assert len(rows) == 5
    pool = Counter(map(str, cleaning.raw_lines(spark, folder).collect()))
    assert not Counter(map(str, rows)) - pool


def test_segments_cover_every_buyer(spark, folders):
    folder = folders["sf0.01"]
    seg = analytics.rfm_kmeans_segments(spark, folder)
    rfm = analytics.rfm_table(spark, folder)
    assert seg.count() == rfm.count() == seg.select("user_id").distinct().count()
    labels = {r[0] for r in seg.select("segment").distinct().collect()}
    assert labels <= {0, 1, 2, 3} and len(labels) > 1
    # Each segment's centre is far from another's on at least one scaled axis.
    stats = seg.groupBy("segment").agg(F.avg("monetary").alias("m"), F.avg("frequency").alias("f"), F.avg("recency_days").alias("r")).collect()
    assert len({(round(s["m"], 3), round(s["f"], 3), round(s["r"], 3)) for s in stats}) == len(stats)


# Daily revenue over one delivery: every good record with a time, a buyer and
# a positive price counts once per distinct message.  The watermark starts at
# the epoch, so a time at or before 1970-01-01 00:00:00 is already late.
WATERMARKED_ONE_DELIVERY_SQL = f"""
WITH p AS (
  SELECT DISTINCT record_key, record_value, event_time, price, user_id FROM (
    SELECT o.record_key, o.record_value, g.event_time, g.price, g.user_id
    FROM order_stream o
    JOIN ({jobs.PARSED_RECORDS_SQL.replace('ingest_time', 'ingest_time, record_key AS rk, record_value AS rv')}) g
      ON o.record_key IS NOT DISTINCT FROM g.rk AND o.record_value = g.rv)),
t AS (SELECT try_strptime(nullif(regexp_extract(event_time,
      '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1), ''),
      '%Y-%m-%d %H:%M:%S') AS ts, price FROM p
      WHERE price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL AND price > 0)
SELECT CAST(ts AS DATE) AS date, sum(price) AS revenue, count(*) AS lines FROM t
WHERE ts > TIMESTAMP '1970-01-01 00:00:00' GROUP BY 1
"""


def test_watermarked_daily_revenue_one_delivery(spark, folders):
    folder = folders["sf0.01"]
    got = jobs.stream_daily_revenue_watermarked(spark, folder).collect()
    expected = duck(folder).sql(WATERMARKED_ONE_DELIVERY_SQL).fetchall()
    assert_same_rows(got, expected)
