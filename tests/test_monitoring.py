"""Repaired categories, order history, demand, restated revenue and drift, against SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tests.conftest import assert_same_rows, compare_with_sql, duck
from tillroll.operators.categories import repair_categories
from tillroll.operators.demand import FACTORS, weekly_forecast
from tillroll.operators.drift import monthly_drift
from tillroll.operators.history import history_pages
from tillroll.plans import products
from tillroll.plans.cleaning import CLEAN_ROWS_SQL
from tillroll.streaming import monitoring

SCALES = ["sf0.01", "odd"]
CASES = {
    "category_repair": (products.category_repair, products.CATEGORY_REPAIR_SQL),
    "revenue_restatements": (monitoring.revenue_restatements, monitoring.REVENUE_RESTATEMENTS_SQL),
    "feature_drift_report": (monitoring.feature_drift_report, monitoring.FEATURE_DRIFT_REPORT_SQL),
}


def _folder(folders, scale):
    return folders[scale] if scale in folders else pytest.skip(f"no {scale} tables")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folders, name, scale):
    folder = _folder(folders, scale)
    job, sql = CASES[name]
    compare_with_sql(job(spark, folder), duck(folder), sql)


def _forecast(counts):
    """The same forecast, week by week."""
    fits = []
    for a in FACTORS:
        level, error = counts[0], 0.0
        for y in counts[1:]:
            error += (y - level) ** 2
            level += a * (y - level)
        fits.append((error, level))
    return next(level for error, level in fits if error <= min(fits)[0] * (1 + 1e-9))


@pytest.mark.parametrize("scale", SCALES)
def test_demand_matches_weekly_smoothing(spark, folders, scale):
    folder = _folder(folders, scale)
    rows = duck(folder).sql(f"SELECT product_id, date, count(*) FROM ({CLEAN_ROWS_SQL}) WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL").fetchall()
    end, weeks = max(r[1] for r in rows), {}
    for product, date, n in rows:
        back = (end - date).days // 7
        weeks.setdefault(product, {})[back] = weeks.get(product, {}).get(back, 0) + n
    want = [(p, _forecast([w.get(k, 0) for k in range(max(w), -1, -1)]), max(w) + 1, sum(w.values())) for p, w in weeks.items()]
    assert_same_rows(products.product_demand_forecast(spark, folder).collect(), want)


def test_demand_of_steady_and_resting_products(spark):
    day = lambda back: dt.date(2021, 3, 31) - dt.timedelta(days=back)
    sold = {"steady": [0, 3, 7, 13, 14, 20], "once": [6], "rested": [700, 700, 700], None: [0]}
    rows = [(p, day(back)) for p, days in sold.items() for back in days] + [("once", None)]
    got = {r[0]: tuple(r)[1:] for r in weekly_forecast(spark.createDataFrame(rows, "product_id string, date date")).collect()}
    assert got["steady"] == (2.0, 3, 6) and got["once"] == (1.0, 1, 1)
    assert got["rested"][1:] == (101, 3) and math.isclose(got["rested"][0], 3 * 0.1**100, rel_tol=1e-9)
    assert weekly_forecast(spark.createDataFrame([], "product_id string, date date")).count() == 0


def test_categories_come_from_product_then_id(spark):
    rows = [
        ("p", "1", "a.x"), ("p", "1", "b.y"), ("p", "2", "unknown"), ("p", "2", ""),
        ("q", "1", "b.y"), ("q", "1", "b.y"), ("r", "1", "unknown"), (None, "0", "c"), (None, "0", "unknown"), ("s", "0", ""), ("s", "3", "unknown"),
    ]
    clean = spark.createDataFrame(rows, "product_id string, category_id string, category string").selectExpr(
        "*", "'u' user_id", "'o' order_id", "current_timestamp() event_time", "current_date() date", "'2021-01' year_month", "'b' brand",
        "substring_index(category, '.', 1) category_level1", "1.0D price", "1 quantity", "1.0D total_amount",
    )
    got = repair_categories(clean).select("product_id", "category", "category_level1", "source").collect()
    want = [
        ("p", "a.x", "a", "own"), ("p", "b.y", "b", "own"), ("p", "a.x", "a", "product"), ("p", "a.x", "a", "product"), ("q", "b.y", "b", "own"), ("q", "b.y", "b", "own"),
        ("r", "b.y", "b", "category_id"), (None, "c", "c", "own"), (None, "unknown", "unknown", "none"), ("s", "", "", "none"), ("s", "unknown", "unknown", "none"),
    ]
    assert_same_rows(got, want)


def test_later_orders_change_only_the_last_page(spark):
    at = lambda day: dt.datetime(2021, 1, day, tzinfo=dt.timezone.utc)
    rows = [("u", f"o{d}", "p", at(d), 1.0) for d in range(2, 7)] + [("u", "o9", None, None, 1.0), ("u", "o2", "a", at(1), 2.0), ("u", "o2", "a", at(1), 2.0), ("v", "o2", "p", at(1), 1.0), ("v", None, "p", at(1), 1.0)]
    schema = "user_id string, order_id string, product_id string, event_time timestamp, total_amount double"

    def pages(lines):
        return {(r.user_id, r.page): r.orders for r in history_pages(spark.createDataFrame(lines, schema), 3).collect()}

    before, after = pages(rows), pages([*rows, ("u", "o1", "p", at(9), 1.0)])
    assert {k: [o.order_id for o in v] for k, v in before.items()} == {("u", 1): ["o9", "o2", "o3"], ("u", 2): ["o4", "o5", "o6"], ("v", 1): ["o2"]}
    assert tuple(before["u", 1][1])[2:] == (3, 5.0, ["a", "p"]) and before["u", 1][0].products == []
    assert [o.order_id for o in after.pop(("u", 3))] == ["o1"] and after == before


def test_revenue_is_restated_from_the_month_a_record_arrives(spark):
    def record(month, price, order="o", user="u", time="2021-01-05 10:00:00 UTC"):
        value = json.dumps({"event_time": time, "order_id": order, "product_id": "p", "user_id": user, "price": price})
        return "t", 0, 0, dt.datetime(2021, month, 28, tzinfo=dt.timezone.utc), "k", value

    # Made-up records: a price below zero first, a higher price later, a lower one after that, and a month with nothing usable.
    records = [record(1, -1.0), record(1, 5.0, "x"), record(2, 3.0), record(2, 3.0), record(3, None), record(4, 7.0), record(5, 2.0), record(5, 9.0, time="never")]
    schema = "topic string, kafka_partition int, kafka_offset long, ingest_time timestamp, record_key string, record_value string"
    got = monitoring.restatements(spark.createDataFrame(records, schema)).collect()
    assert_same_rows(got, [(f"2021-0{m}", "2021-01", revenue, lines) for m, revenue, lines in [(1, 5.0, 1), (2, 8.0, 2), (3, 8.0, 2), (4, 12.0, 2), (5, 12.0, 2)]])
    assert monitoring.restatements(spark.createDataFrame([], schema)).count() == 0


def test_drift_of_same_other_and_unfitted_rows(spark):
    schema = "year_month string, brand string, category string, price double"
    fitted = spark.createDataFrame([("x", "a", "c", 1.0), ("x", "a", "c", 2.0), ("x", "b", "c", 3.0), ("x", "b", "c", 4.0)], schema)
    new = spark.createDataFrame([("m", "a", "c", 2.0), ("m", "z", "c", 9.0), (None, "a", "c", 0.5)], schema)
    got = monthly_drift(fitted, new).collect()
    assert_same_rows(got, [
        ("m", "brand", 2, 0.5, 0.5), ("m", "category", 2, 0.0, 0.0), ("m", "price", 2, 0.5, 0.5),
        (None, "brand", 1, 0.5, 0.0), (None, "category", 1, 0.0, 0.0), (None, "price", 1, 1.0, 1.0),
    ])
    assert {tuple(r)[3:] for r in monthly_drift(fitted.limit(0), new).collect()} == {(1.0, 1.0)}
    assert monthly_drift(fitted, new.limit(0)).count() == 0
