"""Product reports against plain SQL and against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tests.conftest import compare_with_sql, duck
from tillroll.operators import products as reports
from tillroll.plans import products

CASES = {
    "frequently_bought_together": (products.frequently_bought_together, products.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    "product_price_history": (products.product_price_history, products.PRODUCT_PRICE_HISTORY_SQL),
    "product_catalogue": (products.product_catalogue, products.PRODUCT_CATALOGUE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folders, name, scale):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    compare_with_sql(job(spark, folders[scale]), duck(folders[scale]), sql)


def test_pairs_of_a_few_orders(spark):
    orders = {"o1": "abc", "o2": "ab", "o3": "a", "o4": "cd", None: "ab"}
    lines = [(o, p) for o, ps in orders.items() for p in ps] + [("o1", "a"), ("o3", None)]
    got = reports.bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert list(map(tuple, got)) == [("a", "b", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_pairs_of_large_orders(spark, least):
    rng = random.Random(least)
    # Made-up orders, some of them above the limit of 6: pairs meet in small ones, large ones or both.
    orders = {f"o{k}": rng.sample(range(30), rng.choice([1, 2, 4, 6, 7, 15, 29])) for k in range(25)}
    lines = spark.createDataFrame([(o, f"p{p:02}") for o, ps in orders.items() for p in ps], "order_id string, product_id string")
    counts = Counter(pair for ps in orders.values() for pair in itertools.combinations(sorted(f"p{p:02}" for p in ps), 2))
    got = {(r.product_a, r.product_b): r.orders for r in reports.bought_together(lines, least, large_order=6).collect()}
    assert got == {pair: n for pair, n in counts.items() if n >= least}


def test_price_periods_across_months(spark):
    def at(month, day, second=0):
        return dt.datetime(2020, month, day, 0, 0, second, tzinfo=dt.timezone.utc)

    sales = [
        # The price holds over two months' ends, changes twice within April, returns, and holds to the end.
        (at(1, 5), 10.0), (at(2, 1), 10.0), (at(2, 1), 9.0), (at(4, 1), 10.0), (at(4, 2), 12.0), (at(4, 3), 10.0), (at(6, 1), 10.0), (at(7, 1), 10.0),
        # A change on the first instant of a month.
        (at(8, 1), 5.0), (at(8, 1, 1), 5.0), (at(9, 1), 7.0),
    ]
    rows = [("p", t, f"{t:%Y-%m}", price) for t, price in sales] + [("q", at(3, 1), "2020-03", 1.0), (None, at(3, 1), "2020-03", 1.0), ("p", None, None, 3.0)]
    got = reports.price_periods(spark.createDataFrame(rows, "product_id string, event_time timestamp, year_month string, price double"))
    got = [(r.product_id, r.start, r.stop, r.price, r.lines) for r in got.selectExpr("product_id", "date_format(valid_from, 'MM-dd') start", "date_format(valid_to, 'MM-dd') stop", "price", "lines").orderBy("product_id", "valid_from").collect()]
    assert got == [
        ("p", "01-05", "04-02", 10.0, 4), ("p", "04-02", "04-03", 12.0, 1), ("p", "04-03", "08-01", 10.0, 3),
        ("p", "08-01", "09-01", 5.0, 2), ("p", "09-01", None, 7.0, 1), ("q", "03-01", None, 1.0, 1),
    ]


def test_catalogue_of_disputed_products(spark):
    t = [dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = [
        ("p", "x", "c", t[0], 1.0), ("p", "w", "", t[1], 2.0), ("p", "unknown", "unknown", t[1], 3.0), ("p", "unknown", "unknown", None, 9.0),
        ("q", "", "unknown", None, 4.0),
    ]
    got = reports.catalogue(spark.createDataFrame(rows, "product_id string, brand string, category string, event_time timestamp, price double"))
    got = [tuple(r) for r in got.drop("first_sold", "last_sold").orderBy("product_id").collect()]
    assert got == [("p", "w", "c", 2, 1, 3.0, 4), ("q", "unknown", "unknown", 0, 0, None, 1)]
