"""Edge cases of the cleaning rules, CSV reading, time parsing and features on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import half_even_percent, parse_event_time
from tillroll.operators import cleaning, explore, features, quality
from tillroll.operators.ranking import count_below
from tillroll.sources.broker import parse_records
from tillroll.sources.csv_lines import csv_line_faults, lines_to_raw

# A landed CSV file made up for the test: duplicates, a key written with and
# without ' UTC', null/NaN/non-numeric prices, a missing buyer, zero and
# negative prices, one key with two prices, junk time, blank brand, an
# unpadded time, a long identifier and a short row.
EDGE_CSV = [
    "event_time,order_id,product_id,category_id,category_code,brand,price,user_id",
    "2021-01-05 10:00:00 UTC,1,10,7,Kitchen.Kettle,Acme,20.0,u1",
    "2021-01-05 10:00:00 UTC,1,10,7,Kitchen.Kettle,Acme,20.0,u1",
    "2021-01-05 10:00:00,1,10,7,Kitchen.Kettle,Acme,20.0,u1",
    "2021-01-31 23:59:59 UTC,2,11,,,,40.0,u2",
    '2021-02-01 00:00:00 UTC,3,12,8,audio," ACME ",60.0,u2',
    "2021-02-02 08:00:00 UTC,4,13,8,audio.hifi.amp,Bolt,,u3",
    "2021-02-02 08:00:00 UTC,5,13,8,audio.hifi.amp,Bolt,abc,u3",
    "2021-02-02 08:00:00 UTC,6,13,8,audio.hifi.amp,Bolt,NaN,u3",
    "2021-02-02 08:00:00 UTC,7,13,8,audio.hifi.amp,Bolt,80.0,",
    "2021-02-02 08:00:00 UTC,8,13,8,audio.hifi.amp,Bolt,0,u3",
    "2021-02-02 08:00:00 UTC,9,13,8,audio.hifi.amp,Bolt,-5,u3",
    "2021-02-03 09:00:00 UTC,10,14,8,audio.hifi.amp,Bolt,0,u4",
    "2021-02-03 09:00:00 UTC,10,14,8,audio.hifi.amp,Bolt,80.0,u4",
    'not a time,11,15,9,garden.hose,"  ",100.0,u5',
    "2021-3-4 5:6:7 UTC,09007199254740993,16,9,garden.hose,Bolt,120.0,u5",
    "2021-03-05 00:00:00 UTC,12,17,55.5,u6",
]


@pytest.fixture()
def edge_raw(spark):
    lines = spark.createDataFrame(
        [("landing/x.csv", i + 1, line) for i, line in enumerate(EDGE_CSV)],
        "file_name string, line_no bigint, line string",
    )
    return lines_to_raw(lines)


def test_edge_csv_funnel(spark, edge_raw):
    counts = cleaning.stage_counts(edge_raw).first().asDict()
    assert counts == {"raw": 16, "after_missing": 11, "after_dedup": 9, "clean": 7}


def test_edge_csv_nulls(spark, edge_raw):
    got = {r["column"]: r["null_count"] for r in quality.null_profile(edge_raw).collect()}
    assert [got[c] for c in edge_raw.columns] == [0, 0, 0, 1, 1, 2, 3, 2]


def test_edge_csv_clean_rows_and_scaling(spark, edge_raw):
    clean = cleaning.clean_transactions(edge_raw)
    model = features.fit_features(clean)
    rows = features.featurize(model, clean).orderBy("price").collect()
    assert [r["order_id"] for r in rows] == ["1", "1", "2", "3", "10", "11", "09007199254740993"]
    assert [r["brand"] for r in rows] == ["acme", "acme", "unknown", "acme", "bolt", "", "bolt"]
    assert [r["brand_idx"] for r in rows] == [0.0, 0.0, 3.0, 0.0, 1.0, 2.0, 1.0]
    assert [r["category_idx"] for r in rows] == [1.0, 1.0, 4.0, 2.0, 3.0, 0.0, 0.0]
    scaled = [round(r["features_scaled"][0], 6) for r in rows]
    assert scaled == [-1.097888, -1.097888, -0.58554, -0.073193, 0.439155, 0.951503, 1.46385]
    assert all(r["features_scaled"][2] == 0.0 for r in rows)
    assert rows[5]["event_time"] is None and rows[5]["year_month"] is None
    assert rows[6]["event_time"] == dt.datetime(2021, 3, 4, 5, 6, 7)
    monthly = {r["year_month"]: r["total_amount"] for r in cleaning.keep_positive_price(clean).groupBy("year_month").agg(F.sum("total_amount").alias("total_amount")).collect()}
    assert monthly == {"2021-01": 80.0, "2021-02": 140.0, "2021-03": 120.0, None: 100.0}
    p99 = explore.exact_quantile(clean, "price", 0.99).first()["value"]
    assert p99 == pytest.approx(118.8)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-04 05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7)),
        (" 2021-03-04 05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7)),
        ("2021-3-4 5:6:7", dt.datetime(2021, 3, 4, 5, 6, 7)),
        ("2021-03-04 05:06:07 CET", dt.datetime(2021, 3, 4, 5, 6, 7)),
        ("2021-03-04 05:06:07.5", dt.datetime(2021, 3, 4, 5, 6, 7)),
        ("1970-01-01 00:33:40", dt.datetime(1970, 1, 1, 0, 33, 40)),
        ("2021-02-30 00:00:00", None),
        ("2021-03-04", None),
        ("2021-03-04 05:06:60", None),
        ("2021-03-04 24:00:00", None),
        ("\t2021-03-04 05:06:07", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_time_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("v")).first()["v"]
    assert got == expected


def test_time_rule_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-04 23:30:00 UTC",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = cleaning.derive_columns(
            df.select(F.col("t").alias("event_time"), *[F.lit("x").alias(c) for c in ("order_id", "product_id", "category_code", "brand", "user_id")], F.lit(1.0).alias("price"))
        ).select(F.unix_seconds("event_time").alias("s"), "date", "year_month").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["s"] == int(dt.datetime(2021, 3, 4, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row["date"] == dt.date(2021, 3, 4) and row["year_month"] == "2021-03"


def test_features_follow_frequency_order_and_keep_unseen(spark):
    rows = [("b", 1.0, 7), ("a", 2.0, 7), ("c", 3.0, 7), ("c", 6.0, 7)]
    df = spark.createDataFrame(rows, "brand string, price double, quantity int").select(
        "brand", F.col("brand").alias("category"), "price", "quantity", F.col("price").alias("total_amount")
    )
    model = features.fit_features(df)
    out = model.transform(df).orderBy("price").collect()
    assert [r["brand_idx"] for r in out] == [2.0, 1.0, 0.0, 0.0]
    assert [round(r["features_vector"][0], 6) for r in out] == [-0.92582, -0.46291, 0.0, 1.38873]
    assert all(r["features_vector"][2] == 0.0 for r in out)
    unseen = spark.createDataFrame([("zzz", 1.0, 7), (None, 1.0, 7)], "brand string, price double, quantity int").select(
        "brand", F.col("brand").alias("category"), "price", "quantity", F.col("price").alias("total_amount")
    )
    assert [r["brand_idx"] for r in model.transform(unseen).collect()] == [3.0, 3.0]


def test_features_single_row_scales_to_zero(spark):
    df = spark.createDataFrame([("a", 5.0, 1)], "brand string, price double, quantity int").select(
        "brand", F.col("brand").alias("category"), "price", "quantity", F.col("price").alias("total_amount")
    )
    out = features.fit_features(df).transform(df).first()["features_vector"]
    assert list(out) == [0.0] * 5


@pytest.mark.parametrize("price", [float("inf"), float("-inf")])
def test_features_reject_non_finite(spark, price):
    df = spark.createDataFrame([("a", price, 1), ("b", 1.0, 1)], "brand string, price double, quantity int").select(
        "brand", F.col("brand").alias("category"), "price", "quantity", F.col("price").alias("total_amount")
    )
    with pytest.raises(features.FeatureInputError):
        features.fit_features(df)


def test_features_reject_empty(spark):
    df = spark.createDataFrame([], "brand string, category string, price double, quantity int, total_amount double")
    with pytest.raises(features.FeatureInputError):
        features.fit_features(df)


def test_half_even_percent_is_exact(spark):
    rows = [(1, 800), (1, 8), (3, 8), (5, 8), (0, 5), (2, 3), (1, 0)]
    df = spark.createDataFrame(rows, "p long, w long").select(half_even_percent("p", "w", 2).alias("v"))
    assert [r["v"] for r in df.collect()] == [0.12, 12.5, 37.5, 62.5, 0.0, 66.67, None]


def test_count_below_matches_brute_force(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None, 1, 1, 1, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_below(df, "v", "below", buckets=3).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else sum(1 for w in present if w < v))


def test_histogram_edges_and_totals(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None]], "x double")
    rows = explore.histogram(df, "x", bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 3]
    assert rows[0]["lo_edge"] == 0.0 and rows[-1]["hi_edge"] == 10.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = explore.histogram(same, "x", bins=4).orderBy("bin").collect()
    assert rows[0]["lo_edge"] == 1.5 and rows[-1]["hi_edge"] == 2.5 and sum(r["count"] for r in rows) == 2
    assert explore.histogram(spark.createDataFrame([], "x double"), "x", 4).count() == 0


def test_broker_record_rules(spark):
    # Broker values made up for the test.
    values = [
        '{"event_time":"2021-01-01 00:00:00 UTC","order_id":"1","product_id":"2","price":3.5,"user_id":"u","channel":"app"}',
        '{"order_id":7,"price":"4.25","brand":null,"user_id":"u"}',
        '{"price":true,"user_id":"u"}',
        '{"event_time":"2021-01-01 00:00:00 UT',
        "null",
        "[1, 2]",
        '{"a":"x"} trailing',
        None,
    ]
    df = spark.createDataFrame([("t", 0, i, dt.datetime(2021, 1, 1), "k", v) for i, v in enumerate(values)],
                               "topic string, kafka_partition int, kafka_offset bigint, ingest_time timestamp, record_key string, record_value string")
    rows = parse_records(df).orderBy("kafka_offset").collect()
    assert [r["bad_reason"] for r in rows] == [None, None, None, "unparseable", "unparseable", "unparseable", "unparseable", "null_value"]
    assert rows[0]["price"] == 3.5 and rows[0]["order_id"] == "1"
    assert rows[1]["order_id"] is None and rows[1]["price"] == 4.25 and rows[1]["brand"] is None
    assert rows[2]["price"] is None


def test_csv_line_faults(spark):
    lines = [
        "event_time,order_id,product_id,category_id,category_code,brand,price,user_id",
        "t,1,2,3,c,b,1.0,u",
        "t,1,2,3,c,b,12,50,u",
        't,1,2,3,c,b,"12,50",u',
        "t,1,2,3,c,b,$19.99,u",
        ",,,,,,,",
        "t,1,2,3,c",
        "",
        "   ",
        't,1,2,3,c,"b, inc", 42.0,u',
    ]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["reason"] for r in csv_line_faults(df).collect()}
    assert got == {3: "field_count", 4: "bad_price", 5: "bad_price", 6: "empty", 7: "field_count"}
    raw = lines_to_raw(df).collect()
    assert len(raw) == 7
    assert raw[1]["price"] == 12.0 and raw[1]["user_id"] == "50"
    assert raw[6]["brand"] == "b, inc" and raw[6]["price"] == 42.0


def test_dedup_is_order_independent(spark):
    rows = [("t", "o", "p", "0", "x", "b", 5.0, "u"), ("t", "o", "p", "0", "x", "a", 5.0, "u"), ("t", "o", "p", "9", "x", "b", 1.0, "u"), (None, "o", "p", "0", "x", "b", 2.0, "u"), (None, "o", "p", "0", "x", "b", 2.0, "u")]
    schema = "event_time string, order_id string, product_id string, category_id string, category_code string, brand string, price double, user_id string"
    a = cleaning.survivors(spark.createDataFrame(rows, schema)).collect()
    b = cleaning.survivors(spark.createDataFrame(list(reversed(rows)), schema).repartition(3)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert len(a) == 2 and {r["brand"] for r in a if r["event_time"] == "t"} == {"b"}
    assert not any(math.isnan(r["price"]) for r in a)


def test_csv_files_read_like_landed_lines(spark, edge_raw, tmp_path):
    from tillroll.sources.csv_files import read_csv_files

    path = tmp_path / "orders.csv"
    path.write_text("\n".join(EDGE_CSV) + "\n")
    from_files = read_csv_files(spark, str(path)).collect()
    assert sorted(map(str, from_files)) == sorted(map(str, edge_raw.collect()))


def test_command_line_job(spark, tmp_path):
    from tillroll.__main__ import main

    path = tmp_path / "orders.csv"
    path.write_text("\n".join(EDGE_CSV) + "\n")
    main(["preprocess", "--input", str(path), "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_strip_utc_suffix(spark):
    from tillroll.functions.columns import strip_utc_suffix

    df = spark.createDataFrame([("2021-01-01 00:00:00 UTC",), ("x UTC UTC",), ("x utc",)], "t string")
    assert [r[0] for r in df.select(strip_utc_suffix("t")).collect()] == ["2021-01-01 00:00:00", "x UTC", "x utc"]


def test_exact_quantile_matches_interpolation(spark):
    import random

    from tillroll.operators.ranking import exact_quantile_value

    rng = random.Random(5)
    values = [round(rng.uniform(0, 100), 2) for _ in range(997)] + [7.0] * 400 + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    xs = sorted(v for v in values if v is not None)
    for q in (0.0, 0.01, 0.25, 0.5, 0.99, 1.0):
        p = q * (len(xs) - 1)
        i = int(p)
        want = xs[i] + (p - i) * (xs[min(i + 1, len(xs) - 1)] - xs[i])
        assert exact_quantile_value(df, "x", q, buckets=8) == pytest.approx(want)
    assert exact_quantile_value(spark.createDataFrame([(None,)], "x double"), "x", 0.5) is None
    assert exact_quantile_value(spark.createDataFrame([(3.0,)], "x double"), "x", 0.99) == 3.0
