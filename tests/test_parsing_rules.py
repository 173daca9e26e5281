"""CSV lines, JSON records, medians and redeliveries on small hand-written inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tillroll.sources.broker import parse_records
from tillroll.sources.csv_files import read_csv_files
from tillroll.sources.csv_lines import csv_line_faults, lines_to_raw
from tillroll.streaming.jobs import redeliveries

HEADER = "event_time,order_id,product_id,category_id,category_code,brand,price,user_id"
# Made up for the test: quotes, commas and prices that are easy to misread.
LINES = {
    't,1,2,3,c,"the ""best"", ever",5.0,u': ("t", "1", "2", "3", "c", '"the ""best"", ever"', 5.0, "u"),
    't,1,2,3,c,"a, b", 42.0,u': ("t", "1", "2", "3", "c", "a, b", 42.0, "u"),
    't,1,2,3,"",b,7d,u': ("t", "1", "2", "3", None, "b", None, "u"),
    "t,1,2,3,c,b,1e3,u,x": ("t", "1", "2", "3", "c", "b", 1000.0, "u"),
    "t,1,2,3,c,b,12,50": ("t", "1", "2", "3", "c", "b", 12.0, "50"),
    "t,1": ("t", "1", None, None, None, None, None, None),
}


def test_lines_and_files_split_alike(spark, tmp_path):
    rows = [("f", i + 1, line) for i, line in enumerate([HEADER, *LINES])]
    landed = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert [tuple(r) for r in lines_to_raw(landed).collect()] == list(LINES.values())
    (tmp_path / "f.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    assert [tuple(r) for r in read_csv_files(spark, str(tmp_path / "f.csv")).collect()] == list(LINES.values())
    faults = {r["line_no"]: r["reason"] for r in csv_line_faults(landed).collect()}
    assert faults == {4: "bad_price", 5: "field_count", 7: "field_count"}


@pytest.mark.parametrize(
    "value, reason, price",
    [
        ('{"price":1}', None, 1.0),
        (' {"price":"2.5"} ', None, 2.5),
        ('{"price":"1d"}', None, None),
        ('{"price":1}{"price":2}', "unparseable", None),
        ('{"price":1} x}', "unparseable", None),
        ('{"price":', "unparseable", None),
        ("[1]", "unparseable", None),
        (None, "null_value", None),
    ],
)
def test_a_record_is_one_whole_object(spark, value, reason, price):
    got = parse_records(spark.createDataFrame([(value,)], "record_value string")).first()
    assert (got["bad_reason"], None if reason else got["price"]) == (reason, price)


def test_a_repeat_in_another_topic_counts(spark):
    rows = [("a", 0, 5, 10, "k", "v"), ("b", 0, 5, 20, "k", "v")]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, s long, record_key string, record_value string")
    again = redeliveries(records.withColumn("ingest_time", F.timestamp_seconds("s"))).collect()
    assert [(r["topic"], r["delay_seconds"]) for r in again] == [("b", 10.0)]
