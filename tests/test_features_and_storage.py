"""Feature fitting, CSV landing and the stored dataset, checked against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, duck
from tillroll.plans import features, landing

CASES = {
    "featurize_transactions": (features.featurize_transactions, features.FEATURIZE_TRANSACTIONS_SQL),
    "index_labels": (features.index_labels, features.INDEX_LABELS_SQL),
    "assemble_features": (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    "scaler_statistics": (features.scaler_statistics, features.SCALER_STATISTICS_SQL),
    "csv_scan": (landing.csv_scan, landing.CSV_SCAN_SQL),
    "csv_bad_record_quarantine": (landing.csv_bad_record_quarantine, landing.CSV_BAD_RECORD_QUARANTINE_SQL),
    "landed_file_reconciliation": (landing.landed_file_reconciliation, landing.LANDED_FILE_RECONCILIATION_SQL),
    "preprocess_job": (landing.preprocess_job, landing.PREPROCESS_JOB_SQL),
    "incremental_month_reload": (landing.incremental_month_reload, landing.INCREMENTAL_MONTH_RELOAD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folders, name, scale):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    folder = folders[scale]
    compare_with_sql(job(spark, folder), duck(folder), sql)


def test_partitioned_write_and_read_back(spark, folders):
    folder = folders["sf0.001"]
    sizes = landing.parquet_partitioned_write(spark, folder).collect()
    total = features.featurize_transactions(spark, folder).count()
    assert sum(r["rows"] for r in sizes) == total
    assert all(r["rows"] > 0 for r in sizes)
    back = landing.parquet_read_back(spark, folder).first()
    assert back["rows"] == total
    assert back["columns"].split(",") == [
        "user_id", "order_id", "product_id", "event_time", "date", "year_month", "brand", "brand_idx",
        "category", "category_level1", "category_idx", "price", "quantity", "total_amount", "features_scaled",
    ]


def test_month_filter_reads_one_folder(spark, folders):
    from pyspark.sql import functions as F

    from tillroll.sources.dataset import read_dataset

    folder = folders["sf0.001"]
    target = landing.write_featurized(spark, folder)
    one = read_dataset(spark, target).where(F.col("year_month") == "2020-11")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "2020-11" in plan
    files = set(one.select(F.input_file_name().alias("f")).distinct().toPandas()["f"])
    assert files and all("year_month=2020-11" in f for f in files)


def test_files_are_accounted_for(spark, folders):
    header = "event_time,order_id,product_id,category_id,category_code,brand,price,user_id"
    line = "2020-01-01 00:00:00 UTC,{},p,1,c,b,{},u".format
    # Made-up files: a tie between files, a better price elsewhere, a missing and a negative price, a file without rows.
    files = {
        "b.csv": [header, line("tie", 5), line("tie", 5), line("better", 1), line("lost", "")],
        "a.csv": [header, line("better", 2), "", line("bad", -1)],
        "c.csv": [header, line("tie", 5), line("own", 3)],
        "d.csv": [header],
    }
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r[0]: tuple(r)[1:] for r in landing.reconcile_files(lines).collect()}
    assert got == {"a.csv": (2, 0, 0, 1, 1), "b.csv": (4, 1, 2, 0, 1), "c.csv": (2, 0, 1, 0, 1), "d.csv": (0, 0, 0, 0, 0)}


def test_files_add_up_to_the_jobs_stages(spark, folders):
    import tempfile

    raw = landing.landed_raw(spark, folders["sf0.01"])
    funnel = landing.preprocess(spark, raw, tempfile.mkdtemp(prefix="tillroll-job-") + "/dataset")
    total = landing.landed_file_reconciliation(spark, folders["sf0.01"]).groupBy().sum().first()
    raw_rows, missing, duplicates, not_positive, clean_rows = total
    assert list(funnel.values()) == [raw_rows, raw_rows - missing, raw_rows - missing - duplicates, clean_rows]


def test_label_ties_follow_code_points(spark):
    from tillroll.operators.features import FeatureModel, fit_labels

    # Equally frequent labels, one above U+FFFF and one below it that sorts the other way by UTF-16 units.
    rows = [("\U0001F600", "x"), ("\uF000", "x"), ("z", None), ("z", "x")]
    clean = spark.createDataFrame(rows, "brand string, category string")
    labels = {(r["column"], r.label): (r.idx, r["count"]) for r in fit_labels(clean).collect()}
    assert labels == {("brand", "z"): (0, 2), ("brand", "\uF000"): (1, 1), ("brand", "\U0001F600"): (2, 1), ("category", "x"): (0, 3)}
    found = FeatureModel(fit_labels(clean)).indexed(clean).collect()
    assert {(r.brand, r.brand_idx, r.category_idx) for r in found} == {("\U0001F600", 2, 0), ("\uF000", 1, 0), ("z", 0, 1), ("z", 0, 0)}


def test_job_reports_observed_funnel(spark, folders):
    import tempfile

    from tillroll.operators import cleaning

    folder = folders["sf0.001"]
    raw = landing.landed_raw(spark, folder)
    target = tempfile.mkdtemp(prefix="tillroll-job-") + "/dataset"
    funnel = landing.preprocess(spark, raw, target)
    assert funnel == cleaning.stage_counts(raw).first().asDict()
    assert funnel["raw"] >= funnel["after_missing"] >= funnel["after_dedup"] >= funnel["clean"]
    assert spark.read.parquet(target).count() == funnel["clean"]


def test_rows_dealt_by_month_need_one_shuffle_and_stay_together(spark):
    from tillroll.operators import cleaning
    from tillroll.schema import RAW_SCHEMA

    # Invented lines: every purchase comes twice, some without a time.
    times = [None, "2020-1-05 10:00:00", " 2020-02-05 10:00:00 UTC", "2020-02-06 10:00:00", "no time"]
    lines = [(times[k % 5], f"o{k}", "p", None, None, "b", float(price), "u") for k in range(300) for price in (1, 2)]
    raw = spark.createDataFrame(lines, RAW_SCHEMA).repartition(3)
    dealt = cleaning.survivors(raw, by_month=True)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_month") == plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(str, dealt.collect())) == sorted(map(str, cleaning.survivors(raw).collect()))
    place = [F.substring(F.ltrim("event_time"), 1, 7), F.pmod(F.xxhash64(*cleaning.DEFAULT_RULES.keys), F.lit(cleaning.MONTH_SLICES))]
    tasks = dealt.withColumn("task", F.spark_partition_id()).groupBy(*place).agg(F.count_distinct("task").alias("tasks"))
    assert tasks.where("tasks > 1").count() == 0
