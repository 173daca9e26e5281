"""Streams fed in several deliveries and restarted between them end where one run would."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, duck
from tillroll.streaming import clean_table, jobs, keyed
from tillroll.streaming.clean_table import CleanTable
from tillroll.streaming.source import RECORD_SCHEMA


def _deliver(spark, folder, landing, chunk, low, high):
    # Deliveries are the table's own records, split by broker partition, so a
    # redelivered message can arrive in a later delivery than its original.
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/order_stream.parquet")
    part = records.where((F.col("kafka_partition") >= low) & (F.col("kafka_partition") < high))
    part.repartition(2).write.mode("overwrite").parquet(f"{landing}/c{chunk}")


def _check_clean_table(table, con):
    compare_with_sql(table.rows(), con, jobs.STREAM_CLEAN_INGEST_SQL)
    compare_with_sql(table.totals("day").where("date is not null").select("date", "revenue", "lines"), con, jobs.STREAM_DAILY_REVENUE_SQL)
    compare_with_sql(jobs.monthly_totals(table), con, jobs.STREAM_MONTHLY_REVENUE_SINK_SQL)
    brands = con.sql(f"SELECT brand, count(*) FROM ({jobs.STREAM_CLEAN_INGEST_SQL}) GROUP BY brand").fetchall()
    assert sorted((r.brand, r.lines) for r in table.totals("brand").collect()) == sorted(brands)


def test_rows_of_new_months_are_stored_without_a_comparison(spark, monkeypatch):
    schema = "event_time string, order_id string, product_id string, category_id string, category_code string, brand string, price double, user_id string"

    def line(month, price):
        return (f"2021-{month}-05 10:00:00 UTC", "o1", "p1", "1", "a.b", "x", price, "u1")

    staged, stage = [], clean_table.stage_table
    monkeypatch.setattr(clean_table, "stage_table", lambda df, path: staged.append(path.rpartition("/")[2]) or stage(df, path))
    table = CleanTable(spark, tempfile.mkdtemp(prefix="tillroll-months-"))
    table.add(spark.createDataFrame([line("01", 1.0)], schema), 0)
    table.add(spark.createDataFrame([line("02", 2.0)], schema), 1)
    assert staged == ["new", "new"]
    table.add(spark.createDataFrame([line("02", 3.0), line("03", 4.0)], schema), 2)
    assert staged == ["new"] * 3 + ["changed"]
    assert sorted(r.price for r in table.rows().collect()) == [1.0, 3.0, 4.0]


def test_clean_ingest_survives_restarts_and_compaction(spark, folders, monkeypatch):
    folder, con = folders["sf0.01"], duck(folders["sf0.01"])
    work = tempfile.mkdtemp(prefix="tillroll-restart-")
    landing, state = f"{work}/landing", f"{work}/state"
    _deliver(spark, folder, landing, 0, 0, 4)
    _deliver(spark, folder, landing, 1, 4, 8)
    table = jobs.ingest_clean(spark, f"{landing}/*", state, files_per_batch=1)
    before, files = table.rows().count(), {r.year_month: r.files for r in table.files().collect()}
    # A compaction cut short just before the pointer is switched leaves the table as it was.
    with monkeypatch.context() as cut:
        cut.setattr(CleanTable, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert table.rows().count() == before
    table.compact()
    merged = {r.year_month: r.files for r in table.files().collect()}
    assert table.rows().count() == before and merged.keys() == files.keys()
    assert all(1 <= merged[m] <= files[m] for m in files) and sum(merged.values()) < sum(files.values())
    # So does a batch cut short; the restarted stream applies it then.
    _deliver(spark, folder, landing, 2, 8, 12)
    with monkeypatch.context() as cut:
        cut.setattr(CleanTable, "_switch", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            jobs.ingest_clean(spark, f"{landing}/*", state, files_per_batch=1)
    assert table.rows().count() == before
    for _ in range(2):
        _check_clean_table(jobs.ingest_clean(spark, f"{landing}/*", state, files_per_batch=1), con)
    table.compact()
    _check_clean_table(table, con)


def test_hourly_counts_survive_restarts_and_lagging_partitions(spark, folders):
    folder = folders["sf0.01"]
    work = tempfile.mkdtemp(prefix="tillroll-hourly-")
    landing = f"{work}/landing"
    # The second delivery holds whole broker partitions that lag far behind
    # the first one's ingest times.
    _deliver(spark, folder, landing, 0, 0, 6)
    jobs.hourly_ingest_counts(spark, f"{landing}/*", f"{work}/t", f"{work}/ck", files_per_batch=1)
    _deliver(spark, folder, landing, 1, 6, 12)
    for _ in range(2):
        jobs.hourly_ingest_counts(spark, f"{landing}/*", f"{work}/t", f"{work}/ck", files_per_batch=1)
    got = jobs.hourly_totals(spark.read.parquet(f"{work}/t"))
    compare_with_sql(got, duck(folder), jobs.STREAM_HOURLY_INGEST_COUNTS_SQL)


def test_in_place_ingest_survives_restarts(spark, folders):
    folder = folders["sf0.001"]
    work = tempfile.mkdtemp(prefix="tillroll-inplace-")
    landing, state = f"{work}/landing", f"{work}/state"
    _deliver(spark, folder, landing, 0, 0, 6)
    jobs.merge_into_clean(spark, f"{landing}/*", state, files_per_batch=1)
    _deliver(spark, folder, landing, 1, 6, 12)
    jobs.merge_into_clean(spark, f"{landing}/*", state, files_per_batch=1)
    con = duck(folder)
    compare_with_sql(keyed.clean_view(spark, f"{state}/table"), con, jobs.STREAM_CLEAN_INGEST_SQL)


def test_replayed_append_changes_nothing(spark, folders):
    folder = folders["sf0.001"]
    work = tempfile.mkdtemp(prefix="tillroll-append-")
    from tillroll.sources.broker import records_to_raw

    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/order_stream.parquet")
    table = CleanTable(spark, f"{work}/table")
    table.add(records_to_raw(records), 0)
    first, totals = table.rows().collect(), table.totals("day").collect()
    # The same batch again, and its records in another batch.
    for batch in (0, 1):
        table.add(records_to_raw(records), batch)
        assert sorted(map(str, table.rows().collect())) == sorted(map(str, first))
        assert sorted(map(str, table.totals("day").collect())) == sorted(map(str, totals))


def test_a_better_row_replaces_the_stored_one(spark):
    work = tempfile.mkdtemp(prefix="tillroll-replace-")
    table = CleanTable(spark, f"{work}/table")
    schema = "event_time string, order_id string, product_id string, category_id string, category_code string, brand string, price double, user_id string"
    # Made-up order lines of one purchase, then one without a time.
    prices = [(5.0, "a"), (7.0, "b"), (6.0, "c"), (-1.0, "d")]
    for batch, (price, brand) in enumerate(prices):
        rows = [("2020-01-01 00:00:00 UTC", "o", None, None, None, brand, price, "u"), (None, "o", "p", None, None, "x", 1.0, "u")]
        table.add(spark.createDataFrame(rows, schema), batch)
    for _ in range(2):
        assert {(r.year_month, r.brand, r.price) for r in table.rows().collect()} == {("2020-01", "b", 7.0), (None, "x", 1.0)}
        assert {(r.brand, r.revenue, r.lines) for r in table.totals("brand").collect()} == {("b", 7.0, 1), ("x", 1.0, 1)}
        table.compact()


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_clean_ingest, jobs.stream_daily_revenue, jobs.stream_monthly_revenue_sink, jobs.stream_running_top_brands, jobs.clean_table_compaction,
        jobs.stream_raw_archive, jobs.stream_bad_record_quarantine, jobs.stream_partition_progress, jobs.stream_hourly_ingest_counts,
        jobs.stream_daily_revenue_watermarked,
    ],
)
def test_stream_without_records(spark, job):
    work = tempfile.mkdtemp(prefix="tillroll-empty-")
    spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.parquet(f"{work}/order_stream.parquet")
    assert job(spark, work).collect() == []


def test_merge_batch_replay_changes_nothing(spark, folders):
    folder = folders["sf0.001"]
    work = tempfile.mkdtemp(prefix="tillroll-merge-")
    from tillroll.plans.cleaning import raw_lines

    raw = raw_lines(spark, folder)
    keyed.merge_raw(spark, raw, f"{work}/table", f"{work}/work", "1")
    first = keyed.clean_view(spark, f"{work}/table").collect()
    keyed.merge_raw(spark, raw, f"{work}/table", f"{work}/work", "1")
    keyed.merge_raw(spark, raw.orderBy(F.rand(7)), f"{work}/table", f"{work}/work", "2")
    again = keyed.clean_view(spark, f"{work}/table").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_archive_and_quarantine_exactly_once(spark, folders):
    folder = folders["sf0.001"]
    work = tempfile.mkdtemp(prefix="tillroll-archive-")
    landing = f"{work}/landing"
    _deliver(spark, folder, landing, 0, 0, 6)
    jobs.archive_records(spark, f"{landing}/*", f"{work}/archive", f"{work}/ck_archive")
    jobs.quarantine_records(spark, f"{landing}/*", f"{work}/bad", f"{work}/ck_bad")
    _deliver(spark, folder, landing, 1, 6, 12)
    for _ in range(2):
        jobs.archive_records(spark, f"{landing}/*", f"{work}/archive", f"{work}/ck_archive")
        jobs.quarantine_records(spark, f"{landing}/*", f"{work}/bad", f"{work}/ck_bad")
    con = duck(folder)
    archived = spark.read.parquet(f"{work}/archive").select(
        "topic", "kafka_partition", "kafka_offset", "ingest_time", "record_key", "record_value",
        F.col("ingest_date").cast("date").alias("ingest_date"),
    )
    compare_with_sql(archived, con, jobs.STREAM_RAW_ARCHIVE_SQL)
    bad = spark.read.parquet(f"{work}/bad")
    compare_with_sql(bad, con, jobs.STREAM_BAD_RECORD_QUARANTINE_SQL)


def test_bucket_layout_is_fixed_at_creation(spark, folders):
    folder = folders["sf0.001"]
    work = tempfile.mkdtemp(prefix="tillroll-layout-")
    from tillroll.plans.cleaning import raw_lines

    raw = raw_lines(spark, folder)
    keyed.merge_raw(spark, raw, f"{work}/table", f"{work}/work", "1", buckets=3)
    keyed.merge_raw(spark, raw, f"{work}/table", f"{work}/work", "2", buckets=7)
    stored = keyed.read_keyed(spark, f"{work}/table")
    assert {r["key_bucket"] for r in stored.select("key_bucket").distinct().collect()} <= {0, 1, 2}
    keys = ["event_time", "order_id", "product_id", "user_id"]
    assert stored.count() == stored.dropDuplicates(keys).count()


def test_replaced_input_starts_anew_and_more_files_resume(spark, folders):
    from tillroll.session import stream_folder

    work = tempfile.mkdtemp(prefix="tillroll-replaced-")
    table = f"{work}/order_stream.parquet"
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folders['sf0.001']}/order_stream.parquet")
    records.where("kafka_partition < 4").coalesce(1).write.parquet(table)
    few = jobs.stream_raw_archive(spark, work).count()
    state = stream_folder(spark, "stream_raw_archive", table)
    records.where("kafka_partition >= 4").coalesce(1).write.mode("append").parquet(table)
    assert stream_folder(spark, "stream_raw_archive", table) == state
    assert few < jobs.stream_raw_archive(spark, work).count() == records.count()
    records.coalesce(1).write.mode("overwrite").parquet(table)
    assert jobs.stream_raw_archive(spark, work).count() == records.count()
    assert stream_folder(spark, "stream_raw_archive", table) != state


def test_feature_results_outlive_other_feature_jobs(spark, folders):
    from tillroll.plans import features

    rows = features.featurize_transactions(spark, folders["sf0.001"])
    features.assemble_features(spark, folders["sf0.001"]).count()
    features.index_labels(spark, folders["sf0.001"]).count()
    assert rows.count() > 0
