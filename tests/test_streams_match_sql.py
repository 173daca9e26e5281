"""Streaming jobs, once caught up, match plain SQL over the same broker records."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, duck
from tillroll.streaming import jobs

CASES = {
    "stream_clean_ingest": (jobs.stream_clean_ingest, jobs.STREAM_CLEAN_INGEST_SQL),
    "clean_table_compaction": (lambda *at: jobs.clean_table_compaction(*at).drop("files_before", "files_after"), jobs.COMPACTED_MONTHS_SQL),
    "stream_bad_record_quarantine": (jobs.stream_bad_record_quarantine, jobs.STREAM_BAD_RECORD_QUARANTINE_SQL),
    "stream_raw_archive": (jobs.stream_raw_archive, jobs.STREAM_RAW_ARCHIVE_SQL),
    "stream_partition_progress": (jobs.stream_partition_progress, jobs.STREAM_PARTITION_PROGRESS_SQL),
    "stream_hourly_ingest_counts": (jobs.stream_hourly_ingest_counts, jobs.STREAM_HOURLY_INGEST_COUNTS_SQL),
    "stream_daily_revenue": (jobs.stream_daily_revenue, jobs.STREAM_DAILY_REVENUE_SQL),
    "stream_monthly_revenue_sink": (jobs.stream_monthly_revenue_sink, jobs.STREAM_MONTHLY_REVENUE_SINK_SQL),
    "stream_running_top_brands": (jobs.stream_running_top_brands, jobs.STREAM_RUNNING_TOP_BRANDS_SQL),
    "merge_stream_into_clean": (jobs.merge_stream_into_clean, jobs.MERGE_STREAM_INTO_CLEAN_SQL),
    "stream_redelivery_report": (jobs.stream_redelivery_report, jobs.STREAM_REDELIVERY_REPORT_SQL),
    "stream_lateness_report": (jobs.stream_lateness_report, jobs.STREAM_LATENESS_REPORT_SQL),
    "stream_month_reaggregation_cost": (jobs.stream_month_reaggregation_cost, jobs.STREAM_MONTH_REAGGREGATION_COST_SQL),
    "apply_saved_features": (jobs.stream_apply_saved_features, jobs.APPLY_SAVED_FEATURES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, folders, name, scale):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    folder = folders[scale]
    compare_with_sql(job(spark, folder), duck(folder), sql)
