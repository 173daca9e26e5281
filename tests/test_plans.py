"""Physical-plan properties that matter at scale: shuffles, scans, pruning, no Python rows."""

from __future__ import annotations

import re

import pytest

from tillroll.operators.cleaning import drop_missing
from tillroll.plans import analytics, cleaning, explore, quality
from tillroll.sources.broker import records_to_raw
from tillroll.streaming.jobs import stream_records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


def test_cleaning_has_one_shuffle(spark, folders):
    plan = plan_of(cleaning.clean_transactions(spark, folders["sf0.001"]))
    assert count(r"Exchange hashpartitioning", plan) == 1
    assert "PushedFilters: [IsNotNull(price), IsNotNull(user_id)]" in plan


def test_null_audit_and_funnel_scan_once(spark, folders):
    for df in (quality.null_profile(spark, folders["sf0.001"]), cleaning.stage_funnel(spark, folders["sf0.001"])):
        plan = plan_of(df)
        assert count(r"FileScan parquet", plan) == 1, plan


def test_records_are_parsed_once_however_they_are_filtered(spark, folders):
    plan = plan_of(drop_missing(records_to_raw(stream_records(spark, folders["sf0.001"]))))
    assert count(r"parseJson", plan) == 1, plan


def test_price_only_reports_read_five_columns(spark, folders):
    plan = plan_of(cleaning.monthly_revenue_full(spark, folders["sf0.001"]))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "brand" not in schema and "category" not in schema
    assert "SortAggregate" not in plan


def test_distinct_counts_spread_the_hot_buyer(spark, folders):
    plan = plan_of(analytics.user_purchase_summary(spark, folders["sf0.001"]))
    exchanges = [line.strip() for line in plan.splitlines() if "Exchange" in line]
    # Values are deduplicated on (buyer, value, group) before the per-buyer
    # count: one exchange on the wide key, then one on the buyer alone.
    assert "Expand" in plan, exchanges
    assert sum("gid" in e and "user_id" in e for e in exchanges) == 1, exchanges
    assert sum(re.search(r"hashpartitioning\(user_id#\d+, \d+\)", e) is not None for e in exchanges) == 1, exchanges


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_transactions,
        quality.time_parse_failures,
        quality.brand_variants,
        explore.sample_rows,
        explore.category_share,
        analytics.category_tree_counts,
        analytics.rfm_table,
        analytics.cohort_retention,
    ],
)
def test_no_python_rows(spark, folders, job):
    plan = plan_of(job(spark, folders["sf0.001"]))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.hot_buyer_share, analytics.approx_heavy_products, analytics.rfm_table, analytics.rfm_scores,
        explore.price_quantile, explore.clip_upper, explore.price_histogram, analytics.brand_price_stats, analytics.price_outliers,
    ],
)
def test_reports_of_several_steps_clean_the_lines_once(spark, folders, job):
    # The first step is stored; the rest reads what it stored.
    assert "purchase_lines" not in plan_of(job(spark, folders["sf0.001"]))


def test_no_cross_products(spark, folders):
    for job in (explore.price_histogram, explore.clip_upper, analytics.hot_buyer_share, analytics.price_outliers):
        plan = plan_of(job(spark, folders["sf0.001"]))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_histogram_counts_every_value(spark, folders):
    folder = folders["sf0.01"]
    total = sum(r["count"] for r in explore.price_histogram(spark, folder).collect())
    assert total == explore.sample_rows(spark, folder).where("price IS NOT NULL").count()


def test_rows_are_dealt_by_key_before_they_are_grouped(spark, folders):
    for df in (cleaning.dedup_by_key(spark, folders["sf0.001"]), cleaning.monthly_revenue_full(spark, folders["sf0.001"])):
        # A plan lists what runs first last: no sort and no grouping may hold a whole input split.
        before = plan_of(df).rpartition("Exchange hashpartitioning(event_time")[2]
        assert "Scan" in before and "Aggregate" not in before and "Sort" not in before, before
