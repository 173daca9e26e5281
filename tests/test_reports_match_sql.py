"""Every report with a plain-SQL statement of its result matches it on the shared tables."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql, duck
from tillroll.plans import analytics, cleaning, explore, quality

CASES = {
    "clean_transactions": (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "dedup_by_key": (cleaning.dedup_by_key, cleaning.DEDUP_BY_KEY_SQL),
    "stage_funnel": (cleaning.stage_funnel, cleaning.STAGE_FUNNEL_SQL),
    "monthly_revenue_full": (cleaning.monthly_revenue_full, cleaning.MONTHLY_REVENUE_FULL_SQL),
    "row_count": (quality.row_count, quality.ROW_COUNT_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "sort_report": (quality.sort_report, quality.SORT_REPORT_SQL),
    "missing_report": (quality.missing_report, quality.MISSING_REPORT_SQL),
    "duplicate_report": (quality.duplicate_report, quality.DUPLICATE_REPORT_SQL),
    "filter_null": (quality.filter_null, quality.FILTER_NULL_SQL),
    "time_parse_failures": (quality.time_parse_failures, quality.TIME_PARSE_FAILURES_SQL),
    "parse_event_time": (quality.parse_event_time, quality.PARSE_EVENT_TIME_SQL),
    "brand_variants": (quality.brand_variants, quality.BRAND_VARIANTS_SQL),
    "duplicate_keys_detail": (quality.duplicate_keys_detail, quality.DUPLICATE_KEYS_DETAIL_SQL),
    "sample_rows": (explore.sample_rows, explore.SAMPLE_ROWS_SQL),
    "price_quantile": (explore.price_quantile, explore.PRICE_QUANTILE_SQL),
    "clip_upper": (explore.clip_upper, explore.CLIP_UPPER_SQL),
    "price_histogram": (explore.price_histogram, explore.PRICE_HISTOGRAM_SQL),
    "monthly_revenue": (explore.monthly_revenue, explore.MONTHLY_REVENUE_SQL),
    "category_share": (explore.category_share, explore.CATEGORY_SHARE_SQL),
    "top_brands": (explore.top_brands, explore.TOP_BRANDS_SQL),
    "top_categories": (explore.top_categories, explore.TOP_CATEGORIES_SQL),
    "top_brands_sampled": (explore.top_brands_sampled, explore.TOP_BRANDS_SAMPLED_SQL),
    "value_counts": (explore.value_counts, explore.VALUE_COUNTS_SQL),
    "describe_numeric": (explore.describe_numeric, explore.DESCRIBE_NUMERIC_SQL),
    "daily_revenue": (analytics.daily_revenue, analytics.DAILY_REVENUE_SQL),
    "user_purchase_summary": (analytics.user_purchase_summary, analytics.USER_PURCHASE_SUMMARY_SQL),
    "order_summary": (analytics.order_summary, analytics.ORDER_SUMMARY_SQL),
    "category_month_rollup": (analytics.category_month_rollup, analytics.CATEGORY_MONTH_ROLLUP_SQL),
    "basket_size_distribution": (analytics.basket_size_distribution, analytics.BASKET_SIZE_DISTRIBUTION_SQL),
    "brand_price_stats": (analytics.brand_price_stats, analytics.BRAND_PRICE_STATS_SQL),
    "top_products_by_revenue": (analytics.top_products_by_revenue, analytics.TOP_PRODUCTS_BY_REVENUE_SQL),
    "hot_buyer_share": (analytics.hot_buyer_share, analytics.HOT_BUYER_SHARE_SQL),
    "monthly_active_buyers": (analytics.monthly_active_buyers, analytics.MONTHLY_ACTIVE_BUYERS_SQL),
    "cohort_retention": (analytics.cohort_retention, analytics.COHORT_RETENTION_SQL),
    "category_tree_counts": (analytics.category_tree_counts, analytics.CATEGORY_TREE_COUNTS_SQL),
    "price_outliers": (analytics.price_outliers, analytics.PRICE_OUTLIERS_SQL),
    "rfm_table": (analytics.rfm_table, analytics.RFM_TABLE_SQL),
    "rfm_scores": (analytics.rfm_scores, analytics.RFM_SCORES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folders, name, scale):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    folder = folders[scale]
    compare_with_sql(job(spark, folder), duck(folder), sql)
