"""Every job with a reference SQL statement gives the same rows as that SQL, on the odd tables
(nulls, repeated rows and repeated keys)."""

import datetime as dt

import pytest

from conftest import assert_same_rows, data_root
from promolift.plans import daily, ingest, marts, reports, segments

CASES = [
    (daily.load_sales_detail, daily.SALES_DETAIL_SQL),
    (daily.load_row_counts, daily.LOAD_ROW_COUNTS_SQL),
    (daily.load_campaign_cost, daily.CAMPAIGN_COST_SQL),
    (daily.load_product_daily, daily.PRODUCT_DAILY_SQL),
    (daily.run_daily_layers, daily.RUN_DAILY_LAYERS_SQL),
    (reports.campaign_windows, reports.CAMPAIGN_WINDOWS_SQL),
    (reports.period_sales, reports.PERIOD_SALES_SQL),
    (reports.product_campaign_cost, reports.PRODUCT_CAMPAIGN_COST_SQL),
    (reports.halo_flags, reports.HALO_FLAGS_SQL),
    (reports.halo_cost, reports.HALO_COST_SQL),
    (reports.product_incremental_revenue, reports.PRODUCT_INCREMENTAL_REVENUE_SQL),
    (reports.build_product_report, reports.PRODUCT_REPORT_SQL),
    (reports.product_report_filled, reports.PRODUCT_REPORT_FILLED_SQL),
    (reports.top_products_by_lift, reports.TOP_PRODUCTS_BY_LIFT_SQL),
    (reports.build_campaign_summary, reports.CAMPAIGN_SUMMARY_SQL),
    (reports.campaign_summary_per_product, reports.CAMPAIGN_SUMMARY_PER_PRODUCT_SQL),
    (reports.campaign_roi, reports.CAMPAIGN_ROI_SQL),
    (reports.campaign_daily_trend, reports.CAMPAIGN_DAILY_TREND_SQL),
    (reports.promoted_channel_mix, reports.PROMOTED_CHANNEL_MIX_SQL),
    (segments.segment_period_sales, segments.SEGMENT_PERIOD_SALES_SQL),
    (ingest.ingest_purchases, ingest.INGEST_PURCHASES_SQL),
    (ingest.ingest_campaigns, ingest.INGEST_CAMPAIGNS_SQL),
    (ingest.ingest_budget_log, ingest.INGEST_BUDGET_LOG_SQL),
    (ingest.ingest_ad_placements, ingest.INGEST_AD_PLACEMENTS_SQL),
    (ingest.campaign_actual_spend, ingest.CAMPAIGN_ACTUAL_SPEND_SQL),
] + [
    (getattr(marts, name), getattr(marts, name.upper() + "_SQL"))
    for name in (
        "store_daily_sales", "city_daily_sales", "category_brand_daily_sales", "shopper_profile_sales",
        "campaign_channel_performance", "agency_spend_summary", "active_campaigns", "allocate_budget",
        "allocate_budget_exact", "ad_channel_metrics", "campaign_cost_trailing", "product_day_sales",
        "product_day_costs", "reconcile_revenue", "overlapping_campaigns", "duplicate_campaign_products",
        "duplicate_purchase_lines", "duplicate_product_skus", "orphan_purchase_keys", "late_arrival_days",
        "budget_burndown", "ad_unit_metrics", "active_discount", "cap_ad_spend",
        "trading_calendar", "preview_rows", "user_acquisition", "product_page_views",
        "completed_order_revenue", "user_activity_trace", "web_daily_traffic", "product_view_conversion",
        "web_session_funnel", "campaign_shopper_retention",
    )
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql):
    root = data_root("odd")
    assert_same_rows(job(spark, root), root, sql)


def test_a_week_of_inventory_matches_reference_sql(spark):
    """The whole grid of days, stores and products would fill the memory of a test."""
    week = [dt.date(2024, 3, 1), dt.date(2024, 3, 7)]
    sql = f"SELECT * FROM ({marts.INVENTORY_POSITION_SQL}) WHERE date BETWEEN DATE '{week[0]}' AND DATE '{week[1]}'"
    assert_same_rows(marts.inventory_position(spark, data_root("odd"), *week), data_root("odd"), sql)
