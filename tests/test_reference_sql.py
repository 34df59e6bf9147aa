"""Every batch job returns the same rows as its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from starledger import jobs
from starledger.plans import reference_sql as sql

from .compare import assert_same

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.sales_enriched, sql.SALES_ENRICHED_SQL, False),
    (jobs.restricted_sales_view, sql.RESTRICTED_SALES_VIEW_SQL, False),
    (jobs.join_products, sql.JOIN_PRODUCTS_SQL, False),
    (jobs.line_metrics, sql.LINE_METRICS_SQL, False),
    (jobs.date_dimensions, sql.DATE_DIMENSIONS_SQL, False),
    (jobs.dynamic_date, sql.DYNAMIC_DATE_QUARTER_SQL, False),
    (jobs.orphan_products, sql.ORPHAN_PRODUCTS_SQL, False),
    (jobs.orphan_customers, sql.ORPHAN_CUSTOMERS_SQL, False),
    (jobs.gross_sales, sql.GROSS_SALES_BY_REGION_CHANNEL_SQL, False),
    (jobs.profit, sql.PROFIT_BY_YEAR_CATEGORY_SQL, False),
    (jobs.profit_margin_pct, sql.MARGIN_BY_SEGMENT_SQL, False),
    (jobs.avg_order_value, sql.AVG_ORDER_VALUE_BY_CHANNEL_SQL, False),
    (jobs.dashboard_filters, sql.DASHBOARD_FILTERS_EXAMPLE_SQL, False),
    (jobs.kpi_summary, sql.KPI_SUMMARY_SQL, False),
    (jobs.kpi_sparklines, sql.KPI_SPARKLINES_SQL, False),
    (jobs.sales_trend, sql.SALES_TREND_QUARTER_SQL, False),
    (jobs.sales_by_region, sql.SALES_BY_REGION_SQL, False),
    (jobs.sales_by_channel, sql.SALES_BY_CHANNEL_SQL, False),
    (jobs.category_treemap, sql.CATEGORY_TREEMAP_SQL, False),
    (jobs.segment_share, sql.SEGMENT_SHARE_SQL, False),
    (jobs.yoy_growth_pct, sql.YOY_GROWTH_YEAR_SQL, False),
    (jobs.in_top_n, sql.IN_TOP_10_SQL, False),
    (jobs.kpi_delta, sql.KPI_DELTA_SQL, False),
    (jobs.country_margin, sql.COUNTRY_MARGIN_SQL, False),
    (jobs.weekday_sales, sql.WEEKDAY_SALES_SQL, False),
    (jobs.segment_quarter_trend, sql.SEGMENT_QUARTER_TREND_SQL, False),
    (jobs.channel_region_growth, sql.CHANNEL_REGION_GROWTH_SQL, False),
    (jobs.subcategory_drilldown, sql.SUBCATEGORY_DRILLDOWN_SQL, False),
    (jobs.transaction_profile, sql.TRANSACTION_PROFILE_SQL, False),
    (jobs.product_profile, sql.PRODUCT_PROFILE_SQL, False),
    (jobs.category_costs, sql.CATEGORY_COSTS_SQL, True),
    (jobs.customer_profile, sql.CUSTOMER_PROFILE_SQL, False),
    (jobs.segment_countries, sql.SEGMENT_COUNTRIES_SQL, True),
    (jobs.region_profit_report, sql.REGION_PROFIT_REPORT_SQL, True),
    (jobs.region_profit_rollup, sql.REGION_PROFIT_ROLLUP_SQL, False),
    (jobs.top_products, sql.TOP_PRODUCTS_SQL, True),
    (jobs.top_products_by_region, sql.TOP_PRODUCTS_BY_REGION_SQL, False),
    (jobs.customer_sales_ranking, sql.CUSTOMER_SALES_RANKING_SQL, False),
    (jobs.collated_region_sales, sql.COLLATED_REGION_SALES_SQL, False),
    (jobs.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL, False),
    (jobs.row_counts, sql.ROW_COUNTS_SQL, False),
    (jobs.date_range_check, sql.DATE_RANGE_CHECK_SQL, False),
    (jobs.quarter_distribution, sql.QUARTER_DISTRIBUTION_SQL, True),
    (jobs.dimension_values, sql.DIMENSION_VALUES_SQL, False),
    (jobs.join_integrity, sql.JOIN_INTEGRITY_SQL, False),
    (jobs.grand_total_proof, sql.GRAND_TOTAL_PROOF_SQL, False),
    (jobs.reconcile_totals, sql.RECONCILE_TOTALS_BY_REGION_SQL, False),
    (jobs.duplicate_keys, sql.DUPLICATE_KEYS_SQL, False),
    (jobs.dimension_violations, sql.DIMENSION_VIOLATIONS_SQL, False),
    (jobs.sales_restatement, sql.SALES_RESTATEMENT_SQL, False),
    (jobs.customer_retention, sql.CUSTOMER_RETENTION_SQL, False),
    (jobs.standardize_labels, sql.STANDARD_LABELS_SQL, False),
    (jobs.date_range_kpis, sql.DATE_RANGE_KPIS_SQL, False),
    (jobs.sales_cube, sql.SALES_CUBE_SQL, False),
    (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (jobs.sales_growth_drivers, sql.SALES_GROWTH_DRIVERS_SQL, False),
    (jobs.accept_load, sql.LOAD_CHECKS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, reference, ordered):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, reference, ordered)
