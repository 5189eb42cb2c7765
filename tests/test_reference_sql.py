"""Each job checked against independent DuckDB SQL over the same raw tables."""

import pytest

from shopwise.plans import (affinity, catalog, clickstream, customers, quality, revenue, serving,
                            sql_reports)

from .compare import assert_same
from .conftest import duckdb_views

CASES = [
    (revenue.product_revenue, revenue.PRODUCT_REVENUE_SQL),
    (revenue.top_products, revenue.TOP_PRODUCTS_SQL),
    (revenue.category_revenue, revenue.CATEGORY_REVENUE_SQL),
    (revenue.payment_summary, revenue.PAYMENT_SUMMARY_SQL),
    (revenue.country_revenue, revenue.COUNTRY_REVENUE_SQL),
    (revenue.daily_revenue, revenue.DAILY_REVENUE_SQL),
    (revenue.basket_size_distribution, revenue.BASKET_SIZE_DISTRIBUTION_SQL),
    (revenue.discount_summary, revenue.DISCOUNT_SUMMARY_SQL),
    (revenue.sales_by_price_level, revenue.SALES_BY_PRICE_LEVEL_SQL),
    (revenue.products_with_category, revenue.PRODUCTS_WITH_CATEGORY_SQL),
    (revenue.order_lines, revenue.ORDER_LINES_SQL),
    (customers.purchase_frequency, customers.PURCHASE_FREQUENCY_SQL),
    (customers.frequency_segments, customers.FREQUENCY_SEGMENTS_SQL),
    (customers.segment_report, customers.SEGMENT_REPORT_SQL),
    (customers.cohort_sizes, customers.COHORT_SIZES_SQL),
    (customers.cohort_spending, customers.COHORT_SPENDING_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.customer_value, customers.CUSTOMER_VALUE_SQL),
    (customers.repeat_purchase_gaps, customers.REPEAT_PURCHASE_GAPS_SQL),
    (customers.user_activity_profile, customers.USER_ACTIVITY_PROFILE_SQL),
    (customers.daily_active_users, customers.DAILY_ACTIVE_USERS_SQL),
    (affinity.co_purchase, affinity.CO_PURCHASE_SQL),
    (affinity.co_view, affinity.CO_VIEW_SQL),
    (affinity.view_vs_buy, affinity.VIEW_VS_BUY_SQL),
    (affinity.export_pair_csv_roundtrip, affinity.EXPORT_PAIR_CSV_ROUNDTRIP_SQL),
    (affinity.conversion_curve, affinity.CONVERSION_CURVE_SQL),
    (affinity.top_pairs, affinity.TOP_PAIRS_SQL),
    (affinity.category_co_purchase, affinity.CATEGORY_CO_PURCHASE_SQL),
    (affinity.product_view_conversion, affinity.PRODUCT_VIEW_CONVERSION_SQL),
    (affinity.abandoned_cart_value, affinity.ABANDONED_CART_VALUE_SQL),
    (affinity.product_recommendations, affinity.PRODUCT_RECOMMENDATIONS_SQL),
    (clickstream.assemble_sessions, clickstream.ASSEMBLE_SESSIONS_SQL),
    (clickstream.page_dwell, clickstream.PAGE_DWELL_SQL),
    (clickstream.page_transitions, clickstream.PAGE_TRANSITIONS_SQL),
    (clickstream.build_carts, clickstream.BUILD_CARTS_SQL),
    (clickstream.derive_conversion_status, clickstream.DERIVE_CONVERSION_STATUS_SQL),
    (clickstream.cart_to_order_lines, clickstream.CART_TO_ORDER_LINES_SQL),
    (clickstream.funnel_by_referrer, clickstream.FUNNEL_BY_REFERRER_SQL),
    (clickstream.conversion_by_device, clickstream.CONVERSION_BY_DEVICE_SQL),
    (clickstream.hourly_traffic, clickstream.HOURLY_TRAFFIC_SQL),
    (clickstream.category_page_views, clickstream.CATEGORY_PAGE_VIEWS_SQL),
    (clickstream.session_summary, clickstream.SESSION_SUMMARY_SQL),
    (catalog.current_price, catalog.CURRENT_PRICE_SQL),
    (catalog.available_products, catalog.AVAILABLE_PRODUCTS_SQL),
    (catalog.price_changes, catalog.PRICE_CHANGES_SQL),
    (catalog.remaining_stock, catalog.REMAINING_STOCK_SQL),
    (catalog.stock_ledger, catalog.STOCK_LEDGER_SQL),
    (catalog.stockout_report, catalog.STOCKOUT_REPORT_SQL),
    (serving.load_user_sessions, serving.LOAD_USER_SESSIONS_SQL),
    (serving.load_product_metrics, serving.LOAD_PRODUCT_METRICS_SQL),
    (serving.user_session_cells, serving.USER_SESSION_CELLS_SQL),
    (serving.product_metric_cells, serving.PRODUCT_METRIC_CELLS_SQL),
    (serving.user_sessions_from_cells, serving.USER_SESSIONS_FROM_CELLS_SQL),
    (serving.user_history, serving.USER_HISTORY_SQL),
    (serving.product_history, serving.PRODUCT_HISTORY_SQL),
    (serving.product_summary, serving.PRODUCT_SUMMARY_SQL),
    (serving.session_key_scan, serving.SESSION_KEY_SCAN_SQL),
    (serving.lookup_stored_history, serving.LOOKUP_STORED_HISTORY_SQL),
    (sql_reports.sql_reports, sql_reports.SQL_REPORTS_SQL),
    (quality.ingest_shop_files, quality.INGEST_SHOP_FILES_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.validate_purchases, quality.VALIDATE_PURCHASES_SQL),
    (quality.validate_sessions, quality.VALIDATE_SESSIONS_SQL),
    (quality.write_clustered_tables, quality.WRITE_CLUSTERED_TABLES_SQL),
    (quality.export_session_json, quality.EXPORT_SESSION_JSON_SQL),
    (quality.merge_session_updates, quality.MERGE_SESSION_UPDATES_SQL),
    (quality.append_session_shards, quality.APPEND_SESSION_SHARDS_SQL),
    (clickstream.session_attribution, clickstream.SESSION_ATTRIBUTION_SQL),
    (catalog.price_change_effect, catalog.PRICE_CHANGE_EFFECT_SQL),
    (revenue.order_totals, revenue.ORDER_TOTALS_SQL),
    (revenue.margin_report, revenue.MARGIN_REPORT_SQL),
    (catalog.price_audit, catalog.PRICE_AUDIT_SQL),
    (customers.cart_reminders, customers.CART_REMINDERS_SQL),
    (quality.erase_user_data, quality.ERASE_USER_DATA_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, data):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duckdb_views(data_dir)
    assert_same(job(spark, data_dir), con.sql(sql))
