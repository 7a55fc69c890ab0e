"""Every query with reference SQL matches it on the landed test tables."""

import pytest
from oracle import assert_same_rows, data_dir, duckdb_rows

from emporia.plans import endpoint, loads, quality, reports, sessions, warehouse
from emporia.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "payment_mix": reports.payment_mix,
    "orders_by_hour": reports.orders_by_hour,
    "orders_by_month": reports.orders_by_month,
    "top_routes": reports.top_routes,
    "delivery_by_state": reports.delivery_by_state,
    "avg_installments": reports.avg_installments,
    "delay_score_correlation": reports.delay_score_correlation,
    "delay_score_pearson": reports.delay_score_pearson,
    "seller_delivery_performance": reports.seller_delivery_performance,
    "category_revenue": reports.category_revenue,
    "monthly_payment_mix": reports.monthly_payment_mix,
    "late_delivery_feedback": reports.late_delivery_feedback,
    "top_customers": reports.top_customers,
    "payment_reconciliation": reports.payment_reconciliation,
    "products_bought_together": reports.products_bought_together,
    "customer_rfm_scores": reports.customer_rfm_scores,
    "order_history": reports.order_history,
    "sales_cube": reports.sales_cube,
    "fact_sales_point_in_time": warehouse.fact_sales_point_in_time,
    "dim_users": warehouse.dim_users,
    "dim_sellers": warehouse.dim_sellers,
    "dim_products": warehouse.dim_products,
    "dim_orders": warehouse.dim_orders,
    "dim_feedback": warehouse.dim_feedback,
    "dim_payments": warehouse.dim_payments,
    "dim_order_items": warehouse.dim_order_items,
    "load_orders_with_archive": loads.load_orders_with_archive,
    "load_order_items_with_archive": loads.load_order_items_with_archive,
    "load_payments_with_archive": loads.load_payments_with_archive,
    "load_products_with_archive": loads.load_products_with_archive,
    "load_sellers_with_archive": loads.load_sellers_with_archive,
    "load_users_with_archive": loads.load_users_with_archive,
    "load_feedback_with_archive": loads.load_feedback_with_archive,
    "stage_row_counts": loads.stage_row_counts,
    "archive_counts": loads.archive_counts,
    "load_all_landed_files": loads.load_all_landed_files,
    "raw_to_route_report": warehouse.raw_to_route_report,
    "fact_sales": warehouse.fact_sales,
    "fact_sales_incremental": warehouse.fact_sales_incremental,
    "landed_files_to_dashboard": warehouse.landed_files_to_dashboard,
    "orphan_order_items": quality.orphan_order_items,
    "orphan_feedback": quality.orphan_feedback,
    "unknown_seller_items": quality.unknown_seller_items,
    "varchar_overflow_rows": quality.varchar_overflow_rows,
    "key_content_conflicts": quality.key_content_conflicts,
    "delivery_date_anomalies": quality.delivery_date_anomalies,
    "duplicate_order_keys": quality.duplicate_order_keys,
    "duplicate_feedback_keys": quality.duplicate_feedback_keys,
    "timestamp_parse_audit": quality.timestamp_parse_audit,
    "numeric_parse_audit": quality.numeric_parse_audit,
    "fingerprint_variants": quality.fingerprint_variants,
    "stage_sessions": sessions.stage_sessions,
    "session_dimension": sessions.session_dimension,
    "session_conversion_by_month": sessions.session_conversion_by_month,
    "conversion_by_visitor_type": sessions.conversion_by_visitor_type,
    "traffic_type_conversion": sessions.traffic_type_conversion,
    "promote_orders_to_final": endpoint.promote_orders_to_final,
    "promote_order_items_to_final": endpoint.promote_order_items_to_final,
    "promote_payments_to_final": endpoint.promote_payments_to_final,
    "promote_feedback_to_final": endpoint.promote_feedback_to_final,
    "promote_feedback_new_hash": endpoint.promote_feedback_new_hash,
    "archive_rekeyed_feedback": endpoint.archive_rekeyed_feedback,
    "promote_after_upgrade_not_in": endpoint.promote_after_upgrade_not_in,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    df = QUERIES[name](spark, base)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], base)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
