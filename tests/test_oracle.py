import os

import pytest

from shopstar import jobs
from shopstar.plans import oracle
from shopstar.streaming import jobs as streams
from shopstar.streaming.star import star_refresh

from .oracle_compare import duckdb_views, same_rows

QUERIES = {
    "top_categories_delivered": jobs.top_categories_delivered,
    "delivery_delta": jobs.delivery_delta,
    "monthly_revenue": jobs.monthly_revenue,
    "seller_scorecard": jobs.seller_scorecard,
    "category_review_scores": jobs.category_review_scores,
    "payment_type_mix": jobs.payment_type_mix,
    "customer_repeat_purchases": jobs.customer_repeat_purchases,
    "late_delivery_by_state": jobs.late_delivery_by_state,
    "weekend_weekday_orders": jobs.weekend_weekday_orders,
    "order_value_reconciliation": jobs.order_value_reconciliation,
    "top_sellers_per_category": jobs.top_sellers_per_category,
    "monthly_cohort_retention": jobs.monthly_cohort_retention,
    "rfm_metrics": jobs.rfm_metrics,
    "basket_size_histogram": jobs.basket_size_histogram,
    "category_pair_copurchase": jobs.category_pair_copurchase,
    "seller_running_revenue": jobs.seller_running_revenue,
    "freight_ratio_by_category": jobs.freight_ratio_by_category,
    "daily_order_backlog": jobs.daily_order_backlog,
    "order_line_mart": jobs.order_line_mart,
    "sales_cube": jobs.sales_cube,
    "order_features_at_purchase": jobs.order_features_at_purchase,
    "status_funnel_monthly": jobs.status_funnel_monthly,
    "fulfillment_time_stats": jobs.fulfillment_time_stats,
    "review_word_counts": jobs.review_word_counts,
    "high_water_mark": jobs.high_water_mark_job,
    "extract_incremental": jobs.extract_incremental,
    "duplicate_key_report": jobs.duplicate_key_report,
    "missing_required_report": jobs.missing_required_report,
    "orphan_report": jobs.orphan_report,
    "out_of_bounds_report": jobs.out_of_bounds_report,
    "unknown_status_orders": jobs.unknown_status_orders,
    "unknown_product_items": jobs.unknown_product_items,
    "calendar_range_violations": jobs.calendar_range_violations,
    "stg_category_translation": jobs.stg_category_translation,
    "stg_geolocation": jobs.stg_geolocation,
    "stg_customers": jobs.stg_customers,
    "stg_orders": jobs.stg_orders,
    "stg_products": jobs.stg_products,
    "stg_sellers": jobs.stg_sellers,
    "stg_order_payments": jobs.stg_order_payments,
    "stg_order_items": jobs.stg_order_items,
    "stg_order_reviews": jobs.stg_order_reviews,
    "dim_customer": jobs.dim_customer,
    "dim_product": jobs.dim_product,
    "dim_seller": jobs.dim_seller,
    "fct_order": jobs.fct_order,
    "fct_order_items": jobs.fct_order_items,
    "fct_order_payments": jobs.fct_order_payments,
    "fct_order_reviews": jobs.fct_order_reviews,
    "load_staging": jobs.load_staging_report,
    "transform_star": jobs.transform_star_report,
    "elt_full_load": jobs.elt_full_load,
    "validation_summary": jobs.validation_summary,
    "seller_customer_distance": jobs.seller_customer_distance,
    "elt_replay_batch": jobs.elt_replay_batch,
    "csv_extract_roundtrip": jobs.csv_extract_roundtrip,
    "extract_full": jobs.extract_full,
    "star_rejects_summary": jobs.star_rejects_summary,
    "quarantine_summary": jobs.quarantine_summary,
    "warehouse_counts": jobs.warehouse_counts,
    "stream_orders_to_staging": streams.orders_to_staging,
    "stream_order_lines_to_staging": streams.order_lines_to_staging,
    "stream_hourly_order_counts": streams.hourly_order_counts,
    "stream_payment_totals": streams.payment_totals,
    "stream_review_dedup": streams.review_dedup,
    "stream_star_refresh": star_refresh,
    "stream_late_delivery_alerts": streams.late_delivery_alerts,
}


def test_every_sql_file_has_a_query():
    assert set(oracle.queries()) <= set(QUERIES)


@pytest.mark.parametrize("folder_name", os.environ.get("ORACLE_FOLDERS", "odd,sf0.01").split(","))
@pytest.mark.parametrize("name", sorted(oracle.queries()))
def test_query_matches_sql(spark, data_root, folder_name, name):
    import os

    folder = os.path.join(data_root, folder_name)
    con = duckdb_views(folder)
    sql_rows = con.execute(oracle.queries()[name]).fetchall()
    cols = [d[0] for d in con.description]
    df = QUERIES[name](spark, folder)
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], sql_rows)
    assert ok, f"{name} on {folder_name}: {why}"
