"""Index of the DuckDB statements that state each report's result.

Only reports whose result SQL can state exactly are listed: estimates,
samples and models are checked by their error bounds in the tests instead.
The streaming jobs end in the same tables as their batch counterparts.
"""

from __future__ import annotations

from deliverylens.plans import (
    dispatch_sql,
    jobs_sql,
    lines_sql,
    orders_sql,
    quality_sql,
    records_sql,
    refresh_sql,
    targets_sql,
    trends_sql,
)


def oracle_queries() -> dict[str, str]:
    return {
        "orders_by_month": orders_sql.ORDERS_BY_MONTH,
        "late_orders_by_week": orders_sql.LATE_ORDERS_BY_WEEK,
        "worst_in_full_month": orders_sql.WORST_IN_FULL_MONTH,
        "busiest_week": orders_sql.BUSIEST_WEEK,
        "weekend_vs_weekday": orders_sql.WEEKEND_VS_WEEKDAY,
        "late_order_count": orders_sql.LATE_ORDER_COUNT,
        "on_time_not_in_full": orders_sql.ON_TIME_NOT_IN_FULL,
        "overall_otif": orders_sql.OVERALL_OTIF,
        "otif_by_city": orders_sql.OTIF_BY_CITY,
        "on_time_by_customer": orders_sql.ON_TIME_BY_CUSTOMER,
        "customers_below_threshold": orders_sql.CUSTOMERS_BELOW_THRESHOLD,
        "service_levels_daily": orders_sql.SERVICE_LEVELS_DAILY,
        "monthly_service_levels": orders_sql.MONTHLY_SERVICE_LEVELS,
        "weekly_otif_trend": orders_sql.WEEKLY_OTIF_TREND,
        "customer_otif_rank_in_city": orders_sql.CUSTOMER_OTIF_RANK_IN_CITY,
        "target_attainment_trend": orders_sql.TARGET_ATTAINMENT_TREND,
        "on_time_target_gap": targets_sql.ON_TIME_TARGET_GAP,
        "customers_exceeding_target": targets_sql.CUSTOMERS_EXCEEDING_TARGET,
        "customers_below_both_targets": targets_sql.CUSTOMERS_BELOW_BOTH_TARGETS,
        "monthly_customer_scorecard": targets_sql.MONTHLY_CUSTOMER_SCORECARD,
        "monthly_underperformers": targets_sql.MONTHLY_UNDERPERFORMERS,
        "customer_service_scorecard": targets_sql.CUSTOMER_SERVICE_SCORECARD,
        "current_order_lines": lines_sql.CURRENT_ORDER_LINES,
        "derive_line_flags": lines_sql.DERIVE_LINE_FLAGS,
        "rollup_orders": lines_sql.ROLLUP_ORDERS,
        "build_calendar": lines_sql.BUILD_CALENDAR,
        "delivery_delay": lines_sql.DELIVERY_DELAY,
        "exact_fill_by_customer": lines_sql.EXACT_FILL_BY_CUSTOMER,
        "customers_above_average_quantity": lines_sql.CUSTOMERS_ABOVE_AVERAGE_QUANTITY,
        "customers_with_large_orders": lines_sql.CUSTOMERS_WITH_LARGE_ORDERS,
        "product_unit_fill_rate": lines_sql.PRODUCT_UNIT_FILL_RATE,
        "lead_time_by_city": lines_sql.LEAD_TIME_BY_CITY,
        "products_per_category": lines_sql.PRODUCTS_PER_CATEGORY,
        "otif_by_category": lines_sql.OTIF_BY_CATEGORY,
        "on_time_by_category": lines_sql.ON_TIME_BY_CATEGORY,
        "category_on_time_ranking": lines_sql.CATEGORY_ON_TIME_RANKING,
        "top_category_by_quantity": lines_sql.TOP_CATEGORY_BY_QUANTITY,
        "category_otif_vs_target": lines_sql.CATEGORY_OTIF_VS_TARGET,
        "category_on_time_extremes": lines_sql.CATEGORY_ON_TIME_EXTREMES,
        "city_category_otif": lines_sql.CITY_CATEGORY_OTIF,
        "delay_distribution_by_category": lines_sql.DELAY_DISTRIBUTION_BY_CATEGORY,
        "approx_top_products_by_units": lines_sql.APPROX_TOP_PRODUCTS_BY_UNITS,
        "clean_calendar": quality_sql.CLEAN_CALENDAR,
        "clean_targets": quality_sql.CLEAN_TARGETS,
        "clean_order_lines": quality_sql.CLEAN_ORDER_LINES,
        "clean_orders_aggregate": quality_sql.CLEAN_ORDERS_AGGREGATE,
        "current_orders": quality_sql.CURRENT_ORDERS,
        "standardize_product_labels": quality_sql.STANDARDIZE_PRODUCT_LABELS,
        "standardize_customer_labels": quality_sql.STANDARDIZE_CUSTOMER_LABELS,
        "nulls_customers": quality_sql.NULLS_CUSTOMERS,
        "nulls_products": quality_sql.NULLS_PRODUCTS,
        "nulls_date": quality_sql.NULLS_DATE,
        "nulls_targets": quality_sql.NULLS_TARGETS,
        "nulls_order_lines": quality_sql.NULLS_ORDER_LINES,
        "nulls_orders": quality_sql.NULLS_ORDERS,
        "key_audit": quality_sql.KEY_AUDIT,
        "duplicate_line_audit": quality_sql.DUPLICATE_LINE_AUDIT,
        "date_text_audit": quality_sql.DATE_TEXT_AUDIT,
        "quarantine_order_lines": quality_sql.QUARANTINE_ORDER_LINES,
        "quarantine_orders_aggregate": quality_sql.QUARANTINE_ORDERS_AGGREGATE,
        "reconcile_order_rollup": quality_sql.RECONCILE_ORDER_ROLLUP,
        "daily_warehouse_refresh": refresh_sql.DAILY_WAREHOUSE_REFRESH,
        "open_backlog_by_city": dispatch_sql.OPEN_BACKLOG_BY_CITY,
        "otif_failure_causes": dispatch_sql.OTIF_FAILURE_CAUSES,
        "supplier_lead_time_by_city": dispatch_sql.SUPPLIER_LEAD_TIME_BY_CITY,
        "lateness_by_delivery_load": dispatch_sql.LATENESS_BY_DELIVERY_LOAD,
        "products_short_together": dispatch_sql.PRODUCTS_SHORT_TOGETHER,
        "build_customer_master": records_sql.BUILD_CUSTOMER_MASTER,
        "repair_order_lines": records_sql.REPAIR_ORDER_LINES,
        "service_levels_as_known": trends_sql.SERVICE_LEVELS_AS_KNOWN,
        "otif_control_chart": trends_sql.OTIF_CONTROL_CHART,
        "retention_by_service_level": trends_sql.RETENTION_BY_SERVICE_LEVEL,
        "target_attainment_by_chain": trends_sql.TARGET_ATTAINMENT_BY_CHAIN,
        "ingest_raw_tables": jobs_sql.INGEST_RAW_TABLES,
        "build_clean_star": jobs_sql.BUILD_CLEAN_STAR,
        "csv_round_trip": jobs_sql.CSV_ROUND_TRIP,
        "stream_ingest_order_lines": quality_sql.CLEAN_ORDER_LINES,
        "stream_upsert_order_lines": lines_sql.CURRENT_ORDER_LINES,
        "stream_upsert_orders": quality_sql.CURRENT_ORDERS,
        "stream_daily_service_levels": orders_sql.SERVICE_LEVELS_DAILY,
        "stream_late_line_alerts": lines_sql.LATE_LINE_ALERTS,
    }
