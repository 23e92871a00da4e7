"""Report name to library function, for the tests."""

from deliverylens.plans import (
    approx,
    categories,
    cleaning,
    dispatch,
    forecast,
    lapse,
    lines,
    orders,
    quality,
    records,
    refresh,
    risk,
    stock,
    targets,
    trends,
)
from deliverylens.streaming import jobs as streams

REPORTS = {
    "orders_by_month": orders.orders_by_month,
    "late_orders_by_week": orders.late_orders_by_week,
    "worst_in_full_month": orders.worst_in_full_month,
    "busiest_week": orders.busiest_week,
    "weekend_vs_weekday": orders.weekend_vs_weekday,
    "late_order_count": orders.late_order_count,
    "on_time_not_in_full": orders.on_time_not_in_full,
    "overall_otif": orders.overall_otif,
    "otif_by_city": orders.otif_by_city,
    "on_time_by_customer": orders.on_time_by_customer,
    "customers_below_threshold": orders.customers_below_threshold,
    "service_levels_daily": orders.service_levels_daily,
    "monthly_service_levels": orders.monthly_service_levels,
    "weekly_otif_trend": orders.weekly_otif_trend,
    "customer_otif_rank_in_city": orders.customer_otif_rank_in_city,
    "sampled_service_levels": orders.sampled_service_levels,
    "target_attainment_trend": orders.target_attainment_trend,
    "on_time_target_gap": targets.on_time_target_gap,
    "customers_exceeding_target": targets.customers_exceeding_target,
    "customers_below_both_targets": targets.customers_below_both_targets,
    "monthly_customer_scorecard": targets.monthly_customer_scorecard,
    "monthly_underperformers": targets.monthly_underperformers,
    "customer_service_scorecard": targets.customer_service_scorecard,
    "current_order_lines": lines.current_order_lines,
    "derive_line_flags": lines.derive_line_flags,
    "rollup_orders": lines.rollup_orders,
    "build_calendar": lines.build_calendar,
    "delivery_delay": lines.delivery_delay,
    "exact_fill_by_customer": lines.exact_fill_by_customer,
    "customers_above_average_quantity": lines.customers_above_average_quantity,
    "customers_with_large_orders": lines.customers_with_large_orders,
    "product_unit_fill_rate": lines.product_unit_fill_rate,
    "lead_time_by_city": lines.lead_time_by_city,
    "products_per_category": categories.products_per_category,
    "otif_by_category": categories.otif_by_category,
    "on_time_by_category": categories.on_time_by_category,
    "category_on_time_ranking": categories.category_on_time_ranking,
    "top_category_by_quantity": categories.top_category_by_quantity,
    "category_otif_vs_target": categories.category_otif_vs_target,
    "category_on_time_extremes": categories.category_on_time_extremes,
    "city_category_otif": categories.city_category_otif,
    "delay_distribution_by_category": categories.delay_distribution_by_category,
    "approx_customers_per_month": approx.approx_customers_per_month,
    "approx_distinct_products_per_customer": approx.approx_distinct_products_per_customer,
    "approx_delay_quantiles": approx.approx_delay_quantiles,
    "approx_order_size_quantiles": approx.approx_order_size_quantiles,
    "approx_top_products_by_units": approx.approx_top_products_by_units,
    "clean_calendar": cleaning.clean_calendar,
    "clean_targets": cleaning.clean_targets,
    "clean_order_lines": cleaning.clean_order_lines,
    "clean_orders_aggregate": cleaning.clean_orders_aggregate,
    "current_orders": cleaning.current_orders,
    "standardize_product_labels": cleaning.standardize_product_labels,
    "standardize_customer_labels": cleaning.standardize_customer_labels,
    "nulls_customers": quality.nulls_customers,
    "nulls_products": quality.nulls_products,
    "nulls_date": quality.nulls_date,
    "nulls_targets": quality.nulls_targets,
    "nulls_order_lines": quality.nulls_order_lines,
    "nulls_orders": quality.nulls_orders,
    "key_audit": quality.key_audit,
    "duplicate_line_audit": quality.duplicate_line_audit,
    "date_text_audit": quality.date_text_audit,
    "quarantine_order_lines": quality.quarantine_order_lines,
    "quarantine_orders_aggregate": quality.quarantine_orders_aggregate,
    "reconcile_order_rollup": quality.reconcile_order_rollup,
    "daily_warehouse_refresh": refresh.daily_warehouse_refresh,
    "open_backlog_by_city": dispatch.open_backlog_by_city,
    "otif_failure_causes": dispatch.otif_failure_causes,
    "supplier_lead_time_by_city": dispatch.supplier_lead_time_by_city,
    "lateness_by_delivery_load": dispatch.lateness_by_delivery_load,
    "products_short_together": dispatch.products_short_together,
    "build_customer_master": records.build_customer_master,
    "repair_order_lines": records.repair_order_lines,
    "service_levels_as_known": trends.service_levels_as_known,
    "otif_control_chart": trends.otif_control_chart,
    "retention_by_service_level": trends.retention_by_service_level,
    "target_attainment_by_chain": trends.target_attainment_by_chain,
    "product_stock_plan": stock.product_stock_plan,
    "weekly_demand_forecast": forecast.weekly_demand_forecast,
    "customer_lapse_risk": lapse.customer_lapse_risk,
    "late_delivery_risk_scores": risk.late_delivery_risk_scores,
    "stream_ingest_order_lines": streams.stream_ingest_order_lines,
    "stream_upsert_order_lines": streams.stream_upsert_order_lines,
    "stream_upsert_orders": streams.stream_upsert_orders,
    "stream_daily_service_levels": streams.stream_daily_service_levels,
    "stream_late_line_alerts": streams.stream_late_line_alerts,
}
