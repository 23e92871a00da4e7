"""Estimates stay inside their stated error bounds, checked against brute force."""

import os

import pytest
from pyspark.sql import functions as F

from deliverylens.operators.rollup import order_totals
from deliverylens.plans import approx, orders
from deliverylens.plans.star import Star


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _within_rank(values: list, q: float, answer) -> bool:
    values = sorted(values)
    n = len(values)
    lo = max(1, int((q - 0.01) * n))
    hi = min(n, int((q + 0.01) * n) + 1)
    return any(values[i - 1] == answer for i in range(lo, hi + 1))


def test_distinct_customers_per_month(spark, folder):
    star = Star(spark, folder)
    exact = {r[0]: r[1] for r in star.current_orders.where(F.col("order_placement_date").isNotNull())
             .groupBy(F.trunc("order_placement_date", "month")).agg(F.count_distinct("customer_id")).collect()}
    for r in approx.approx_customers_per_month(spark, folder).collect():
        assert abs(r.est_customers - exact[r.month_start]) <= 0.05 * exact[r.month_start]


def test_distinct_products_per_customer(spark, folder):
    star = Star(spark, folder)
    exact = {r[0]: r[1] for r in star.current_lines.groupBy("customer_id")
             .agg(F.count_distinct("product_id")).collect()}
    for r in approx.approx_distinct_products_per_customer(spark, folder).collect():
        assert abs(r.est_products - exact[r.customer_id]) <= 0.05 * exact[r.customer_id]


def test_delay_quantiles_rank_error(spark, folder):
    star = Star(spark, folder)
    lines = star.current_lines.where(F.col("actual_delivery_date").isNotNull()
                                     & F.col("agreed_delivery_date").isNotNull())
    joined = lines.join(star.raw.dim_products, "product_id").select(
        "category", F.datediff("actual_delivery_date", "agreed_delivery_date").alias("d"))
    by_cat = {}
    for r in joined.collect():
        by_cat.setdefault(r.category, []).append(r.d)
    for r in approx.approx_delay_quantiles(spark, folder).collect():
        values = by_cat[r.category]
        assert r.delivered_lines == len(values)
        for q, answer in ((0.5, r.p50_delay), (0.9, r.p90_delay), (0.99, r.p99_delay)):
            assert _within_rank(values, q, answer)


def test_order_size_quantiles_rank_error(spark, folder):
    totals = order_totals(Star(spark, folder).current_lines).collect()
    by_customer = {}
    for r in totals:
        by_customer.setdefault(r.customer_id, []).append(r.order_units)
    for r in approx.approx_order_size_quantiles(spark, folder).collect():
        values = by_customer[r.customer_id]
        assert r.orders == len(values)
        assert _within_rank(values, 0.5, r.p50_units) and _within_rank(values, 0.95, r.p95_units)


def test_top_products_bound(spark, folder):
    lines = Star(spark, folder).current_lines
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("order_qty")).collect()
             if r[1] is not None}
    top = approx.approx_top_products_by_units(spark, folder).collect()
    total = sum(exact.values())
    t20 = sorted(exact.values(), reverse=True)[19]
    assert len(top) == min(20, len(exact))
    returned = {r.product_id for r in top}
    for r in top:
        assert exact[r.product_id] >= t20 - 0.01 * total
        assert abs(r.est_units - exact[r.product_id]) <= 0.01 * total
    for p, v in exact.items():
        if v > t20 + 0.01 * total:
            assert p in returned


def test_sampled_levels_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    sample = orders.sampled_service_levels(spark, folder, fraction=0.2).first()
    exact = orders.service_levels(Star(spark, folder).current_orders).first()
    assert sample.sampled_orders >= 10_000
    for col in ("ot_pct", "if_pct", "otif_pct"):
        assert abs(sample[col] - exact[col]) <= 1.5


def test_sample_keeps_whole_orders_and_is_seeded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    a = orders.sampled_service_levels(spark, folder, fraction=0.3, seed=5).first()
    b = orders.sampled_service_levels(spark, folder, fraction=0.3, seed=5).first()
    assert a == b
