"""Reports that promise an order keep it, and limits other than the usual ones take effect."""

import os
import re

import pytest

from deliverylens.plans import categories, orders


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_weeks_come_in_calendar_order(spark, folder):
    weeks = [r.week_no for r in orders.late_orders_by_week(spark, folder).collect() if r.week_no]
    numbers = [int(re.search(r"\d+", w)[0]) for w in weeks]
    assert len(numbers) > 10 and numbers == sorted(numbers)


@pytest.mark.parametrize("report, rate", [
    (categories.otif_by_category, "otif_performance"),
    (categories.category_on_time_ranking, "on_time_pct"),
])
def test_best_category_comes_first(spark, folder, report, rate):
    rates = [r[rate] for r in report(spark, folder).collect() if r[rate] is not None]
    assert len(set(rates)) > 1 and rates == sorted(rates, reverse=True)


def test_ranking_leaves_out_small_categories(spark, folder):
    every = categories.category_on_time_ranking(spark, folder, more_than=0).collect()
    limit = sorted(r.total_orders for r in every)[len(every) // 2]
    found = categories.category_on_time_ranking(spark, folder, more_than=limit).collect()
    assert found == [r for r in every if r.total_orders > limit] and len(found) < len(every)


def test_threshold_decides_who_is_listed(spark, folder):
    every = orders.customers_below_threshold(spark, folder, threshold=101).collect()
    highest = sorted(max(r.on_time_percentage, r.in_full_percentage) for r in every)
    limit = float(highest[len(highest) // 2])
    found = orders.customers_below_threshold(spark, folder, threshold=limit).collect()
    expected = [r for r in every if max(r.on_time_percentage, r.in_full_percentage) < limit]
    assert sorted(found) == sorted(expected) and 0 < len(found) < len(every)
