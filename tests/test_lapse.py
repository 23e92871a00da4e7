"""Lapse risks on made-up orders."""

import datetime as dt
import random

from deliverylens.plans.lapse import lapse_risks, standings

SCHEMA = "customer_id long, order_placement_date date, on_time int, in_full int, otif int"
START = dt.date(2023, 1, 1)


def made_up_orders(spark):
    """600 customers who order every ten days; of those served badly (odd ids) more stop each quarter."""
    rnd, rows = random.Random(5), []
    for customer in range(600):
        bad, day = customer % 2, rnd.randrange(10)
        while day < 720 and rnd.random() > (0.04 if bad else 0.005):
            good = int(rnd.random() > (0.7 if bad else 0.1))
            rows.append((customer, START + dt.timedelta(day), good, good, good))
            day += 10
    return spark.createDataFrame(rows, SCHEMA)


def test_badly_served_customers_score_higher(spark):
    orders = made_up_orders(spark)
    as_of = START + dt.timedelta(540)
    risks = {r.customer_id: r for r in lapse_risks(orders, as_of).collect()}
    active = [r for r in risks.values() if (as_of - r.last_order_date).days < 10]
    mean = [sum(r.lapse_risk for r in active if r.customer_id % 2 == odd) / sum(r.customer_id % 2 == odd for r in active)
            for odd in (0, 1)]
    assert mean[1] > mean[0] + 0.1
    # who has been silent for long is more likely gone
    silent = [r.lapse_risk for r in risks.values() if (as_of - r.last_order_date).days > 90]
    assert min(silent) > mean[1]
    # orders after the day of the forecast change nothing
    before = {r.customer_id: r for r in lapse_risks(orders.where(orders.order_placement_date <= as_of), as_of).collect()}
    assert before.keys() == risks.keys()
    assert all(abs(before[c].lapse_risk - r.lapse_risk) < 1e-6 for c, r in risks.items())


def test_standings_match_a_count_by_hand(spark):
    orders = made_up_orders(spark).where("customer_id < 40")
    as_of, horizon = START + dt.timedelta(600), 90
    days = {}
    for r in orders.collect():
        days.setdefault(r.customer_id, []).append((as_of - r.order_placement_date).days)
    expected = {}
    for customer, ages in days.items():
        for back in range(8):
            past = [a - back * horizon for a in ages if 0 <= a - back * horizon < 365]
            if past:
                again = any(-horizon <= a - back * horizon < 0 and a >= 0 for a in ages)
                expected[customer, back] = min(past), None if back == 0 else float(not again)
    found = {(r.customer_id, r.back): (r.days, r.lapsed if r.back else None)
             for r in standings(orders, as_of, horizon).collect()}
    assert found == expected


def test_little_history(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lapse_risks(none).collect() == []
    odd = spark.createDataFrame([(1, START, None, None, None), (1, None, 1, 1, 1), (None, START, 1, 1, 1)], SCHEMA)
    assert [tuple(r) for r in lapse_risks(odd).collect()] == [(1, START, 0.5)]
