"""Forecast shape and held-out quality of the lateness model."""

import datetime as dt
import math
import os
import random
from types import SimpleNamespace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deliverylens.plans import forecast, risk, stock
from deliverylens.plans.star import Star


def test_forecast_covers_every_category_and_horizon(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = forecast.weekly_demand_forecast(spark, folder).collect()
    cats = {r.category for r in rows}
    star = Star(spark, folder)
    ordered = {r.category for r in star.current_lines.join(star.raw.dim_products, "product_id")
               .select("category").distinct().collect()}
    assert cats <= ordered
    assert len(rows) == 4 * len(cats)
    assert all(r.forecast_units >= 0 for r in rows)
    starts = sorted({r.week_start for r in rows})
    assert all(s.weekday() == 6 for s in starts) and len(starts) == 4


def test_forecast_matches_brute_force_line_fit(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = forecast.weekly_demand_forecast(spark, folder, history_weeks=6, horizon_weeks=1).collect()
    weekly = forecast.weekly_category_units(Star(spark, folder)).collect()
    last = rows[0].week_start.toordinal() - 7
    for r in rows:
        ys = []
        for back in range(5, -1, -1):
            day = last - 7 * back
            ys.append(sum(w.units for w in weekly if w.category == r.category
                          and w.week_start.toordinal() == day))
        xs = list(range(-5, 1))
        mx, my = sum(xs) / 6, sum(ys) / 6
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        expected = max(0.0, my + slope * (1 - mx))
        assert math.isclose(r.forecast_units, expected, rel_tol=1e-9, abs_tol=1e-6)


def test_bulk_orders_count_and_typing_errors_are_limited(spark):
    # made-up orders: product B is sold in bulk, and one order of A has a mistyped quantity
    day = dt.date(2024, 1, 3)
    lines = [("A", day, 20)] * 9 + [("A", day, 2_000), ("A", day, 20_000_000)] + [("B", day, 5_000)] * 3
    star = SimpleNamespace(
        current_lines=spark.createDataFrame(lines, "product_id string, order_placement_date date, order_qty int"),
        products=spark.createDataFrame([("A", "Dairy"), ("B", "Grain")], "product_id string, category string"))
    units = {r.category: r.units for r in forecast.weekly_category_units(star).collect()}
    assert units == {"Dairy": 9 * 20 + 2_000 + 2_000, "Grain": 15_000}


def test_risk_scores_open_lines_and_beat_base_rate_on_held_out_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    star = Star(spark, folder)
    scores = risk.late_delivery_risk_scores(spark, folder)
    open_lines = star.current_lines.where(F.col("actual_delivery_date").isNull() & F.col("delivery_qty").isNull()).count()
    assert scores.count() == open_lines
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0

    # rates and weights come from the first 18 months, the judgement from the lines after them
    lines = star.current_lines.where("actual_delivery_date is not null")
    past = lines.where("order_placement_date < '2024-07-01'")
    later = lines.where("order_placement_date >= '2024-07-01'").withColumns(
        {"actual_delivery_date": F.lit(None).cast("date"), "delivery_qty": F.lit(None).cast("int")})
    train, test = risk.scored_lines(past.unionByName(later), star.products, star.customers)
    truth = lines.select("order_id", "product_id", (F.col("actual_delivery_date") > F.col("agreed_delivery_date")).cast("int").alias("late"))
    scored = risk.late_risk_model().fit(train).transform(test).select(
        "order_id", "product_id", vector_to_array("probability")[1].alias("p")).join(truth, ["order_id", "product_id"]).where("late is not null")
    base = train.agg(F.avg("late")).first()[0]
    loss, base_loss = scored.select(*[F.avg(-(F.col("late") * F.log(p) + (1 - F.col("late")) * F.log(1 - p)))
                                      for p in (F.col("p"), F.lit(base))]).first()
    assert loss <= base_loss + 0.002


def test_risk_follows_the_late_rates_of_customers(spark):
    # made-up lines: customers with an even number are late 40 % of the time, others 60 %
    rnd = random.Random(4)
    day, rows = dt.date(2024, 1, 1), []
    for i in range(20_000):
        customer, placed = i % 40, day + dt.timedelta(days=i // 100)
        late = rnd.random() < (0.6 if customer % 2 else 0.4)
        delivered = i < 19_000
        rows.append((str(i), i % 7, customer, placed, placed + dt.timedelta(days=2),
                     placed + dt.timedelta(days=2 + late) if delivered else None, 10, 10 if delivered else None))
    lines = spark.createDataFrame(rows, "order_id string, product_id long, customer_id long, order_placement_date date, "
                                  "agreed_delivery_date date, actual_delivery_date date, order_qty int, delivery_qty int")
    products = spark.createDataFrame([(i, "Dairy") for i in range(7)], "product_id long, category string")
    customers = spark.createDataFrame([(i, "Surat") for i in range(40)], "customer_id long, city string")
    train, open_lines = risk.scored_lines(lines, products, customers)
    scored = risk.late_risk_model().fit(train).transform(open_lines)
    found = dict(scored.groupBy(F.col("customer_id") % 2).agg(F.avg(vector_to_array("probability")[1])).collect())
    assert abs(found[0] - 0.4) < 0.04 and abs(found[1] - 0.6) < 0.04


def test_stock_covers_held_out_weeks_as_often_as_promised(spark, data_dir):
    folder, as_of = os.path.join(data_dir, "sf0.1"), dt.date(2024, 9, 28)
    plan = stock.product_stock_plan(spark, folder, service_level=0.9, as_of=as_of).where("covered")
    actual = forecast.weekly_product_units(forecast.daily_product_units(Star(spark, folder)))
    judged = plan.join(actual, ["product_id", "week_start"], "left")
    share, rows, first = judged.agg(F.avg((F.coalesce("units", F.lit(0)) <= F.col("stock_units")).cast("int")), F.count("*"),
                                    F.min("week_start")).first()
    assert first == dt.date(2024, 9, 29) and rows > 1000
    assert 0.87 < share < 0.94


def test_stock_matches_a_count_over_every_week(spark, scratch, monkeypatch):
    # made-up orders of three products over 20 weeks; the last one is too new for a promise
    rnd, first = random.Random(3), dt.date(2024, 1, 7)
    units = {p: {w: rnd.randrange(1, 50) for w in range(start, 20) if rnd.random() < 0.7 or w == start} for p, start in ((1, 0), (2, 4), (3, 15))}
    rows = [(p, first + dt.timedelta(days=7 * w), n) for p, weeks in units.items() for w, n in weeks.items()]
    rows.append((1, first + dt.timedelta(days=7 * 20), 9))  # an incomplete week
    lines = spark.createDataFrame(rows, "product_id long, order_placement_date date, order_qty int")
    monkeypatch.setattr(stock, "Star", lambda *_: SimpleNamespace(current_lines=lines))
    found = {r.product_id: (r.stock_units, round(r.expected_units, 6), r.covered)
             for r in stock.product_stock_plan(spark, "", service_level=0.8).where(F.col("week_start") == "2024-05-26").collect()}
    for product, weeks in units.items():
        demand = sorted((weeks.get(w, 0) for w in range(min(weeks), 20)), reverse=True)
        above = math.floor((len(demand) + 1) * 0.2 + 1e-9)
        assert found[product] == (demand[max(above, 1) - 1], round(sum(demand) / len(demand), 6), above > 0)
