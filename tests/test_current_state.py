"""Version resolution: newest load_ts wins, ties merge column by column, any order gives one table."""

import datetime as dt

from pyspark.sql import functions as F

from deliverylens.operators.current import current_order_lines, current_orders
from deliverylens.operators.rollup import rollup_orders
from deliverylens.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
T1 = dt.datetime(2024, 1, 2, 8, 0, 0)
T2 = dt.datetime(2024, 1, 3, 8, 0, 0)

# Invented order feed rows: a stale version, a tie at the newest instant, repeats, a NULL id.
ORDER_ROWS = [
    ("SO1", 11, "01-Jan-24", 0, 0, 0, T0),
    ("SO1", 11, "01-Jan-24", 1, 0, None, T1),
    ("SO1", 11, "01-Jan-24", None, 1, 0, T1),
    ("SO2", 12, "02-Jan-24", 1, 1, 1, T0),
    ("SO2", 12, "02-Jan-24", 1, 1, 1, T0),
    (None, 13, "02-Jan-24", 1, 1, 1, T0),
    ("SO3", 14, "n/a", None, None, None, T2),
]

# Invented line extracts: undelivered first version, corrected quantity, an early line.
LINE_ROWS = [
    ("SO1", "Monday, January 1, 2024", 11, 100, 10, "Wednesday, January 3, 2024", None, None, T0),
    ("SO1", "Monday, January 1, 2024", 11, 100, 10, "Wednesday, January 3, 2024",
     "Thursday, January 4, 2024", 10, T2),
    ("SO1", "Monday, January 1, 2024", 11, 200, 5, "Wednesday, January 3, 2024",
     "Tuesday, January 2, 2024", 4, T1),
    ("SO1", "Monday, January 1, 2024", 11, 200, 5, "Wednesday, January 3, 2024",
     "Tuesday, January 2, 2024", 5, T2),
    ("SO2", "Tuesday, January 2, 2024", 12, 100, 7, "Thursday, January 4, 2024",
     "Thursday, January 4, 2024", 9, T1),
    ("SO2", "Tuesday, January 2, 2024", 12, None, 7, "Thursday, January 4, 2024",
     "Thursday, January 4, 2024", 7, T1),
]


def _orders(spark):
    return spark.createDataFrame(ORDER_ROWS, RAW_SCHEMAS["fact_orders_aggregate"])


def _lines(spark):
    return spark.createDataFrame(LINE_ROWS, RAW_SCHEMAS["fact_order_lines"])


def test_current_orders_newest_version_and_ties(spark):
    rows = {r.order_id: r for r in current_orders(_orders(spark)).collect()}
    assert set(rows) == {"SO1", "SO2", "SO3"}
    assert (rows["SO1"].on_time, rows["SO1"].in_full, rows["SO1"].otif) == (1, 1, 0)
    assert rows["SO1"].load_ts == T1
    assert rows["SO2"].order_placement_date == dt.date(2024, 1, 2)
    assert rows["SO3"].order_placement_date is None and rows["SO3"].on_time is None


def test_current_orders_ignore_arrival_order_and_partitioning(spark):
    base = sorted(current_orders(_orders(spark)).collect())
    shuffled = spark.createDataFrame(list(reversed(ORDER_ROWS)),
                                     RAW_SCHEMAS["fact_orders_aggregate"]).repartition(5)
    assert sorted(current_orders(shuffled).collect()) == base


def test_current_lines_flags(spark):
    rows = {(r.order_id, r.product_id): r for r in current_order_lines(_lines(spark)).collect()}
    late = rows[("SO1", 100)]
    assert late.actual_delivery_date == dt.date(2024, 1, 4)
    assert (late.on_time, late.in_full, late.otif) == (0, 1, 0)
    early = rows[("SO1", 200)]
    assert early.delivery_qty == 5 and (early.on_time, early.in_full, early.otif) == (1, 1, 1)
    over = rows[("SO2", 100)]
    assert (over.on_time, over.in_full, over.otif) == (1, 1, 1)
    assert ("SO2", None) not in rows


def test_rollup_needs_every_line(spark):
    orders = {r.order_id: r for r in rollup_orders(current_order_lines(_lines(spark))).collect()}
    assert (orders["SO1"].on_time, orders["SO1"].in_full, orders["SO1"].otif) == (0, 1, 0)
    assert orders["SO1"].line_count == 2
    assert (orders["SO2"].on_time, orders["SO2"].otif) == (1, 1)


def test_every_shuffle_of_the_feed_is_pre_aggregated(spark):
    plan = rollup_orders(current_order_lines(_lines(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "Window" not in plan
    assert "SortAggregate" not in plan
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3, plan
    for i in exchanges:
        assert "Aggregate" in lines[i + 1] and "partial_" in lines[i + 1], plan


def test_hot_key_and_copies_resolve_like_any_other_key(spark):
    # Invented feed: one line re-sent 5,000 times in 50 versions, plus copies of another line.
    hot = [("HOT", "Monday, January 1, 2024", 1, 7, 10, "Tuesday, January 2, 2024",
            "Tuesday, January 2, 2024", v % 11, T0.replace(minute=v % 50)) for v in range(5000)]
    copies = [("CPY", "Monday, January 1, 2024", 2, 8, 5, "Tuesday, January 2, 2024", None, None, T1)] * 3000
    df = spark.createDataFrame(hot + copies, RAW_SCHEMAS["fact_order_lines"]).repartition(16)
    rows = {r.order_id: r for r in current_order_lines(df).collect()}
    assert len(rows) == 2
    newest = [h for h in hot if h[8] == T0.replace(minute=49)]
    assert rows["HOT"].delivery_qty == max(h[7] for h in newest)
    assert rows["CPY"].delivery_qty is None and rows["CPY"].on_time == 0


def test_undelivered_lines_are_neither_on_time_nor_in_full(spark):
    rows = current_order_lines(_lines(spark).where(F.col("load_ts") == T0)).collect()
    assert [(r.on_time, r.in_full, r.otif) for r in rows] == [(0, 0, 0)]
