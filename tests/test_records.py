"""Filling gaps of order lines from the rest of their order, on made-up rows."""

from types import SimpleNamespace

from deliverylens.plans import records


def test_gaps_take_the_commonest_value_then_the_feed(spark, monkeypatch):
    lines = spark.createDataFrame([
        ("a", 1, None, "2024-01-02"), ("a", 2, 7, None), ("a", 3, 5, "2024-01-03"), ("a", 4, 9, "2024-01-03"),
        ("a", 5, 9, "2024-01-02"), ("a", 6, 7, "2024-01-02"),  # 7 and 9 are equally frequent: the smaller
        ("b", 1, None, None), ("c", 1, None, None), ("d", 1, 3, "2024-02-01"), ("A", 1, None, "2024-01-02"),
    ], "order_id string, product_id long, customer_id long, day string").selectExpr(
        "order_id", "product_id", "customer_id", "cast(day as date) order_placement_date")
    feed = spark.createDataFrame([("a", 1, "2020-01-01"), ("b", 8, None), ("d", 4, "2020-01-01")],
                                 "order_id string, customer_id long, day string").selectExpr(
        "order_id", "customer_id", "cast(day as date) order_placement_date")
    monkeypatch.setattr(records, "Star", lambda *_: SimpleNamespace(current_lines=lines, current_orders=feed))
    monkeypatch.setattr(records, "store", lambda _, df: df)
    found = {(r[0], r[1]): (r[2], r[3] and str(r[3]), r[4], r[5]) for r in records.repair_order_lines(spark, "").collect()}
    assert len(found) == lines.count()
    assert found["a", 1] == (7, "2024-01-02", "lines", "own")
    assert found["a", 2] == (7, "2024-01-02", "own", "lines")
    assert found["a", 3] == (5, "2024-01-03", "own", "own")
    assert found["b", 1] == (8, None, "feed", None)
    assert found["c", 1] == (None, None, None, None)
    assert found["d", 1] == (3, "2024-02-01", "own", "own")
    assert found["A", 1] == (None, "2024-01-02", None, "own")
