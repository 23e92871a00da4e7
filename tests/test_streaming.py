"""Streams end in the batch tables, whatever the batching, arrival order or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from compare import multiset_diff, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from deliverylens.operators.cleaning import clean_order_lines
from deliverylens.operators.current import current_order_lines, current_orders
from deliverylens.operators.merging import ORDER_LINES, ORDERS, FeedTables
from deliverylens.plans.orders import service_levels
from deliverylens.sources.commits import last_commit
from deliverylens.sources.tables import read_raw
from deliverylens.streaming import jobs as streams


def _land_in_slices(spark, source, table, target, slices):
    """Write the feed as ``slices`` files in landing order (by load_ts)."""
    df = read_raw(spark, source, table)
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy("load_ts")))
    paths = []
    for i in range(1, slices + 1):
        path = f"{target}/landing/{table}-{i:03d}"
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths, landing):
    """Move prepared slices into the watched folder one file at a time."""
    for p in paths:
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        os.link(os.path.join(p, files[0]), os.path.join(landing, os.path.basename(p) + ".parquet"))


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    extra, missing = multiset_diff(spark_rows(a), spark_rows(b))
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def _run_in_two_sessions_of_work(spark, scratch, source, table, start_job, read_result, name):
    base = f"{scratch}/{name}"
    slices = _land_in_slices(spark, source, table, base, 6)
    landing = f"{base}/watched"
    os.makedirs(landing)
    output = f"{base}/out"
    _land(spark, slices[:3], landing)
    start_job(streams.feed_stream(spark, landing, table, max_files_per_trigger=1), output)
    _land(spark, slices[3:], landing)
    start_job(streams.feed_stream(spark, landing, table, max_files_per_trigger=2), output)
    return read_result(output)


def test_upsert_orders_restart(spark, scratch, source):
    got = _run_in_two_sessions_of_work(
        spark, scratch, source, "fact_orders_aggregate",
        lambda s, out: streams.keep_tables(s, ORDERS, out), lambda out: FeedTables(spark, out, ORDERS).current(),
        "orders")
    _same(got, current_orders(read_raw(spark, source, "fact_orders_aggregate")))


def test_upsert_lines_restart(spark, scratch, source):
    got = _run_in_two_sessions_of_work(
        spark, scratch, source, "fact_order_lines",
        lambda s, out: streams.keep_tables(s, ORDER_LINES, out), lambda out: FeedTables(spark, out, ORDER_LINES).current(),
        "lines")
    _same(got, current_order_lines(read_raw(spark, source, "fact_order_lines")))


def test_daily_levels_restart(spark, scratch, source):
    got = _run_in_two_sessions_of_work(
        spark, scratch, source, "fact_orders_aggregate",
        lambda s, out: streams.keep_tables(s, ORDERS, out), lambda out: FeedTables(spark, out, ORDERS).levels(),
        "daily")
    expected = service_levels(current_orders(read_raw(spark, source, "fact_orders_aggregate")),
                              "order_placement_date")
    _same(got, expected)


def test_ingest_restart_writes_each_row_once(spark, scratch, source):
    got = _run_in_two_sessions_of_work(
        spark, scratch, source, "fact_order_lines",
        lambda s, out: streams.ingest_order_lines(s, out),
        lambda out: spark.read.parquet(f"{out}/lines"),
        "ingest")
    _same(got, clean_order_lines(read_raw(spark, source, "fact_order_lines")))


def test_alerts_restart(spark, scratch, source):
    got = _run_in_two_sessions_of_work(
        spark, scratch, source, "fact_order_lines",
        lambda s, out: streams.alert_stream(s, out),
        lambda out: streams.alerts_table(spark, out),
        "alerts")
    expected = streams.alerting_rows(read_raw(spark, source, "fact_order_lines")).groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("days_late").alias("max_days_late"),
        F.min("load_ts").alias("first_alert_ts"))
    _same(got, expected)
    assert got.count() == got.select("order_id").distinct().count()


def test_replayed_and_repeated_batches_leave_no_trace(spark, scratch, source):
    output, landing = f"{scratch}/repeats", f"{scratch}/repeats-landing"
    rows = spark.read.parquet(f"{source}/fact_orders_aggregate.parquet").coalesce(1)
    stored = []
    for _ in range(3):  # the same rows arrive again and again
        rows.write.mode("append").parquet(landing)
        streams.keep_tables(streams.feed_stream(spark, landing, "fact_orders_aggregate"), ORDERS, output)
        tables = FeedTables(spark, output, ORDERS)
        stored.append((tables.record["current"], sorted(spark_rows(tables.levels()), key=str), tables.stored().count()))
    assert stored[0] == stored[1] == stored[2]

    number, taken = tables.number, tables.record["taken"]
    restarted = f"{scratch}/repeats-restarted"  # a new checkpoint runs the first micro-batch once more
    os.rename(f"{output}/_checkpoints", restarted)
    streams.keep_tables(streams.feed_stream(spark, landing, "fact_orders_aggregate"), ORDERS, output)
    again = FeedTables(spark, output, ORDERS)
    assert (again.number, again.record["taken"]) == (number, taken)


def test_alerts_are_folded_together(spark, scratch, source, monkeypatch):
    monkeypatch.setattr(streams, "UNFOLDED_PARTS", 2)
    base = f"{scratch}/folded"
    os.makedirs(f"{base}/watched")
    _land(spark, _land_in_slices(spark, source, "fact_order_lines", base, 6), f"{base}/watched")
    streams.alert_stream(streams.feed_stream(spark, f"{base}/watched", "fact_order_lines", max_files_per_trigger=1), f"{base}/out")
    assert len(last_commit(spark, f"{base}/out")[1]["parts"]) <= 2
    late = streams.alerting_rows(read_raw(spark, source, "fact_order_lines"))
    _same(streams.alerts_table(spark, f"{base}/out"), streams.merged_alerts(late.withColumn("first_alert_ts", F.col("load_ts"))))


def test_streams_read_folders_and_resume(spark, data_dir, scratch):
    """A table stored as part files gives the same rows as one file, and a second call adds none."""
    source, folder = os.path.join(data_dir, "sf0.001"), f"{scratch}/parts"
    for table in ("fact_order_lines", "fact_orders_aggregate"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    for stream in (streams.stream_ingest_order_lines, streams.stream_upsert_order_lines, streams.stream_upsert_orders,
                   streams.stream_daily_service_levels, streams.stream_late_line_alerts):
        expected = sorted(map(str, stream(spark, source).collect()))
        assert expected, stream.__name__
        for _ in range(2):
            assert sorted(map(str, stream(spark, folder).collect())) == expected, stream.__name__


def test_streams_read_a_replaced_file(spark, data_dir, scratch):
    """New rows of a table stored as one file arrive by replacing the file."""
    source, folder = os.path.join(data_dir, "sf0.001"), f"{scratch}/replaced"
    os.makedirs(folder)
    for given in (None, f"{scratch}/replaced-output"):
        for share in (0.5, 1.0):
            for table in ("fact_order_lines", "fact_orders_aggregate"):
                rows = pq.read_table(f"{source}/{table}.parquet")
                pq.write_table(rows.slice(0, int(len(rows) * share)), f"{folder}/{table}.parquet")
            for i, stream in enumerate((streams.stream_ingest_order_lines, streams.stream_upsert_order_lines,
                                        streams.stream_upsert_orders, streams.stream_daily_service_levels,
                                        streams.stream_late_line_alerts)):
                found = sorted(map(str, stream(spark, folder, given and f"{given}/{i}").collect()))
                if share == 1.0:
                    assert found == sorted(map(str, stream(spark, source).collect())), stream.__name__
