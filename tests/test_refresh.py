"""Lasting tables: one run or many, whatever lands late or again, give the tables of the whole feed."""

import os
import shutil

import duckdb
import pytest
from compare import duckdb_rows, multiset_diff, spark_rows
from pyspark.sql import functions as F

from deliverylens.operators import merging
from deliverylens.operators.current import current_order_lines, current_orders
from deliverylens.operators.merging import ORDER_LINES, ORDERS
from deliverylens.operators.quality import order_line_failures, order_rollup_failures, with_reason
from deliverylens.plans.orders import service_levels
from deliverylens.plans.refresh import daily_warehouse_refresh, refreshed
from deliverylens.plans.refresh_sql import DAILY_WAREHOUSE_REFRESH
from deliverylens.sources.commits import last_commit
from deliverylens.sources.tables import read_raw

FEEDS = {ORDER_LINES: (current_order_lines, order_line_failures), ORDERS: (current_orders, order_rollup_failures)}


def rows(df):
    """Number and checksum of the rows, in any order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def check(spark, root):
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        path = f"{root}/{feed.table}.parquet"
        database.execute(f"CREATE VIEW {feed.table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    extra, missing = multiset_diff(
        spark_rows(daily_warehouse_refresh(spark, root)), duckdb_rows(database, DAILY_WAREHOUSE_REFRESH)[1])
    assert not extra and not missing
    for feed, (current, failures) in FEEDS.items():
        raw, tables = read_raw(spark, root, feed.table), refreshed(spark, root, feed)
        assert rows(tables.current()) == rows(current(raw))
        assert rows(tables.quarantine()) == rows(with_reason(raw, failures(raw)).where("reason is not null"))
    assert rows(tables.levels()) == rows(service_levels(current_orders(raw), "order_placement_date"))


@pytest.fixture
def landing(spark, data_dir, scratch):
    """Function that lands a share of the odd tables as new part files of a folder."""
    source = os.path.join(data_dir, "odd")

    def land(root, condition):
        for feed in FEEDS:
            read_raw(spark, source, feed.table).where(condition).coalesce(2).write.mode("append").parquet(f"{root}/{feed.table}.parquet")
    return land


def test_many_runs_give_the_tables_of_one(spark, scratch, landing, monkeypatch):
    root = f"{scratch}/many-runs"
    middle = F.col("load_ts").between("2023-09-01", "2024-06-01 12:00:00")  # ends within a day
    landing(root, F.col("load_ts") < "2023-09-01")
    check(spark, root)
    landing(root, F.col("load_ts") > "2024-06-01 12:00:00")  # arrives before older rows
    check(spark, root)
    landing(root, middle)

    # a run that stops before its commit leaves the tables as they were, and the next one resumes
    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(merging, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            daily_warehouse_refresh(spark, root)
    check(spark, root)

    folders = [refreshed(spark, root, feed).folder for feed in FEEDS]
    before = [last_commit(spark, folder) for folder in folders]
    check(spark, root)  # nothing new has landed
    assert [last_commit(spark, folder) for folder in folders] == before

    landing(root, middle)  # the same rows once more
    check(spark, root)


def test_a_replaced_file_is_taken_in_from_the_start(spark, data_dir, scratch):
    root = f"{scratch}/replaced-feed"
    os.makedirs(root)
    for size in ("odd", "sf0.001"):
        for feed in FEEDS:
            name = f"{feed.table}.parquet"
            shutil.copyfile(os.path.join(data_dir, size, name), f"{root}/{name}")  # not its mode, which may be read-only
        check(spark, root)


def test_only_quarters_with_changes_are_written_again(spark, scratch, landing):
    root = f"{scratch}/quarters"
    landing(root, F.col("load_ts") < "2024-07-01")
    before = refreshed(spark, root, ORDERS).record["current"]
    landing(root, (F.col("load_ts") > "2024-07-01") & (F.col("load_ts") < "2024-07-03"))
    after = refreshed(spark, root, ORDERS).record["current"]
    kept = {quarter for quarter in before if before[quarter] == after[quarter]}
    assert "2023-Q1" in kept and "2024-Q3" in after and len(kept) >= 3


def test_more_rows_are_taken_in_by_more_tasks(spark, scratch, monkeypatch):
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before, seen = [spark.conf.get(name) for name in names], []
    monkeypatch.setattr(merging.FeedTables, "_take", lambda *_: seen.append([spark.conf.get(name) for name in names]))
    for parts in (1, 30):
        merging.FeedTables(spark, f"{scratch}/tasks", ORDERS).take(spark.range(0, 60, 1, parts), {})
    assert [int(shuffles) for shuffles, *_ in seen] == [int(before[0]), 60]
    assert all(sizes == [f"{16 * 2**20}b"] * 2 for _, *sizes in seen)
    assert [spark.conf.get(name) for name in names] == before


def test_landed_rows_are_merged_before_they_move_and_move_once(spark, data_dir):
    lines = ORDER_LINES.typed(read_raw(spark, os.path.join(data_dir, "odd"), ORDER_LINES.table))
    plan = merging.landed_versions(lines, ORDER_LINES.keys)._jdf.queryExecution().executedPlan().toString().splitlines()
    moves = [i for i, line in enumerate(plan) if "Exchange" in line]
    assert len(moves) == 1 and any("partial_" in line for line in plan[moves[0] + 1:]), "\n".join(plan)


def test_rows_are_taken_in_by_compiled_code(spark, scratch, monkeypatch):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)
    monkeypatch.setattr(merging.FeedTables, "_take", lambda *_: seen.append(int(spark.conf.get(name))))
    merging.FeedTables(spark, f"{scratch}/compiled", ORDERS).take(spark.range(1), {})
    assert seen == [8000] and spark.conf.get(name) == before
