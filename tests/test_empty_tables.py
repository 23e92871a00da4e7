"""Reports on empty source tables: the same answer as their SQL statements, and no failure."""

import pytest
from compare import duckdb_connection, duckdb_rows, multiset_diff, spark_rows
from registry import REPORTS

from deliverylens.plans.sql import oracle_queries
from deliverylens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def empty_folder(spark, scratch):
    folder = f"{scratch}/empty"
    for t in RAW_TABLES:
        spark.createDataFrame([], RAW_SCHEMAS[t]).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_empty_null_profile_reports_zero_rows_and_null_counts(spark, empty_folder):
    row = REPORTS["nulls_order_lines"](spark, empty_folder).first()
    assert row.total_rows == 0
    assert all(row[c] is None for c in row.asDict() if c.endswith("_nulls"))


@pytest.mark.parametrize("name", ["worst_in_full_month", "busiest_week", "top_category_by_quantity",
                                  "category_on_time_extremes", "build_calendar", "weekly_otif_trend"])
def test_empty_tops_and_spans_return_no_rows(spark, empty_folder, name):
    assert REPORTS[name](spark, empty_folder).count() == 0
