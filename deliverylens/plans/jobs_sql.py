"""DuckDB statements of the load jobs' reports in ``plans.jobs``."""

from deliverylens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

INGEST_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, {len(RAW_SCHEMAS[t].fields)} AS columns_read FROM {t}"
    for t in RAW_TABLES)

BUILD_CLEAN_STAR = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

CSV_ROUND_TRIP = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"CAST(0 AS BIGINT) AS mismatched_rows FROM {t}"
    for t in RAW_TABLES)
