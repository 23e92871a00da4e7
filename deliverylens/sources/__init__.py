"""Sources and sinks: raw tables, CSV exports, the clean-table warehouse."""

from deliverylens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from deliverylens.sources.tables import (
    RawTables,
    SchemaMismatch,
    read_raw,
    repair_headers,
    scan_table,
    table_path,
)

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "SchemaMismatch", "read_raw", "repair_headers",
           "scan_table", "table_path"]
