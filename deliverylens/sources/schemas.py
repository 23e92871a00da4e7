"""Declared schemas of the six raw source tables and of the clean tables.

Raw tables keep dates as the text the source systems export; cleaning turns
them into typed columns.  Header aliases cover spellings found in the source
exports and the data dictionary (``ontime_target%``, ``delivered_qty`` ...).
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(("date", STR), ("mmm_yy", STR), ("week_no", STR)),
    "dim_products": _schema(("product_name", STR), ("product_id", LONG), ("category", STR)),
    "dim_customers": _schema(("customer_id", LONG), ("customer_name", STR), ("city", STR)),
    "dim_targets_orders": _schema(
        ("customer_id", LONG), ("ontime_target_pct", INT), ("infull_target_pct", INT),
        ("otif_target_pct", INT)),
    "fact_order_lines": _schema(
        ("order_id", STR), ("order_placement_date", STR), ("customer_id", LONG),
        ("product_id", LONG), ("order_qty", INT), ("agreed_delivery_date", STR),
        ("actual_delivery_date", STR), ("delivery_qty", INT), ("load_ts", TS)),
    "fact_orders_aggregate": _schema(
        ("order_id", STR), ("customer_id", LONG), ("order_placement_date", STR),
        ("on_time", INT), ("in_full", INT), ("otif", INT), ("load_ts", TS)),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Alternative header spellings found in source exports, mapped to our names.
HEADER_ALIASES: dict[str, str] = {
    "ontime_target%": "ontime_target_pct",
    "infull_target%": "infull_target_pct",
    "otif_target%": "otif_target_pct",
    "ontime_target %": "ontime_target_pct",
    "infull_target %": "infull_target_pct",
    "otif_target %": "otif_target_pct",
    "delivered_qty": "delivery_qty",
}

# Byte order mark at the start of a file, as a real character or as the three
# characters it becomes when UTF-8 is mis-decoded as Latin-1.
BYTE_ORDER_MARKS = ("﻿", "ï»¿")

CLEAN_CALENDAR = _schema(("calendar_date", DATE), ("month", INT), ("week_no", STR))

CLEAN_TARGETS = RAW_SCHEMAS["dim_targets_orders"]

CLEAN_ORDER_LINES = _schema(
    ("order_id", STR), ("order_placement_day", STR), ("order_placement_date", DATE),
    ("customer_id", LONG), ("product_id", LONG), ("order_qty", INT),
    ("agreed_delivery_day", STR), ("agreed_delivery_date", DATE),
    ("actual_delivery_day", STR), ("actual_delivery_date", DATE),
    ("delivery_qty", INT), ("load_ts", TS))

CLEAN_ORDERS = _schema(
    ("order_id", STR), ("customer_id", LONG), ("order_placement_date", DATE),
    ("on_time", INT), ("in_full", INT), ("otif", INT), ("load_ts", TS))

CURRENT_ORDER_LINES = _schema(
    ("order_id", STR), ("product_id", LONG), ("customer_id", LONG),
    ("order_placement_date", DATE), ("agreed_delivery_date", DATE),
    ("actual_delivery_date", DATE), ("order_qty", INT), ("delivery_qty", INT),
    ("on_time", INT), ("in_full", INT), ("otif", INT), ("load_ts", TS))

# The week label column is declared VARCHAR(5) by the source model.
WEEK_LABEL_MAX_LENGTH = 5
