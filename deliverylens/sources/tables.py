"""Reading the raw source tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reading checks the stored schema against the declared one before any data is
touched (only Parquet footers are read): a missing declared column or a
column of another type stops the job.  The returned DataFrame selects the
declared columns in declared order, so Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deliverylens.sources.schemas import BYTE_ORDER_MARKS, HEADER_ALIASES, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def repair_header(name: str) -> str:
    """Drop a byte order mark (real or mis-decoded) and map alias spellings."""
    for mark in BYTE_ORDER_MARKS:
        if name.startswith(mark):
            name = name[len(mark):]
    return HEADER_ALIASES.get(name.strip(), name)


def repair_headers(df: DataFrame) -> DataFrame:
    """Rename columns that carry a byte order mark or an alias spelling."""
    renames = {c: repair_header(c) for c in df.columns if repair_header(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename header variants and check ``df`` against the declared schema."""
    declared: T.StructType = RAW_SCHEMAS[name]
    df = repair_headers(df)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema checked."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return conform(spark.read.parquet(table_path(root, name)), name)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and declared columns of one source table (an inspection scan)."""
    return read_raw(spark, root, name)


class RawTables:
    """The six raw tables of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    @property
    def dim_date(self) -> DataFrame:
        return self["dim_date"]

    @property
    def dim_products(self) -> DataFrame:
        return self["dim_products"]

    @property
    def dim_customers(self) -> DataFrame:
        return self["dim_customers"]

    @property
    def dim_targets_orders(self) -> DataFrame:
        return self["dim_targets_orders"]

    @property
    def fact_order_lines(self) -> DataFrame:
        return self["fact_order_lines"]

    @property
    def fact_orders_aggregate(self) -> DataFrame:
        return self["fact_orders_aggregate"]
