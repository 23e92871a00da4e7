"""Writing tables that readers can always read.

Tables are stored as Parquet in the shared storage the cluster names in
``spark.checkpoint.dir``.  A
replacement is written to a new version folder first; only when every table
of a run has been written are the catalog entries switched to the new
folders.  A failed run therefore leaves the previous tables readable, and a
rerun gives identical contents.  Old version folders are left in place for
the operator's retention policy; this module never deletes data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors must share.

    Where it is unset, a session on one machine gets a new temporary folder; a
    cluster has no folder that would do, so that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="deliverylens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str, base: str | None = None) -> str:
    """A fresh, uniquely named folder under ``base`` (default: the shared root)."""
    base = (base or shared_root(spark)).rstrip("/")
    return f"{base}/{purpose}/run-{uuid.uuid4().hex}"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                   location: str) -> dict[str, str]:
    """Write ``tables`` into ``database``, switching them in only after all writes succeed.

    Each DataFrame is written to ``<location>/<table>/v-<run id>``; then every
    table is (re)created to point at its new folder.  Returns the folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    run = uuid.uuid4().hex
    folders = {}
    for name, df in tables.items():
        folder = f"{location.rstrip('/')}/{name}/v-{run}"
        df.write.mode("errorifexists").parquet(folder)
        folders[name] = folder
    for name, folder in folders.items():
        qualified = f"{quoted(database)}.{quoted(name)}"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
    return folders


def store(name: str, df: DataFrame, database: str = "delivery") -> DataFrame:
    """Write ``df`` as the table ``name``, switch it in once it is complete, and return the stored table."""
    spark = df.sparkSession
    replace_tables(spark, database, {name: df}, f"{shared_root(spark)}/tables")
    return spark.table(f"{quoted(database)}.{quoted(name)}")


#: Bytes, as stored or shuffled, that one task works on: in memory they take many times as much.
TASK_BYTES = 16 * 2**20

#: Bytes of code, above which the JVM does not compile a method.  Generated code that is longer,
#: such as that of a validation with many checks, runs several times slower than the same plan without it.
COMPILED_BYTES = 8000


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Let what is run on ``rows`` meanwhile take more tasks for more rows, not larger ones.

    Aggregates and sorts then stay in memory.  With tasks that grow with the table
    they spill, and all rows go to disk again at every step.  Only code that the JVM
    compiles is generated.
    """
    conf = rows.sparkSession.conf
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    shuffles, code = "spark.sql.shuffle.partitions", "spark.sql.codegen.hugeMethodLimit"
    before = {name: conf.get(name) for name in (*sizes, shuffles, code)}
    try:
        for name in sizes:
            conf.set(name, f"{TASK_BYTES}b")
        conf.set(code, min(int(before[code]), COMPILED_BYTES))
        conf.set(shuffles, max(int(before[shuffles]), 2 * rows.rdd.getNumPartitions()))
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's shared checkpoint folder.

    Used before iterative work so that a lost executor costs a re-read of the
    checkpoint, not a replay of every join that built ``df``.  The folder is
    the session's ``spark.checkpoint.dir``; when none is configured the
    DataFrame is returned unchanged and Spark recomputes lost partitions
    from lineage.  The input is persisted while the checkpoint is written, as
    writing a reliable checkpoint otherwise computes its input a second time.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        context.setCheckpointDir(configured)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()
