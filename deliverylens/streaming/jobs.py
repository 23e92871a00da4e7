"""Continuous versions of the load, upsert and service-level jobs.

The feeds land as Parquet files; each job reads them with Structured
Streaming, keeps its progress in a checkpoint folder, and can be stopped and
restarted at any time.  Results after the whole feed equal the batch jobs'.

Sinks and delivery guarantees:

* appends (``stream_ingest_order_lines``) use Spark's Parquet file sink, which
  commits every micro-batch exactly once through its metadata log;
* current lines, current orders and daily service levels are the lasting tables
  of ``operators.merging``: every micro-batch is merged into them and switched in
  by one commit that carries its number, so no row is lost or written twice;
* alerts are appended as parts named by a commit and folded together regularly.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.dates import parse_long_date
from deliverylens.operators.cleaning import clean_order_lines
from deliverylens.operators.merging import ORDER_LINES, ORDERS, Feed, FeedTables
from deliverylens.operators.quality import order_line_failures, with_reason
from deliverylens.sources.commits import commit, last_commit
from deliverylens.sources.schemas import CLEAN_ORDER_LINES, RAW_SCHEMAS
from deliverylens.sources.tables import table_path
from deliverylens.sources.warehouse import shared_root

# ---------------------------------------------------------------- sources


def feed_stream(spark: SparkSession, path: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a raw feed with its declared schema.

    ``path`` is the landing folder; ``file_glob`` narrows it to the feed's
    files when several feeds share a folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_status(spark: SparkSession, root: str, table: str):
    """The file system's entry for ``<root>/<table>.parquet``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream ``<root>/<table>.parquet``, whether that is one file or a folder of part files."""
    if table_status(spark, root, table).isDirectory():
        return feed_stream(spark, table_path(root, table), table)
    return feed_stream(spark, root, table, f"{table}.parquet")


def prepare_output(spark: SparkSession, path: str, schema) -> None:
    """Create ``path`` as an empty dataset of ``schema`` so readers never miss it.

    A stream that finds no input runs no micro-batch and writes nothing;
    the empty dataset keeps its table readable.  Readers of a file-sink
    folder follow the sink's log and ignore this file once batches exist.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest


def ingest_order_lines(stream: DataFrame, output: str, available_now: bool = True) -> None:
    """Append cleaned lines to ``output/lines`` and failing rows to ``output/quarantine``.

    Quarantined rows still appear in the line table: validation flags them,
    it does not drop them.
    """
    lines = clean_order_lines(stream)
    failing = with_reason(stream, order_line_failures(stream)).where(F.col("reason").isNotNull())
    queries = []
    for name, df in (("lines", lines), ("quarantine", failing)):
        prepare_output(stream.sparkSession, f"{output}/{name}", df.schema)
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{output}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(f"{output}/{name}"))
    for q in queries:
        _run(q)


# ---------------------------------------------------------------- lasting tables


def keep_tables(stream: DataFrame, feed: Feed, output: str, available_now: bool = True) -> None:
    """Merge every micro-batch of a raw feed into its lasting tables in ``output``.

    The stored rows are the only state, so it does not grow when rows are sent
    again.  The commit of a micro-batch carries its number: one that is replayed
    after a failure finds itself committed and changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        tables = FeedTables(batch.sparkSession, output, feed)
        while tables.record.get("taken", {}).get("batch", -1) < batch_id:
            tables.take(batch, {"batch": batch_id})

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output}/_checkpoints/merge")
    writer = writer.trigger(availableNow=True) if available_now else writer
    _run(writer.start())


# ---------------------------------------------------------------- late line alerts

ALERTS = "order_id string, customer_id long, max_days_late int, first_alert_ts timestamp"
#: Parts that the alert table may consist of before they are folded into one.
UNFOLDED_PARTS = 8


def alerting_rows(stream: DataFrame) -> DataFrame:
    """Landed line rows (any version) delivered after their agreed date."""
    agreed = parse_long_date("agreed_delivery_date")
    actual = parse_long_date("actual_delivery_date")
    return stream.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", F.datediff(actual, agreed).alias("days_late"), "load_ts",
    ).where(F.col("days_late") > 0)


def alert_stream(stream: DataFrame, output: str, available_now: bool = True) -> None:
    """One alert row per late order, kept up to date as later rows land."""
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number, record = last_commit(spark, output)
        if record.get("batch", -1) >= batch_id:
            return  # replayed after a failure
        parts, alerts = record.get("parts", []), merged_alerts(alerting_rows(batch).withColumn("first_alert_ts", F.col("load_ts")))
        if len(parts) >= UNFOLDED_PARTS:
            alerts, parts = merged_alerts(alerts.unionByName(alerts_table(spark, output)), "max_days_late"), []
        part = f"alerts/{uuid.uuid4().hex}"
        alerts.write.parquet(f"{output}/{part}")
        if not commit(spark, output, number + 1, {"batch": batch_id, "parts": [*parts, part]}):
            raise RuntimeError(f"another stream writes to {output}")

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{output}/_checkpoints/alerts")
    writer = writer.trigger(availableNow=True) if available_now else writer
    _run(writer.start())


def merged_alerts(rows: DataFrame, days_late: str = "days_late") -> DataFrame:
    """One alert per order: the longest delay and the first landing of a late line."""
    return rows.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max(days_late).alias("max_days_late"),
        F.min("first_alert_ts").alias("first_alert_ts"))


def alerts_table(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that the stream has committed."""
    parts = [f"{output}/{part}" for part in last_commit(spark, output)[1].get("parts", [])]
    rows = spark.read.schema(ALERTS).parquet(*parts) if parts else spark.createDataFrame([], ALERTS)
    return merged_alerts(rows, "max_days_late")


# ---------------------------------------------------------------- reports over a source folder


def _output(spark: SparkSession, name: str, root: str, table: str, output: str | None) -> str:
    """The stream's own folder, the same on every call, so that a restart resumes where the last run stopped.

    A stream never reads a path twice.  A table stored as one file grows by
    being replaced, so each state of the file has a folder of its own, within
    ``output`` if that is given.
    """
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    folder = output or f"{shared_root(spark)}/streams/{name}/{source}"
    status = table_status(spark, root, table)
    return folder if status.isDirectory() else f"{folder}/{status.getModificationTime()}-{status.getLen()}"


def stream_ingest_order_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream the line extracts into a clean line table plus a quarantine table."""
    output = _output(spark, "order_lines", root, "fact_order_lines", output)
    ingest_order_lines(table_stream(spark, root, "fact_order_lines"), output)
    return spark.read.schema(CLEAN_ORDER_LINES).parquet(f"{output}/lines")


def stream_upsert_order_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream the line extracts into the current-lines table."""
    output = _output(spark, "current_lines", root, "fact_order_lines", output)
    keep_tables(table_stream(spark, root, "fact_order_lines"), ORDER_LINES, output)
    return FeedTables(spark, output, ORDER_LINES).current()


def stream_upsert_orders(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream the order roll-up feed into the current-orders table."""
    output = _output(spark, "current_orders", root, "fact_orders_aggregate", output)
    keep_tables(table_stream(spark, root, "fact_orders_aggregate"), ORDERS, output)
    return FeedTables(spark, output, ORDERS).current()


def stream_daily_service_levels(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream order outcomes into daily OT / IF / OTIF levels, correcting re-sent orders."""
    output = _output(spark, "daily_levels", root, "fact_orders_aggregate", output)
    keep_tables(table_stream(spark, root, "fact_orders_aggregate"), ORDERS, output)
    return FeedTables(spark, output, ORDERS).levels()


def stream_late_line_alerts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream the line extracts and keep one alert per order delivered late."""
    output = _output(spark, "late_alerts", root, "fact_order_lines", output)
    alert_stream(table_stream(spark, root, "fact_order_lines"), output)
    return alerts_table(spark, output)
