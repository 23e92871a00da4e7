"""Reading the corpus tables, and helpers that the corpus operators share.

Every operator starts from :func:`texts`, which keeps only the id and the text:
whatever else the table holds, even under the names of an operator's own
columns, cannot get in the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from deliverylens.sources.commits import remove_own
from deliverylens.sources.warehouse import shared_root

#: Lower-cases A-Z in UTF-8 bytes and leaves all others alone.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, stored as one Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Only the key and the text of every row; a null text counts as empty."""
    return docs.select(F.col(key), F.coalesce(F.col("text"), F.lit("")).alias("text"))


class Cache(dict):
    """Results of a costly pure function of a string, such as a word's tokens.

    Words repeat so often that most lookups compute nothing.  Memory is bounded:
    long strings are not kept, and when ``limit`` entries are reached only those
    used again since then survive.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 400_000, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict[Any, Any] = {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[dict[str, Any]]], schema: str
) -> DataFrame:
    """Apply ``step`` to every Arrow batch of ``df``; it yields any number of batches as columns by name."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def key_type(df: DataFrame, key: str = "doc_id") -> str:
    """The key's type, for the schema of a result that carries it."""
    return df.schema[key].dataType.simpleString()


def slices(batch: pa.RecordBatch, text: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts take about ``size`` bytes together, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


#: Spark's setting that frees a query's shuffle files as soon as its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the cluster's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a read of the table, not its whole
    history, and a result that is used twice is computed once.  The shuffle files
    behind it are not needed again and are freed at once.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that this run has :func:`written` and that nothing reads any more."""
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        remove_own(table.sparkSession, folder)
