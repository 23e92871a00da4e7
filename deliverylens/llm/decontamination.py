"""Finding benchmark passages in training documents by winnowing.

Of every nine consecutive 5-word hashes the lowest is kept as a fingerprint.
Thirteen words in a row hold nine such hashes, so any 13-word passage that a
document shares with a benchmark item shares a fingerprint too.  Fingerprints
of the documents are looked up in a bitmap of the benchmark's (8 MB, however
large the benchmark is); around each hit the document's 13-word windows are
joined with the benchmark's, which settles every case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import key_type, map_batches, read_table, texts
from deliverylens.llm.fingerprints import FACTORS, Bitmap, WordReader, grams, slots, winnowed

#: Words are letters, digits and everything beyond ASCII.
WORDS = WordReader(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
GRAM = 5


def fingerprints(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the selected grams."""
    hashes = grams(codes, GRAM)
    at = winnowed(hashes, window - GRAM + 1)
    return at, hashes[at]


def digests(codes: np.ndarray, size: int) -> list[np.ndarray]:
    """Two 64-bit halves of a digest of every ``size`` consecutive words."""
    return [grams(codes, size, factor).view(np.int64) for factor in FACTORS]


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item with its digest and the bitmap slots by which it is found."""

    def step(batch: pa.RecordBatch):
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            codes = WORDS(text)
            size = min(window, len(codes))
            if not size:
                continue
            a, b = digests(codes, size)
            found = slots(fingerprints(codes, window)[1] if size == window else grams(codes, size))
            yield {"item": [item] * len(a), "size": [size] * len(a), "a": a, "b": b,
                   "slots": [found.tolist()] + [[]] * (len(a) - 1)}

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return map_batches(rows.where("text is not null"), step,
                       "item string, size int, a long, b long, slots array<long>")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Find benchmark items in documents: doc_id, n_words, n_hit, spans, items.

    Words are compared in lower case (A-Z).  An item's windows are its runs of
    ``window`` words; a shorter item is one window.  ``spans`` holds the word
    ranges [start, stop) where a window occurs, ``n_hit`` the number of words
    they cover, ``items`` the ids, as sorted strings, of the items they come from.

    Returns one row per input row, null and repeated doc_ids included.  Null or
    wordless texts have no words and no hits.  Items without words never occur;
    an item without an id hits words but is not listed; repeated items are
    listed once.
    """
    spark = docs.sparkSession
    windows = item_windows(items, window)
    short = [r[0] for r in windows.where(F.col("size") < window).select("size").distinct().collect()]
    known = spark.sparkContext.broadcast(Bitmap.of(windows.select(F.explode("slots").alias("slot"))))

    def seen(hashes: np.ndarray) -> np.ndarray:
        return known.value.holds(slots(hashes))

    def candidates(codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        out = []
        at, hashes = fingerprints(codes, window)
        starts = [at[seen(hashes)]]
        if len(starts[0]):  # windows that hold the fingerprint
            near = np.unique(starts[0][:, None] - np.arange(window - GRAM + 1))
            starts = [near[(near >= 0) & (near <= len(codes) - window)]]
        for size, where in [(window, starts[0]), *((s, np.flatnonzero(seen(grams(codes, s)))) for s in short)]:
            if len(where):
                a, b = digests(codes, size)
                out += zip(where.tolist(), [size] * len(where), a[where].tolist(), b[where].tolist())
        return out

    def step(batch: pa.RecordBatch):
        n, found = [], []
        for text in batch.column("text"):
            codes = WORDS(text.as_py())
            n.append(len(codes))
            found.append([dict(zip(("start", "size", "a", "b"), c)) for c in candidates(codes)])
        yield {"doc_id": batch.column("doc_id"), "n_words": n, "found": found}

    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))
    marked = map_batches(rows, step, f"doc_id {key_type(rows)}, n_words long, "
                         "found array<struct<start:int,size:int,a:long,b:long>>")
    marked = marked.withColumn("row", F.monotonically_increasing_id())
    marked = marked.select("row", "doc_id", "n_words", F.explode_outer("found").alias("w"))
    # documents without candidates join nothing; the row number spreads them over the tasks
    marked = marked.select("row", "doc_id", "n_words", F.col("w.start").alias("start"),
                           F.coalesce("w.size", F.lit(0)).alias("size"),
                           F.coalesce("w.a", "row").alias("a"), F.coalesce("w.b", "row").alias("b"))
    sources = windows.groupBy("a", "b", "size").agg(F.collect_set("item").alias("items"))
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("stop")))
    matched = (marked.join(sources, ["a", "b", "size"], "left")
               .groupBy("row", "doc_id", "n_words")
               .agg(F.array_sort(F.collect_list(span)).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["stop"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["end"], x["start"]))).alias("n")),
        lambda s: s["n"])
    return matched.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")


def contaminated() -> F.Column:
    """Whether at least a twentieth of a document's words are from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` comes from the ``benchmark``, and from which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
