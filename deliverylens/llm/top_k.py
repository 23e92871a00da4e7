"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors is indexed by dimension and quantised value: a segment
lists the vectors whose component falls on one level.  For a query the segments
are taken score at a time, largest impact first.  After each round a bound on
what the remaining segments could add tells which vectors can still be among
the best; the search stops once few are left, and those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.llm.corpus import map_batches, read_table, written

#: Components are multiples of 1/1024; a level of the index holds 16 neighbouring ones, or more where
#: a block's components would need over 4,096 levels.
SCALE, LEVEL, LEVELS = 1024, 16, 4096
BLOCK = 8192


class ImpactIndex:
    """Segments of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        spread = int((vectors.max(axis=0) - vectors.min(axis=0)).max())
        self.width = max(LEVEL, spread // LEVELS + 1)
        level = vectors // self.width
        self.low = level.min(axis=0)
        self.levels = int((level.max(axis=0) - self.low).max()) + 1
        segment = (level - self.low) + np.arange(vectors.shape[1]) * self.levels
        flat = segment.ravel()
        order = np.argsort(flat, kind="stable")
        self.member = (order // vectors.shape[1]).astype(np.int32)
        self.edges = np.searchsorted(flat[order], np.arange(vectors.shape[1] * self.levels + 1))

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of vectors that certainly include the ``k`` best and all that tie with them."""
        n, dims = self.vectors.shape
        if n <= 4 * k:
            return np.arange(n)
        value = (self.low[:, None] + np.arange(self.levels)) * self.width
        least = np.minimum(query[:, None] * value, query[:, None] * (value + self.width - 1))
        slack = int(np.abs(query).sum()) * (self.width - 1)  # lost to quantisation, over all dimensions
        sizes = np.diff(self.edges).reshape(dims, -1)
        impact = least - np.where(sizes > 0, least, np.iinfo(np.int64).max).min(axis=1)[:, None]
        used = np.flatnonzero(sizes.ravel() > 0)
        used = used[np.argsort(-impact.ravel()[used], kind="stable")]
        postings = np.cumsum(sizes.ravel()[used])
        score = np.zeros(n)
        start = 0
        for part in (0.35, 0.5, 0.65, 0.8, 1.0):
            stop = int(np.searchsorted(postings, part * postings[-1])) + 1
            taken = used[start:stop]
            count = sizes.ravel()[taken]
            at = np.repeat(self.edges[taken] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            score += np.bincount(self.member[at], np.repeat(impact.ravel()[taken], count), n)
            start = stop
            rest = used[stop:]
            # a vector has one component in each dimension, so each adds its largest remaining impact at most
            ahead = np.zeros(dims)
            np.maximum.at(ahead, rest // self.levels, impact.ravel()[rest])
            possible = score + ahead.sum() + slack >= np.partition(score, n - k)[n - k]
            if possible.sum() <= max(4 * k, n // 50):
                break
        return np.flatnonzero(possible)


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of integer vectors: ids, dims, components. Vectors with missing or non-finite parts are left out."""

    def step(batch: pa.RecordBatch):
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            rows = part.column("embedding").to_pylist()
            dims = max((len(r) for r in rows), default=0)
            if dims:
                matrix = np.floor(SCALE * np.array([r + [0.0] * (dims - len(r)) for r in rows])).astype("<i8")
                yield {"ids": [part.column("vec_id").to_pylist()], "dims": [dims], "components": [matrix.tobytes()]}

    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
    return map_batches(chosen.where(F.col("vec_id").isNotNull() & finite), step,
                       "ids array<long>, dims int, components binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product per query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  Components count in whole 1024ths,
    rounded down, so scores are exact integers; shorter vectors end in zeros.
    Ties go to the smaller vec_id, and a query never finds its own vec_id.
    Vectors that are null or hold null, NaN or infinite components take no part,
    as rows without vec_id; repeated rows are each found.  Scores must fit 64 bits.
    """

    def step(batch: pa.RecordBatch):
        for ids, dims, data, query_ids, query_dims, query_data in zip(*(batch.column(c) for c in range(6))):
            width = max(dims.as_py(), query_dims.as_py())
            x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (
                np.frombuffer(b.as_buffer(), "<i8").reshape(-1, d.as_py())
                for b, d in ((data, dims), (query_data, query_dims))))
            index = ImpactIndex(ids.values.to_numpy(), x)
            out = {"query_id": [], "vec_id": [], "score": []}
            for query_id, query in zip(query_ids.values.to_numpy(), q):
                own = int((index.ids == query_id).sum())
                found = index.search(query, min(len(x), k + own))
                found = found[index.ids[found] != query_id]
                score = index.vectors[found] @ query
                best = np.lexsort((index.ids[found], -score))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(index.ids[found][best])
                out["score"].append(score[best])
            yield {name: np.concatenate(parts) for name, parts in out.items()}

    blocks = written(packed(vectors), "vectors")
    asked = written(packed(queries), "queries").toDF("query_ids", "query_dims", "query_components")
    # every block of queries meets every block of vectors once; each pair gives k rows a query at most
    spread = blocks.repartition(max(1, blocks.count()))  # about one block a task
    found = map_batches(spread.crossJoin(asked), step, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to every hundredth of them."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
