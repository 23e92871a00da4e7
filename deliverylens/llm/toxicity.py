"""Grading how toxic texts are with a cumulative-link regression.

A text's severity is graded 0 (clean), 1, 2 and so on.  For every threshold k
the model gives the odds of a grade of k or more; all thresholds share one
weight per feature and differ only in their offset, so the odds fall in order.
Each example therefore enters the fit once per threshold, with an indicator of
the threshold beside its features, and MLlib's logistic regression finds
weights and offsets together.

Features are words and their first four to six letters, which also catch
inflected forms.  They count by their share of the text, so a text that is
repeated, or longer, is no more toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import Cache, map_batches, read_table, texts

#: Shares are counted in words per this many.
PER = 1000
WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> tuple[str, ...]:
    return tuple({word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)})


@dataclass
class SeverityModel:
    """Weights of the features, and the offset of each threshold from grade 1 on."""

    weights: dict[str, float]
    offsets: list[float]

    def severity(self, text: str | Column = "text") -> Column:
        """p_toxic, the probability of grade 1 or more, and the expected grade; 0 for null or empty texts."""
        weights, offsets = self.weights, np.array(self.offsets)

        # one text at a time becomes a Python string, not all of a batch
        @F.arrow_udf("p_toxic double, expected_severity double")
        def score(column: pa.Array) -> pa.Array:
            ids = {term: i for i, term in enumerate(weights)}
            own, known = np.array([*weights.values(), 0.0]), known_features(ids)
            margins = [values @ own[at] if len(at) else -np.inf
                       for at, values in (counts(text.as_py(), known) for text in column)]
            odds = 1 / (1 + np.exp(-np.clip(np.add.outer(margins, offsets), -700, 700)))
            odds[np.isneginf(margins)] = 0  # none of the words that tell toxic texts
            return pa.StructArray.from_arrays(
                [pa.array(odds[:, 0]), pa.array(odds.sum(axis=1))], ["p_toxic", "expected_severity"])

        return score(text)


def known_features(ids: dict[str, int]) -> Cache:
    return Cache(lambda word: tuple(ids[f] for f in features_of(word) if f in ids))


def counts(text: str | None, known: Cache) -> tuple[np.ndarray, np.ndarray]:
    """Which features a text has, in order, and the logarithm of one plus how often per thousand words."""
    words = WORD.findall((text or "").lower())
    found = Counter(i for word in words if (ids := known[word]) for i in ids)
    at = np.array(sorted(found), np.int64)
    return at, np.log1p([PER * found[i] / len(words) for i in at.tolist()])


def telling_terms(examples: DataFrame, terms: int, least: int) -> list[str]:
    """The ``terms`` features that are most over-represented in toxic examples, in ``least`` of them at least."""

    def step(batch: pa.RecordBatch):
        found = {0: Counter(), 1: Counter()}
        known = Cache(features_of)
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found[toxic].update({f for word in set(WORD.findall(text.lower())) for f in known[word]})
        names = sorted(found[0].keys() | found[1].keys())
        yield {"term": names, "clean": [found[0][t] for t in names], "toxic": [found[1][t] for t in names]}

    n = dict(examples.groupBy("toxic").count().collect())
    if len(n) < 2:
        return []
    seen = (map_batches(examples.select("text", "toxic"), step, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    lift = F.log((F.col("toxic") + 0.5) / n[1]) - F.log((F.col("clean") + 0.5) / n[0])
    ranked = (seen.where((F.col("toxic") >= least) & (lift > np.log(4)))
              .orderBy((F.col("toxic") * lift).desc(), "term").limit(terms))
    return [r.term for r in ranked.collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, examples: int = 8000, terms: int = 2000,
                 least: int = 4) -> SeverityModel:
    """Learn severities from documents labelled toxic (1) or not (0).

    Of all labelled documents about ``examples`` are used, chosen by a hash of
    their doc_id.  Labels that are null, or without a document, are left out.
    The labels do not grade toxic texts, so those with a larger share of telling
    words than the median toxic text form grade 2, the others grade 1.  Without examples of
    both kinds the model finds every text clean.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = int(min(1.0, examples / max(1, labels.count())) * 1_000_000)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # at most about ``examples`` ids and labels are broadcast
    sample = texts(docs).join(F.broadcast(chosen), "doc_id").persist()
    try:
        names = telling_terms(sample, terms, least)
        if not names:
            return SeverityModel({}, [0.0])
        ids = {term: i for i, term in enumerate(names)}

        def step(batch: pa.RecordBatch):
            known = known_features(ids)
            found = [counts(text.as_py(), known) for text in batch.column("text")]
            yield {"toxic": batch.column("toxic"), "at": [a for a, _ in found], "values": [v for _, v in found],
                   "hits": [float(np.expm1(v).sum()) for _, v in found]}

        rows = map_batches(sample.select("toxic", "text"), step,
                           "toxic int, at array<int>, values array<double>, hits double").persist()
        try:
            middle = rows.where("toxic = 1").agg(F.percentile_approx("hits", 0.5)).first()[0]
            return fit_thresholds(rows.withColumn(
                "grade", F.col("toxic") * F.when(F.col("hits") > middle, 2).otherwise(1)), names)
        finally:
            rows.unpersist()
    finally:
        sample.unpersist()


def fit_thresholds(rows: DataFrame, names: list[str]) -> SeverityModel:
    """Fit shared weights and one offset per grade above 0; rows: at, values, grade."""
    grades = rows.agg(F.max("grade")).first()[0]
    size = len(names) + grades - 1

    @F.udf(VectorUDT())
    def with_threshold(at, values, k):
        extra = [(len(names) + k - 2, 1.0)] if k > 1 else []
        return Vectors.sparse(size, [*zip(at, values), *extra])

    steps = rows.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(grades))))
    steps = steps.select((F.col("grade") >= F.col("k")).cast("double").alias("label"),
                         with_threshold("at", "values", "k").alias("features"))
    model = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False).fit(steps)
    weights, base = model.coefficients.toArray(), model.intercept
    return SeverityModel(dict(zip(names, weights[:len(names)].tolist())),
                         [base, *(base + weights[len(names):]).tolist()])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each of the ``documents``, learnt from ``labels``; toxic from even odds on."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", model.severity().alias("s")).select(
        "doc_id", "s.p_toxic", "s.expected_severity", (F.col("s.p_toxic") >= 0.5).alias("toxic"))
