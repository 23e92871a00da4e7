"""Preparing a text corpus for language-model training, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents it keeps, in
the columns of ``documents``; the last one returns their tokens.  Stages are
stored one after another in the cluster's shared folder, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.bpe import encode_and_decode, word_vocabulary
from deliverylens.llm.corpus import read_table, written
from deliverylens.llm.decontamination import contaminated, find_contamination
from deliverylens.llm.ngram_join import near_duplicates
from deliverylens.llm.suffix_dedup import remove_repeats
from deliverylens.llm.toxicity import fit_severity
from deliverylens.sources.warehouse import quoted


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts stay, repeated rows too."""
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return docs.where(model.severity()["p_toxic"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, and rows that repeat id and text once.

    Null and empty texts are no duplicates of each other.  An id with several
    texts stays with all of them if one of them does.  Rows without doc_id stay.
    """
    seen = written(near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("component_id").alias("leader"), F.count("*").alias("rows")), "leaders")
    repeated = seen.where("leader = doc_id and rows > 1").select("doc_id")
    others = seen.where("leader <> doc_id or rows > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, "doc_id", "left_anti").union(once).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 50-byte strings that earlier documents hold, and drop documents of which nothing is left.

    A character that a cut divides becomes a replacement character, a null text
    an empty one.  Every row keeps its other columns; ``n_chars``, if there is
    one, is counted again.  Rows without doc_id lose nothing.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = remove_repeats(docs, beside=F.struct(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(rest)]))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    values = {c: F.col(f"beside.c{i}") for i, c in enumerate(rest)} | {"text": text, "n_chars": F.length(text)}
    return cut.where("n_removed < n_bytes or n_bytes = 0").select(
        *[values[f.name].cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is from the benchmark; rows without doc_id stay."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).where(contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row's text, and the text that they decode to; none for null and empty texts."""
    return encode_and_decode(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the tokens of those that stay."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
