"""Judging text quality by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs over all
words of the trusted text.  Words never seen there are as likely as their
spelling, by a model of byte pairs, so that noise and foreign languages are
unlikely.  A text's log probability is that of its spelling plus a gain for
every known word and every known pair of words.  The gains are kept in a table
spread over the cluster and joined by hash; those of the commonest words and
pairs are also broadcast, which saves most of the join and changes no result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import discard, map_batches, read_table, slices, texts, written
from deliverylens.llm.fingerprints import BITS, Bitmap, WordReader, grams, mixed, slots

WORDS = WordReader(b" ", lower=False)
#: Stands for the edge between texts; no word contains it.
EDGE = b"\n"
#: Parts in which word pairs and documents are looked up.
PARTS = 4


def spaced(batch: pa.RecordBatch) -> bytes:
    """The lower-case words of all texts with a space after each, and an edge around every text."""
    words = [EDGE]
    for text in batch.column("text"):
        words += text.as_py().lower().encode().split()
        words.append(EDGE)
    return b" ".join(words) + b" "


def letters(data: bytes) -> np.ndarray:
    """Every byte with the one before it as one number."""
    codes = np.frombuffer(b" " + data, np.uint8).astype(np.int64)
    return (codes[:-1] << 8) + codes[1:]


def spelled(data: bytes, spelling: np.ndarray) -> np.ndarray:
    """Log probability of each word's letters and the space after it."""
    pairs = letters(data)
    return np.add.reduceat(spelling[pairs], np.flatnonzero(pairs >> 8 == ord(" ")))


def spelling_of(docs: DataFrame) -> np.ndarray:
    """Log probability of each byte after each other byte in the words of the texts."""

    def step(batch: pa.RecordBatch):
        for part in slices(batch):
            pair, n = np.unique(letters(spaced(part)), return_counts=True)
            yield {"pair": pair, "n": n}

    rows = map_batches(docs.select("text"), step, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    times = np.ones(2**16)
    times[rows["pair"].to_numpy(np.int64)] += rows["n"]
    times = times.reshape(256, 256)
    return np.log(times / times.sum(axis=1, keepdims=True)).ravel()


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Documents whose doc_id is in ``trusted``; a bitmap keeps most others out of the join."""
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()

    def numbers(batch: pa.RecordBatch):
        yield {"slot": slots(mixed(batch.column("doc_id").to_numpy().view(np.uint64)))}

    known = docs.sparkSession.sparkContext.broadcast(Bitmap.of(map_batches(ids, numbers, "slot long")))

    def step(batch: pa.RecordBatch):
        slot = slots(mixed(batch.column("doc_id").to_numpy().view(np.uint64)))
        part = batch.filter(pa.array(known.value.holds(slot)))
        yield {c: part.column(c) for c in ("doc_id", "text")}

    return map_batches(docs.where("doc_id is not null"), step, "doc_id long, text string").join(ids, "doc_id", "left_semi")


def discount(i: int, share: float, n: int, more: int) -> float:
    """What to take off counts of ``i``, of which there are ``n``, and ``more`` of the next count."""
    return min(max(i - (i + 1) * share * more / n, 0.1), i - 0.1)


class PairModel:
    """Modified Kneser-Ney estimates; ``gains`` has what each known word and pair adds to a text's log probability."""

    def __init__(self, docs: DataFrame, cached: int):
        context = docs.sparkSession.sparkContext
        self.spelling = spelling = context.broadcast(spelling_of(docs))

        def count(batch: pa.RecordBatch):
            for part in slices(batch):
                codes = WORDS(spaced(part))
                _, at, n = np.unique(grams(codes, 2), return_index=True, return_counts=True)
                yield {"before": codes[at].view(np.int64), "word": codes[at + 1].view(np.int64), "n": n}

        def spell(batch: pa.RecordBatch):
            for part in slices(batch):
                data = spaced(part)
                codes, at = np.unique(WORDS(data), return_index=True)
                yield {"code": codes.view(np.int64), "spelled": spelled(data, spelling.value)[at]}

        counts = map_batches(docs.select("text"), count, "before long, word long, n long")
        counts = written(counts.groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs")
        spellings = map_batches(docs.select("text"), spell, "code long, spelled double")
        times = dict(counts.where("n <= 4").groupBy("n").agg(F.count("*")).collect())
        n1, n2, n3, n4 = (times.get(i, 0) + 1 for i in range(1, 5))
        share, n = n1 / (n1 + 2 * n2), F.col("n")
        cut = (F.when(n == 1, discount(1, share, n1, n2)).when(n == 2, discount(2, share, n2, n3))
               .otherwise(discount(3, share, n3, n4)))
        # every word stands before one and after one, as the edges count as words
        before = counts.groupBy(F.col("before").alias("code")).agg(F.sum("n").alias("n"), F.sum(cut).alias("cut"))
        after = counts.groupBy(F.col("word").alias("code")).agg(F.count("*").alias("follows"))
        spellings = spellings.groupBy("code").agg(F.min("spelled").alias("spelled"))
        words = written(before.join(after, "code").join(spellings, "code"), "words")
        known, pairs, n1, n2 = words.agg(F.count("*"), F.sum("follows"), F.count_if(F.col("follows") == 1),
                                         F.count_if(F.col("follows") == 2)).first()
        off = discount(1, (n1 + 1) / (n1 + 2 * n2 + 3), n1 + 1, n2 + 1)
        pairs = pairs or 1
        unseen = off * max(known, 1) / pairs
        self.unseen = float(np.log(unseen))
        base = (F.col("follows") - off) / pairs + unseen * F.exp("spelled")
        word_gains = words.select(F.col("code").alias("key"), "n", (
            F.log(F.col("cut") / n) + F.log(base) - F.col("spelled") - self.unseen).cast("float").alias("gain"))
        def keyed(batch: pa.RecordBatch):
            codes = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word")])
            yield {"key": grams(codes, 2)[0].view(np.int64), "n": batch.column("n"), "gain": batch.column("gain").cast("float")}

        starts = words.select(F.col("code").alias("before"), "cut")
        ends = words.select(F.col("code").alias("word"), base.alias("base"))
        gains = [written(word_gains, "gains")]
        for part in range(PARTS):  # one after another, so that their shuffles don't fill the disks together
            some = counts.where(F.pmod("word", F.lit(PARTS)) == part).join(starts, "before").join(ends, "word").select(
                "before", "word", "n", F.log1p((n - cut) / (F.col("cut") * F.col("base"))).alias("gain"))
            gains.append(written(map_batches(some, keyed, "key long, n long, gain float"), "gains"))
        self.tables = gains
        self.gains = reduce(DataFrame.union, gains)
        discard(counts)
        discard(words)
        rank = max(0.0, 1 - cached / (known + pairs))
        least = self.gains.agg(F.percentile_approx("n", rank, 10_000)).first()[0] if rank else 0
        common = self.gains.where(n > (least or 0)).select("key", "gain").toArrow().sort_by("key")
        self.common = context.broadcast((common["key"].to_numpy(), common["gain"].to_numpy().astype(np.float64)))
        self.rare = self.gains.where(n <= (least or 0)).select("key", "gain")

    def surprise(self, docs: DataFrame) -> DataFrame:
        """Log of the perplexity per document: doc_id, n_words, surprise (null without words).

        Documents are scored in parts, one after another, so that the words to
        look up don't fill the disks together.
        """
        slot = F.shiftrightunsigned("key", 64 - BITS).alias("slot")
        known = docs.sparkSession.sparkContext.broadcast(Bitmap.of(self.rare.select(slot)))
        spelling, common, unseen = self.spelling, self.common, self.unseen

        def step(batch: pa.RecordBatch):
            keys, gains = common.value
            for part in slices(batch):
                data = spaced(part)
                codes = WORDS(data)
                edges = np.flatnonzero(codes == WORDS(EDGE)[0])
                size, own = np.diff(edges), part.column("doc_id").to_pylist()
                doc = np.repeat(np.arange(len(size)), size)
                log_p = np.bincount(doc, spelled(data, spelling.value)[:-1] + unseen, len(size))
                ids, found = [np.arange(len(size))], [mixed(np.array([i or 0 for i in own], np.int64).view(np.uint64)).view(np.int64)]
                for key in (codes[:-1].view(np.int64), grams(codes, 2).view(np.int64)):
                    if len(keys):
                        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                        hit = keys[at] == key
                        log_p += np.bincount(doc[hit], gains[at[hit]], len(size))
                    else:
                        hit = np.zeros(len(key), bool)
                    rest = np.flatnonzero(~hit & known.value.holds(slots(key)))
                    ids.append(doc[rest])
                    found.append(key[rest])
                more = sum(map(len, found)) - len(size)
                # first a row for each document itself, which takes no gain
                yield {"doc_id": part.column("doc_id").take(pa.array(np.concatenate(ids))), "key": np.concatenate(found),
                       "n": np.repeat([0, 1], [len(size), more]), "n_words": np.append(size - 1, np.zeros(more, np.int64)),
                       "log_p": np.append(log_p, np.zeros(more))}

        parts = []
        for part in range(PARTS):
            some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part)
            rows = map_batches(some, step, "doc_id long, key long, n int, n_words int, log_p double")
            summed = rows.join(self.rare, "key", "left").groupBy("doc_id").agg(
                F.sum("n_words").alias("n_words"),
                F.sum(F.col("log_p") + F.col("n") * F.coalesce("gain", F.lit(0.0))).alias("log_p"))
            parts.append(written(summed.select("doc_id", "n_words", F.when(
                F.col("n_words") > 0, -F.col("log_p") / (F.col("n_words") + 1)).alias("surprise")), "surprise"))
        return reduce(DataFrame.union, parts)


def judge_quality(docs: DataFrame, trusted: DataFrame, cached: int = 2_000_000, quantile: float = 0.98) -> DataFrame:
    """Tell documents that read like trusted text: doc_id, lang, n_words, perplexity, good.

    ``trusted`` lists the doc_id of trusted documents.  Four fifths of them, by
    a hash of the id, train the model; the others show what perplexity good text
    has.  A document is good up to the ``quantile`` of those in its language, or
    of all of them where its language has none.  Documents without words have no
    perplexity and are not good.  Rows with one doc_id are judged together.
    ``cached`` bounds how many words and pairs are broadcast; it changes no result.
    """
    own = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    training = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    chosen = written(trusted_texts(own, trusted.where(training)), "trusted")
    model = PairModel(chosen, cached)
    discard(chosen)
    scored = model.surprise(own)
    for table in model.tables:
        discard(table)
    langs = docs.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min("lang").alias("lang"))
    scored = scored.join(langs, F.col("id").eqNullSafe(F.col("doc_id")), "left").drop("id")
    held_out = trusted.where(~training).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    limits = (scored.join(held_out, "doc_id", "left_semi").rollup("lang")
              .agg(F.percentile_approx("surprise", quantile).alias("most"), F.grouping("lang").alias("all")))
    overall = limits.where("all = 1").first()
    limits = limits.where("all = 0 and lang is not null").select("lang", "most")
    good = F.col("surprise") <= F.coalesce("most", F.lit(overall.most if overall else None).cast("double"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_words", F.exp("surprise").alias("perplexity"), F.coalesce(good, F.lit(False)).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` by a model of those that ``labels`` call good and not toxic."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return judge_quality(read_table(spark, folder, "documents"), trusted)
