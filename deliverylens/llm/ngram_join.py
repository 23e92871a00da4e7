"""Grouping near-duplicate documents by the Jaccard similarity of their word 5-grams.

Two sets of similarity t share one of the first n - ceil(t n) + 1 grams of each
if both are sorted alike, so only these prefixes are compared.  Sorting rare
grams first keeps common phrases out of them.  Equal sets count as one from the
start.

Groups of thousands of near copies share whole prefixes.  Comparing every pair
would be quadratic and is not needed to find connected groups: first each set
is compared with one that leads many of its grams, then with the least
altered copy.  Only then, under grams where several groups still meet, are the
members outside the main group compared with everyone in other groups, and of
those only the ones that share enough of their prefixes: a passage that many
texts quote does not bring their pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.llm.components import connected_components
from deliverylens.llm.corpus import discard, map_batches, read_table, slices, texts, written
from deliverylens.llm.fingerprints import BITS, SPACE, Bitmap, WordReader, distinct, grams

SIZE = 5
WORDS = WordReader(SPACE, lower=True)
#: log2 of the number of counters that tell common grams from rare ones
COUNTERS = 17
#: Columns with 64 parity bits each
PARITIES = tuple(f"p{i}" for i in range(16))
#: The same folded into a quarter, for sets that are listed under many grams
FOLDED = PARITIES[:4]


def gram_set(text: bytes) -> np.ndarray:
    """The distinct 5-grams of a text in order; a shorter text is one gram, a blank one has none."""
    codes = WORDS(text)
    return distinct(grams(codes, min(SIZE, len(codes)))) if len(codes) else codes


def set_id(found: np.ndarray) -> int:
    """A 63-bit id that equal sets share."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) >> 1


def counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTERS)).astype(np.int64)


def parities(found: np.ndarray) -> np.ndarray:
    """1,024 bits, of which each gram flips one."""
    flipped = np.bincount((found >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(flipped.astype(np.uint8)).view(np.int64)


def sketch(found: np.ndarray) -> bytes | None:
    """More such bits for a set too large for 1,024: one to two for each of its grams."""
    if len(found) <= 1024:
        return None
    size = 1 << (len(found) - 1).bit_length()
    flipped = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flipped.astype(np.uint8)).tobytes()


def differing_bits(x: pa.BinaryScalar, y: pa.BinaryScalar) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    x, y = sorted((np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def least_overlap(n, m, percent: int):
    """The smallest intersection of sets of n and m elements at which they link."""
    return -(-percent * (n + m) // (100 + percent))


def members(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The set of every document (doc_id, n_shingles, id, parities, sketch), and how common the grams on each counter are.

    Both come from one reading of the texts.  The counts, on a logarithmic
    scale, take 128 KB however many documents there are.
    """

    def step(batch: pa.RecordBatch):
        for part in slices(batch, size=4_000_000):
            sets = [gram_set(t.as_py()) for t in part.column("text")]
            count = np.bincount(counters(np.concatenate(sets)), minlength=2**COUNTERS)
            at = np.flatnonzero(count)
            bits = np.array([parities(s) for s in sets])
            yield {"doc_id": part.column("doc_id"), "n_shingles": [len(s) for s in sets], "id": [set_id(s) for s in sets],
                   "sketch": [sketch(s) for s in sets], "counter": [None] * len(sets), "grams": [None] * len(sets)} | dict(zip(PARITIES, bits.T))
            yield {"counter": at, "grams": count[at]} | {c: [None] * len(at) for c in ("doc_id", "n_shingles", "id", "sketch", *PARITIES)}

    schema = "doc_id long, n_shingles long, id long, sketch binary, counter int, grams long, " + ", ".join(f"{p} long" for p in PARITIES)
    both = written(map_batches(docs, step, schema), "members")
    total = np.zeros(2**COUNTERS)
    counted = both.where("counter is not null").groupBy("counter").agg(F.sum("grams").alias("grams")).toPandas()
    total[counted["counter"].to_numpy(np.int64)] = counted["grams"]
    return (both.where("counter is null").select("doc_id", "n_shingles", "id", "sketch", *PARITIES),
            np.round(4 * np.log2(1 + total)).astype(np.uint8))


def shared_prefixes(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Prefix grams that several sets have: gram, id, n, place, and the set ``lead`` to compare with first.

    Of the sets that are read together and share a gram only the smallest id
    looks further for a lead (``apart`` = 0), the others take that one.
    """
    common = docs.sparkSession.sparkContext.broadcast(counts)

    def step(batch: pa.RecordBatch):
        for part in slices(batch, size=4_000_000):
            sets = {set_id(s): s for s in map(gram_set, (t.as_py() for t in part.column("text"))) if len(s)}
            gram, own, size, place = [], [], [], []
            for i, found in sorted(sets.items(), key=itemgetter(0)):
                n = len(found)
                prefix = n - -(-percent * n // 100) + 1
                order = np.argsort(common.value[counters(found)], kind="stable")[:prefix]  # ties stay in order
                gram.append(found[order].view(np.int64))
                own.append(np.full(prefix, i))
                size.append(np.full(prefix, n))
                place.append(np.arange(prefix))
            if not gram:
                continue
            gram, own, size, place = map(np.concatenate, (gram, own, size, place))
            order = np.argsort(gram, kind="stable")  # and by set
            gram, own, size, place = (x[order] for x in (gram, own, size, place))
            first = np.append(True, gram[1:] != gram[:-1])
            lead = np.flatnonzero(first)[np.cumsum(first) - 1]
            several = np.append(~first[1:], False) | ~first
            yield {"gram": gram, "apart": np.where(first, 0, own + 1), "id": own, "n": size, "place": place,
                   "known": several, "lead": pa.StructArray.from_arrays(
                       [pa.array(own[lead]), pa.array(size[lead], pa.int32()), pa.array(place[lead], pa.int32())],
                       ["id", "n", "place"], mask=pa.array(first))}

    rows = map_batches(docs, step, "gram long, apart long, id long, n int, place int, known boolean, "
                                   "lead struct<id:long,n:int,place:int>")
    group = Window.partitionBy("gram", "apart")
    own = F.struct("id", "n", "place")
    rows = rows.withColumn("least", F.min(own).over(group)).withColumn("most", F.max("id").over(group))
    return (rows.where(F.col("known") | (F.col("least.id") < F.col("most")))
            .select("gram", "id", "n", "place", F.coalesce("lead", "least").alias("lead")))


def possible(a: str, b: str, percent: int) -> Column:
    """Length and positional filter: whether sets of these sizes that share a gram at these places can link."""
    (n, i), (m, j) = ((F.col(f"{x}.n"), F.col(f"{x}.place")) for x in (a, b))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        (100 + percent) * (F.least(i, j) + F.least(n - i, m - j)) >= percent * (n + m))


def differing(a: str, b: str, percent: int, parities: tuple[str, ...] = PARITIES) -> Column:
    """Suffix filter: whether the parities of two sets leave it open that they link.

    Each gram flips one bit, so at least as many grams differ as bits do.
    """
    bits = sum(F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in parities)
    return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def linked(pairs: DataFrame, docs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    The suffix filter spares most others the comparison, for which whole sets have to
    be moved.  Large sets pass it by their sketches as well.
    """
    own = F.struct("n", *PARITIES)

    def alike(batch: pa.RecordBatch):
        x, y, n = (batch.column(c) for c in ("x", "y", "n"))
        keep = np.ones(len(n), bool)
        for i in np.flatnonzero(pc.and_(x.is_valid(), y.is_valid()).to_numpy(zero_copy_only=False)).tolist():
            keep[i] = (100 + percent) * differing_bits(x[i], y[i]) <= (100 - percent) * n[i].as_py()
        yield {c: batch.column(c).filter(pa.array(keep)) for c in ("a", "b")}

    pairs = (pairs.distinct().join(bits.select(F.col("id").alias("a"), own.alias("x")), "a")
             .join(bits.select(F.col("id").alias("b"), own.alias("y")), "b").where(differing("x", "y", percent)))
    large = bits.where("sketch is not null")
    pairs = (pairs.select("a", "b", (F.col("x.n") + F.col("y.n")).alias("n"))
             .join(large.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a", "left")
             .join(large.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b", "left"))
    pairs = written(map_batches(pairs, alike, "a long, b long"), "pairs")
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = docs.sparkSession.sparkContext.broadcast(
        Bitmap.of(ids.select(F.shiftright("id", 63 - BITS).alias("slot"))))

    def collect(batch: pa.RecordBatch):
        for part in slices(batch, size=4_000_000):
            sets = {set_id(s): s for s in map(gram_set, (t.as_py() for t in part.column("text"))) if len(s)}
            keys = np.array([*sets], np.int64)
            keys = keys[wanted.value.holds(keys >> (63 - BITS))] if len(keys) else keys
            yield {"id": keys, "grams": [sets[k].tobytes() for k in keys.tolist()]}

    def compare(batch: pa.RecordBatch):
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= least_overlap(len(x), len(y), percent))
        yield {c: batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b")}

    sets = map_batches(docs, collect, "id long, grams binary").groupBy("id").agg(F.first("grams").alias("grams"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))
    found = written(map_batches(both, compare, "a long, b long"), "linked")
    discard(pairs)
    return found


def enough_shared(a: str, b: str, percent: int) -> Column:
    """Count filter: whether this gram can be the rarest one that the prefixes of two linked sets share.

    Of the prefix of the larger set, all but the grams that the other set may lack
    are shared.  So at least as many have to follow the rarest one in both sets.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    least = F.ceil(percent * (n + m) / (100 + percent)) - F.ceil(percent * F.greatest(n, m) / 100) + 1
    return F.least(F.col(f"{a}.left"), F.col(f"{b}.left")) >= least


def meeting(shared: DataFrame, groups: DataFrame, about: DataFrame) -> DataFrame:
    """Grams under which several groups still meet: gram, root, and ``x``, a set with its columns of ``about``.

    A passage that many texts quote brings hundreds of grams that the same sets
    have.  They would all bring the same pairs, so only the first of them stays.
    ``x.left`` counts the set's grams from this one on, from rare to common.
    """
    placed = (shared.select("gram", "id", "n", "place").repartition("gram").distinct()
              .join(groups, F.col("id") == groups.node, "left").withColumn("root", F.coalesce("root", "id")).drop("node"))
    together = Window.partitionBy("gram")
    several = placed.select(
        "*", F.min("root").over(together).alias("low"), F.max("root").over(together).alias("high"),
        F.struct(F.count("*").over(together).alias("count"),
                 F.bit_xor(F.xxhash64("id")).over(together).alias("hash")).alias("sets")).where("low < high").drop("low", "high")
    common_first = Window.partitionBy("id").orderBy(F.desc("sets"), F.desc("gram"))
    ranked = several.join(about, "id").withColumn("left", F.row_number().over(common_first)).withColumn(
        "rarer", F.lead("sets").over(common_first))
    x = F.struct("id", "n", "place", "left", *about.columns[1:])
    return written(ranked.where(~F.col("sets").eqNullSafe(F.col("rarer"))).select("gram", "root", x.alias("x")), "meeting")


def with_hubs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set and the hub of its gram: the set most of whose prefix others share, so the least altered copy."""
    hubs = placed.groupBy("gram").agg(F.max_by(F.struct("root", "x"), F.struct("x.weight", "x.id")).alias("hub"))
    hubs = hubs.select("gram", F.col("hub.root").alias("other"), F.col("hub.x").alias("y"))
    return placed.join(hubs, "gram").where(
        (F.col("root") != F.col("other")) & possible("x", "y", percent) & enough_shared("x", "y", percent))


def outside_main(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set outside the largest group of a gram and every set in another group."""
    sizes = placed.groupBy("gram", "root").count()
    main = sizes.groupBy("gram").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    rest = (placed.join(main, "gram").where("root <> main")
            .select("gram", F.col("root").alias("other"), F.col("x").alias("y")))
    return placed.join(rest, "gram").where(
        (F.col("root") != F.col("other")) & possible("x", "y", percent) & enough_shared("x", "y", percent)
        & differing("x", "y", percent, FOLDED))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose 5-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to, one row per input row.  Words are lower-cased (A-Z) and separated
    by ASCII white space.  A text of fewer than five words is one gram.  Null
    and blank texts have no grams and link with nothing.  A row without doc_id
    gets a component_id only from the others of its group.
    """
    docs = texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    own, counts = members(docs)
    shared = written(shared_prefixes(docs, counts, percent), "prefixes")
    # of the sets that lead its grams, each set is compared with the one that it shares most of them with
    first = (shared.select(F.struct("id", "n", "place").alias("x"), F.col("lead").alias("y"))
             .where(F.col("x.id") != F.col("y.id")).where(possible("x", "y", percent))
             .groupBy("x.id", F.col("y.id").alias("other")).agg(F.count("*").alias("grams"))
             .groupBy("id").agg(F.max_by("other", F.struct("grams", "other")).alias("other")))
    bits = written(own.groupBy("id").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), *(F.first(p).alias(p) for p in PARITIES)), "bits")
    weights = shared.groupBy("id").agg((F.count("*") / F.max("n")).alias("weight"))
    ordered = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    found = linked(first.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), docs, bits, percent)
    groups = connected_components(found)
    folded = bits.select("id", *(reduce(Column.bitwiseXOR, [F.col(p) for p in PARITIES[i::4]]).alias(name)
                                 for i, name in enumerate(FOLDED)))
    for pairs, about in ((with_hubs, weights), (outside_main, folded)):
        placed = meeting(shared, groups, about)
        more = linked(pairs(placed, percent).select(*ordered), docs, bits, percent)
        discard(placed)
        if not more.isEmpty():
            found = found.union(more)
            groups = connected_components(found)
    discard(shared)
    discard(bits)

    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    placed = own.join(groups, own.id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "id").alias("root"), alone.alias("alone"))
    lowest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("alone")).otherwise(F.col("lowest")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
