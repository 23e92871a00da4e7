"""A Merkle manifest of a document table: one root that vouches for every document.

Each document is a leaf.  The leaves of a language, by rising doc_id, are hashed
together eight at a time until one subroot remains; the subroots, by language,
give the root in the same way.  A document's proof lists the digests beside it
on the way up, so one document of a copy is checked without reading the others.

Trees are stored in blocks of 512 leaves with the levels above them.  A block
keeps its nodes in van Emde Boas order: the upper half of its levels, then every
subtree below, each laid out in the same way, so that neighbours on any path lie
close together whatever the size of a cache line or page.  The roots of the
blocks are the leaves of the next blocks, until a tree fits into one.  No task
holds more than the blocks it works on, however large a language is.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.corpus import written

FANOUT = 8
BLOCK = FANOUT**3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields: ``-`` for null, else byte length, colon and value.

    ``replaced`` gives other values for some fields, such as those of a copy.
    """
    def field(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (0: the root) lie in a tree of ``levels`` levels."""
    if levels == 1:
        return index * 0
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FANOUT ** (depth - upper)  # nodes of this level in each subtree
    below = levels - upper
    return nodes_in(upper) + index // width * nodes_in(below) + address(below, depth - upper, index % width)


def level_sizes(size: int, block: int) -> list[int]:
    """Nodes on every level of a block, root first, in a tree of ``size`` leaves.

    Blocks below others go up all three levels, even from a single leaf.
    """
    sizes = [min(BLOCK, size - block * BLOCK)]
    while sizes[0] > 1 or (size > BLOCK and len(sizes) < 4):
        sizes.insert(0, -(-sizes[0] // FANOUT))
    return sizes


def lay_out(leaves: pa.Table) -> pa.Table:
    """One block from its leaves, in any order."""
    tree, block, size = (leaves[c][0].as_py() for c in ("tree", "block", "size"))
    order = np.argsort(leaves["pos"].to_numpy())
    level = np.frombuffer(b"".join(leaves["digest"].to_pylist()), np.uint8).reshape(-1, 32)[order]
    levels = len(level_sizes(size, block))
    nodes = np.zeros((nodes_in(levels), 32), np.uint8)
    for depth in reversed(range(levels)):
        nodes[address(levels, depth, np.arange(len(level)))] = level
        if depth:
            runs = (level[i:i + FANOUT].tobytes().hex() for i in range(0, len(level), FANOUT))
            level = np.frombuffer(b"".join(hashlib.sha256(r.encode()).digest() for r in runs), np.uint8).reshape(-1, 32)
    return pa.table({"tree": [tree], "block": pa.array([block], pa.int64()), "size": pa.array([size], pa.int64()),
                     "root": pa.array([level[0].tobytes()], pa.binary()), "nodes": pa.array([nodes.tobytes()], pa.binary())})


def siblings(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """``rows`` of one block with the digests beside them on the way up: in the block, then above it."""
    if not rows.num_rows:
        return rows.append_column("path", pa.array([], pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))
    block, size, nodes, above = (blocks[c][0].as_py() for c in ("block", "size", "nodes", "path"))
    sizes = level_sizes(size, block)
    store = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    levels = [store[address(len(sizes), depth, np.arange(n))].tobytes().hex() for depth, n in enumerate(sizes)]

    def path(index: int) -> list[dict[str, str]]:
        steps = []
        for depth in range(len(sizes) - 1, 0, -1):
            first, stop = 64 * (index - index % FANOUT), 64 * (index - index % FANOUT + FANOUT)
            steps.append({"before": levels[depth][first:64 * index], "after": levels[depth][64 * index + 64:stop]})
            index //= FANOUT
        return steps + above

    paths = [path(p - block * BLOCK) for p in rows["pos"].to_pylist()]
    return rows.append_column(
        "path", pa.array(paths, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in their ``tree`` from 0, and ``size``, the tree's number of rows.

    Rows are sorted in ranges, so that a tree with most of them spreads over many
    tasks; ranges are then put one after another by their counts.
    """
    ranked = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = written(ranked.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)  # the high bits name the range
    starts = ranked.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    starts = starts.selectExpr(
        "tree as t", "part", "sum(n) over (partition by tree order by part) - n - first as shift",
        "sum(n) over (partition by tree) as size")
    return ranked.join(starts, (F.col("tree") == F.col("t")) & (part == F.col("part"))).withColumn(
        "pos", F.col("place") + F.col("shift")).drop("t", "part", "place", "shift")


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest level first, from tree, pos, size and digest of their leaves."""
    levels, nodes = [], leaves.select("tree", "pos", "size", "digest")
    while True:
        blocks = in_blocks(nodes).groupBy("tree", "block").applyInArrow(
            lay_out, "tree string, block long, size long, root binary, nodes binary")
        levels.append(written(blocks, "blocks"))
        nodes = levels[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))
        if nodes.isEmpty():
            return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """tree and digest of every tree's root."""
    return reduce(DataFrame.union, [
        level.where(F.col("size") <= BLOCK).select("tree", F.col("root").alias("digest")) for level in levels])


def with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with their ``path`` to the tree's root, then along ``above`` (tree, path)."""
    upper = None
    for depth in reversed(range(len(levels))):
        blocks = levels[depth]
        held = blocks.where(F.col("size") <= BLOCK).join(above, "tree")
        if upper is not None:
            held = held.unionByName(blocks.where(F.col("size") > BLOCK).join(upper, ["tree", "block"]))
        rows = leaves if depth == 0 else levels[depth - 1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("pos"))
        rows = in_blocks(rows)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", path {PATH}"
        found = rows.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInArrow(siblings, schema)
        if depth == 0:
            return found
        upper = written(found.select("tree", F.col("pos").alias("block"), "path"), "paths")


@dataclass
class Manifest:
    """The stored trees of a document table."""

    documents: DataFrame  #: doc_id, tree, pos, size, digest and received of every document
    levels: list[DataFrame]  #: blocks of the languages' trees
    languages: DataFrame  #: tree, pos, size and digest (the subroot) of every language
    top: list[DataFrame]  #: blocks of the tree over the subroots


def build_manifest(docs: DataFrame, received: Column | None = None) -> Manifest:
    """Hash ``docs`` into a manifest.

    ``received`` is the leaf digest of the copy of a document that is to be
    checked (see :func:`leaf_digest`); by default the document itself.  Rows
    without doc_id come first, rows of one doc_id in the order of their digests;
    documents without a language form a tree of their own.
    """
    leaf = leaf_digest()
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # sorts null first
    leaves = written(docs.select(
        "doc_id", language.alias("tree"), F.unhex(leaf).alias("digest"),
        F.unhex(leaf if received is None else received).alias("received"),
        F.monotonically_increasing_id().alias("row")), "leaves")
    documents = written(placed(leaves, ["doc_id", "digest", "row"]).drop("row"), "placed")
    levels = grow(documents)
    subroots = tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    languages = written(placed(subroots, ["language"]), "languages")
    return Manifest(documents, levels, languages, grow(languages))


def document_proofs(manifest: Manifest) -> DataFrame:
    """Every document's digests, the path that proves it and whether its copy leads to the root.

    Columns: doc_id, leaf, subroot, root, path (the digests before and after it
    on every level), folded_root (what the copy and the path hash to) and
    verified.
    """
    spark = manifest.documents.sparkSession
    start = spark.createDataFrame([("", [])], f"tree string, path {PATH}")
    tops = with_paths(manifest.languages, manifest.top, start)
    root = tree_roots(manifest.top).select("tree", F.lower(F.hex("digest")).alias("root"))
    tops = written(tops.join(root, "tree").select(
        F.col("language").alias("tree"), "path", F.lower(F.hex("digest")).alias("subroot"), "root"), "subroots")
    found = with_paths(manifest.documents, manifest.levels, tops.select("tree", "path"))
    folded = F.aggregate("path", F.lower(F.hex("received")),
                         lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
    return found.join(tops.drop("path"), "tree").select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", "root", "path", folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest() -> Column:
    """SHA-256 of the digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), ""), 256)
