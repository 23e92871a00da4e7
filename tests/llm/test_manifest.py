import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverylens.llm.manifest import address, build_manifest, document_proofs, leaf_digest, nodes_in, proof_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, path int, row string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = (row[0], row[3], row[2], row[4], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes):
    """Root of ``nodes`` and the proof of each, by hashing whole levels."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % 8
            proofs[k] += "".join(nodes[first:i] + nodes[i + 1:first + 8])
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def expected(rows):
    """doc_id, leaf, subroot, root and digest of the proof of each row, one language after another."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    done = {lang: climb([leaf(r) for r in trees[lang]]) for lang in order}
    root, tops = climb([done[lang][0] for lang in order])
    return [(r[0], leaf(r), done[lang][0], root, digest(proof, top))
            for lang, top in zip(order, tops) for r, proof in zip(trees[lang], done[lang][1])]


def sort_key(row):
    return str(row)


@pytest.mark.parametrize("count", [1, 8, 9, 700, 5000])
def test_proofs_match_whole_levels(spark, count):
    rnd = random.Random(count)
    rows = [(i * 7 % 10007, rnd.choice(["", "Text é", "a" * rnd.randrange(50), None]), rnd.choice(["en"] * 20 + ["é", "", None]),
             "web", i, "x", 1, None) for i in range(count)]
    if count == 700:  # repeated rows, a repeated id, ids that are null, a very long text
        rows += [rows[0]] * 3 + [(0, "other", "en", None, None, None, None, None)] * 2
        rows += [(None, "no id", "en", "web", 1, None, None, None), (20000, "long " * 300_000, "en", "web", 1, None, None, None)]
    found = document_proofs(build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(), "folded_root", "verified").collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted((tuple(r[:5]) for r in got), key=sort_key) == sorted(expected(rows), key=sort_key)


def test_altered_copies_are_found(spark):
    rows = [(i, f"Text {i}", "en", "web", 6, None, None, None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    received = leaf_digest(text=F.when(F.col("doc_id") == 77, F.lit("text 77")).otherwise(F.col("text")))
    found = document_proofs(build_manifest(docs, received)).collect()
    assert [r.doc_id for r in found if not r.verified] == [77]


def test_empty_table(spark):
    assert document_proofs(build_manifest(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("levels", range(1, 6))
def test_every_node_has_its_own_address_and_subtrees_lie_together(levels):
    found = [address(levels, depth, np.arange(8**depth)) for depth in range(levels)]
    assert sorted(np.concatenate(found)) == list(range(nodes_in(levels)))
    below = levels - levels // 2
    if levels > 1:  # the last subtree takes the last addresses
        last = np.concatenate([found[d][-(8 ** (d - levels // 2)):] for d in range(levels // 2, levels)])
        assert sorted(last) == list(range(nodes_in(levels) - nodes_in(below), nodes_in(levels)))
