import re

import numpy as np
import pyarrow as pa

from deliverylens.llm import ngram_join
from deliverylens.llm.components import connected_components
from deliverylens.llm.ngram_join import differing_bits, near_duplicates, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def brute(docs):
    sets = [(doc, grams(text)) for doc, text in docs]
    root = {doc: doc for doc, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((doc, len(s), find(doc)) for doc, s in sets)


def test_matches_brute_force(table, rnd):
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "A b", "a B", "one two three four", "a b c d e", "a b c d e f"]
    for n in (6, 12, 40, 40, 150, 150, 400):
        base = [rnd.choice(vocabulary) for _ in range(n)]
        for _ in range(30):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, n // 25])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            cut = rnd.choice([0, 0, 1, n // 8])
            texts.append(" ".join(copy[cut:]))
            base = copy if rnd.random() < 0.2 else base  # chains whose ends are not alike
    rnd.shuffle(texts)
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    found = near_duplicates(table(docs, parts=6)).collect()
    assert sorted(map(tuple, found)) == brute(docs)


def test_sketches_tell_large_sets_apart():
    numbers = np.random.default_rng(7).integers(0, 2**64, 20_000, np.uint64)
    bits = lambda a, b: differing_bits(*(pa.scalar(sketch(s), pa.binary()) for s in (a, b)))
    base = numbers[:4000]
    for changed in (0, 1, 50, 500):  # never more bits than grams differ, whatever the sizes
        assert bits(base, np.append(base[changed:], numbers[5000:5000 + changed])) <= 2 * changed
        assert bits(base, np.append(base, numbers[5000:5000 + changed])) <= changed
    assert 175 * bits(base, numbers[6000:10_300]) > 25 * 8300  # nothing in common: no need to compare the sets
    assert sketch(base[:100]) is None


def test_large_near_copies_link(table, rnd):
    words = [f"w{rnd.randrange(10**6)}" for _ in range(4200)]
    other = [f"w{rnd.randrange(10**6)}" for _ in range(4200)]
    texts = [words, words[:3900], words[:1500] + other[:2000], other, other[:20] + words[20:]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, near_duplicates(table(docs)).collect())) == brute(docs)


def test_a_passage_that_many_texts_quote_brings_no_pairs(table, rnd, monkeypatch):
    passage = [f"q{i}" for i in range(100)]
    texts = [[f"w{rnd.randrange(10**6)}" for _ in range(700)] for _ in range(40)]
    docs = [(i, " ".join(t[:i * 9] + passage + t[i * 9:])) for i, t in enumerate(texts)]
    compared, linked, members = [], ngram_join.linked, ngram_join.members

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    def full_counters(docs):
        """In a large corpus all counters are alike, so common grams get into the prefixes."""
        own, counts = members(docs)
        return own, np.zeros_like(counts)

    monkeypatch.setattr(ngram_join, "linked", counted)
    monkeypatch.setattr(ngram_join, "members", full_counters)
    assert sorted(map(tuple, near_duplicates(table(docs)).collect())) == brute(docs)
    assert compared[1:] == [0, 0]


def test_empty_table(table):
    assert near_duplicates(table([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(1, 1), (9, 8), (8, 9)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 5 for i in range(200, 260)}, 9: 8}
