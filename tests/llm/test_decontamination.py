import re

from deliverylens.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    out = []
    for doc, text in docs:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(13, len(w))
            for i in range(len(w) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == w[i:i + size]:
                        hit |= set(range(j, j + size))
                        ids.add(item)
        out.append((doc, len(own), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=str)


def test_matches_brute_force(table, rnd):
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß9", "x"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 14, 13, 13, 12, 5, 2, 40, 0])]
    items += [(3, items[3][1]), (None, text(20)), (20, None), (21, items[0][1])]
    docs = [(i, text(rnd.randint(0, 40))) for i in range(30)]
    docs += [(100 + i, f"{text(9)} {(p or '').upper()} {text(3)}") for i, (_, p) in enumerate(items)]
    docs += [(200, " ".join(items[0][1].split()[5:17])), (201, None), (202, ""), (203, "!?"), (None, items[0][1]),
             (204, items[0][1]), (204, items[0][1]), (205, "x " * 3000 + items[7][1])]
    found = find_contamination(table(docs), table(items, "item_id")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == brute(docs, items)


def test_empty_tables(table):
    docs = table([(1, "a b c")])
    assert find_contamination(docs, table([], "item_id")).collect()[0].n_hit == 0
    assert find_contamination(table([]), table([(1, "a b")], "item_id")).count() == 0
