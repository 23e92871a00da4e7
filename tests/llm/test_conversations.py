import hashlib
import random
from functools import lru_cache

from deliverylens.llm import conversations
from deliverylens.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, message int"


def cheapest(turns):
    """Cost, edits and repaired lines of a conversation, from trying every edit everywhere."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    @lru_cache(None)
    def best(at, last, inserted):
        """Cost, edits and lines from turn ``at`` on, after a turn whose role starts with ``last``."""
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(price, letter, lines, *state):
            cost, edits, more = best(*state)
            options.append((price + cost, letter + edits, lines + more))

        follow = "assistant" if last == "u" else "user"
        if inserted < 3:
            add(2, "I", (follow + ":",), at, follow[0], inserted + 1)
        if at < len(rows):
            role, text, fault = rows[at]
            add(3, "D", (), at + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                if role[0] == follow[0] or (role[0] == "s" and last == ""):
                    add(fault == "truncated", "K", (f"{role}:{text}",), at + 1, role[0], 0)
                add(2 + (fault == "truncated"), "R", (f"{follow}:{text}",), at + 1, follow[0], 0)
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, edits, lines = best(0, "", 0)
    numbers = {t[0] for t in turns if t[0] is not None}
    faults = [sum(f == name for *_, f in rows) for name in ("blank", "duplicate", "truncated")]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults,
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(rnd, turns):
    """Chat turns made up for the test, with many faults."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    texts = ["Yes.", "No!", "Why?", "Well", "cut off", " ", "", "More. ", "Last\n", "é?"]
    return [(rnd.choice([None, *range(12)]), rnd.choice(roles), rnd.choice(texts)) for _ in range(turns)]


def test_matches_every_possible_repair(spark, monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 8)
    rnd = random.Random(1)
    talks = {i: invented(rnd, i % 9) for i in range(400)}
    talks[1000] = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(100)]
    rows = [(k, *turn, "x", 1) for k, talk in talks.items() for turn in talk]
    rnd.shuffle(rows)
    named = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), named).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {k: cheapest(talk) for k, talk in talks.items()}


def test_nulls_and_empty_tables(spark):
    rows = [(None, 1, None, None, None, None), (None, 2, "user", "Hi.", None, None), (None, 3, "assistant", "Hello.", None, None)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conv_id, r.blank, r.illegal, r.cost, r.audit) for r in found] == [(None, 1, 1, 3, "DKK")]
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).count() == 0
    nothing = repair_conversations(empty, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(nothing) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
