"""Find faults in conversations and repair them with the cheapest edits.

A well-formed conversation holds an optional system turn, then user and
assistant turns in pairs; an empty one is fine too.  Turns with the same role
and text as an earlier one, or without any text, must go; others may be kept,
given another role or deleted, and empty turns may be inserted.

The turns are partitioned by conversation and sorted by turn, then streamed
through one pass that carries the cheapest way to each state of the role
pattern.  Four states and a byte of back-pointer for each are all that a turn
leaves behind, and what does not fit into memory goes to a file of the task, so
a conversation of any length can be repaired.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What each edit costs; a turn that breaks off costs one more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # the role that a repaired conversation ends in so far
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Back-pointers kept in memory for one conversation, in bytes; more go to a file.
IN_MEMORY = 1 << 22
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D][\x20\x09-\x0D]*\Z")

Way = tuple[int, int, int]  # cost, state before, edit as a number in the order of its letters

#: Edits of one turn, in the order of their letters: delete, insert and keep, insert and change role, keep, change role.
LETTERS = ("D", "IK", "IR", "K", "R")


def _append(state: int, role: int) -> int | None:
    """Turns to insert before a turn of ``role`` may follow ``state``; None if it never may."""
    if role == SYSTEM:
        return 0 if state == EMPTY else None
    return int((role == ASSISTANT) != (state == USER))


@lru_cache(maxsize=100_000)
def step(before: tuple[tuple[int, int] | None, ...], initial: int, must_go: bool, truncated: bool):
    """The cheapest way to every state after one more turn.

    ``before`` has for every state its cost and its place among the states when
    their edits so far are sorted as text, or None.  Costs are relative, so that
    few different inputs occur and nearly every turn is a lookup.  Returns the same for
    the states after the turn, what to add to all costs, and for each state the
    state before and the edit.
    """
    best: list[tuple[int, int, int, int] | None] = [None] * 4
    for state, known in enumerate(before):
        if known is None:
            continue
        cost, place = known
        ways = [(state, cost + DELETE, "D")]
        if not must_go:
            for role in (SYSTEM, USER, ASSISTANT):
                inserts = _append(state, role)
                if inserts is None or (role != initial and role == SYSTEM):
                    continue
                price = cost + inserts * INSERT + truncated * TRUNCATED + (role != initial) * REROLE
                ways.append((role, price, "I" * inserts + ("K" if role == initial else "R")))
        for after, price, letters in ways:
            way = (price, place, LETTERS.index(letters), state)
            if best[after] is None or way < best[after]:
                best[after] = way
    found = [way for way in best if way]
    least, order = min(w[0] for w in found), sorted(w[1:3] for w in found)
    after = tuple(w and (w[0] - least, order.index(w[1:3])) for w in best)
    return after, least, tuple((w[3], w[2]) if w else None for w in best)


class Repair:
    """The state of one conversation while its turns stream by."""

    def __init__(self) -> None:
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.turns, self.lowest, self.highest, self.last_turn = 0, None, None, None
        self.previous: tuple | None = None
        self.initial = ""
        self.costs: tuple = ((0, 0), None, None, None)
        self.base = 0
        self.hashes: list = [hashlib.sha256(), None, None, None]
        self.trail = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.rows = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        self.rows += 1
        if turn is not None:
            self.turns += turn != self.last_turn
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest = self.last_turn = turn
        last = LAST_CHARACTER.search(text)
        # an equal turn of the same number is the neighbour in the order of the stream
        duplicate = repeated or self.previous == (turn, role, text)
        truncated = bool(last) and not duplicate and last[0][0] not in ".!?"
        fault = "blank" if not last else "duplicate" if duplicate else "truncated" if truncated else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        self.counts["illegal"] += self.rows > 1 and self.initial + initial not in ("su", "ua", "au")
        self.initial, self.previous = initial, (turn, role, text)

        self.costs, more, ways = step(self.costs, INITIALS.get(initial, EMPTY), not last or duplicate, truncated)
        self.base += more
        hashes, trail = [None] * 4, bytearray(4)
        for state, way in enumerate(ways):
            if way:
                before, edit = way
                trail[state] = before << 3 | edit
                letters = LETTERS[edit]
                hashes[state] = self.hashes[before]
                if letters != "D":
                    kept = role if letters[-1] == "K" else ROLES[state]
                    hashes[state] = self._said(before, letters, state, f"{kept}:{text}")
        self.hashes = hashes
        self.trail.write(trail)

    def _said(self, before: int, letters: str, state: int, line: str):
        """The hash of the repaired conversation ``before``, with inserted turns and ``line`` added."""
        inserted = [] if letters[0] != "I" else ["assistant:" if state == USER else "user:"]
        text = "\n".join([*inserted, line])
        found = self.hashes[before].copy()
        found.update((text if before == EMPTY else "\n" + text).encode("utf-8", "surrogatepass"))
        return found

    def result(self) -> dict:
        closing = {EMPTY: [], SYSTEM: ["user:", "assistant:"], USER: ["assistant:"], ASSISTANT: []}
        cost, _, state = min((known[0] + INSERT * len(closing[s]), known[1], s)
                             for s, known in enumerate(self.costs) if known)
        final = self.hashes[state]
        for line in closing[state]:
            final.update(f"\n{line}".encode())
        span = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        return {"gaps": span, **self.counts, "cost": self.base + cost,
                "audit": self._audit(state) + "I" * len(closing[state]), "repaired_sha256": final.hexdigest()}

    def _audit(self, state: int) -> str:
        """The letters of the edits, read back from the last turn to the first."""
        parts, stop = [], 4 * self.rows
        while stop:
            start = max(0, stop - IN_MEMORY)
            self.trail.seek(start)
            trail, letters = self.trail.read(stop - start), []
            for at in range(len(trail) - 4, -1, -4):
                state, edit = trail[at + state] >> 3, trail[at + state] & 7
                letters.append(LETTERS[edit])
            parts.append("".join(reversed(letters)))
            stop = start
        self.trail.close()
        return "".join(reversed(parts))


def _repeats(turns: DataFrame) -> DataFrame:
    """Messages that a conversation holds more than once, with the first turn that has them."""
    found = turns.groupBy("conv_id", "message").agg(
        F.count("*").alias("n"), F.min("turn").alias("first"), F.bool_or(F.isnull("turn")).alias("unnumbered"))
    return found.where("n > 1").select(
        F.col("conv_id").alias("c"), F.col("message").alias("m"), F.when(~F.col("unnumbered"), F.col("first")).alias("first"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation of ``turns`` and its cheapest repair.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in their order,
    those without a number first and those of one number by role and text; a
    null role or text reads as one space.  Only the first fault of a turn counts:
    ``blank``, then ``duplicate``, then ``truncated``.  ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit: K kept, R role changed, D deleted, I
    inserted; of equally cheap repairs the first in alphabetical order holds.
    ``conversations`` names (by conv_id) conversations that are to be listed even
    if they have no turns.  Turns without conv_id form one conversation.
    """
    blank = F.lit(" ")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"))
    rows = rows.withColumn("message", F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256)))
    repeats = _repeats(rows)
    own = rows.join(repeats, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message") == F.col("m")), "left")
    later = F.col("m").isNotNull() & F.col("turn").isNotNull() & (F.col("first").isNull() | (F.col("turn") > F.col("first")))
    rows = own.select("conv_id", "turn", "role", "text", later.alias("repeated"))
    if conversations is not None:  # a row without a role only names its conversation
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    streamed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
              "truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair = None, None
        for batch in batches:
            done = []
            for conv, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != current:
                    if repair is not None:
                        done.append({"conv_id": current, **repair.result()})
                    current, repair = conv, Repair()
                if role is not None:
                    repair.add(turn, role, text, repeated)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if repair is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair.result()}], schema=arrow)

    return streamed.mapInArrow(run, schema)
