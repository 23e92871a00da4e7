"""Find passwords, tokens and keys in texts.

Three patterns find secrets by their form: values assigned to a credential,
access key ids and long hexadecimal strings.  Beyond them, every value that a
text presents as a credential ("passphrase: ...", "user:...@host") is judged by
how many guesses it would take an attacker.  The cheapest division of the value
into known words, dates, repeats, keyboard walks and characters tried one by one
gives the guesses; placeholders such as "changeme2024" need few and are left
alone.  The attacker's word list is learnt from the texts themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import LOWER, Cache, discard, key_type, map_batches, read_table, slices, texts, written

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: What may stand before a credential's value, and the value itself.
CONTEXT = (r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[ _-]?key)"""
           r"""["']?[ ]{0,9}(?:=>|:=|[:=]|\bis\b)|\bbearer\b)[ ]{0,9}["'`]?([^\s"'`<>]{6,})|://[^\s:/@]{1,99}:([^\s@/]{6,})@""")
CREDENTIAL = re.compile(CONTEXT, re.I | re.A)
CREDENTIAL_BYTES = re.compile(CONTEXT.encode(), re.I)
#: One of these occurs wherever the two case-blind patterns match.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "bearer", "://")

#: Longest word, date, repeat or walk that is looked for in a value.
LONGEST = 32
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
#: Signs often written for letters.
LOOKALIKES = str.maketrans("4@310!$57", "aaeioisst")
DATE = re.compile(r"(?:(?:0?[1-9]|[12]\d|3[01])([-./]?)(?:0?[1-9]|1[0-2])\1(?:19|20)?\d\d"
                  r"|(?:19|20)\d\d([-./]?)(?:0?[1-9]|1[0-2])\2(?:0?[1-9]|[12]\d|3[01]))")
YEAR = re.compile(r"(?:19|20)\d\d")
REPEAT = re.compile(r"(.+?)\1+", re.S)


def character_bits(character: str) -> float:
    """Bits to guess one character of a known kind."""
    if character.isdigit():
        return math.log2(10)
    return math.log2(26 if character.isascii() and character.isalpha() else 33)


def word_bits(piece: str, words: dict[str, int]) -> float:
    """Guesses follow the word list, then ways to capitalise and to write signs for letters."""
    lower = piece.lower()
    plain = lower.translate(LOOKALIKES)
    rank = words.get(lower, words.get(plain))
    if rank is None:
        return math.inf
    capitals = sum(c.isupper() for c in piece)
    if capitals == len(piece) or (capitals == 1 and piece[0].isupper()):
        capitals = 1
    return math.log2(rank + 2) + capitals + (lower not in words) * sum(a != b for a, b in zip(lower, plain))


def walk_bits(piece: str) -> float:
    """Guesses for a walk over neighbouring keys: where it starts, how long it is, every change of direction."""
    places = [KEYS.get(c) for c in piece.lower()]
    if len(piece) < 3 or None in places:
        return math.inf
    moves = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(places, places[1:])]
    if any(abs(down) > 1 or abs(right) > 1 for down, right in moves):
        return math.inf
    return math.log2(len(KEYS)) + math.log2(len(piece)) + 3 * (1 + sum(a != b for a, b in zip(moves, moves[1:])))


def piece_bits(piece: str, words: dict[str, int]) -> float:
    """The fewest bits in which an attacker gets the whole ``piece`` as one thing."""
    if len(piece) == 1:
        return character_bits(piece)
    found = [word_bits(piece, words), walk_bits(piece)]
    if YEAR.fullmatch(piece):
        found.append(math.log2(130))
    elif len(piece) <= 10 and DATE.fullmatch(piece):
        found.append(math.log2(130 * 366))
    repeat = REPEAT.fullmatch(piece)
    if repeat:
        unit = repeat[1]
        found.append(min(piece_bits(unit, words), sum(map(character_bits, unit))) + math.log2(len(piece) / len(unit)) + 1)
    return min(found)


def guess_bits(value: str, words: dict[str, int]) -> float:
    """Binary logarithm of the guesses that ``value`` takes, from its cheapest division into pieces."""
    best = [0.0]
    for stop in range(1, len(value) + 1):
        best.append(min(best[start] + piece_bits(value[start:stop], words)
                        for start in range(max(0, stop - LONGEST), stop)))
    return best[-1]


def common_words(docs: DataFrame, size: int = 30_000) -> dict[str, int]:
    """An attacker's word list: the ``size`` commonest words of the texts with their ranks.

    Counted over all texts, but not inside credentials, so that a secret that is
    repeated a thousand times does not become a word.
    """
    blanks = bytearray(LOWER)
    for code in range(128):
        if not chr(code).isalpha():
            blanks[code] = 32
    blanks = bytes(blanks)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in slices(batch):
            text = "\n".join(part.column("text").to_pylist()).encode()
            found = Counter(CREDENTIAL_BYTES.sub(b" ", text).translate(blanks).split())
            kept = {word: n for word, n in found.items() if 3 <= len(word) <= LONGEST}
            yield {"word": [word.decode() for word in kept], "n": list(kept.values())}

    counted = map_batches(texts(docs).select("text"), count, "word string, n long")
    counted = written(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    # only words from some frequency on, in steps of 4 %, go to the driver
    step = F.floor(F.log("n") * 25).alias("step")
    least, seen = 0, 0
    for row in counted.groupBy(step).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        least, seen = row.step, seen + row.words
        if seen >= size:
            break
    rows = counted.where(step >= least).orderBy(F.desc("n"), "word").limit(size).collect()
    discard(counted)
    return {row.word: rank for rank, row in enumerate(rows)}


def spans_in(text: str, bits: Callable[[str], float], hard: float) -> list[dict]:
    """Secrets of one text, by their start and kind."""
    found = [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), 0, m.end(), bits(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for match in CREDENTIAL.finditer(text):
            start, stop = match.span(1 if match[1] is not None else 2)
            if not any(a <= start and stop <= b for a, _, b, _ in found):
                guesses = bits(text[start:stop])
                if guesses >= hard:
                    found.append((start, 3, stop, guesses))
    return [{"kind": KINDS[kind], "start": start, "end": stop, "bits": guesses} for start, kind, stop, guesses in sorted(found)]


def find_secrets(docs: DataFrame, words: dict[str, int], hard: float = 33) -> DataFrame:
    """doc_id and ``spans`` of every row: kind, start, end (exclusive, in characters) and bits to guess.

    ``bits`` is null where a secret is known by its form alone.  Credentials that
    none of the patterns covers are listed as ``guess`` from ``hard`` bits on.
    Rows keep their number: repeated ids stay repeated, and a null or empty text
    has no spans.
    """
    schema = f"doc_id {key_type(docs)}, spans array<struct<kind: string, start: int, end: int, bits: double>>"

    def scan(batch: pa.RecordBatch) -> Iterator[dict]:
        bits = Cache(lambda value: guess_bits(value, words), limit=10_000)
        for part in slices(batch):
            found = [spans_in(text, bits.__getitem__, hard) for text in part.column("text").to_pylist()]
            yield {"doc_id": part.column("doc_id"), "spans": found}

    return map_batches(texts(docs), scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, common_words(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "guess")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), number("guess"))
