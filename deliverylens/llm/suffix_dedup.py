"""Removing repeated byte strings with suffix arrays, sorted in two stages.

A suffix is either smaller or larger than the one that starts a byte later.
Only the smaller ones are sorted directly.  The larger ones follow from them:
scanning the suffixes in order, the one that starts a byte earlier goes to the
next free place among those with its first byte.  The scan takes whole buckets
of equal first bytes at a time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import key_type, map_batches, read_table, slices
from deliverylens.llm.repeats import BLOCK, Block, Passages, merged, repeated_ranges


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number in text order; past the end come zeros."""
    padded = np.pad(text, (0, 8)).astype(np.uint64)
    for span in (1, 2, 4):
        padded = (padded << np.uint64(8 * span)) | np.append(padded[span:], np.zeros(span, np.uint64))
    return padded[:len(text)]


def sort_directly(at: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ``at`` in order of their first ``depth`` bytes, eight at a time and only while they tie."""
    at = at[np.argsort(keys[at])]
    last = len(keys) - 1
    new = np.append(True, keys[at][1:] != keys[at][:-1])[:len(at)]  # where another group of ties begins
    for offset in range(8, depth, 8):
        # groups whose members are all equal up to the full depth are in order already
        differs = np.flatnonzero(~new)
        equal = np.ones(len(differs), bool)
        for step in range(offset, depth, 8):
            equal[equal] = (keys[np.minimum(at[differs[equal]] + step, last)]
                            == keys[np.minimum(at[differs[equal] - 1] + step, last)])
        group = np.cumsum(new) - 1
        mixed = np.zeros(group[-1] + 1 if len(group) else 0, bool)
        mixed[group[differs[~equal]]] = True
        tied = np.flatnonzero(mixed[group])
        if not len(tied):
            break
        next_keys, own = keys[np.minimum(at[tied] + offset, last)], group[tied]
        by_key = np.argsort(next_keys)
        place = np.empty(len(tied), np.int64)
        place[by_key] = np.cumsum(np.append(False, next_keys[by_key][1:] != next_keys[by_key][:-1]))
        again = np.argsort(own * len(tied) + place)
        at[tied], place = at[tied][again], place[again]
        new[tied[1:]] |= (own[1:] == own[:-1]) & (place[1:] != place[:-1])
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` bytes at least."""
    n = len(text)
    changes = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    change = changes[np.searchsorted(changes, np.arange(n))]  # where each run of equal bytes ends
    smaller = np.append(text, 0)[change] < np.append(text, 0)[change + 1]
    direct = sort_directly(np.flatnonzero(smaller), packed(text), depth)
    from_byte = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def scan(bucket: np.ndarray, byte: int) -> np.ndarray:
        """Place the larger suffixes one byte before ``bucket``; return those with the same first byte."""
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, ends = before[order], np.searchsorted(first[order], np.arange(257))
        for b in np.unique(first).tolist():
            induced[b].append(before[ends[b]:ends[b + 1]])
        return before[ends[byte]:ends[byte + 1]]

    out = []
    if n and not smaller[n - 1]:
        induced[text[n - 1]].append(np.array([n - 1]))  # nothing follows the last suffix
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = scan(wave, byte)
        out.append(direct[from_byte[byte]:from_byte[byte + 1]])
        scan(out[-1], byte)
    return np.concatenate(out)


def search(block: Block, window: int) -> np.ndarray:
    """Which bytes of the block start a window that a passage of a smaller doc holds too."""
    text, lengths = block.symbols, block.end - block.begin
    doc = np.repeat(block.doc, lengths)
    room = np.repeat(block.end, lengths) - np.arange(len(text))
    order = suffix_array(text, window)
    order = order[room[order] >= window]
    keys = packed(text)
    same = np.arange(len(order) - 1) if len(order) else order
    for offset in [*range(0, window - 8, 8), window - 8]:  # common prefixes of neighbours
        same = same[keys[order[same] + offset] == keys[order[same + 1] + offset]]
    starts = np.zeros(len(text), bool)
    if len(same):
        first = np.delete(np.arange(len(order)), same + 1)
        lowest = np.minimum.reduceat(doc[order], first)
        starts[order] = np.repeat(lowest, np.diff(np.append(first, len(order)))) < doc[order]
    return starts


def bytes_kind(window: int) -> Passages:
    return Passages(window, 20, lambda text: np.frombuffer(text, np.uint8), lambda block: search(block, window))


def remove_repeats(docs: DataFrame, window: int = 50, beside: Column | None = None) -> DataFrame:
    """Remove bytes that repeat smaller documents: doc_id, n_bytes, n_spans, n_removed, spans, kept.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a
    document with a smaller doc_id, judged on the texts as they come in.
    ``spans`` are the removed ranges [start, stop), ``kept`` the bytes that
    stay; they may cut a character in two.  ``beside``, if given, is a value of each
    row that comes back in a column of that name.

    Returns one row per input row.  An empty or null text has no bytes.  Rows
    with the same doc_id never count as repeats of each other and lose what any
    of them repeats from smaller ones at the same place.  A row without doc_id
    keeps all its bytes and does not count for others.
    """
    if window < 24:
        raise ValueError("windows under 24 bytes would need shorter anchors")
    extra = [] if beside is None else [beside.alias("beside")]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"), *extra)
    ranges = repeated_ranges(keyed.select("doc", "text"), bytes_kind(window))

    def step(batch: pa.RecordBatch):
        for part in slices(batch, size=BLOCK):
            out = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "spans": [], "kept": []}
            for doc, text, ranges in zip(*(part.column(c) for c in ("doc", "text", "ranges"))):
                text, spans = text.as_py(), joined(ranges, len(text.as_buffer()))
                edges = [0, *(e for span in spans for e in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                values = (doc.as_py(), len(text), len(text) - len(kept), len(spans),
                          [{"start": a, "stop": b} for a, b in spans], kept)
                for name, value in zip(out, values):
                    out[name].append(value)
            yield out | {c: part.column(c) for c in part.schema.names if c == "beside"}

    return map_batches(
        keyed.join(ranges, "doc", "left"), step,
        "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:int,stop:int>>, kept binary"
        + (f", beside {key_type(keyed, 'beside')}" if extra else ""))


def joined(ranges: pa.ListScalar, size: int) -> list[tuple[int, int]]:
    """The ranges of one document in order, joined where they touch and cut at its end."""
    if not ranges.is_valid:
        return []
    start, stop = (ranges.values.field(c).to_numpy() for c in ("start", "stop"))
    order = np.argsort(start, kind="stable")
    first, last = merged(start[order], stop[order])
    return [(a, min(b, size)) for a, b in zip(first.tolist(), last.tolist()) if a < size]


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents`` without 50-byte strings of earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
