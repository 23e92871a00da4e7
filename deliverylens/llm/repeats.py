"""Finding passages that documents share, without comparing documents pair by pair.

A passage counts from ``window`` symbols (bytes or words) on.  Of every
``window - gram + 1`` consecutive gram hashes the lowest is an anchor, so equal
windows hold equal anchors.  The steps:

1. Every anchor stands for the passage around it, which holds all windows over
   the anchor.  Anchors meet with a hash of that passage, not with its text.
2. Anchors that only one document has are dropped; nearly all are.  Of equal
   passages the one in the smallest document speaks for the others, which repeat it.
3. Where different passages share an anchor, their texts are fetched and meet in
   blocks that are searched for common windows.

So copies cost a few bytes per anchor however many there are, and only the edges of
what documents share are moved as text.  How a block is searched is up to the
caller: see ``suffix_dedup`` and ``index_dedup``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.corpus import map_batches, slices, written
from deliverylens.llm.fingerprints import grams, stretches, winnowed

#: Bits of an anchor: enough to tell anchors apart, few enough to move cheaply.
ANCHOR = np.uint64(2**48 - 1)
#: Bytes of text read together.
BLOCK = 3_000_000
#: Bytes of passages searched together; a search takes many times as much memory.
SEARCHED = 1_000_000
RANGE = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
SIFTED = pa.schema([("anchor", pa.int64()), *RANGE])


@dataclass
class Block:
    """Passages put one after another: their symbols, where each begins and ends, and its document and place there."""

    symbols: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    start: np.ndarray

    @property
    def begin(self) -> np.ndarray:
        return np.append(0, self.end[:-1])


@dataclass
class Passages:
    """How to read a text, and how to search a block of passages."""

    window: int
    gram: int
    #: the text's symbols as numbers
    symbols: Callable[[bytes], np.ndarray]
    #: which symbols of the block start a window that also starts in a passage of a smaller doc
    search: Callable[[Block], np.ndarray]

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        hashes = grams(symbols.astype(np.uint64), self.gram)
        at = winnowed(hashes, self.window - self.gram + 1)
        return at, (hashes[at] & ANCHOR).view(np.int64)

    def around(self, at: np.ndarray, begin: np.ndarray | int, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges that hold every window over each of the grams ``at``, between ``begin`` and ``end``."""
        return np.maximum(begin, at - (self.window - self.gram)), np.minimum(end, at + self.window)

    def repeated(self, block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Ranges of the documents that the windows from ``starts`` cover: doc, start, stop."""
        at = np.flatnonzero(starts)
        passage = np.searchsorted(block.end, at, side="right")
        new = np.append(True, (np.diff(at) > self.window) | (np.diff(passage) > 0))[:len(at)]
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        shift = (block.start - block.begin)[passage[new]]
        return {"doc": block.doc[passage[new]], "start": first + shift, "stop": last + self.window + shift}


def merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges joined where they touch; ``start`` is in order."""
    if not len(start):
        return start, stop
    ends = np.maximum.accumulate(stop)
    new = np.flatnonzero(np.append(True, start[1:] > ends[:-1]))
    return start[new], ends[np.append(new[1:], len(start)) - 1]


def repeats(anchor: np.ndarray, context: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by anchor, context and doc, and which rows in that order repeat the context of a smaller doc."""
    order = np.lexsort((doc, context, anchor))
    anchor, context, doc = anchor[order], context[order], doc[order]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))[:len(doc)]
    return order, doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]


def passages(docs: DataFrame, kind: Passages) -> DataFrame:
    """The passages around all anchors: anchor, context (a hash of the passage), doc, start, stop, known.

    Documents that are read together are compared at once: what repeats a smaller one of
    them is ``known``, under an anchor that means nothing.
    """

    def step(batch: pa.RecordBatch):
        for part in slices(batch, size=BLOCK):
            found = []
            for row, text in enumerate(part.column("text")):
                symbols = kind.symbols(text.as_py())
                at, anchor = kind.anchors(symbols)
                start, stop = kind.around(at, 0, len(symbols))
                found.append((anchor, stretches(symbols, start, stop), np.full(len(at), row), start, stop))
            anchor, context, row, start, stop = map(np.concatenate, zip(*found))
            doc = part.column("doc").to_numpy()
            order, again = repeats(anchor, context, doc[row])
            known, rest = np.sort(order[again]), order[~again]
            yield {"anchor": anchor[rest], "context": context[rest], "doc": doc[row[rest]], "start": start[rest],
                   "stop": stop[rest], "known": np.zeros(len(rest), bool)}
            rows = row[known] << 32  # keeps the ranges of different rows apart
            first, last = merged(start[known] + rows, stop[known] + rows)
            row = first >> 32
            yield {"anchor": doc[row], "context": first, "doc": doc[row], "start": first - (row << 32),
                   "stop": last - (row << 32), "known": np.ones(len(row), bool)}

    return map_batches(docs.where("doc is not null"), step,
                       "anchor long, context long, doc long, start int, stop int, known boolean")


def sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges that repeat a smaller document, without anchor, and those whose texts are to be searched, with it."""
    for table in by_anchor(batches, BLOCK):
        known = table["known"].to_numpy()
        anchor, context, doc, start, stop = (table[c].to_numpy() for c in ("anchor", "context", "doc", "start", "stop"))
        yield pa.RecordBatch.from_pydict({"anchor": pa.nulls(int(known.sum()), pa.int64()), "doc": doc[known],
                                          "start": start[known], "stop": stop[known]}, schema=SIFTED)
        anchor, context, doc, start, stop = (x[~known] for x in (anchor, context, doc, start, stop))
        if not len(doc):
            continue
        order, again = repeats(anchor, context, doc)
        anchor, doc, start, stop = (x[order] for x in (anchor, doc, start, stop))
        # a search needs passages of several documents
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        least = np.minimum.reduceat(doc, first)
        most = np.maximum.reduceat(np.where(again, np.iinfo(np.int64).min, doc), first)
        several = np.repeat(least < most, np.diff(np.append(first, len(doc))))
        chosen = again | several
        yield pa.RecordBatch.from_pydict(
            {"anchor": pa.array(anchor[chosen], mask=again[chosen]), "doc": doc[chosen], "start": start[chosen],
             "stop": stop[chosen]}, schema=SIFTED)


def repeated_ranges(docs: DataFrame, kind: Passages) -> DataFrame:
    """Ranges of symbols that repeat passages of smaller documents: doc, ranges of [start, stop).

    ``docs`` has doc (long) and text (binary).  A symbol is in a range if a
    window over it also starts in a document with a smaller ``doc``.  Rows without
    ``doc`` play no part.
    """

    def fetch(batch: pa.RecordBatch):
        for part in slices(batch, size=BLOCK):
            found: list[list] = [[], [], [], []]
            text_of: list[bytes] = []
            for doc, text, wanted in zip(*(part.column(c) for c in ("doc", "text", "wanted"))):
                if not wanted.is_valid:
                    continue
                symbols = kind.symbols(text.as_py())
                anchor, start, stop = (wanted.values.field(c).to_numpy() for c in ("anchor", "start", "stop"))
                inside = stop <= len(symbols)  # a row may share its id with a longer one
                for values, more in zip(found, (anchor, np.full(len(anchor), doc.as_py()), start, stop)):
                    values.append(more[inside])
                data, size = symbols.tobytes(), symbols.itemsize
                text_of += [data[a * size:b * size] for a, b in zip(start[inside].tolist(), stop[inside].tolist())]
            if text_of:
                yield dict(zip(("anchor", "doc", "start", "stop"), map(np.concatenate, found))) | {"passage": text_of}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = kind.symbols(b"").dtype
        for table in by_anchor(batches, SEARCHED):
            doc, start, stop = (table[c].to_numpy() for c in ("doc", "start", "stop"))
            text = np.frombuffer(b"".join(table["passage"].to_pylist()), dtype)
            block = Block(text, np.cumsum(stop - start, dtype=np.int64), doc, start)
            yield pa.RecordBatch.from_pydict(kind.repeated(block, kind.search(block)), schema=RANGE)

    # neighbours by anchor, so that a block holds all passages of its anchors
    met = passages(docs, kind).repartition("anchor").sortWithinPartitions("anchor")
    met = written(met.mapInArrow(sifted, "anchor long, doc long, start int, stop int"), "passages")
    wanted = met.where("anchor is not null").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "start", "stop")).alias("wanted"))
    texts = map_batches(docs.join(wanted, "doc", "left"), fetch, "anchor long, doc long, start int, stop int, passage binary")
    found = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc long, start int, stop int")
    known = met.where("anchor is null").select("doc", "start", "stop")
    return known.union(found).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def by_anchor(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Blocks of about ``size`` bytes from batches in order of anchor; no anchor is in two blocks."""
    held: list[pa.RecordBatch] = []
    for batch in (part for whole in batches for part in pieces(whole, size // 8)):
        held.append(batch)
        if sum(b.nbytes for b in held) < size:
            continue
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)
