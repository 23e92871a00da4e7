"""Fingerprints of token sequences: hashed k-grams and their selection by winnowing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.corpus import LOWER

#: Odd multipliers for rolling hashes; two of them make independent 64-bit halves of a digest.
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor^2... modulo 2^64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, factor, np.uint64)))


class WordReader:
    """Reads the words of a text as 64-bit codes, the same in every process, without making a string of any.

    A word's code is a polynomial of its bytes.  Running sums over the text give
    those of all words at once, a stretch of the text at a time.
    """

    STRETCH = 2**18
    UP, DOWN = int(FACTORS[0]), pow(int(FACTORS[0]), -1, 2**64)

    def __init__(self, separators: bytes, lower: bool):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * FACTORS[1])
        if lower:
            self.values = self.values[np.frombuffer(bytes(range(256)).translate(LOWER), np.uint8)]
        self.up, self.down = powers(self.UP, self.STRETCH), powers(self.DOWN, self.STRETCH)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.inside[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = edges[::2], edges[1::2]
        if len(data) <= self.STRETCH:
            return self.codes(data, start, stop)
        parts, first = [data[:0].astype(np.uint64)], 0
        while first < len(start):
            last = max(first + 1, int(np.searchsorted(stop, start[first] + self.STRETCH, side="right")))
            at = start[first]
            parts.append(self.codes(data[at:stop[last - 1]], start[first:last] - at, stop[first:last] - at))
            first = last
        return np.concatenate(parts)

    def codes(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        up, down = self.up, self.down
        if len(data) > len(up):  # a single word longer than a stretch
            up, down = powers(self.UP, len(data)), self.down[:1]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * up[:len(data)], out=sums[1:])
        return mixed((sums[stop] - sums[start]) * down[start])


#: What separates words for most operators: ASCII white space.
SPACE = b" \t\n\v\f\r"


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def grams(codes: np.ndarray, k: int, factor: np.uint64 = FACTORS[0]) -> np.ndarray:
    """A hash of every ``k`` consecutive codes, put together in doubling spans; none if there are fewer."""
    if len(codes) < k:
        return codes[:0]
    span, power = 1, int(factor)
    while span < k:
        shift = min(span, k - span)
        codes = codes[:-shift] * np.uint64(power) + codes[shift:]
        span, power = span + shift, power * power % 2**64
    return mixed(codes)


def stretches(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch codes[start:stop), the same wherever it lies."""
    up, down = (powers(f, len(codes) + 1) for f in (int(FACTORS[1]), pow(int(FACTORS[1]), -1, 2**64)))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[stop] - sums[start]) * down[start]).view(np.int64)


def sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Every ``width`` consecutive values put together by ``best``, such as np.minimum, in doubling spans."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def winnowed(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the minimum of some ``width`` consecutive hashes.

    Equal stretches of ``width`` hashes select equal positions wherever they
    occur, so two texts that share such a stretch share a selected hash.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    lowest = np.pad(sliding(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(sliding(np.maximum, lowest, width) == hashes)


#: log2 of the number of bits in a bitmap
BITS = 26


def slots(hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for each 64-bit hash."""
    return (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Bitmap:
    """Which hashes may occur in a table: 8 MB, however large the table is.

    It never misses a hash that occurs.  The fuller it gets, the more others it
    lets through, so whoever uses it compares exactly afterwards.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Bitmap:
        """The bitmap of the column ``slot``, gathered in 2,048 blocks of bits at most."""
        slot = F.col("slot") + 1
        blocks = (rows.groupBy(F.bitmap_bucket_number(slot).alias("block"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        bits = np.zeros(2**BITS // 8, np.uint8)
        for block, part in blocks:
            start = (block - 1) * len(part)
            bits[start:start + len(part)] = np.frombuffer(part, np.uint8)
        return cls(bits)

    def holds(self, slot: np.ndarray) -> np.ndarray:
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
