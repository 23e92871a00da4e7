"""Byte-pair merging of one word with a heap and a linked list."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def merge_pairs(parts: list[str | None], ranks: dict[str, float], gap: str = "") -> int:
    """Merge neighbouring ``parts``, lowest rank first and leftmost on ties; return how many merges.

    ``ranks`` has the rank of each pair that can merge, under its two parts
    joined by ``gap``.  ``parts``
    is changed in place: a merged part stands where its first part stood, and
    the places of the others hold None.  Each merge costs the logarithm of the
    length, so a "word" of a million characters is no trouble.
    """
    n, rank_of = len(parts), ranks.get
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(n - 1)
        if (rank := rank_of(f"{parts[i]}{gap}{parts[i + 1]}")) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if after[left] != right or after[right] != end:
            continue  # one of the two has merged with another part since
        parts[left] += parts[right]
        parts[right] = None
        after[left], after[right] = end, -1
        merges += 1
        if end < n:
            before[end] = left
            if (rank := rank_of(f"{parts[left]}{gap}{parts[end]}")) is not None:
                heappush(heap, (rank, left, end, after[end]))
        if (previous := before[left]) >= 0:
            if (rank := rank_of(f"{parts[previous]}{gap}{parts[left]}")) is not None:
                heappush(heap, (rank, previous, left, end))
    return merges
