"""Finding licence notices in documents with MinHash bands over overlapping windows.

For every length of notice, each document is cut into windows of that many
words, an eighth of their length apart.  Each of twelve hash functions gives a
window and a notice their smallest shingle hash.  One agreement in twelve makes
a notice a candidate: at a similarity of 0.5, the worst that a notice with a
quarter of its shingles changed can meet between two windows, that is missed
once in 4,000 times.  How many of the notice's shingles the text really
contains then settles the match, and the words that tell related licences apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import key_type, map_batches, read_table, texts
from deliverylens.llm.decontamination import WORDS
from deliverylens.llm.fingerprints import grams, mixed
from deliverylens.llm.license_texts import FOREIGN, LICENSES, TELLING

SHINGLE, BANDS = 5, 12
SEEDS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))


def minima(shingles: np.ndarray, widths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For windows of each of the ``widths`` (ascending), an eighth apart: starts, and smallest hash per band."""
    lowest, span = mixed(shingles[:, None] ^ SEEDS), 1
    for width in widths:
        size = min(width, len(shingles))
        while span * 2 <= size:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        last = len(shingles) - size
        at = np.append(np.arange(0, last, max(1, width // 8)), last)
        yield at, np.minimum(lowest[at], lowest[at + size - span])


def has(codes: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words ``phrase`` follow each other in ``codes``."""
    return bool(np.isin(grams(phrase, len(phrase)), grams(codes, len(phrase))).any())


def best_of(matches: list[dict]) -> list[dict]:
    """Of matches that share over half of the shorter one, only that with most shingles."""
    kept: list[dict] = []
    for match in sorted(matches, key=lambda m: (-m["shingles"], m["start"], m["license"])):
        if all(2 * (min(match["stop"], k["stop"]) - max(match["start"], k["start"]))
               <= min(match["stop"] - match["start"], k["stop"] - k["start"]) for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: (m["start"], m["stop"], m["license"]))


def listed(matches: list[dict]) -> list[dict]:
    return [{k: v for k, v in m.items() if k != "shingles"} for m in best_of(matches)]


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = LICENSES, containment: float = 0.75) -> DataFrame:
    """Find licence notices: doc_id, licenses, matches.

    A notice matches where a passage of its length and an eighth more on either
    side contains at least ``containment`` of its distinct 5-word shingles.
    Letters and digits make words, A-Z in lower case.  ``matches`` lists licence, first word, end
    and containment of the best passage of each stretch of matching windows, and
    of overlapping notices the one that explains most of the text;
    ``licenses`` the distinct licences in order.  Returns one row per input row;
    null and empty texts match nothing.  A notice of fewer than five words is one
    shingle, which must occur as it is.
    """
    known: dict[int, list] = {}
    short: list[tuple[str, int, int]] = []
    for name, versions in notices.items():
        for codes in (WORDS(v.encode()) for v in versions):
            if len(codes) < SHINGLE:
                short.append((name, len(codes), grams(codes, len(codes))[0]))
                continue
            shingles = grams(codes, SHINGLE)
            _, bands = next(minima(shingles, [len(shingles)]))
            telling = [p for p in (WORDS(t.encode()) for t in TELLING.get(name, [])) if has(codes, p)]
            foreign = [WORDS(t.encode()) for t in FOREIGN.get(name, [])]
            known.setdefault(len(shingles), []).append((name, np.unique(shingles), bands[0], telling, foreign))
    every = np.unique(np.concatenate([np.zeros(1, np.uint64), *(w for group in known.values() for _, w, *_ in group)]))
    # a text with fewer shingles than this cannot match any notice of that length
    least = {width: containment * min(len(wanted) for _, wanted, *_ in known[width]) for width in sorted(known)}

    def matches(codes: np.ndarray) -> list[dict]:
        shingles = grams(codes, SHINGLE)
        brief = {size: grams(codes, size) for size in {size for _, size, _ in short} if size <= len(codes)}
        out = [{"license": name, "start": start, "shingles": 1, "stop": start + size, "containment": 1.0}
               for name, size, code in short if size in brief for start in np.flatnonzero(brief[size] == code).tolist()]
        # most texts share no shingle with any notice
        if not (every[np.minimum(np.searchsorted(every, shingles), len(every) - 1)] == shingles).any():
            return listed(out)
        widths = [width for width, fewest in least.items() if fewest <= len(shingles)]
        for width, (at, lowest) in zip(widths, minima(shingles, widths) if widths else ()):
            size, step = min(width, len(shingles)), max(1, width // 8)
            for name, wanted, bands, telling, foreign in known[width]:
                best = None
                for start in at[(lowest == bands).any(axis=1)].tolist():
                    first, last = max(0, start - step), min(len(shingles), start + size + step)
                    inside = np.flatnonzero(np.isin(shingles[first:last], wanted))
                    n = len(np.unique(shingles[first:last][inside]))
                    if n < containment * len(wanted):
                        continue
                    found = {"license": name, "start": first + int(inside[0]), "shingles": n,
                             "stop": first + int(inside[-1]) + SHINGLE, "containment": n / len(wanted)}
                    passage = codes[found["start"]:found["stop"]]
                    if not all(has(passage, p) for p in telling) or any(has(passage, p) for p in foreign):
                        continue
                    if best and found["start"] < best["stop"]:
                        if n > best["shingles"]:
                            best.update(found)
                    else:
                        out.append(best := found)
        return listed(out)

    def step(batch: pa.RecordBatch):
        yield {"doc_id": batch.column("doc_id"),
               "matches": [matches(WORDS(text.as_py())) for text in batch.column("text")]}

    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))
    found = map_batches(rows, step, f"doc_id {key_type(rows)}, "
                        "matches array<struct<license:string,start:int,stop:int,containment:double>>")
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that the ``documents`` declare."""
    return find_licenses(read_table(spark, folder, "documents"))
