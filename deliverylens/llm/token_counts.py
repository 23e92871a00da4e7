"""Counting the tokens of every document without making any tokens.

The number of tokens is the number of initial symbols minus the number of
merges.  Merges never cross from a letter to a following space, so every
distinct word is merged once and its count reused wherever the word returns.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.corpus import Cache, key_type, map_batches, read_table, texts
from deliverylens.llm.merging import merge_pairs

#: How the vocabulary writes a space.
SPACE = "▁"
PIECE = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter:
    """Token counts under a SentencePiece BPE vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.library
        ids = range(p.get_piece_size())
        if any(p.is_unused(i) for i in ids):
            raise ValueError("vocabularies with unused pieces are not supported")
        known = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.rank = {p.id_to_piece(i): -p.get_score(i) for i in known}
        self.bytewise = any(p.is_byte(i) for i in ids)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("a piece holds a space after a letter, so words cannot be counted alone")
        if any(c not in self.rank for piece in self.rank for c in piece):
            raise ValueError("a piece holds a character that is no piece itself")
        if not self.bytewise:
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        self.counts = Cache(self.count_piece)

    def count_piece(self, piece: str) -> int:
        symbols = sum(1 if c in self.rank else len(c.encode()) for c in piece)
        return symbols - merge_pairs(list(piece), self.rank)

    def count(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, PIECE.findall(self.library.normalize(text))))


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    """One counter per worker process and vocabulary, with all the words it has seen."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count bytes and tokens per document: doc_id, n_bytes, n_tokens, over_limit.

    Returns one row per input row.  An empty or null text has no bytes and no
    tokens; a null doc_id is kept as it is.  Strings that look like special
    tokens are ordinary text.  ``over_limit`` tells whether a document has more
    than ``limit`` tokens.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary file, some 0.5 MB

    def step(batch: pa.RecordBatch):
        count = counter(model.value).count
        yield {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
               "n_tokens": [count(text.as_py()) for text in batch.column("text")]}

    rows = texts(docs)
    rows = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = map_batches(rows, step, f"doc_id {key_type(rows)}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model)
