"""Byte-pair encoding by speculation: propose the longest tokens, verify, merge only on failure.

A sequence of tokens is the true encoding of a word exactly when every token
encodes to itself and no merge would ever join two neighbours.  Longest-match
tokenisation is fast and mostly right, and checking all pairs of neighbours of
a whole batch of words takes a few array operations.  Words that fail the
check are merged pair by pair.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverylens.llm.corpus import key_type, map_batches, read_table, slices, texts
from deliverylens.llm.merging import merge_pairs

#: The vocabulary's own split pattern; white space is Unicode's.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
END = "</w>"
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def newer_characters() -> np.ndarray:
    """For every code point, whether Python's Unicode tables don't know it yet and so can't tell a letter from a sign."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def has_newer_characters(text: str) -> bool:
    return not text.isascii() and bool(newer_characters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any())


class WordCodec:
    """Encoder and decoder for a lower-casing byte-level vocabulary with word ends."""

    def __init__(self, definition: bytes, limit: int = 600_000):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("expected a BPE vocabulary whose words end in </w>")
        self.ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.tokens = {i: t for t, i in (self.ids | special).items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {f"{a} {b}": r for r, (a, b) in reversed(list(enumerate(pairs)))}

        size = max(self.tokens) + 1
        left, right = (np.array([self.ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.size, order = size, np.argsort(left * size + right, kind="stable")
        self.pair_keys, self.pair_ranks = (left * size + right)[order], order
        # how each token is made: by the merge of that rank (-1: it is a single symbol), from these two
        self.born, self.first, self.last = (np.full(size, -1, np.int64) for _ in range(3))
        for values, source in ((self.born, np.arange(len(pairs))), (self.first, left), (self.last, right)):
            values[made[::-1]] = source[::-1]
        whole = self.apart(left, right, self.born[made]) & (self.born[made] == np.arange(len(pairs)))
        sound = self.born < 0
        for a, b, token, fine in zip(left.tolist(), right.tolist(), made.tolist(), whole.tolist()):
            if fine and sound[a] and sound[b]:
                sound[token] = True
        # tokens that encode to themselves; "\0" marks a word's end in one character
        self.proposals = {t.replace(END, "\0"): i for t, i in self.ids.items() if sound[i]}
        self.longest = max(map(len, self.proposals))
        self.letters = byte_letters()
        self.library = Tokenizer.from_str(definition.decode())
        self.words: dict[str, bytes] = {}
        self.limit = limit

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps each ``left`` token and the ``right`` one after it apart.

        Walks back through the merges that made the two tokens.  At each moment
        a symbol x ends the left token's text and a symbol y begins the right
        one's; they would merge if their own merge came before the one that took
        x, and not after the one that took y (of equal merges the leftmost goes
        first).  ``until``: look only at merges before that rank.
        """
        fine = np.ones(len(left), bool)
        at, x, y = np.arange(len(left)), left, right
        x_taken = y_taken = np.full(len(left), NEVER) if until is None else until
        while len(at):
            key = x * self.size + y
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[found] == key, self.pair_ranks[found], NEVER)
            joined = (rank < x_taken) & (rank <= y_taken)
            fine[at[joined]] = False
            x_born, y_born = self.born[x], self.born[y]
            back_x = x_born > y_born
            back_y = ~back_x & (y_born >= 0)
            x_taken, x = np.where(back_x, x_born, x_taken), np.where(back_x, self.last[x], x)
            y_taken, y = np.where(back_y, y_born, y_taken), np.where(back_y, self.first[y], y)
            more = ~joined & (back_x | back_y)
            at, x, y, x_taken, y_taken = at[more], x[more], y[more], x_taken[more], y_taken[more]
        return fine

    def propose(self, word: str) -> list[int]:
        """The longest known token at each place; empty if there is none."""
        out, at, end = [], 0, len(word)
        while at < end:
            for stop in range(min(end, at + self.longest), at, -1):
                # the end mark belongs to the last letter and never stands alone
                if stop != end - 1 and (token := self.proposals.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
            else:
                return []
        return out

    def merge(self, word: str) -> list[int]:
        parts = [*word[:-2], word[-2] + END]
        merge_pairs(parts, self.rank, " ")
        return [self.ids[p] for p in parts if p is not None]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words together and keep their tokens."""
        words = list(words)
        if not words:
            return
        letters = [w.encode().decode("latin-1").translate(self.letters) + "\0" for w in words]
        proposed = [self.propose(w) for w in letters]
        sizes = np.array([len(p) for p in proposed])
        flat = np.array([i for p in proposed for i in p], np.int64)
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = word_of[1:] == word_of[:-1]
        fine = self.apart(flat[:-1][inside], flat[1:][inside])
        failed = sizes == 0
        failed[word_of[1:][inside][~fine]] = True
        for word, text, tokens, again in zip(words, letters, proposed, failed.tolist()):
            self.words[word] = np.array(self.merge(text) if again else tokens, "<u4").tobytes()

    def normalize(self, text: str) -> str:
        # lower-casing goes letter by letter: a capital sigma at a word's end is no exception
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def plain_words(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if not has_newer_characters(text):
            return PRE_TOKEN.findall(self.normalize(text))
        # only the tokenizer's own rules know these characters
        normal = self.library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def pre_tokens(self, text: str) -> list[str]:
        """Normalised words, and special tokens as they are."""
        if not self.split or "<" not in text:
            return self.plain_words(text)
        out = []
        for piece in self.split.split(text):
            out += [piece] if piece in self.special else self.plain_words(piece)
        return out

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        found = [self.pre_tokens(text) for text in texts]
        if len(self.words) > self.limit:
            self.words.clear()
        # no word looks like a special token: the split pattern parts letters from signs
        self.words |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.learn(set().union(*found) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in found]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: bytes) -> WordCodec:
    """One codec per worker process and vocabulary, with all the words it has seen."""
    return WordCodec(definition)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text and decode the ids again: doc_id, n_tokens, token_ids, decoded.

    ``token_ids`` holds the ids packed as little-endian unsigned 32-bit
    integers, the form in which training jobs map token files.  Returns one row
    per input row.  An empty or null text has no tokens and decodes to an empty
    text; a null doc_id is kept as it is.  Special tokens written out in a text
    become those tokens.
    """
    with open(tokenizer_path, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary file, some 3 MB

    def step(batch: pa.RecordBatch):
        own = codec(definition.value)
        for part in slices(batch):
            ids = own.encode(part.column("text").to_pylist())
            yield {"doc_id": part.column("doc_id"), "n_tokens": [len(i) // 4 for i in ids],
                   "token_ids": ids, "decoded": list(map(own.decode, ids))}

    rows = texts(docs)
    return map_batches(rows, step, f"doc_id {key_type(rows)}, n_tokens long, token_ids binary, decoded string")


def word_vocabulary() -> str:
    """The path of the 49,408-token vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of ``documents``, to compare encodings between runs."""
    return encode_and_decode(read_table(spark, folder, "documents"), word_vocabulary()).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
