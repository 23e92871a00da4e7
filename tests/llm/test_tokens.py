import os
from timeit import timeit

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from deliverylens.llm.bpe import PRE_TOKEN, WordCodec, encode_and_decode, has_newer_characters
from deliverylens.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture
def rows(rnd):
    texts = [None, "", " ", "  a  b ", "<s> x </s> <0x0A>", "\n\n\t x", "ΟΔΟΣ Σ", "İstanbul", "x" * 3000, "ab" * 4000,
             "<|endoftext|> hi<|startoftext|>", "<|endoftext|", "日本語 テスト 12345", "\x1c\x85 a　b", "it's WE'LL don't",
             "😀😀 \U0001f468‍👩", "a\0b", "½²", "▁x ▁", "same", "same", "word " * 20000]
    texts += ["".join(rnd.choice("ab cthesion'\n ÉéΣ") for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "again")]


def test_counts_equal_the_library(table, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in rows]
    found = count_tokens(table(rows), f"{FOLDER}/piece_bpe_32k.model", limit=100).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_encoding_and_decoding_equal_the_library(table, rows):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    expected = []
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected.append((i, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    found = encode_and_decode(table(rows), f"{FOLDER}/word_bpe_49k.json").collect()
    found = [(r.doc_id, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in found]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_every_character_encodes_as_in_the_library():
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        own = WordCodec(f.read())
    characters = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x32400), *range(0xE0000, 0xE0200))]
    lines = ["".join(f"a{c}b !{c}! " for c in characters[i:i + 16]) for i in range(0, len(characters), 16)]
    expected = library.encode_batch(lines, add_special_tokens=False)
    assert all(np.array_equal(np.frombuffer(ids, "<u4"), e.ids) for ids, e in zip(own.encode(lines), expected))


def test_looking_for_newer_characters_costs_less_than_splitting_a_text():
    text = "naïve words, été and 日本語 " * 20_000
    assert has_newer_characters(text + "\U000e0fff") and not has_newer_characters(text)
    looking, splitting = (min(timeit(lambda: f(text), number=1) for _ in range(3)) for f in (has_newer_characters, PRE_TOKEN.findall))
    assert looking < splitting


def test_empty_table(table):
    assert count_tokens(table([]), f"{FOLDER}/piece_bpe_32k.model").count() == 0
    assert encode_and_decode(table([]), f"{FOLDER}/word_bpe_49k.json").count() == 0
