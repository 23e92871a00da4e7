import numpy as np
import pytest

from deliverylens.llm.fingerprints import SPACE, WordReader, distinct


@pytest.mark.parametrize("stretch", [8, 2**18])
def test_equal_words_have_equal_codes(rnd, monkeypatch, stretch):
    monkeypatch.setattr(WordReader, "STRETCH", stretch)
    read = WordReader(SPACE, lower=True)
    words = [bytes(rnd.choice(b"abAB\xc3\xa9\0 \n") for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    for text in (b"", b" ", b"a", b" aA\t", b"x" * 100, b" ".join(words), b"\r\n".join(words) + b" "):
        expected = text.lower().split()
        codes = read(text).tolist()
        assert len(codes) == len(expected)
        assert len(set(codes)) == len(set(expected)) == len(set(zip(codes, expected)))


def test_case_counts_on_request():
    a, b = WordReader(SPACE, lower=False)(b"Word word")
    assert a != b


def test_distinct(rnd):
    assert distinct(np.array([], np.uint64)).tolist() == []
    assert distinct(np.array([3, 1, 3, 2, 1])).tolist() == [1, 2, 3]
