"""Tests for word hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidymill.llm.kernels.hashing import Words


def hash_words(*texts: bytes | None) -> list[int]:
    return Words(pa.array(texts, pa.binary())).hashes().tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.binary(max_size=150), max_size=5))
def test_word_hash_is_independent_of_context(texts):
    words = [word for text in texts for word in (text or b"").split()]
    assert hash_words(*texts) == [hash_words(word)[0] for word in words]


def test_hash_depends_on_every_byte_and_word_length():
    words = {
        filler * position + test_byte + filler * (length - position - 1)
        for filler in (b"a", b"\0")
        for test_byte in (b"a", b"A", b"\0", b"\xff")
        for length in range(1, 100)
        for position in range(length)
    }
    assert len(set(hash_words(b" ".join(words)))) == len(words)


def test_hash_depends_on_block_order():
    first, second = b"abcdefgh", b"12345678"
    assert (
        len(set(hash_words(first + second, second + first, first * 2, second * 2))) == 4
    )
