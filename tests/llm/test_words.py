"""Tests for word tokenization and hashing against a plain Python reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from skygauge.llm.words import TokenizedTexts, window_hashes

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"abcdefgh",
    b" ",
    b"\n",
    b"\x0b",
    b"\x1c",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = TokenizedTexts(texts)
    expected = [text.split() for text in texts]
    assert tokenized.strings().to_pylist() == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))

    windows = [
        tuple(words[i : i + length])
        for words in expected
        for i in range(len(words) - length + 1)
    ]
    hashes = window_hashes(tokenized.hashes(), length)[
        tokenized.window_starts(length)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_words_that_collide_under_polynomial_hashing_have_distinct_hashes():
    thue_morse = bytes(97 + position.bit_count() % 2 for position in range(1 << 14))
    complement = thue_morse.translate(bytes.maketrans(b"ab", b"ba"))
    assert len(set(TokenizedTexts([thue_morse, complement]).hashes())) == 2
