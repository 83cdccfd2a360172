"""Test the array kernels against simple reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.blocks import ShuffleChannel
from snapledger.llm.tokens import RollingHash, Tokenizer, iter_chunks, mix64

LETTER_SYMBOL_TOKENIZER = Tokenizer(word=r"\p{L}", sign=r"\S")


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab é.。😀\n")))
def test_tokenizer_matches_reference_regex(texts):
    tokens = LETTER_SYMBOL_TOKENIZER(pa.array(["sliced off", *texts])[1:])
    decoded = tokens.vocabulary.take(tokens.codes).to_pylist()
    actual = [
        decoded[start:end]
        for start, end in zip(tokens.bounds, tokens.bounds[1:], strict=False)
    ]
    assert actual == [regex.findall(r"\p{L}+|\S", text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=30))
def test_rolling_hashes_match_iff_windows_are_equal(items):
    starts, ends = np.triu_indices(len(items) + 1, 1)
    hashes = RollingHash(mix64(np.array(items))).of(starts, ends).tolist()
    windows = [tuple(items[start:end]) for start, end in zip(starts, ends, strict=True)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_chunks_are_size_bounded_without_splitting_texts():
    texts = pa.array(["aa", "bb", "", "c" * 9, "d"])
    assert [texts[rows].to_pylist() for rows in iter_chunks(texts, 4)] == [
        ["aa", "bb", ""],
        ["c" * 9],
        ["d"],
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 2**64 - 1))))
def test_pack_unpack_round_trip(rows):
    channel = ShuffleChannel("test", np.dtype([("address", "i8"), ("value", "u8")]))
    blocks = channel.pack(np.array(rows, channel.dtype))
    assert len(blocks) == len({address for address, _ in rows})
    assert sorted(channel.unpack(blocks).tolist()) == sorted(rows)
