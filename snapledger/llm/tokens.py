"""Vectorised tokenization of text batches, for the steps that run in Python workers.

Ragged lists are stored as one flat array plus *offsets*: list ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash

from snapledger.llm.documents import WORD_CHARACTER

CHUNK_BYTES = 2 << 20

_GAP, _WORD, _SIGN = range(3)
_HASH_BASE = 0x9E3779B97F4A7C13
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts. Context-independent operations run on the vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.vocabulary)[self.codes]


class Tokenizer:
    """Splits texts into maximal runs of ``word`` characters and single ``sign`` characters; both are regex classes."""

    def __init__(self, word: str, sign: str | None = None):
        kinds = np.full(sys.maxunicode + 1, _GAP, np.int8)
        characters = (
            np.arange(len(kinds), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for kind, pattern in ((_SIGN, sign), (_WORD, word)):
            for match in regex.finditer(f"{pattern}+", characters) if pattern else ():
                kinds[match.start() : match.end()] = kind
        self._range_starts = np.flatnonzero(np.diff(kinds, prepend=-1))
        self._range_kinds = kinds[self._range_starts]
        self._ascii_kinds = kinds[:256].tobytes()

    def __call__(self, texts: pa.Array) -> Tokens:
        data, offsets = utf8_bytes(texts)
        in_token, is_start = self.locate(data, offsets)
        token_data = data[in_token]
        token_offsets = np.append(
            np.flatnonzero(is_start[in_token]), len(token_data)
        ).astype(np.int32)
        tokens = pa.StringArray.from_buffers(
            len(token_offsets) - 1,
            pa.py_buffer(token_offsets),
            pa.py_buffer(token_data),
        )
        encoded = tokens.dictionary_encode()
        return Tokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_start), offsets),
        )

    def locate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two boolean masks: the bytes that belong to a token, and the bytes that start one."""
        kinds = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.int8)
        non_ascii = np.flatnonzero(data >= 0x80)
        points = code_points(data[non_ascii])
        point_kinds = self._range_kinds[
            np.searchsorted(self._range_starts, points, "right") - 1
        ]
        kinds[non_ascii] = np.repeat(
            point_kinds, 2 + (points >= 0x800) + (points >= 0x10000)
        )

        is_word = kinds == _WORD
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word[1:] & is_word[:-1]
        is_continuation[offsets] = False
        is_continuation[non_ascii[data[non_ascii] < 0xC0]] = True
        in_token = kinds != _GAP
        return in_token, in_token & ~is_continuation[:-1]


WHITE_SPACE_TOKENIZER = Tokenizer(WORD_CHARACTER)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` of text for a task to process. A larger row gets its own slice."""
    offsets = utf8_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to pseudorandom 64-bit values, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


class RollingHash:
    """Computes the Rabin-Karp hash, modulo 2**64, of any slice of a sequence of hashed items in constant time."""

    def __init__(self, items: np.ndarray):
        self._powers = np.cumprod(np.full(len(items), _HASH_BASE, np.uint64))
        scaled = items * np.cumprod(np.full(len(items), _HASH_BASE_INVERSE, np.uint64))
        self._prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scaled)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the slices ``starts[i]:ends[i]``, which must be non-empty."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._powers[ends - 1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``starts[i]:starts[i] + lengths[i]`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sliding_windows(
    offsets: np.ndarray, width: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and list index of every window of ``width`` consecutive items within a list."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), parent_indices(
        lengths_to_offsets(counts)
    )
