"""Vectorized word tokenization and hashing for blocks of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = ord(" ")
# Longer words are rare enough to be hashed individually.
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Words are delimited by ASCII whitespace or by any non-alphanumeric ASCII character, respectively.
WHITE_SPACE_TABLE = _translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = _translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of multiple texts, stored in one contiguous buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans word indices `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes = WHITE_SPACE_TABLE
    ) -> TokenizedTexts:
        # Trailing padding allows an 8-byte read from any position in the last word.
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            starts.searchsorted(offsets([len(t) + 1 for t in texts])),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = hash_rows([sizes.astype(np.uint64), first_chunk])
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[bytes_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers with full avalanche."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row of unsigned `columns`. Column order affects the hash."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes ^ column)
    return hashes


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given `sizes`, then the total size."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return np.cumsum(bounds, out=bounds)


def owners(sizes) -> np.ndarray:
    """Return the run index of each element in consecutive runs of the given `sizes`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair from `starts` and `sizes`."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` as (distinct integers in order of appearance, indices)."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the `argsort` of uint64 values that mostly differ in their high bits.

    Packing each index into the low bits and sorting is several times faster than `np.argsort`.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    return (
        order[presorted.argsort(kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )
