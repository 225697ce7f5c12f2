"""Word shingling and MinHash signatures using one-permutation hashing."""

from __future__ import annotations

import itertools

import numpy as np

from forecourt.llm.tasks import shard_of
from forecourt.llm.words import (
    TokenizedTexts,
    hash_rows,
    is_run_start,
    offsets,
    owners,
    concat_ranges,
)

_DRAW_BATCH_SIZE = 2**16


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return all `width`-word shingles. A shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's `shingle_set`, concatenated, and the set sizes."""
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that a short text still forms one full shingle.
    starts = offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    windows = hash_rows(padded[shift : shift + starts[-1]] for shift in range(width))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = windows[concat_ranges(starts[:-1], counts)]
    text_idx = owners(counts)
    for start, end in itertools.pairwise(offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes) | is_run_start(text_idx)
    return hashes[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def signatures(hashes: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """Return a row per set from `shingle_hashes`, with the minimum hash in each of `bins` ranges.

    Two sets match in a bin with probability equal to their Jaccard similarity. An empty set has an
    all-zero signature.
    """
    slots = owners(sizes) * bins + shard_of(hashes, bins)
    is_min = is_run_start(slots)
    values = np.zeros(len(sizes) * bins, np.uint64)
    filled = np.zeros(len(sizes) * bins, bool)
    values[slots[is_min]], filled[slots[is_min]] = hashes[is_min], True
    _densify(values, filled, np.flatnonzero(~filled & np.repeat(sizes > 0, bins)), bins)
    return values.reshape(-1, bins)


def _densify(
    values: np.ndarray, filled: np.ndarray, empty: np.ndarray, bins: int
) -> None:
    """Fill empty bins in place using optimal densification (Shrivastava, 2017).

    Each bin has its own unbounded random probe sequence, which is the same for all sets. An empty
    bin copies the value of the first filled bin in its sequence.
    """
    bin_ids = np.arange(bins, dtype=np.uint64)[:, None]
    n_probed = 0
    while len(empty):
        attempts = 1 + _DRAW_BATCH_SIZE // max(len(empty), 16 * bins)
        hashes = hash_rows(
            [bin_ids, np.arange(n_probed, n_probed + attempts, dtype=np.uint64)]
        )
        probes = (empty - empty % bins)[:, None] + shard_of(hashes, bins)[empty % bins]
        source_slots = probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]
        values[empty] = values[source_slots]
        empty = empty[~filled[source_slots]]
        n_probed = n_probed + attempts


def band_keys(signature_matrix: np.ndarray, bands: int) -> np.ndarray:
    """Split each row from `signatures` into `bands` LSH bands and return one hash per band."""
    rows = np.split(signature_matrix, signature_matrix.shape[1] // bands, axis=1)
    return hash_rows([np.arange(bands, dtype=np.uint64), *rows])
