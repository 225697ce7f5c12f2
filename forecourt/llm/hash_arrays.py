"""Read-only tables from 64-bit hashes to rows of counts, as sorted arrays that workers memory-map.

A table is range-partitioned by hash, with one file per shard. Adjacent sorted hashes share their
leading bits, so a small bucket directory encodes that prefix and narrows a search to about a dozen
keys.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.llm.shared_files import MAX_MAPPED_FILES, mapped_file, write_file
from forecourt.llm.tasks import group_by_shard
from forecourt.llm.words import hash_rows, factorize, offsets

_KEYS_PER_BUCKET = 16


class _Shard(NamedTuple):
    """The arrays in a shard file, ordered widest dtype first so that all are aligned."""

    rows: np.ndarray  # deduplicated rows of counts
    keys: (
        np.ndarray
    )  # in hash order: the full hash, or the 32 bits after its bucket prefix
    directory: (
        np.ndarray
    )  # bucket offsets into `keys`; the bucket count is a power of two
    codes: np.ndarray  # row index for each hash


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored as `shards` files in `folder`, with `width` counts per hash.

    Each file is built from `pieces` hash ranges. Unless the table is `exact`, a hash takes about
    6 bytes, and the false positive rate is about one in 300 million regardless of table size.
    """

    folder: str
    shards: int
    pieces: int
    width: int
    exact: bool = False

    def look_up(
        self,
        hashes: np.ndarray,
        transform: Callable[[np.ndarray], Sequence[np.ndarray]] = tuple,
    ) -> list[np.ndarray]:
        """Return the count columns for `hashes`, using zeros for missing hashes.

        `transform` maps the count columns to the output columns and must operate row-wise.
        """
        defaults = transform(np.zeros((self.width, 1), np.int64))
        results = [np.full(len(hashes), column[0]) for column in defaults]
        for shard_id, indices in group_by_shard(hashes, self.shards):
            shard = _open_shard(f"{self.folder}/{shard_id}")
            found, codes = self._search(shard, hashes[indices])
            indices = indices[found]
            rows = shard.rows.view(np.int64).reshape(-1, self.width)
            if len(rows) > len(codes):
                rows = rows.take(codes, axis=0)
                codes = slice(None)
            for result, column in zip(results, transform(rows.T)):
                result[indices] = column[codes]
        return results

    def column(self, shard_id: int, column_index: int) -> np.ndarray:
        """Return one count column for all hashes in a shard."""
        rows, _, _, codes = _open_shard(f"{self.folder}/{shard_id}")
        return rows.view(np.int64)[column_index :: self.width][codes]

    def split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split hashes into buckets and keys, scaling the shard's hash range to all 64 bits."""
        scaled = hashes * np.uint64(self.shards)
        keys = hashes if self.exact else (scaled >> 32 - bucket_bits).astype(np.uint32)
        return (scaled >> 32 >> 32 - bucket_bits).view(np.int64), keys

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket and return the indices and row codes of the matches."""
        bucket, query_keys = self.split(hashes, (len(shard.directory) - 2).bit_length())
        pos, end = (shard.directory[bucket + n].astype(np.int64) for n in (0, 1))
        indices = np.flatnonzero(pos < end)
        pos = pos[indices]
        last = end[indices] - 1
        query_keys = query_keys[indices]
        for power in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + 2**power, last)
            pos += (probe - pos) * (shard.keys[probe] <= query_keys)
        hits = np.flatnonzero(shard.keys[pos] == query_keys)
        return indices[hits], shard.codes[pos[hits]].astype(np.int64)


class ShardWriter:
    """Builds one shard file, buffering the added pieces only in compact form."""

    def __init__(self, table: ShardedHashTable, shard_id: int):
        self._table, self._shard = table, shard_id
        self._bucket_sizes: np.ndarray | None = None
        self._keys, self._rows, self._codes = [], [], []

    def add(self, hashes: np.ndarray, columns: np.ndarray) -> None:
        """Append the next piece: sorted, distinct `hashes` and their count `columns`."""
        if self._bucket_sizes is None:
            estimated_buckets = len(hashes) * self._table.pieces // _KEYS_PER_BUCKET
            self._bucket_sizes = np.zeros(2 ** estimated_buckets.bit_length(), np.int64)
        bucket, keys = self._table.split(
            hashes, len(self._bucket_sizes).bit_length() - 1
        )
        np.add.at(self._bucket_sizes, bucket, 1)
        rows, codes = _distinct_rows(columns.T)
        self._keys.append(keys)
        self._rows.append(rows)
        self._codes.append(codes)

    def close(self) -> None:
        rows, merged_codes = _distinct_rows(np.concatenate(self._rows))
        starts = offsets([len(piece_rows) for piece_rows in self._rows])
        arrays = _Shard(
            [rows],
            self._keys,
            [offsets(self._bucket_sizes).astype(np.uint32)],
            [merged_codes[start:][codes] for start, codes in zip(starts, self._codes)],
        )
        sizes = [
            (sum(part.size for part in parts), parts[0].itemsize) for parts in arrays
        ]
        path = f"{self._table.folder}/{self._shard}"
        write_file(path, np.array(sizes, np.uint64), *itertools.chain(*arrays))


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `rows` as distinct rows and codes of the smallest dtype that fits."""
    unique_hashes, codes = factorize(hash_rows(rows.T))
    row_indices = np.empty(len(unique_hashes), np.int64)
    row_indices[codes] = np.arange(len(codes))
    return rows[row_indices].astype(np.uint64), codes.astype(
        np.min_scalar_type(len(unique_hashes))
    )


@functools.lru_cache(MAX_MAPPED_FILES)
def _open_shard(uri: str) -> _Shard:
    buffer = mapped_file(uri)
    header = np.frombuffer(buffer, np.uint64, 2 * len(_Shard._fields))
    arrays, offset = [], header.nbytes
    for size, itemsize in header.reshape(-1, 2).tolist():
        arrays.append(np.frombuffer(buffer, f"u{itemsize}", size, offset))
        offset += size * itemsize
    return _Shard(*arrays)
