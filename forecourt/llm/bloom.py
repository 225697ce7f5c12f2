"""Detect candidate duplicate hashes using seen-once and seen-twice Bloom filters.

Both filters are sharded by hash, so neither has to fit on one machine. The large seen-once filter
stays local to the tasks that build it. Only the seen-twice filter is persisted, shrunk to fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from forecourt.llm import tasks
from forecourt.llm.shared_files import mapped_file, write_file
from forecourt.llm.words import is_run_start, splitmix64
from forecourt.workspace import (
    new_scratch_path,
    get_shuffle_partitions,
    temporary_table,
)

# These settings keep the false positive rate below 0.5%.
_BITS_PER_HASH = 16
_NUM_PROBES = 6

_HASH_BATCH_SIZE = 2**21


class BloomFilter:
    """Blocked Bloom filter: each hash sets bits in one word. `len(words)` is a power of two."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def with_room_for(cls, capacity: int) -> BloomFilter:
        return cls(np.zeros(_num_words(capacity), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, hashes & len(self.words) - 1, _bit_masks(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return _bit_masks(hashes) & ~self.words_of(hashes) == 0

    def words_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.words[hashes & len(self.words) - 1]

    def shrunk_to(self, capacity: int) -> BloomFilter:
        """Return a filter with the same members, folded down to the size for `capacity` hashes."""
        n_words = min(_num_words(capacity), len(self.words))
        return BloomFilter(np.bitwise_or.reduce(self.words.reshape(-1, n_words)))


@dataclass(frozen=True)
class DuplicateHashFilter:
    """The persisted seen-twice filter, memory-mapped by workers."""

    folder: str
    shards: int

    @classmethod
    def build(
        cls, docs: DataFrame, hash_fn: Callable[[list[bytes]], np.ndarray]
    ) -> DuplicateHashFilter:
        """Build the filters from the 64-bit hashes that `hash_fn` returns for each text block."""
        spark = docs.sparkSession
        result = cls(new_scratch_path(spark), get_shuffle_partitions(docs))
        texts = docs.select(tasks.utf8("text").alias("text"))
        routed = tasks.map_batches(
            texts, partial(result._route, hash_fn), tasks.PACKET_SCHEMA
        )
        with temporary_table(spark, routed) as packets:
            n_hashes = (packets.agg(F.sum(length("packet"))).first()[0] or 0) // 8
            build_shard = partial(result._fill, n_hashes // result.shards)
            tasks.force_execution(
                tasks.reduce_shards(
                    packets, result.shards, build_shard, tasks.PACKET_SCHEMA
                )
            )
        return result

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes seen at least twice. May include false positives."""
        words_by_hash = np.empty_like(hashes)
        for shard, indices in tasks.group_by_shard(hashes, self.shards):
            words = np.frombuffer(mapped_file(f"{self.folder}/{shard}"), np.uint64)
            words_by_hash[indices] = BloomFilter(words).words_of(hashes[indices])
        return _bit_masks(hashes) & ~words_by_hash == 0

    def _route(self, hash_fn, batches) -> Iterator[tasks.Columns]:
        """Route each hash to its shard at most twice per batch, to avoid skew from hot hashes."""
        hash_arrays = (hash_fn(texts) for texts, _ in tasks.text_blocks(batches))
        for hashes in tasks.coalesce_arrays(hash_arrays, _HASH_BATCH_SIZE):
            hashes.sort()
            capped = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            yield tasks.to_packets(
                tasks.shard_of(capped, self.shards), lambda s: capped[s].tobytes()
            )

    def _fill(
        self, capacity: int, shard: int, chunks: Iterator[Iterator[bytes]]
    ) -> tuple:
        seen_once = BloomFilter.with_room_for(capacity)
        seen_twice = BloomFilter.with_room_for(capacity)
        n_duplicates = 0
        hash_arrays = (
            np.frombuffer(packet, np.uint64) for chunk in chunks for packet in chunk
        )
        for hashes in tasks.coalesce_arrays(hash_arrays, _HASH_BATCH_SIZE // 256):
            hashes.sort()
            duplicates = hashes[~is_run_start(hashes) | seen_once.may_hold(hashes)]
            n_duplicates += np.count_nonzero(
                is_run_start(duplicates) & ~seen_twice.may_hold(duplicates)
            )
            seen_twice.add(duplicates)
            seen_once.add(hashes)
        write_file(f"{self.folder}/{shard}", seen_twice.shrunk_to(n_duplicates).words)
        return ()


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = splitmix64(hashes)
    masks = np.zeros_like(hashes)
    for probe in range(_NUM_PROBES):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * probe & 63)
    return masks


def _num_words(capacity: int) -> int:
    return 2 ** int(capacity * _BITS_PER_HASH // 64).bit_length()
