"""Word and n-gram counts for Kneser-Ney smoothing, without pruning.

One shuffle counts the words and assigns token ids. One more shuffle per order counts the n-grams,
highest order first: the task that writes a shard of n-grams also computes their contributions to
the next lower order. Records are pre-aggregated before each shuffle and hash-partitioned on the
whole n-gram, so frequent words or contexts do not cause skew.

Each record is a matrix column. The leading rows hold the key, and the remaining rows hold sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import tasks
from forecourt.llm.hash_arrays import ShardedHashTable, ShardWriter
from forecourt.llm.words import (
    TokenizedTexts,
    hash_rows,
    is_run_start,
    factorize,
    offsets,
    concat_ranges,
    argsort_hashes,
)
from forecourt.session import settings

# Special token ids. Vocabulary ids start at _FIRST_WORD.
UNKNOWN, START, END, _FIRST_WORD = range(4)

# Row indices of an n-gram's sums. COUNT is its frequency if it has the highest order or begins a
# text, and otherwise its continuation count (distinct preceding words). The others describe it as
# a context, using the counts of the n-grams that extend it: their sum, the sum of those above one,
# how many equal two, and how many exceed two. The highest order has only COUNT.
COUNT, TOTAL, REPEATED, TWOS, MORE = range(SUMS := 5)

_RECORD_BATCH_SIZE = 3 * 2**19
_CODEC = "zstd"
# Delete shuffle files when the query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> tuple[int, int]:
    """Store each word's token id and count, and return the total and distinct word counts."""
    packets = tasks.map_batches(
        texts, partial(_partition_words, vocabulary), tasks.PACKET_SCHEMA
    )
    store = partial(_store_words, vocabulary)
    schema = "words long, kinds long"
    piece_counts = tasks.reduce_shards(
        packets, vocabulary.shards, store, schema, vocabulary.pieces
    )
    with settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return tuple(piece_counts.agg(F.sum("words"), F.sum("kinds")).first())


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, tables: list[ShardedHashTable]
) -> None:
    """Populate `tables`, one per order starting at 1. All must use the same partitioning."""
    partition = partial(_partition_ngrams, vocabulary, tables[-1], len(tables))
    packets = tasks.map_batches(texts, partition, tasks.PACKET_SCHEMA)
    for order, table in reversed(list(enumerate(tables, start=1))):
        store = partial(_store_ngrams, table, order, order == len(tables))
        packets = tasks.reduce_shards(
            packets, table.shards, store, tasks.PACKET_SCHEMA, table.pieces
        )
    with settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        tasks.force_execution(packets)


def look_up_words(
    vocabulary: ShardedHashTable, words: TokenizedTexts
) -> list[np.ndarray]:
    """Return the token ids and training counts of `words`; unseen words get `UNKNOWN` and 0."""
    unique_hashes, inverse = factorize(words.hashes())
    return [
        column[inverse] for column in vocabulary.look_up(hash_rows([unique_hashes]))
    ]


def pad_sequences(
    words: TokenizedTexts, token_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad `token_ids` with `order - 1` `START` tokens before each text and one `END` after it.

    Return the padded tokens and the positions of the prediction targets (words and `END` tokens).
    """
    bounds = offsets(words.counts + order)
    tokens = np.full(bounds[-1], START, np.min_scalar_type(token_ids.max(initial=END)))
    tokens[concat_ranges(bounds[:-1] + order - 1, words.counts)] = token_ids
    tokens[bounds[1:] - 1] = END
    return tokens, concat_ranges(bounds[:-1] + order - 1, words.counts + 1)


def _partition_words(
    table: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    def count_word_hashes(texts: list[bytes]) -> np.ndarray:
        hashes, counts = np.unique(
            TokenizedTexts.of(texts).hashes(), return_counts=True
        )
        return np.stack([hashes, counts.astype(np.uint64)])

    blocks = (count_word_hashes(texts) for texts, _ in tasks.text_blocks(batches))
    for records in tasks.coalesce_arrays(blocks, _RECORD_BATCH_SIZE):
        yield _route(records, 1, table)


def _store_words(
    vocabulary: ShardedHashTable, shard: int, pieces: Iterator[Iterator[bytes]]
):
    writer = ShardWriter(vocabulary, shard)
    stride = vocabulary.shards * vocabulary.pieces
    for piece_id, packets in enumerate(pieces, start=shard * vocabulary.pieces):
        hashes, _, (counts,) = _sum_packets(packets, key_rows=1, sum_rows=1)
        # Frequent words get low ids, which compress well.
        token_ids = np.empty(len(counts), np.uint64)
        by_frequency = np.argsort(counts, kind="stable")[::-1]
        token_ids[by_frequency] = (
            _FIRST_WORD + piece_id + stride * np.arange(len(counts))
        )
        writer.add(hashes, np.stack([token_ids, counts]))
        yield {"words": [int(counts.sum())], "kinds": [len(counts)]}
    writer.close()


def _partition_ngrams(
    vocabulary: ShardedHashTable,
    table: ShardedHashTable,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    def extract_ngrams(texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts.of(texts)
        tokens, target_positions = pad_sequences(
            words, look_up_words(vocabulary, words)[0], order
        )
        keys = [tokens[target_positions - lag] for lag in reversed(range(order))]
        return np.stack([*keys, np.ones_like(keys[0])])

    blocks = (extract_ngrams(texts) for texts, _ in tasks.text_blocks(batches))
    for records in tasks.coalesce_arrays(blocks, _RECORD_BATCH_SIZE):
        yield _route(records, order, table)


def _store_ngrams(
    table: ShardedHashTable,
    order: int,
    is_highest: bool,
    shard: int,
    pieces: Iterator[Iterator[bytes]],
) -> Iterator[tasks.Columns]:
    writer = ShardWriter(table, shard)
    for packets in pieces:
        hashes, keys, sums = _sum_packets(packets, order, table.width)
        # An n-gram with two START tokens is a padded shorter n-gram, which inherits its count.
        is_full_order = keys[1] != START if order > 1 else np.ones(len(hashes), bool)
        writer.add(hashes[is_full_order], sums.compress(is_full_order, axis=1))
        if order > 1:
            yield _route(
                _lower_order_counts(keys, sums[COUNT], is_full_order, is_highest),
                order - 1,
                table,
            )
    writer.close()


def _lower_order_counts(
    keys: np.ndarray, counts: np.ndarray, is_full_order: np.ndarray, is_highest: bool
):
    """Compute each n-gram's contribution to the sums of its suffix and its context (prefix)."""
    dtype = np.promote_types(keys.dtype, np.min_scalar_type(counts.max(initial=0)))
    suffix, context = np.zeros((2, SUMS, len(counts)), dtype)
    suffix[COUNT] = np.where(is_full_order, 1, counts)
    context[REPEATED], context[TWOS], context[MORE] = (
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    )
    # A word sequence occurs equally often as a prefix and as a suffix. For raw frequencies, TOTAL
    # can therefore go on the suffix record, so the many singleton n-grams need no context record.
    (suffix if is_highest and len(keys) > 2 else context)[TOTAL] = counts
    needs_context = is_full_order & context.any(axis=0)
    context_records = np.vstack(
        [
            keys[:-1].compress(needs_context, axis=1),
            context.compress(needs_context, axis=1),
        ]
    )
    return np.hstack([np.vstack([keys[1:], suffix]), context_records])


def _sum_by_key(records: np.ndarray, key_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the distinct keys and one summed record per key."""
    hashes = hash_rows(records[:key_rows])
    sort_order = argsort_hashes(hashes)
    hashes = hashes[sort_order]
    bounds = np.flatnonzero(np.append(is_run_start(hashes), True))
    starts = bounds[:-1]
    sums = [
        np.diff(offsets(row[sort_order])[bounds]).view(np.uint64)
        for row in records[key_rows:]
    ]
    max_sum = max(row.max(initial=0) for row in sums)
    dtype = np.promote_types(records.dtype, np.min_scalar_type(max_sum))
    keys = records[:key_rows].take(sort_order[starts], axis=1)
    return hashes[starts], np.vstack([keys, *sums], dtype=dtype)


def _sum_packets(packets: Iterable[bytes], key_rows: int, sum_rows: int):
    """Reduce packets to hashes, keys and sums. Memory scales with distinct keys, not input size."""
    hashes = np.zeros(0, np.uint64)
    records = np.zeros((key_rows + sum_rows, 0), np.uint8)
    decompressed = (
        _decompress_records(packet, key_rows + sum_rows) for packet in packets
    )
    for batch in tasks.coalesce_arrays(decompressed, _RECORD_BATCH_SIZE):
        hashes, records = _sum_by_key(np.hstack([records, batch]), key_rows)
    return hashes, records[:key_rows], records[key_rows:]


def _route(
    records: np.ndarray, key_rows: int, table: ShardedHashTable
) -> tasks.Columns:
    """Sum `records` by key and hash-partition them into packets for the pieces of `table`."""
    hashes, records = _sum_by_key(records, key_rows)
    n_pieces = table.shards * table.pieces
    piece_ids = tasks.shard_of(hashes, n_pieces)
    piece_bits = n_pieces.bit_length()
    first_key = (
        records[0].astype(np.uint64) << 64 - int(records[0].max(initial=1)).bit_length()
    )
    sort_order = argsort_hashes(
        piece_ids.view(np.uint64) << 64 - piece_bits | first_key >> piece_bits
    )
    return tasks.to_packets(
        piece_ids[sort_order],
        lambda run: _compress_records(records.take(sort_order[run], axis=1)),
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Delta-encode the sorted first row in place, then compress all rows by byte plane."""
    records[0, 1:] = np.diff(records[0])
    planes = (
        records.view(np.uint8).reshape(*records.shape, -1).transpose(0, 2, 1).tobytes()
    )
    header = np.array([records.shape[1], records.itemsize], np.uint32).tobytes()
    return header + pa.compress(planes, _CODEC, asbytes=True)


def _decompress_records(packet: bytes, n_rows: int) -> np.ndarray:
    n_records, itemsize = np.frombuffer(packet, np.uint32, 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packet[8:], n_rows * itemsize * n_records, _CODEC), np.uint8
    )
    records = np.zeros((n_rows, n_records), f"u{itemsize}")
    for byte_index, plane in enumerate(
        planes.reshape(n_rows, itemsize, n_records).transpose(1, 0, 2)
    ):
        records |= plane.astype(records.dtype) << 8 * byte_index
    np.cumsum(records[0], dtype=records.dtype, out=records[0])
    return records
