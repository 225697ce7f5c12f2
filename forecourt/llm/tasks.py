"""Helpers for running NumPy inside Spark tasks, in small blocks to keep memory usage bounded."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.words import is_run_start, offsets
from forecourt.workspace import ship_package

BLOCK_BYTES = 2**19
PACKET_SCHEMA = "piece int, packet binary"

Columns = Mapping[str, object]


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with existing columns."""
    return f"_{uuid.uuid4().int}"


def row_key() -> Column:
    """Return a document join key that tolerates null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def to_list_array(values: np.ndarray, sizes) -> pa.ListArray:
    """Split `values` into an Arrow array of lists with the given `sizes`."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that split `texts` into blocks of about `block_bytes`.

    Individual texts are never split, so a block can exceed the target size.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield the binary `text` column of `batches` in blocks, each with its source rows."""
    for batch in batches:
        for block in block_slices(batch["text"], block_bytes):
            yield batch["text"][block].to_pylist(), batch[block]


def annotate(
    docs: DataFrame,
    block_fn: Callable[[list[bytes]], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    into: str | None = None,
) -> DataFrame:
    """Add the columns in `schema` to `docs` by applying `block_fn` to each block of texts.

    Only the text column is sent to the Python workers. If `into` is set, the results are nested in
    a single struct column with that name.
    """
    ship_package(docs.sparkSession)
    fields = _arrow_schema(schema)

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_slices(texts, block_bytes):
                columns = block_fn(texts[block].to_pylist())
                yield pa.RecordBatch.from_pydict(columns, fields).to_struct_array()

    # Nondeterministic, or Spark would inline the UDF into filters on its result and run it twice.
    udf = arrow_udf(process_blocks, schema).asNondeterministic()
    name = into or temp_column_name()
    annotated = docs.withColumn(name, udf(utf8("text")))
    if into:
        return annotated
    return annotated.withColumns(
        {field: col(name)[field] for field in fields.names}
    ).drop(name)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to array."""
    ship_package(df.sparkSession)
    fields = _arrow_schema(schema)

    def process_partition(batches):
        for columns in map_fn(batches):
            yield pa.RecordBatch.from_pydict(columns, fields)

    return df.mapInArrow(process_partition, schema)


def reduce_shards(
    packets: DataFrame,
    num_shards: int,
    reduce_fn: Callable[[int, Iterator[Iterator[bytes]]], Iterable[Columns]],
    schema: str,
    pieces_per_shard: int = 1,
) -> DataFrame:
    """Shuffle `PACKET_SCHEMA` rows into one partition per shard and stream them to `reduce_fn`.

    Each packet batches many records to avoid Spark's per-row overhead. A shard consists of
    `pieces_per_shard` consecutive pieces, which are passed in order, including empty ones.
    """
    placeholders = packets.sparkSession.range(
        num_shards * pieces_per_shard, numPartitions=1
    ).select(
        col("id").cast("int").alias("piece"), lit(None).cast("binary").alias("packet")
    )

    def reduce_partition(batches):
        rows = (
            row for b in batches for row in zip(b["piece"].to_pylist(), b["packet"])
        )
        for shard_id, shard_rows in itertools.groupby(
            rows, lambda row: row[0] // pieces_per_shard
        ):
            by_piece = (
                piece for _, piece in itertools.groupby(shard_rows, lambda row: row[0])
            )
            payloads = (
                (p.as_py() for _, p in piece if p.is_valid) for piece in by_piece
            )
            yield from reduce_fn(shard_id, payloads)

    partitioned = packets.unionByName(placeholders).repartitionById(
        num_shards, expr(f"int(piece div {pieces_per_shard})")
    )
    return map_batches(
        partitioned.sortWithinPartitions("piece"), reduce_partition, schema
    )


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map 64-bit hashes to shard ids by equal-width range partitioning, preserving sort order."""
    high = (hashes >> 32) * np.uint64(num_shards)
    low = (hashes & 0xFFFFFFFF) * np.uint64(num_shards)
    return (high + (low >> 32) >> 32).view(np.int64)


def shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct id in the sorted `shard_ids` with the slice it occupies."""
    starts = np.flatnonzero(is_run_start(shard_ids)).tolist()
    for start, end in itertools.pairwise([*starts, len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, end)


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard with the indices of its `hashes`."""
    shard_ids = shard_of(hashes, num_shards).astype(np.min_scalar_type(-num_shards))
    order = shard_ids.argsort(kind="stable")
    return ((shard_id, order[run]) for shard_id, run in shard_slices(shard_ids[order]))


def to_packets(piece_ids: np.ndarray, encode: Callable[[slice], bytes]) -> Columns:
    """Encode records as `PACKET_SCHEMA` columns. The records must be sorted by `piece_ids`."""
    packets = {
        piece_id: encode(records) for piece_id, records in shard_slices(piece_ids)
    }
    return {"piece": list(packets), "packet": list(packets.values())}


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate `arrays` along the last axis into chunks of length `min_size` or more.

    The final chunk may be shorter.
    """
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        size += array.shape[-1]
        if size >= min_size:
            chunk = np.concatenate(pending, axis=-1)
            pending = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(pending, axis=-1)


def force_execution(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write to trigger side effects, such as tasks writing files."""
    df.write.format("noop").mode("append").save()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
