"""Stream files from a landing directory and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.schema import DDL
from forecourt.session import settings
from forecourt.sources.snapshots import SnapshotDraft, Target
from forecourt.workspace import checkpoint, temporary_table

# Without a watermark, state grows unbounded. RocksDB keeps it on disk and off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_stream(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir` using the schema of `table`."""
    reader = spark.readStream.schema(DDL[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def publish_batches(
    stream_df: DataFrame,
    target: Target,
    process_batch: Callable[[DataFrame, SnapshotDraft], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Run `process_batch` on each micro-batch and commit its changes to `target` atomically.

    The batch ID is committed with the changes, making writes idempotent. A batch replayed after a
    restart is still computed, as the state store requires, but is not applied again.

    `process_batch` receives the batch materialized in the target's session, so it can reread it,
    and its joins use adaptive query execution, which Spark disables in stateful streams.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(target.spark, batch_df) as materialized_df:
            draft = target.draft()
            if batch_id > draft.state.get("batch_id", -1):
                process_batch(materialized_df, draft)
                draft.state["batch_id"] = batch_id
                draft.commit()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{target.root}/_stream")


def add_to_totals(
    draft: SnapshotDraft, table: str, increments_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `increments_df` to the running totals in `table` by `key` and return the updated rows."""
    metric_types = {
        name: dtype for name, dtype in increments_df.dtypes if name not in key
    }
    combined_df = increments_df = checkpoint(increments_df)
    if table in draft.base:
        combined_df = increments_df.unionByName(
            draft.base.read_matching(table, increments_df.select(*key))
        )
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in metric_types.items()
    ]
    totals_df = combined_df.groupBy(*key).agg(*sum_exprs)
    draft.merge(table, remove=increments_df.select(*key), add=totals_df)
    return totals_df


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval`, or else processes available data and stops.

    `STATE_SETTINGS` apply unless the session already sets any of them. `state_partitions` defaults
    to the session's shuffle partition count and cannot change after the first run.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    is_configured = any(spark.conf.get(name, None) for name in STATE_SETTINGS)
    conf_overrides = {} if is_configured else dict(STATE_SETTINGS)
    if state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    with settings(spark, conf_overrides):
        return writer.trigger(**trigger).start()
