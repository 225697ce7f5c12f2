"""Bucketed copies of static tables, for jobs that repeatedly look up a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.operators.joins import broadcast_if_few
from forecourt.sources.files import stored_bytes
from forecourt.sources.snapshots import Target, compute_bucket_count
from forecourt.workspace import new_scratch_path


class LookupCache:
    """A cache of narrow tables, each bucketed by its first column and kept until application exit.

    Joining a stream directly to the static tables would scan them in every micro-batch. A batch
    with at least as many rows as there are buckets reads most buckets anyway, so each table is
    materialized lazily, the first time a smaller batch queries it.
    """

    def __init__(self, **tables: DataFrame):
        spark = next(iter(tables.values())).sparkSession
        self._tables = tables
        self._stored = Target(spark, new_scratch_path(spark)).current()

    def matching(self, table_name: str, df: DataFrame, column: str) -> DataFrame:
        """Return the rows of `table_name` whose key appears in `df[column]`."""
        table = self._tables[table_name]
        join_key = table.columns[0]
        lookup_keys = df.select(column).toDF(join_key).distinct()
        if table_name not in self._stored:
            row_count = df.count()
            table_bytes = stored_bytes(table)
            if row_count == 0 or row_count >= compute_bucket_count(table_bytes):
                return table.join(
                    broadcast_if_few(lookup_keys, row_count), join_key, "semi"
                )
            draft = self._stored.draft()
            draft.lay_out(table_name, table, join_key, expected_bytes=table_bytes)
            self._stored = draft.commit()
        return self._stored.read_matching(table_name, lookup_keys)
