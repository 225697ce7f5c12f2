"""Export results as JSON Lines for the web front end."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.schema import application_name
from forecourt.sources.snapshots import Snapshot, Target


def format_for_front_end(df: DataFrame) -> DataFrame:
    """Apply front-end column names and cast decimals to strings so clients keep full precision."""
    decimal_columns = [
        column for column, sql_type in df.dtypes if sql_type.startswith("decimal")
    ]
    formatted_df = df.withColumns(
        {column: col(column).cast("string") for column in decimal_columns}
    )
    return formatted_df.toDF(*map(application_name, df.columns))


def export_for_front_end(target: Target, results: Mapping[str, DataFrame]) -> Snapshot:
    """Publish each result as a directory of UTF-8 JSON Lines files, including null fields.

    The results atomically replace the previous export. A sorted result keeps its row order when
    its files are read in filename order.
    """
    return target.publish(
        {name: format_for_front_end(df) for name, df in results.items()}, "json"
    )
