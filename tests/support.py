"""Test helpers for comparing results and configuring Spark sessions."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from forecourt import Target, build_session

# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a session tuned for many short queries, in a non-UTC zone to expose time zone bugs."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in order. Timestamps are in UTC regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    return df.toArrow()[column].to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique `key` to its column value, or to a tuple for multiple `columns`."""
    rows = collect_tuples(df.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not a key"
    return values_by_key


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, tuple | list):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    actual_counts = Counter(map(normalize, actual))
    expected_counts = Counter(map(normalize, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches `sql` in column names, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        both_timestamps = pa.types.is_timestamp(
            actual_field.type
        ) and pa.types.is_timestamp(expected_field.type)
        assert both_timestamps or actual_field.type == expected_field.type, (
            actual_field,
            expected_field,
        )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the block's query plans, including checkpoints and writes."""

    def get_recent_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {
            executions.apply(i).executionId(): executions.apply(i)
            for i in range(executions.size())
        }

    plans = []
    last_seen_id = max(get_recent_executions(), default=-1)
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_seen_id
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()


def generate_incompressible_text(seed: int) -> str:
    """Generate 2,000 random hex characters that compress poorly, so they show up in shuffle metrics."""
    return random.Random(seed).randbytes(1000).hex()


def read_all_files_as_text(output_dir: Path | str) -> str:
    """Read all Parquet and JSON files under `output_dir` into one string for output assertions."""
    tables = (
        pq.ParquetFile(path).read().to_pydict()
        for path in Path(output_dir).rglob("*.parquet")
    )
    texts = (path.read_text() for path in Path(output_dir).rglob("*.json"))
    return "\n".join([*map(str, tables), *texts])


class Stopped(Exception):
    pass


class FailBeforePublishTarget(Target):
    """A target that fails after the tables are written but before the snapshot is published."""

    def make_current(self, snapshot) -> None:
        raise Stopped
