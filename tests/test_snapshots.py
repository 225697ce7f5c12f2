"""Tests for atomic snapshot publishing and the shared workspace."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from forecourt import Target, workspace
from forecourt.session import settings
from forecourt.sources import snapshots
from forecourt.sources.lookups import LookupCache
from tests.support import (
    LARGE_INPUT_CONF,
    generate_incompressible_text,
    collect_by_key,
    get_shuffle_write_bytes,
    values,
)


def test_failed_write_leaves_all_tables_unchanged(spark, target):
    target.publish({"one": spark.range(1), "two": spark.range(2)})
    failing_df = spark.range(3).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(PySparkException):
        target.publish({"one": spark.range(9), "two": failing_df})
    current = target.current()
    assert (current.read("one").count(), current.read("two").count()) == (1, 2)


def test_reads_are_snapshot_isolated_and_stale_commit_fails(spark, target):
    first = target.publish({"numbers": spark.range(1)})
    stale_draft = first.draft()
    target.publish({"numbers": spark.range(5)})
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert (
        first.read("numbers").count(),
        target.current().read("numbers").count(),
    ) == (1, 5)


def test_current_returns_latest_version(target):
    for version in range(1, 20):
        draft = target.draft()
        draft.state["commits"] = draft.state.get("commits", 0) + 1
        draft.commit()
        assert (target.current().version, target.current().state) == (
            version,
            {"commits": version},
        )


def test_small_merge_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 4000)
    target = Target(spark, str(tmp_path / "with space"))
    target.publish({"numbers": spark.range(10)})

    def merge_and_get_paths(deletes, inserts=None):
        draft = target.draft()
        draft.merge("numbers", deletes, inserts)
        return set(draft.commit().paths("numbers"))

    base_paths = merge_and_get_paths(spark.range(5), spark.range(10, 10_000))
    changed_paths = (
        merge_and_get_paths(spark.range(7, 8), spark.range(-1, 0)) ^ base_paths
    )
    assert len(base_paths) >= 8 and 2 <= len(changed_paths) <= 4
    expected = [-1, 5, 6, *range(8, 10_000)]
    assert sorted(values(target.current().read("numbers"), "id")) == expected
    assert merge_and_get_paths(spark.range(0)) == base_paths ^ changed_paths
    assert (
        not merge_and_get_paths(spark.range(-1, 10_000))
        and target.current().read("numbers").isEmpty()
    )


@pytest.mark.parametrize("keys_per_group", [1000, 100])
def test_merge_does_not_shuffle_unchanged_rows(
    spark, target, monkeypatch, keys_per_group
):
    monkeypatch.setattr(snapshots, "KEYS_PER_GROUP", keys_per_group, raising=False)
    monkeypatch.setattr(
        "forecourt.operators.joins.MAX_BROADCAST_ROWS", 2 * keys_per_group
    )
    texts = {n: generate_incompressible_text(n) for n in (None, *range(1000))}
    schema = "id long, text string"
    draft = target.draft()
    df = spark.createDataFrame(list(texts.items()), schema)
    draft.lay_out("texts", df, "id", expected_bytes=8 * snapshots.BUCKET_BYTES)
    draft = draft.commit().draft()
    bytes_before = get_shuffle_write_bytes(spark)

    with settings(spark, LARGE_INPUT_CONF):
        draft.merge(
            "texts", spark.range(400), spark.createDataFrame([(7, "new")], schema)
        )
        merged = draft.commit()
    assert get_shuffle_write_bytes(spark) - bytes_before < 100_000
    expected = {n: text for n, text in texts.items() if n not in range(400)} | {
        7: "new"
    }
    assert collect_by_key(merged.read("texts"), "id", "text") == expected
    assert values(merged.read_matching("texts", spark.range(6, 9)), "text") == ["new"]


def test_files_added_by_merges_are_compacted(spark, target, monkeypatch):
    monkeypatch.setattr(snapshots, "VERSIONS_PER_FOLD", 4)
    draft = target.draft()
    draft.lay_out(
        "numbers", spark.range(50), "id", expected_bytes=2 * snapshots.BUCKET_BYTES
    )
    for start_id in (50, 100, 150):
        draft = draft.commit().draft()
        draft.upsert("numbers", spark.range(start_id, start_id + 50), ["id"])
    numbers = draft.commit().read("numbers")
    assert (
        sorted(values(numbers, "id")) == list(range(200))
        and len(numbers.inputFiles()) == 2
    )


def test_small_batch_lookup_prunes_static_table_files(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "BUCKET_BYTES", 8000)
    cache = LookupCache(
        squares=spark.range(10_000).selectExpr("id", "id * id AS square")
    )
    matched_df = cache.matching(
        "squares", spark.range(-1, 2).selectExpr("int(id * 9) AS n"), "n"
    )
    assert sorted(values(matched_df, "square")) == [0, 81]
    full_df = cache.matching("squares", spark.range(10_000), "id")
    assert len(matched_df.inputFiles()) <= 3 and len(full_df.inputFiles()) >= 10


def test_appends_are_compacted_and_empty_append_adds_no_folder(
    spark, target, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_FOLD", 3)

    def append_and_get_paths(df):
        draft = target.draft()
        draft.append("numbers", df)
        return draft.commit().paths("numbers")

    folders = [
        append_and_get_paths(spark.range(n * 500, n * 500 + 500, numPartitions=1))
        for n in range(24)
    ]
    assert (
        max(map(len, folders)) <= 6
        and append_and_get_paths(spark.range(0)) == folders[-1]
    )
    assert sorted(values(target.current().read("numbers"), "id")) == list(range(12_000))


def test_temporary_table_is_written_to_shared_folder_and_cleaned_up(spark):
    shared_dir = Path(urlparse(workspace.shared_folder(spark)).path)
    with workspace.temporary_table(spark, spark.range(3)) as df:
        data_file = Path(urlparse(df.inputFiles()[0]).path)
        assert data_file.is_relative_to(shared_dir) and df.count() == 3
    assert not data_file.parent.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
