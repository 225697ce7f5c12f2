"""Test word tokenization, hashing and the utilities shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from forecourt.llm import shared_files, tasks
from forecourt.llm.sampling import sample_by_label
from forecourt.llm.words import TokenizedTexts, argsort_hashes
from tests.llm.corpus import table, words_of
from tests.support import collect_tuples

texts = st.lists(
    st.text("aAbé \t\n\x00\x1c ", max_size=30) | st.text("ab", max_size=50)
)


@settings(deadline=None)
@given(texts)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(block):
    tokenized = TokenizedTexts.of([text.encode() for text in block])
    expected = [word.encode() for text in block for word in words_of(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in block]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_compares_low_order_bits(hashes):
    assert [hashes[i] for i in argsort_hashes(np.array(hashes, np.uint64))] == sorted(
        hashes
    )


def test_block_slices_cover_each_text_once_without_splitting():
    text_array = pa.array([b"", b"a" * 50, b"b", b"c", b"d" * 9, b""])
    blocks = [
        text_array[block_slice].to_pylist()
        for block_slice in tasks.block_slices(text_array, 10)
    ]
    assert sum(blocks, []) == text_array.to_pylist() and len(blocks) == 3
    assert not list(tasks.block_slices(text_array[:0]))


@settings(deadline=None)
@given(st.integers(0, 2**64 - 1), st.integers(1, 2**31 - 1))
def test_shards_partition_hash_range_evenly(hash_value, num_shards):
    assert (
        tasks.shard_of(np.array([hash_value], np.uint64), num_shards)[0]
        == hash_value * num_shards >> 64
    )


def test_task_retry_does_not_overwrite_existing_file(tmp_path):
    for content in (b"first", b"second"):
        shared_files.write_file(f"file:{tmp_path}/a b/0", content)
    assert shared_files.mapped_file(f"file://{tmp_path}/a b/0").to_pybytes() == b"first"
    assert [path.name for path in (tmp_path / "a b").iterdir()] == ["0"]


def test_remote_file_is_memory_mapped_from_executor_cache(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_locate = shared_files._locate

    def fake_locate(uri):
        return (
            (remote_fs, uri.removeprefix("far://"))
            if uri.startswith("far://")
            else original_locate(uri)
        )

    monkeypatch.setattr(shared_files, "_locate", fake_locate)
    monkeypatch.setattr(
        "pyspark.SparkFiles.getRootDirectory", lambda: str(tmp_path / "cache")
    )
    shared_files.write_file("far://store/array", np.arange(3, dtype=np.uint8))
    assert list(shared_files.mapped_file("far://store/array")) == [0, 1, 2]
    assert len(list((tmp_path / "cache").iterdir())) == 1


def test_sample_is_bounded_despite_duplicates_and_keeps_every_label(spark):
    rows = [("many", f"text {n:04d}") for n in range(2000)] + [("many", "copy")] * 3000
    rows += [("few", "only"), ("long", "x" * 5000), (None, "unlabelled"), ("few", None)]
    sample = collect_tuples(
        sample_by_label(table(spark, rows, "label string, text string"), 3000)
    )
    assert 900 <= sum(len(text) for label, text in sample if label == "many") <= 1000
    assert {row for row in sample if row[0] != "many"} == {
        ("few", "only"),
        ("long", "x" * 5000),
    }
