"""Tests for line deduplication against a pure-Python reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from forecourt.llm.bloom import BloomFilter, DuplicateHashFilter
from forecourt.llm.line_dedup import LineDedupRule, drop_duplicate_lines, dedup_lines
from forecourt.llm.words import splitmix64
from forecourt.session import settings
from tests.llm import corpus
from tests.support import LARGE_INPUT_CONF, assert_same_rows, collect_tuples


def brute_force_line_dedup(rows, choose):
    def normalize(line):
        return corpus.lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        line: ids
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    canonical_doc_ids = {line: choose(ids - {None}) for line, ids in duplicates.items()}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("keep", "choose"), [("first", min), ("last", max)])
def test_dedup_lines_matches_brute_force(spark, keep, choose):
    rng = random.Random(7)
    line_pool = [f"Shared line number {n:03d}" for n in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    transforms = [str, str.upper, lambda line: f"\t{line} \r", lambda line: f" {line}"]
    texts = [
        "\n".join(
            rng.choice(transforms)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(120)
    ]
    texts += (
        corpus.EDGE_CASE_TEXTS
        + ["\n".join(line_pool[-4:])] * 3
        + [f"{line_pool[0]}\nown\n" * 20_000]
    )
    two_doc_line = "in two documents, three rows"
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, texts[3])]
    rows += [
        (500, two_doc_line),
        (500, two_doc_line),
        (501, f"{two_doc_line}\n{two_doc_line}"),
        (502, line_pool[0]),
    ]
    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_tuples(
            dedup_lines(
                corpus.create_documents_with_ids(spark, rows), LineDedupRule(keep=keep)
            )
        )
    assert_same_rows(actual, list(brute_force_line_dedup(rows, choose)))


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents(spark, ["the very same long line"] * 3)
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    corpus.assert_conflicting_columns_preserved(deduped_df)
    assert dedup_lines(corpus.create_documents(spark, [])).isEmpty()


def test_hash_filter_flags_all_duplicates_with_few_false_positives(spark):
    docs_df = corpus.create_documents(
        spark, [f"{n * 1000} {n * 1000 + 1050}" for n in range(100)]
    )

    def compute_hashes(texts):
        ranges = [np.arange(*map(int, text.split()), dtype=np.uint64) for text in texts]
        return splitmix64(np.concatenate(ranges))

    numbers = np.arange(1000, 100_000, dtype=np.uint64)
    is_candidate = DuplicateHashFilter.build(docs_df, compute_hashes).may_hold(
        splitmix64(numbers)
    )
    assert (
        is_candidate[numbers % 1000 < 50].all()
        and is_candidate[numbers % 1000 >= 50].mean() < 0.01
    )


def test_shrunk_bloom_filter_has_no_false_negatives():
    hashes = splitmix64(np.arange(100, dtype=np.uint64))
    bloom = BloomFilter.with_room_for(10_000)
    bloom.add(hashes)
    shrunk_bloom = bloom.shrunk_to(100)
    assert (
        shrunk_bloom.may_hold(hashes).all()
        and len(shrunk_bloom.words) < len(bloom.words) / 50
    )
