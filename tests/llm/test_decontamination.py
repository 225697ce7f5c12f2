"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import decontamination
from forecourt.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.shared_files import SideTable
from forecourt.llm.suffix_array import STOP, SuffixArray
from tests.llm import corpus
from tests.support import values

symbol_sequences = st.lists(st.sampled_from([0, 0, 0, 1, 2, STOP]), max_size=40).map(
    lambda s: s + [STOP]
)


def create_benchmark(spark, items):
    return corpus.table(spark, items, "item_id long, text string")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lowercase_ascii(text))


def brute_force_contamination(text, items, window):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    max_match_length = 0
    for item_id, item_words in ((item_id, words_of(item)) for item_id, item in items):
        width = min(window, len(item_words))
        for item_start in range(len(item_words) - width + 1 if item_words else 0):
            for doc_start in range(len(words)):
                if (
                    words[doc_start : doc_start + width]
                    == item_words[item_start : item_start + width]
                ):
                    hit_positions.update(range(doc_start, doc_start + width))
                    item_ids.add(str(item_id))
                    common_prefix = os.path.commonprefix(
                        [words[doc_start:], item_words[item_start:]]
                    )
                    max_match_length = max(max_match_length, len(common_prefix))
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {"None"}),
        max_match_length,
    )


@settings(deadline=None)
@given(symbol_sequences, symbol_sequences)
def test_suffix_array_finds_longest_matches_and_all_occurrences(training, test):
    def common_prefix_length(train_start, test_start):
        stop = test.index(STOP, test_start)
        return len(
            os.path.commonprefix([training[train_start:], test[test_start:stop]])
        )

    index = SuffixArray(np.array(training), np.array(test))
    test_starts = np.flatnonzero(np.array(test) != STOP)
    lengths, positions = index.longest_in_training(test_starts + len(training))
    range_starts, range_ends = index.occurrences(
        test_starts + len(training), np.full(len(test_starts), 2)
    )
    for n, test_start in enumerate(test_starts):
        prefix_lengths = [
            common_prefix_length(start, test_start) for start in range(len(training))
        ]
        assert lengths[n] == max(prefix_lengths) == prefix_lengths[positions[n]]
        occurrences = sorted(index.suffixes[range_starts[n] : range_ends[n]])
        assert occurrences == [
            start for start, length in enumerate(prefix_lengths) if length >= 2
        ]


@pytest.mark.parametrize("window", [4, 13])
def test_find_contamination_matches_brute_force(spark, window):
    rng = random.Random(window)
    items = [
        (n, " ".join(corpus.generate_words(rng, rng.randint(2, 30), 6)))
        for n in range(12)
    ]
    items += [items[0], (None, "lost, id"), (50, None), (51, "?!"), (52, "École")]
    items += [(2, "second text")]
    texts = [*corpus.EDGE_CASE_TEXTS[:-1], "LOST-id second\ttext"]
    for _ in range(40):
        excerpt = rng.choice(items[:12])[1].upper().split()[rng.randint(0, 5) :]
        texts.append(
            ", ".join(
                corpus.generate_words(rng, 20, 6)
                + excerpt
                + corpus.generate_words(rng, 9, 8)
            )
        )

    rule = ContaminationRule(window_words=window)
    result_df = find_contamination(
        corpus.create_documents(spark, texts), create_benchmark(spark, items), rule
    )
    for row in result_df.collect():
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        match = row.longest_match
        actual = (
            row.n_words,
            hit_positions,
            row.item_ids,
            match.n_words if match else 0,
        )
        assert actual == brute_force_contamination(
            row.text, items, window
        ) and row.n_hit == len(hit_positions)
        if match:
            passage = words_of(row.text)[match.doc_start :][: match.n_words]
            tokenized_items = [
                words_of(t) for n, t in items if str(n) == str(match.item_id)
            ]
            assert passage in [
                words[match.item_start :][: match.n_words] for words in tokenized_items
            ]


def test_drops_documents_at_five_percent_overlap_and_preserves_others(spark):
    item = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, item + " pad" * 247),
        (2, item + " pad" * 248),
        (3, item[3:]),
        (None, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_with_ids(spark, rows + rows)
    )
    clean_df = drop_contaminated(docs_df, create_benchmark(spark, [(1, item)]))
    assert sorted(values(clean_df, "doc_id"), key=str) == [2, 2, 3, 3, None, None]
    assert clean_df.columns == docs_df.columns
    corpus.assert_conflicting_columns_preserved(clean_df)


def test_finds_long_repetitive_item_in_long_repetitive_text(spark):
    docs_df = corpus.create_documents(spark, ["la " * 200_000])
    row = (
        find_contamination(docs_df, create_benchmark(spark, [(7, "la " * 50_000)]))
        .drop("text")
        .first()
    )
    assert (row.n_hit, row.item_ids, row.longest_match) == (
        200_000,
        ["7"],
        (50_000, 0, "7", 0),
    )


def test_merges_matches_across_benchmark_blocks(spark, monkeypatch):
    items = [(str(n), f"a{n} b{n} a{n + 1}".encode()) for n in range(9)]
    benchmark = SideTable.of(corpus.table(spark, items, "item_id string, text binary"))
    monkeypatch.setattr(decontamination, "_ITEMS_PER_READ", 2)
    text = b"x a0 b0 a1 b1 a2 x a7 b7 a8"
    result = decontamination._search_shard([text], benchmark, ContaminationRule())
    assert (result["hit_spans"], result["item_ids"]) == (
        [[(1, 6), (7, 10)]],
        [["0", "1", "7"]],
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        corpus.create_documents(spark, ["some text"]), create_benchmark(spark, [])
    )
    assert values(result_df, "contaminated") == [False]
    benchmark_df = create_benchmark(spark, [(1, "a")])
    assert find_contamination(
        corpus.create_documents(spark, []), benchmark_df
    ).isEmpty()
