"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from forecourt.llm.mixing import MixConfig, mix, plan_copies
from tests.llm import corpus
from tests.support import collect_by_key, collect_tuples

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)


def create_documents_with_sources(spark, documents_per_source):
    sources = [
        name for name, count in documents_per_source.items() for _ in range(count)
    ]
    rows = [(n, "ten words " * 5, source) for n, source in enumerate(sources)]
    return corpus.create_documents_with_ids(spark, rows, ", source string")


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order, the weights are B 3, a 1, é 2, null 3. B hits its cap first, then null.
    docs_df = create_documents_with_sources(
        spark, {"a": 2000, "B": 100, "é": 2000, None: 1900}
    )
    rows = plan_copies(docs_df, RECIPE).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"B": 2000, None: 38000, "a": 50000 / 3, "é": 100000 / 3}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert sum(row.copies * row["size"] for row in source_rows) == pytest.approx(
            target, rel=0.03
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    docs_df = corpus.with_conflicting_columns(
        create_documents_with_sources(spark, {"web": 300, "books": 50, "spam": 50})
    )
    config = MixConfig(weights={"web": 1, "books": 1}, budget=0.9)
    planned_copies = collect_by_key(plan_copies(docs_df, config), "doc_id", "copies")
    mixed_df = mix(docs_df.repartition(5), config)
    expected = [
        (doc_id, n + 1)
        for doc_id, copies in planned_copies.items()
        for n in range(copies)
    ]
    assert Counter(collect_tuples(mixed_df.select("doc_id", "copy"))) == Counter(
        expected
    )
    assert set(planned_copies.values()) == {0, 1, 3, 4} and max(expected)[0] < 350
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    corpus.assert_conflicting_columns_preserved(mixed_df)


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [(n, text, "odd") for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [rows[5], (None, "no id", "odd"), (99, None, "wordless")]
    docs_df = corpus.create_documents_with_ids(spark, rows, ", source string")
    planned_rows = plan_copies(
        docs_df, MixConfig(weights=[1], budget=10, max_repeats=2)
    ).collect()
    assert len(planned_rows) == len(rows)
    for row in planned_rows:
        assert row["size"] == len(corpus.words_of(row.text))
        assert (row.copies, row.target) == (
            2 * (row.source == "odd"),
            2 * row.source_size,
        )
    assert mix(docs_df.limit(0), RECIPE).isEmpty()
