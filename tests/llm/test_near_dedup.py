"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from forecourt.llm import components, minhash, near_dedup
from forecourt.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import corpus
from tests.support import assert_same_rows, collect_by_key, collect_tuples


def get_shingles(text):
    words = corpus.words_of(text)
    return {
        " ".join(words[n : n + 5])
        for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_dedup(texts):
    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], n == labels[n]) for n in range(len(texts))
    ]


def replace_words(rng, words, num_edits):
    edits = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            corpus.generate_words(rng, num_edits),
        )
    )
    return [edits.get(n, word) for n, word in enumerate(words)]


def generate_edge_case_clusters(rng):
    """Generate near-threshold variants, a chain of overlapping texts, and shared-prefix texts."""
    base, long_doc, prefix = (
        corpus.generate_words(rng, length) for length in (100, 400, 70)
    )
    texts = [replace_words(rng, base, rng.randint(1, 4)) for _ in range(80)]
    texts += [long_doc[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        prefix + corpus.generate_words(rng, rng.randint(3, 60)) for _ in range(100)
    ]
    texts += [replace_words(rng, words, 1) for words in rng.sample(texts, 40)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_groups_match_brute_force(spark):
    texts = generate_edge_case_clusters(random.Random(3)) + corpus.EDGE_CASE_TEXTS * 2
    texts += [
        "a b c d e f g",
        "A  b c d e f g\nh",
        "k l m n o p",
        "k l m n o p q",
        "a b",
        "A\tB",
    ]
    grouped_df = group_near_duplicates(corpus.create_documents(spark, texts))
    assert_same_rows(collect_tuples(grouped_df), brute_force_near_dedup(texts))


def test_groups_similar_nodes_that_do_not_match_their_hub(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_MEETINGS_PER_STAR_EDGE", 0)
    texts = [
        "a hub that is like no other text",
        *generate_edge_case_clusters(random.Random(4)),
    ]
    nodes_df = corpus.create_documents(spark, texts).toDF("node", "text")
    star_edges_df = nodes_df.where("node > 0").select(
        lit(0).cast("long").alias("hub"), "node"
    )
    empty_labels_df = spark.createDataFrame([], "node long, label long")
    rejected_edges_df = star_edges_df.withColumn("linked", lit(False))
    labels = collect_by_key(
        near_dedup._refine_components(
            rejected_edges_df, empty_labels_df, nodes_df, SimilarityConfig()
        ),
        "node",
        "label",
    )
    assert [labels.get(n, n) for n in range(len(texts))] == [
        row[2] for row in brute_force_near_dedup(texts)
    ]


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    comparison_counts = []
    original_compare = near_dedup._compare

    def compare_spy(edges_df, *args):
        comparison_counts.append(edges_df.count())
        return original_compare(edges_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rng = random.Random(5)
    base = corpus.generate_words(rng, 120)
    prefix = corpus.generate_words(rng, 60)
    # All these variants match their original, but most do not match each other.
    texts = [replace_words(rng, base, 2) for _ in range(1000)]
    texts += [base] * 1000 + [
        prefix + corpus.generate_words(rng, 30) for _ in range(1000)
    ]
    grouped_df = group_near_duplicates(
        corpus.create_documents(spark, map(" ".join, texts))
    )
    assert grouped_df.where("kept").count() == 1001 and sum(
        comparison_counts
    ) < 10 * len(texts)


def test_keeps_exactly_one_unmodified_row_per_group(spark):
    rows = [(5, "same text"), (5, "same text"), (6, "Same  text"), (None, "same text")]
    rows += [(6, "another text"), (None, "no id"), (7, None), (8, ""), (8, "")]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_with_ids(spark, rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df.select("doc_id", "text")), rows[:1] + rows[4:]
    )
    corpus.assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("links_per_task", [50, 5000])
def test_connected_components_are_independent_of_task_size(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(6).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((999, n) for n in range(500, 600))]
    labels_df = components.component_labels(
        corpus.table(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(500, 600), 999], 500)
    assert collect_by_key(labels_df, "node", "label") == expected


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(corpus.create_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [4, 40, 800])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(union):
    rng = random.Random(union)
    full_docs = [corpus.generate_words(rng, union, 10**9) for _ in range(200)]
    texts = [
        " ".join(w).encode()
        for words in full_docs
        for w in (words, words[: union * 3 // 4])
    ]
    signatures = minhash.signatures(*minhash.shingle_hashes(texts, 1), bins=128)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )
    band_keys = minhash.band_keys(signatures, 32)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    single_doc_signature = minhash.signatures(
        *minhash.shingle_hashes(texts[:1], 1), bins=128
    )
    assert (single_doc_signature == signatures[:1]).all()
