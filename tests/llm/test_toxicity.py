"""Test the toxicity classifier, using made-up words as insults."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forecourt.llm.toxicity import (
    ToxicityClassifier,
    TrainingConfig,
    _sample_examples,
    _log_term_frequencies,
)
from tests.llm import corpus
from tests.support import values


def create_labelled_documents(spark, count, seed):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = corpus.generate_words(rng, rng.randint(20, 200), 300)
        toxic = int(doc_id % 5 == 0)
        for _ in range(3 * toxic):
            insult = rng.choice(["Blorg", "snärf"]) + rng.choice(
                ["", "ish", "er", "s!"]
            )
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), toxic))
    return corpus.create_documents_with_ids(spark, rows, ", toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [
        (None, "no id", 1),
        (900, None, 1),
        (901, "no label", None),
        (902, "bad label", 7),
    ]
    labelled_df = create_labelled_documents(spark, 300, 1).union(
        corpus.create_documents_with_ids(spark, invalid_rows * 2, ", toxic int")
    )
    docs_df = corpus.with_conflicting_columns(labelled_df)
    return ToxicityClassifier.train(
        docs_df, labelled_df, TrainingConfig(max_features=200, iterations=15)
    )


def test_classifies_unseen_documents(spark, classifier):
    rows = classifier.score(create_labelled_documents(spark, 200, 2)).collect()
    assert all((row.score >= 0.7) == row.toxic for row in rows)
    assert (classifier.ratios > 0).all()


def test_edge_cases_score_as_clean_and_long_text_is_not_truncated(spark, classifier):
    texts = [*corpus.EDGE_CASE_TEXTS, "calm " * 20_000 + "BLORGISH SNÄRF " * 100]
    scored_df = classifier.score(
        corpus.with_conflicting_columns(corpus.create_documents(spark, texts))
    )
    *clean_scores, toxic_score = values(scored_df.orderBy("doc_id"), "score")
    assert (
        all(0 <= score < 0.5 for score in clean_scores)
        and clean_scores[0] == clean_scores[1]
        and 0.7 < toxic_score <= 1
    )
    corpus.assert_conflicting_columns_preserved(scored_df, but=["score"])


def test_ngrams_do_not_cross_document_boundaries():
    row_indices, _, log_tf = _log_term_frequencies([b"ab", b"", "é,é,é".encode()])
    assert np.bincount(row_indices).tolist() == [1, 0, 6] and sorted(log_tf) == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert len(_log_term_frequencies([b""])[0]) == 0


def test_sample_size_is_capped_per_class(spark):
    labelled_df = create_labelled_documents(spark, 100, 3)
    assert (
        sorted(values(_sample_examples(labelled_df, labelled_df, 30), "toxic"))
        == [0] * 30 + [1] * 20
    )


@pytest.mark.parametrize(("known", "score"), [("false", 0.5), ("toxic = 0", 0.1)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, score):
    labelled_df = create_labelled_documents(spark, 10, 4)
    fallback_model = ToxicityClassifier.train(labelled_df, labelled_df.where(known))
    assert values(fallback_model.score(labelled_df), "score") == pytest.approx(
        [score] * 10
    )
    assert fallback_model.score(labelled_df.limit(0)).isEmpty()
