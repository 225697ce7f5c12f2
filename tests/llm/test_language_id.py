"""Tests for language identification: exact code lengths and accuracy on two synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.language_id import ContextTree, LanguageIdentifier, _packed_ngrams
from tests.llm import corpus
from tests.support import values

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", " "], "bb": ["ak", "ol", "sch", "ü", " "]}
byte_strings = st.text("ab é", min_size=1, max_size=40).map(str.encode)


def compute_reference_bits(training, text, order):
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    training = b" " * order + training
    text = b" " * order + text
    for n in range(order, len(training)):
        for length in range(order + 1):
            counts_by_context[training[n - length : n]][training[n]] += 1
    for n in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            byte_counts = counts_by_context[text[n - length : n]]
            candidates = {
                byte: count
                for byte, count in byte_counts.items()
                if byte not in excluded
            }
            if candidates:
                denominator = sum(candidates.values()) + len(candidates)
                bits -= math.log2(
                    candidates.get(text[n], len(candidates)) / denominator
                )
            if text[n] in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(byte_strings, byte_strings, st.integers(0, 6))
def test_code_lengths_are_exact_and_probabilities_sum_to_one(training, text, order):
    tree = ContextTree(
        *np.unique(_packed_ngrams([training], order), return_counts=True), order
    )
    model = LanguageIdentifier({"one": tree}, order)
    (bits,), _ = model.code_lengths(
        [text, *(text + bytes([byte]) for byte in range(256))]
    )
    assert bits[0] == pytest.approx(compute_reference_bits(training, text, order))
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1)


def create_labelled_documents(spark, seed):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[9, 1], k=200)
    rows = [
        (n, "".join(rng.choices(SYLLABLES[lang], k=20)), lang)
        for n, lang in enumerate(languages)
    ]
    return corpus.create_documents_with_ids(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = corpus.create_documents_with_ids(
        spark, [(None, None, "cc"), (1, "no label", None)], ", lang string"
    )
    return LanguageIdentifier.train(
        corpus.with_conflicting_columns(
            create_labelled_documents(spark, 1).union(edge_cases_df)
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = model.identify(create_labelled_documents(spark, 2)).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in rows)
    filtered_df = model.keep_identified(
        create_labelled_documents(spark, 2), languages=["bb"]
    )
    assert set(values(filtered_df, "lang")) == {"bb"}


def test_foreign_quotation_does_not_dominate_prediction():
    native, foreign = b"kalo mitu ", b"akol schue "
    samples = {"aa": native * 500, "bb": foreign * 500 + native * 3}
    ngram_counts = {
        lang: np.unique(_packed_ngrams([samples[lang]], 4), return_counts=True)
        for lang in samples
    }
    model = LanguageIdentifier(
        {lang: ContextTree(*ngram_counts[lang], 4) for lang in samples}, 4
    )
    bits, excess_bits = model.code_lengths([native * 30 + foreign * 10])
    assert (bits.argmin(), excess_bits.argmin()) == (1, 0)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents(spark, corpus.EDGE_CASE_TEXTS)
    )
    for row in model.identify(docs_df).collect():
        if row.doc_id < 5:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
        else:
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
    filtered_df = model.keep_identified(docs_df)
    assert sorted(values(filtered_df, "doc_id")) == list(
        range(5, len(corpus.EDGE_CASE_TEXTS))
    )
    corpus.assert_conflicting_columns_preserved(filtered_df)


def test_breaks_ties_alphabetically(spark):
    docs_df = corpus.create_documents_with_ids(
        spark, [(1, "same", "zz"), (2, "same", "yy")] * 2, ", lang string"
    )
    row = LanguageIdentifier.train(docs_df).identify(docs_df).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = create_labelled_documents(spark, 1).limit(0)
    docs_df = corpus.create_documents(spark, ["text", "123", None])
    untrained_model = LanguageIdentifier.train(empty_df)
    assert values(untrained_model.identify(docs_df), "lang_pred") == ["und"] * 3
    assert values(untrained_model.keep_identified(docs_df), "text") == ["text"]
    assert untrained_model.identify(empty_df).isEmpty()
