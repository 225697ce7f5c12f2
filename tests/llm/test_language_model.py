"""Tests for the Kneser-Ney model against a recursive pure-Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.llm import ngram_counts
from forecourt.llm.language_model import KneserNeyModel, estimate_discounts
from tests.llm import corpus

START, END = ("start",), ("end",)


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter()
        for tokens in ([START, *corpus.words_of(text), END] for text in texts):
            for n in range(1, order + 1):
                raw_counts.update(zip(*(tokens[offset:] for offset in range(n))))
        del raw_counts[(START,)]
        self.frequency = Counter(
            {ngram[0]: n for ngram, n in raw_counts.items() if len(ngram) == 1}
        )
        self.followers = defaultdict(Counter)
        for ngram, n in raw_counts.items():
            if len(ngram) == order or ngram[0] == START:
                self.followers[ngram[:-1]][ngram[-1]] = n
            if len(ngram) > 1:
                self.followers[ngram[1:-1]][ngram[-1]] += 1
        count_of_counts = Counter(
            (len(c), n) for c, counts in self.followers.items() for n in counts.values()
        )
        self.discounts = [
            estimate_discounts(*(count_of_counts[length, n] for n in (1, 2, 3, 4)))
            for length in range(order)
        ]
        self.sums = {
            context: (
                counts.total(),
                sum(self.discount(context, n) for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context)][min(count, 3) - 1] if count else 0

    def chance(self, context, token):
        lower_order_prob = (
            self.chance(context[1:], token)
            if context
            else 1 / (len(self.frequency) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context][token],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        tokens = (START, *corpus.words_of(text), END)
        smoothed_total = self.frequency.total() + 0.1 * (len(self.frequency) + 1)
        contexts = (
            tokens[max(n - self.order + 1, 0) : n] for n in range(1, len(tokens))
        )
        return (
            len(tokens) - 1,
            sum(token in self.frequency for token in tokens[1:]),
            sum(
                math.log10((self.frequency[token] + 0.1) / smoothed_total)
                for token in tokens[1:]
            ),
            sum(map(math.log10, map(self.chance, contexts, tokens[1:]))),
        )


def generate_skewed_texts(count, seed):
    rng = random.Random(seed)
    lengths = [rng.randint(0, 60) for _ in range(count)]
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n)) for n in lengths
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, monkeypatch, order):
    training_texts = (
        generate_skewed_texts(300, 1)
        + corpus.EDGE_CASE_TEXTS
        + ["a copy of a text"] * 3
    )
    docs_df = corpus.create_documents(spark, training_texts)
    monkeypatch.setattr("forecourt.llm.language_model._FEW_FILES", 3)
    model = KneserNeyModel.train(docs_df, order, piece_tokens=3000)
    reference = ReferenceLanguageModel(training_texts, order)
    assert (model.n_tokens, model.discounts) == (
        reference.frequency.total(),
        reference.discounts,
    )
    for row in model.score(
        corpus.create_documents(
            spark, training_texts[280:] + generate_skewed_texts(30, 2)
        )
    ).collect():
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_discounts_follow_chen_and_goodman():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(9, 1, 50, 1)
        == [0.5, 1.0, 1.5]
    )


def test_saved_model_loads_and_probabilities_sum_to_one(spark, tmp_path):
    docs_df = corpus.create_documents(spark, ["a b a c", "a b b", "c a b", ""])
    model_dir = str(tmp_path / "lm")
    KneserNeyModel.train(docs_df, folder=model_dir)
    model = KneserNeyModel.load(spark, model_dir)
    vocabulary = model.vocabulary
    word_ids = [
        n for shard in range(vocabulary.shards) for n in vocabulary.column(shard, 0)
    ]
    next_tokens = [*word_ids, ngram_counts.END, ngram_counts.UNKNOWN]
    start = ngram_counts.START
    for context in [
        (start, start),
        *((a, b) for a in [start, *word_ids] for b in word_ids),
    ]:
        tokens = np.array(
            [(*context, token) for token in next_tokens], np.uint32
        ).ravel()
        assert model._probabilities(
            tokens, np.arange(2, len(tokens), 3)
        ).sum() == pytest.approx(1)

    scored_df = model.score(corpus.with_conflicting_columns(docs_df))
    corpus.assert_conflicting_columns_preserved(scored_df, but=["score", "n_tokens"])
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(docs_df, folder=model_dir)


def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    model = KneserNeyModel.train(corpus.create_documents(spark, []))
    row = model.score(corpus.create_documents(spark, ["two words"])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert model.score(corpus.create_documents(spark, [])).isEmpty()
