"""Text scoring with an interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark tasks count the n-grams and store them as sorted hash arrays. Scoring tasks memory-map these
arrays, so scoring needs no shuffle, and only a few aggregates are collected to the driver.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
"""

from __future__ import annotations

import dataclasses
import json
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import ngram_counts, tasks
from forecourt.llm.hash_arrays import ShardedHashTable
from forecourt.llm.ngram_counts import COUNT, MORE, REPEATED, SUMS, TOTAL, TWOS
from forecourt.llm.words import TokenizedTexts, hash_rows, offsets
from forecourt.sources.files import Folder
from forecourt.workspace import new_scratch_path, get_shuffle_partitions

# Additive smoothing for the unigram baseline, applied to every word and to one unknown token.
BASELINE_PSEUDO_COUNT = 0.1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MANIFEST = "model.json"
_BLOCK_BYTES = 3 * 2**20
# Every block of texts reads every file, so above this file count each file holds several pieces.
_FEW_FILES = 32
_MAX_PIECES_PER_FILE = 32

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclasses.dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for a model whose arrays are stored in `folder`."""

    folder: str
    order: int
    word_layout: Sequence[int]  # (number of shards, pieces per shard)
    ngram_layout: Sequence[int] = ()
    n_texts: int = 0
    n_tokens: int = 0
    n_kinds: int = 0  # vocabulary size
    discounts: Sequence[Sequence[float]] = ()  # per order, for counts of 1, 2 and 3+
    empty_context: Sequence[int] = ()  # context statistics shared by all unigrams

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        piece_tokens: int = 2**20,
    ) -> KneserNeyModel:
        """Train on all n-grams in `docs`, without sampling or deduplicating rows.

        The model takes about 6 bytes per distinct n-gram. It is written to a new `folder` that
        `load` can read, or by default to scratch space that lasts until the application ends. A
        task counts `piece_tokens` tokens at a time and needs about 200 bytes of memory per token.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        spark = docs.sparkSession
        root = Folder(spark, folder or new_scratch_path(spark))
        if root.has("words"):
            raise FileExistsError(f"{root.uri} already holds a model")
        model = cls(
            root.uri,
            order,
            _shard_layout(get_shuffle_partitions(docs)),
            n_texts=docs.count(),
        )

        texts = docs.select(tasks.utf8("text").alias("text"))
        n_words, n_distinct_words = ngram_counts.count_words(texts, model.vocabulary)
        n_tokens = n_words + model.n_texts
        parallelism = spark.sparkContext.defaultParallelism
        model = dataclasses.replace(
            model,
            n_tokens=n_tokens,
            n_kinds=n_distinct_words + bool(model.n_texts),
            ngram_layout=_shard_layout(
                max(math.ceil(n_tokens / piece_tokens), parallelism)
            ),
        )
        ngram_counts.count_ngrams(texts, model.vocabulary, model.tables)
        model = model._with_discounts(spark)
        root.create_text(_MANIFEST, json.dumps(dataclasses.asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        root = Folder(spark, folder)
        return cls(**json.loads(root.read_text(_MANIFEST)) | {"folder": root.uri})

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the following columns, which depend only on each row's text:

        - `n_tokens`, and `n_known`, the number of those tokens seen in training;
        - `score`, the log10 probability of the text, and its per-token `perplexity`;
        - `base_score`, the log10 probability under a smoothed unigram baseline.

        A null or empty text has only the end token. All out-of-vocabulary words map to one unknown
        token. A model trained on no rows gives every text a score of 0.
        """
        return tasks.annotate(docs, self._score_block, _SCORES_SCHEMA, _BLOCK_BYTES)

    @property
    def vocabulary(self) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.folder}/words", *self.word_layout, width=2, exact=True
        )

    @property
    def tables(self) -> list[ShardedHashTable]:
        return [
            ShardedHashTable(f"{self.folder}/{order}-grams", *self.ngram_layout, width)
            for order, width in enumerate([SUMS] * (self.order - 1) + [1], start=1)
        ]

    def _with_discounts(self, spark: SparkSession) -> KneserNeyModel:
        """Estimate the discounts from the number of stored n-grams with counts of 1 to 4."""
        compute_histogram = partial(_counts_of_counts, self.tables)
        schema = "order int, count long, kinds long, total long"
        rows = (
            tasks.map_batches(
                spark.range(self.tables[0].shards), compute_histogram, schema
            )
            .groupBy("order", "count")
            .sum("kinds", "total")
            .collect()
        )
        histograms, totals = np.zeros((2, self.order, 6), np.int64)
        for order, count, *sums in rows:
            histograms[order, count], totals[order, count] = sums
        empty_context = np.zeros(SUMS, np.int64)
        empty_context[[TOTAL, REPEATED]] = totals[0].sum(), totals[0, 2:].sum()
        empty_context[[TWOS, MORE]] = histograms[0, 2], histograms[0, 3:].sum()
        discounts = [
            estimate_discounts(*histogram[1:5].tolist()) for histogram in histograms
        ]
        return dataclasses.replace(
            self, discounts=discounts, empty_context=empty_context.tolist()
        )

    def _score_block(self, texts: list[bytes]) -> tasks.Columns:
        words = TokenizedTexts.of(texts)
        word_ids, counts = ngram_counts.look_up_words(self.vocabulary, words)
        counts = np.insert(counts, words.bounds[1:], self.n_texts)
        smoothed_total = self.n_tokens + BASELINE_PSEUDO_COUNT * (self.n_kinds + 1)
        baseline_probs = (counts + BASELINE_PSEUDO_COUNT) / smoothed_total
        probs = self._probabilities(
            *ngram_counts.pad_sequences(words, word_ids, self.order)
        )

        n_tokens = words.counts + 1
        sum_per_text = partial(np.add.reduceat, indices=offsets(n_tokens)[:-1])
        score = sum_per_text(np.log10(probs))
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(counts > 0, dtype=np.int64),
            "base_score": sum_per_text(np.log10(baseline_probs)),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    def _probabilities(
        self, tokens: np.ndarray, target_positions: np.ndarray
    ) -> np.ndarray:
        """Interpolate from the uniform distribution up to the longest known context."""
        probs = np.full(len(tokens), 1 / (self.n_kinds + 1))
        total, backoff = _backoff_mass(np.array(self.empty_context), self.discounts[0])
        ctx_hashes = np.uint64(0)
        for order, table in enumerate(self.tables, start=1):
            hashes = hash_rows([tokens ^ ctx_hashes])
            count, *ctx_stats = table.look_up(hashes, partial(self._discounted, order))
            probs = np.where(
                total > 0, (count + backoff * probs) / np.maximum(total, 1), probs
            )
            if ctx_stats:
                # The n-gram that ends at one token is the context of the next.
                total, backoff, ctx_hashes = (
                    np.roll(column, 1) for column in (*ctx_stats, hashes)
                )
        return probs[target_positions]

    def _discounted(self, order: int, stats: np.ndarray) -> list[np.ndarray]:
        """Return discounted n-gram counts and, below the highest order, their `_backoff_mass`."""
        discount = np.array([0, *self.discounts[order - 1]])[
            np.minimum(stats[COUNT], 3)
        ]
        ctx_stats = (
            _backoff_mass(stats, self.discounts[order]) if order < self.order else ()
        )
        return [stats[COUNT] - discount, *ctx_stats]


def estimate_discounts(*histogram: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if all(histogram):
        scale = histogram[0] / (histogram[0] + 2 * histogram[1])
        discounts = [
            n - (n + 1) * scale * histogram[n] / histogram[n - 1] for n in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)


def _shard_layout(n_pieces: int) -> tuple[int, int]:
    pieces_per_file = min(math.ceil(n_pieces / _FEW_FILES), _MAX_PIECES_PER_FILE)
    return math.ceil(n_pieces / pieces_per_file), pieces_per_file


def _backoff_mass(
    context: np.ndarray, discounts: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's total count and the mass discounting reserves for the next lower order."""
    d1, d2, d3_plus = discounts
    n_singletons = context[TOTAL] - context[REPEATED]
    return (
        context[TOTAL],
        d1 * n_singletons + d2 * context[TWOS] + d3_plus * context[MORE],
    )


def _counts_of_counts(
    tables: list[ShardedHashTable], batches: Iterator[pa.RecordBatch]
):
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for order, table in enumerate(tables):
            counts, frequencies = np.unique(
                table.column(shard_id, COUNT), return_counts=True
            )
            yield {
                "order": [order] * len(counts),
                "count": np.minimum(counts, 5),
                "kinds": frequencies,
                "total": counts * frequencies,
            }
