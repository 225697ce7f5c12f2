"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

This follows Wang and Manning, "Baselines and bigrams" (2012). Spark counts the n-grams in toxic and
clean examples. The n-grams most strongly associated with toxicity are selected as features, scaled
by the log ratio of their relative frequencies in the two classes, and fed to a logistic regression.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when, xxhash64, zeroifnull

from forecourt.llm import tasks
from forecourt.llm.words import PUNCTUATION_TABLE, offsets
from forecourt.operators.joins import broadcast_if_few
from forecourt.workspace import materialize

NGRAM_LENGTHS = (4, 5, 6)

_HASH_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Features are normalized by this power of the text's length relative to a typical length.
_LENGTH_POWER, _TYPICAL_CHARS = 0.25, 1000


@dataclasses.dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses the full texts of at most `max_examples` randomly sampled ids per class, and
    selects at most `max_features` n-grams. `smoothing` is the pseudocount added to each n-gram,
    split between the classes in proportion to their sizes. `penalty` is the L2 regularization
    strength.
    """

    max_examples: int = 10_000
    max_features: int = 2048
    smoothing: float = 20.0
    penalty: float = 3.0
    iterations: int = 50


@dataclasses.dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over hashed `ngrams`, with their log-count `ratios` and fitted `weights`."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityClassifier:
        """Train on the `docs` that have `labels` (`doc_id`, and `toxic` as 0 or 1).

        Other label values are ignored, texts are deduplicated per label, and class weights are
        balanced. If either class has no text, the model always predicts the smoothed fraction of
        toxic examples.
        """
        examples = materialize(_sample_examples(docs, labels, config.max_examples))
        class_counts = dict(examples.groupBy("toxic").count().collect())
        ngrams, ratios = _select_ngram_features(examples, config)
        prior_odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        untrained = cls(ngrams, ratios, np.zeros(len(ngrams)), math.log(prior_odds))
        if not len(ngrams):
            return untrained

        train_df = tasks.map_batches(
            examples, untrained._vectors, "label int, features array<float>"
        )
        train_df = train_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        ).select(
            "label",
            array_to_vector("features").alias("features"),
            when(col("label") == 1, class_counts[0] / class_counts[1])
            .otherwise(1.0)
            .alias("weight"),
        )
        model = LogisticRegression(
            weightCol="weight",
            regParam=config.penalty / sum(class_counts.values()),
            maxIter=config.iterations,
            # Standardizing the features would undo their scaling.
            standardization=False,
        ).fit(train_df)
        return cls(ngrams, ratios, model.coefficients.toArray(), model.intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column from 0 (clean) to 1 (toxic), based only on each row's text.

        Null or empty texts have no features, so their score comes from the intercept alone.
        """
        return tasks.annotate(docs, self._score_block, "score double")

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of `texts` in COO format: (rows, columns, values)."""
        row, column, log_tf = _log_term_frequencies(texts, self._columns)
        length_norm = (
            0.2 + np.array([len(text) for text in texts]) / _TYPICAL_CHARS
        ) ** _LENGTH_POWER
        return row, column, log_tf * self.ratios[column] / length_norm[row]

    @cached_property
    def _columns(self) -> np.ndarray:
        feature_index = np.full(
            2**_HASH_BITS, -1, np.min_scalar_type(-len(self.ngrams) - 1)
        )
        feature_index[self.ngrams] = np.arange(len(self.ngrams))
        return feature_index

    def _score_block(self, texts: list[bytes]) -> tasks.Columns:
        row, column, value = self.features(texts)
        margin = (
            np.bincount(row, value * self.weights[column], len(texts)) + self.intercept
        )
        return {"score": np.exp(-np.logaddexp(0, -margin))}

    def _vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for texts, batch in tasks.text_blocks(batches):
            row, column, value = self.features(texts)
            matrix = np.zeros((len(texts), len(self.ngrams)), np.float32)
            matrix[row, column] = value
            vectors = tasks.to_list_array(
                matrix.ravel(), [len(self.ngrams)] * len(texts)
            )
            yield {"label": batch["toxic"], "features": vectors}


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample examples of each class, drawing from the labels to avoid shuffling the corpus."""
    distinct_labels = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    )
    clean, toxic = (
        distinct_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = broadcast_if_few(clean.union(toxic), at_most=2 * max_per_class)
    texts = docs.select("doc_id", tasks.utf8("text").alias("text"))
    return texts.join(sample, "doc_id").select("toxic", "text").distinct()


def _select_ngram_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic n-grams by likelihood-ratio test, with their log-count ratios."""
    counts = materialize(
        tasks.map_batches(
            examples, _count_ngrams, "ngram long, clean double, toxic double"
        )
        .groupBy("ngram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    clean = col("clean")
    toxic = col("toxic")
    toxic_share = total_toxic / (total_clean + total_toxic)

    def llr_term(observed: Column, expected_share: float) -> Column:
        return zeroifnull(observed * log(observed / ((clean + toxic) * expected_share)))

    llr = F.round(llr_term(toxic, toxic_share) + llr_term(clean, 1 - toxic_share), 6)
    ratio = log(
        (toxic / toxic_share + config.smoothing)
        / (clean / (1 - toxic_share) + config.smoothing)
    )
    selected = (
        counts.where(ratio > 0)
        .orderBy(llr.desc(), "ngram")
        .limit(config.max_features)
        .select("ngram", ratio.alias("ratio"))
        .toArrow()
    )
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for texts, batch in tasks.text_blocks(batches):
        row, ngram, log_tf = _log_term_frequencies(texts)
        ngrams, inverse = np.unique(ngram, return_inverse=True)
        sum_by_ngram = partial(np.bincount, inverse)
        is_toxic = batch["toxic"].to_numpy()[row] == 1
        clean = sum_by_ngram(log_tf * ~is_toxic)
        toxic = sum_by_ngram(log_tf * is_toxic)
        yield {"ngram": ngrams, "clean": clean, "toxic": toxic}


def _log_term_frequencies(texts: list[bytes], feature_index: np.ndarray | None = None):
    """Return the text index, hash and 1 + log2(count) for each distinct n-gram in each text.

    Texts are lowercased and ASCII punctuation is replaced with spaces. If `feature_index` is given,
    hashes are mapped through it and those with a negative entry are dropped.
    """
    normalized = [
        f" {t.translate(PUNCTUATION_TABLE).decode(errors='replace').lower()} "
        for t in texts
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    ends = offsets([len(text) for text in normalized])[1:]
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    packed_keys = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram = (hashes >> 64 - _HASH_BITS).view(np.int64)
            ngram = ngram if feature_index is None else feature_index[ngram]
            start = np.flatnonzero(ngram >= 0)
            row = ends.searchsorted(start, "right")
            packed_keys.append(
                (row << _HASH_BITS | ngram[start])[start + length <= ends[row]]
            )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        unique_keys >> _HASH_BITS,
        unique_keys & 2**_HASH_BITS - 1,
        1 + np.log2(counts),
    )
