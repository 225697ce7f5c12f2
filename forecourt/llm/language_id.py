"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A text is assigned the
language whose tree, with its counts frozen, would compress it into the fewest bits. The penalty
from each text segment is soft-capped at a fixed number of bits, so that a single foreign quotation,
which can be very costly to encode, does not dominate the result.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.llm import tasks
from forecourt.llm.sampling import sample_by_label
from forecourt.llm.words import factorize, offsets, concat_ranges

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_BLOCK_BYTES = 2 * 2**20
_STRETCH_BYTES = 64
_MAX_EXCESS_BITS = 16
# Weight of the bits above the cap. Without it, bilingual texts would often tie.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length. Bytes are packed into integers, last byte most significant."""

    grams: np.ndarray  # sorted n-grams: a context plus the byte that followed it
    counts: np.ndarray  # occurrences per n-gram
    contexts: np.ndarray  # sorted
    totals: np.ndarray  # occurrences per context
    kinds: np.ndarray  # number of distinct next bytes per context
    in_parent: (
        np.ndarray
    )  # per context, the total count of those bytes in the next shorter context


class ContextTree:
    """PPM model for one language, using escape method C and exclusion.

    A byte is encoded in the longest context it was seen in, after an escape from each longer known
    context. The escape count is the number of distinct bytes seen in the context. Bytes predicted
    by a longer context are excluded, so the probabilities of the 256 bytes sum to one.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build the tree from the `counts` of `ngrams` (`order` context bytes plus the next)."""
        self._order = order
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            keys, inverse = np.unique(
                ngrams >> 8 * (order - length), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, ctx_idx = np.unique(keys & 256**length - 1, return_inverse=True)
            in_parent = np.zeros(len(keys))
            if self._levels:
                in_parent = self._levels[-1].counts[
                    self._levels[-1].grams.searchsorted(keys >> 8)
                ]
            sums = (
                np.bincount(ctx_idx, weights)
                for weights in (level_counts, None, in_parent)
            )
            self._levels.append(_ContextLevel(keys, level_counts, contexts, *sums))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        n_excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(pending)
            keys = ngrams[rows] >> 8 * (self._order - length)
            ctx_idx, ctx_found = _search_sorted(level.contexts, keys & 256**length - 1)
            rows = rows[ctx_found]
            ctx_idx = ctx_idx[ctx_found]
            ngram_idx, ngram_found = _search_sorted(level.grams, keys[ctx_found])

            escape_count = level.kinds[ctx_idx] - n_excluded[rows]
            total = level.totals[ctx_idx] - excluded_total[rows] + escape_count
            count = np.where(ngram_found, level.counts[ngram_idx], escape_count)
            # Escaping from a context whose bytes are all excluded costs no bits.
            probs[rows] *= np.divide(
                count, total, out=np.ones(len(rows)), where=total > 0
            )
            excluded_total[rows], n_excluded[rows] = (
                level.in_parent[ctx_idx],
                level.kinds[ctx_idx],
            )
            pending[rows[ngram_found]] = False
        probs[pending] /= 256 - n_excluded[pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def train(
        cls, labelled_docs: DataFrame, order: int = 4, sample_bytes: int = 8 * 2**20
    ) -> LanguageIdentifier:
        """Train on the rows that have a `lang` and a `text`, with contexts of up to `order` bytes.

        Uses a random sample of distinct texts, at most `sample_bytes` across all languages. This
        also bounds the broadcast model, which has at most one n-gram per order and sampled byte.
        """
        if not 0 <= order <= 6:
            raise ValueError(f"the order must be 0 to 6, not {order}")
        examples = labelled_docs.select(
            col("lang").cast("string").alias("label"), "text"
        )
        sample = sample_by_label(examples, sample_bytes).withColumn(
            "text", tasks.utf8("text")
        )
        counts = (
            tasks.map_batches(
                sample, partial(_count_ngrams, order), "label string, gram long, n long"
            )
            .groupBy("label", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        trees = {}
        for language in sorted(counts["label"].unique().to_pylist()):
            group = counts.filter(pc.field("label") == language)
            trees[language] = ContextTree(
                group["gram"].to_numpy(), group["n"].to_numpy(), order
            )
        return cls(trees, order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred`, its probability `score`, and `bits_per_byte`.

        The prior is uniform, and ties go to the language name that sorts first. A text that is
        null or has no letters is `UNDETERMINED`, with score 0 and null `bits_per_byte`. The same
        applies to every text if the model has no languages.
        """
        return self._identify(docs)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows in one of `languages` (default: any) that score at least `min_score`.

        If no languages are given and the model has none, only texts without letters are dropped.
        """
        if not self.trees and not languages:
            return docs.where(col("text").rlike(_LETTER.pattern))
        pred_col = tasks.temp_column_name()
        allowed = [name for name in languages or self.trees if name != UNDETERMINED]
        keep = col(pred_col)["lang_pred"].isin(allowed) & (
            col(pred_col)["score"] >= min_score
        )
        return self._identify(docs, into=pred_col).where(keep).drop(pred_col)

    def code_lengths(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return exact code lengths in bits per language (rows) and non-empty text (columns).

        The second array sums each segment's soft-capped excess bits over its best language.
        """
        sizes = np.array([len(text) for text in texts])
        n_segments = -(-sizes // _STRETCH_BYTES)
        starts = concat_ranges(np.zeros_like(sizes), n_segments) * _STRETCH_BYTES
        starts += np.repeat(offsets(sizes)[:-1], n_segments)

        unique_ngrams, codes = factorize(_packed_ngrams(texts, self.order))
        sort_idx = unique_ngrams.argsort()
        ngram_bits = np.empty(len(unique_ngrams))
        bits = np.empty((len(self.trees), len(starts)))
        for row, tree in zip(bits, self.trees.values()):
            ngram_bits[sort_idx] = tree.code_lengths(unique_ngrams[sort_idx])
            np.add.reduceat(ngram_bits[codes], starts, out=row)
        sum_per_text = partial(
            np.add.reduceat, indices=offsets(n_segments)[:-1], axis=1
        )
        excess = bits - bits.min(axis=0)
        capped_excess = np.minimum(excess, _MAX_EXCESS_BITS + excess * _TIE_BREAK)
        return sum_per_text(bits), sum_per_text(capped_excess)

    def _identify(self, docs: DataFrame, into: str | None = None) -> DataFrame:
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return tasks.annotate(
            docs, partial(_predict, model), schema, _BLOCK_BYTES, into
        )


def _packed_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Pack each byte with its `order` preceding bytes, left-padding every text with spaces."""
    data = (b" " * order).join([b"", *texts, bytes(8)])
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    sizes = np.array([len(text) for text in texts], np.int64)
    return (
        windows[concat_ranges(offsets(sizes + order)[:-1], sizes)]
        & 256 ** (order + 1) - 1
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for _, rows in tasks.text_blocks(batches, _BLOCK_BYTES):
        for language in rows["label"].unique():
            texts = rows["text"].filter(pc.equal(rows["label"], language)).to_pylist()
            ngrams, counts = np.unique(_packed_ngrams(texts, order), return_counts=True)
            yield {
                "label": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "n": counts,
            }


def _predict(model: Broadcast, texts: list[bytes]) -> tasks.Columns:
    languages = np.array(list(model.value.trees), object)
    predictions = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    rows = [
        i
        for i, text in enumerate(texts)
        if _LETTER.search(text.decode(errors="replace"))
    ]
    if rows and len(languages):
        bits, excess = model.value.code_lengths([texts[i] for i in rows])
        best = excess.argmin(axis=0)
        predictions[rows] = languages[best]
        score[rows] = 1 / np.exp2(excess.min(axis=0) - excess).sum(axis=0)
        bits_per_byte[rows] = bits[best, range(len(rows))] / [
            len(texts[i]) for i in rows
        ]
    bits_or_null = pa.array(bits_per_byte, mask=np.isnan(bits_per_byte))
    return {"lang_pred": predictions, "score": score, "bits_per_byte": bits_or_null}


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return indices, keys[indices] == queries
