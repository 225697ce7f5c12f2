"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. Documents are read once and never
shuffled. The benchmark is streamed in blocks for each shard, so it need not fit in memory.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.llm.shared_files import SideTable
from forecourt.llm.suffix_array import STOP, SuffixArray
from forecourt.llm.tasks import Columns, annotate, text_blocks, temp_column_name, utf8
from forecourt.llm.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    distinct,
    is_run_start,
    owners,
    concat_ranges,
)

_SHARD_BYTES = 4 * 2**20
_ITEMS_PER_READ = 20_000

_FINDINGS = """
    n_words long, n_hit long, contaminated boolean, item_ids array<string>,
    hit_spans array<struct<start: long, end: long>>,
    longest_match struct<n_words: long, doc_start: long, item_id: string, item_start: long>
"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is an n-gram of `window_words` words from a benchmark item, or the whole item if it is
    shorter. A document word is a hit if a matching window covers it. A document is contaminated if
    it has at least one hit and at least `min_hit_percent` percent of its words are hits.
    """

    window_words: int = 13
    min_hit_percent: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each row of `docs` with its overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Positions are 0-based word offsets. Adds these columns:

    - `n_words`, `n_hit` and `contaminated`, as defined by `rule`;
    - `item_ids`: the IDs of items with a matching window, as sorted, distinct strings;
    - `hit_spans`: the runs of consecutive hits, from `start` (inclusive) to `end` (exclusive);
    - `longest_match`: the longest exact match that begins with a window, with its document and
      item offsets. Ties resolve to the earliest match. Null if there are no hits.

    Rows are evaluated independently, so duplicates get the same result. Documents with no words are
    clean, and items with no words match nothing. Items with a null ID match but are not listed.
    """
    return _with_contamination(docs, benchmark, rule)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    findings_col = temp_column_name()
    annotated_df = _with_contamination(docs, benchmark, rule, into=findings_col)
    return annotated_df.where(~col(findings_col)["contaminated"]).drop(findings_col)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    into: str | None = None,
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), utf8("text").alias("text"))
    search = partial(_search_shard, benchmark=SideTable.of(items.distinct()), rule=rule)
    return annotate(docs, search, _FINDINGS, _SHARD_BYTES, into)


def _search_shard(
    texts: list[bytes], benchmark: SideTable, rule: ContaminationRule
) -> Columns:
    shard = _Shard(texts, rule)
    for item_texts, items in text_blocks(
        benchmark.batches(_ITEMS_PER_READ), _SHARD_BYTES
    ):
        shard.search(
            TokenizedTexts.of(item_texts, PUNCTUATION_TABLE),
            items["item_id"].to_pylist(),
        )
    return shard.findings()


class _Shard:
    """A batch of documents and their accumulated benchmark matches.

    Positions are word offsets, counting one `STOP` sentinel after each text.
    """

    def __init__(self, texts: list[bytes], rule: ContaminationRule):
        self._rule = rule
        self._words = TokenizedTexts.of(texts, PUNCTUATION_TABLE)
        self._strings = self._words.strings()
        self._starts = _text_starts(self._words)
        # Difference array of the number of windows covering each position.
        self._cover_steps = np.zeros(self._starts[-1], np.int64)
        self._item_ids: list[set] = [set() for _ in texts]
        self._longest: list[tuple | None] = [None] * len(texts)

    def search(self, items: TokenizedTexts, item_ids: list[str | None]) -> None:
        index = self._index(items)
        item_starts = _text_starts(items) + self._starts[-1]
        suffix = concat_ranges(item_starts[:-1], items.counts)
        item = owners(items.counts)
        width = np.minimum(items.counts, self._rule.window_words)[item]
        has_match = index.longest_in_training(suffix)[0] >= width
        if not has_match.any():
            return
        start, end = index.occurrences(suffix[has_match], width[has_match])

        # Identical windows share a range. Deduplicate them to stay linear on repetitive text.
        ranges = np.stack([start, end - start, width[has_match]])
        (start, count, width), suffix_to_window = np.unique(
            ranges, axis=1, return_inverse=True
        )
        position = index.suffixes[concat_ranges(start, count)]
        window = owners(count)
        doc = self._starts.searchsorted(position, "right") - 1
        np.add.at(self._cover_steps, position, 1)
        np.add.at(self._cover_steps, position + width[window], -1)

        item_ids_by_window = defaultdict(set)
        for window_idx, item_idx in _distinct_pairs(
            suffix_to_window.ravel(), item[has_match]
        ):
            item_ids_by_window[window_idx].add(item_ids[item_idx])
        for window_idx, doc_idx in _distinct_pairs(window, doc):
            self._item_ids[doc_idx] |= item_ids_by_window[window_idx]

        length, item_pos = index.longest_in_test(position)
        sort_order = np.lexsort((position, -length, doc))
        for i in sort_order[is_run_start(doc[sort_order])]:
            item_idx = item_starts.searchsorted(item_pos[i], "right") - 1
            doc_offset = position[i] - self._starts[doc[i]]
            item_offset = item_pos[i] - item_starts[item_idx]
            match = (length[i], doc_offset, item_ids[item_idx], item_offset)
            previous_best = self._longest[doc[i]] or match
            self._longest[doc[i]] = min(
                previous_best, match, key=lambda m: (-m[0], m[1])
            )

    def findings(self) -> Columns:
        is_hit = np.cumsum(self._cover_steps) > 0
        span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        doc = self._starts.searchsorted(span_bounds[:, 0], "right") - 1
        spans: list[list] = [[] for _ in self._item_ids]
        for doc_idx, span in zip(doc, (span_bounds - self._starts[doc, None]).tolist()):
            spans[doc_idx].append(tuple(span))
        n_words = self._words.counts
        n_hit = np.add.reduceat(is_hit, self._starts[:-1], dtype=np.int64)
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= self._rule.min_hit_percent * n_words),
            "item_ids": [sorted(ids - {None}) for ids in self._item_ids],
            "hit_spans": spans,
            "longest_match": self._longest,
        }

    def _index(self, items: TokenizedTexts) -> SuffixArray:
        """Build a suffix array over the items' vocabulary. Other words can't match; use `STOP`."""
        test_tokens = items.strings().dictionary_encode()
        training_tokens = pc.index_in(self._strings, test_tokens.dictionary).fill_null(
            STOP
        )
        return SuffixArray(
            np.insert(training_tokens.to_numpy(), self._words.bounds[1:], STOP),
            np.insert(test_tokens.indices.to_numpy(), items.bounds[1:], STOP),
        )


def _text_starts(words: TokenizedTexts) -> np.ndarray:
    return words.bounds + np.arange(len(words.bounds))


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> zip:
    pairs = distinct(left << 32 | right)
    return zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())
