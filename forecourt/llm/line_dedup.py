"""Cross-document line deduplication for boilerplate such as menus, licences and signatures.

Two Bloom filters select candidate duplicate lines. Only the candidates are shuffled, to get exact
document counts and choose which document keeps each line, and only documents containing a candidate
are shuffled for rewriting. False positives cost time but never change the result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from forecourt.llm.bloom import DuplicateHashFilter
from forecourt.llm.tasks import Columns, annotate, row_key, temp_column_name
from forecourt.operators.joins import join_group_aggregates
from forecourt.workspace import materialize

_CANDIDATES_SCHEMA = (
    "n_lines long, suspects array<struct<digest: binary, lines: array<int>>>"
)


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    A line's dedup key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has at
    least `min_chars` code points and occurs in at least `min_documents` documents, its lines are
    kept only in the document with the lowest ("first") or highest ("last") id, as set by `keep`.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep: Literal["first", "last"] = "first"

    def __post_init__(self):
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                f"the first or last of two or more documents must stay: {self}"
            )


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_dropped`, keeping every row.

    Lines are split on \\n. A null or empty text has one line and is left unchanged; a text that
    loses all its lines becomes empty. Rows with the same `doc_id` count as one document. So do all
    rows with a null id, and they never keep a duplicate line.
    """
    return _dedup(docs, rule, outputs=["text", "n_lines", "n_dropped"])


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Like `dedup_lines`, but with no new columns."""
    return _dedup(docs, rule, outputs=["text"])


def _dedup(docs: DataFrame, rule: LineDedupRule, outputs: list[str]) -> DataFrame:
    bloom_filter = DuplicateHashFilter.build(
        docs, partial(_line_hashes, min_chars=rule.min_chars)
    )
    scan = partial(_find_candidates, min_chars=rule.min_chars, twice_seen=bloom_filter)
    scan_col = temp_column_name()
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    scanned = annotate(docs, scan, _CANDIDATES_SCHEMA, into=scan_col).withColumn(
        key_col, row_key()
    )

    candidates = scanned.select(
        col(key_col).alias("row"), inline(col(scan_col)["suspects"])
    )
    duplicates = _confirm_duplicates(materialize(candidates), rule).toDF(
        key_col, dropped_col
    )
    is_candidate = size(col(scan_col)["suspects"]) > 0
    joined = scanned.where(is_candidate).join(duplicates, key_col, "left")
    all_docs = joined.unionByName(
        scanned.where(~is_candidate).withColumn(dropped_col, lit(None))
    )
    results = {
        "text": _without_lines(col("text"), col(dropped_col)),
        "n_lines": col(scan_col)["n_lines"],
        "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
    }
    output_cols = {name: results[name] for name in outputs}
    return all_docs.withColumns(output_cols).drop(scan_col, key_col, dropped_col)


def _confirm_duplicates(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the line indices to drop from each affected `row`, comparing keys by SHA-256."""
    keep_agg = F.min if rule.keep == "first" else F.max
    duplicate_keys = (
        candidates.select("digest", "row.doc_id")
        .distinct()
        .groupBy("digest")
        .agg(keep_agg("doc_id").alias("keeper"), count("*").alias("documents"))
        .where(col("documents") >= rule.min_documents)
    )
    return (
        join_group_aggregates(candidates, duplicate_keys, ["digest"])
        .where(~col("row.doc_id").eqNullSafe(col("keeper")))
        .groupBy("row")
        .agg(flatten(collect_set("lines")))
    )


def _without_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    rewritten = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(drop_indices.isNull(), text).otherwise(rewritten)


def _lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    line_indices = defaultdict(list)
    for index, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            line_indices[key].append(index)
    return line_indices


def _hash_keys(keyed_texts: list[dict]) -> np.ndarray:
    keys = (key for keyed in keyed_texts for key in keyed)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _line_hashes(texts: list[bytes], min_chars: int) -> np.ndarray:
    return _hash_keys([_lines_by_key(text, min_chars) for text in texts])


def _find_candidates(
    texts: list[bytes], min_chars: int, twice_seen: DuplicateHashFilter
) -> Columns:
    keyed_texts = [_lines_by_key(text, min_chars) for text in texts]
    bloom_hits = iter(twice_seen.may_hold(_hash_keys(keyed_texts)).tolist())
    candidates = [
        [
            (hashlib.sha256(key).digest(), lines)
            for key, lines in keyed.items()
            if next(bloom_hits)
        ]
        for keyed in keyed_texts
    ]
    return {
        "n_lines": [text.count(b"\n") + 1 for text in texts],
        "suspects": candidates,
    }
