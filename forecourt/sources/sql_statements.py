"""Split SQL text files into statements in parallel, even within a single large file.

Spark splits the text at every semicolon. A semicolon inside a string or comment is not a statement
terminator, but a task starting mid-file does not know its lexer state. The first pass therefore
maps each possible open delimiter at the start of a file split to the one open at its end. Chaining
these transitions gives each split's actual start state, and a second pass reassembles the fragments.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from forecourt.workspace import ship_package

# These patterns behave identically in Python and Java when DOTALL is enabled.
STRING = r"'(?:[^'\\]++|\\.|'')*+'"
QUOTED = rf'{STRING}|"(?:[^"\\]++|\\.)*+"|`[^`]*+`'
COMMENT = r"(?:#|--)[^\n]*+\n|/\*(?:[^*]++|\*(?!/))*+\*/"

_BALANCED_SQL_PATTERN = re.compile(
    rf"(?s)(?:[^'\"`#/-]++|{QUOTED}|{COMMENT}|/(?!\*)|-(?!-))*+"
)
_OPENERS = ("'", '"', "`", "#", "--", "/*", "")
_OPENERS_VALID_AT_EOF = ("#", "--", "")

# A fragment can be as long as an entire INSERT, so return them from Python in small batches.
_STATEMENT_BATCH_SIZE = 32


class DumpRefused(ValueError):
    """A file has a statement that cannot be parsed or applied. The message omits data values."""


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` and comment-stripped `sql` of each statement in the files at `path`."""
    ship_package(spark)
    fragments_df = spark.read.text(path, lineSep=";", recursiveFileLookup=True).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    continued = _find_continued_splits(fragments_df)
    schema = "file string, began_in long, split long, sql string, is_whole boolean"
    parts_df = fragments_df.mapInArrow(partial(_join_fragments, continued), schema)
    statements_df = parts_df.select("file", "sql")
    if continued:
        sorted_parts = sort_array(collect_list(struct("split", "sql")))["sql"]
        grouped_parts = parts_df.where(~col("is_whole")).groupBy("file", "began_in")
        reassembled_df = grouped_parts.agg(
            array_join(sorted_parts, ";").alias("sql")
        ).drop("began_in")
        statements_df = (
            parts_df.where("is_whole").select("file", "sql").unionByName(reassembled_df)
        )
    stripped_sql = regexp_replace(
        concat("sql", lit("\n")), f"(?s)({QUOTED})|{COMMENT}", "$1 "
    )
    sql = col("sql")
    may_have_comment = sql.contains("#") | sql.contains("--") | sql.contains("/*")
    return statements_df.withColumn(
        "sql", when(may_have_comment, stripped_sql).otherwise(sql)
    )


def _find_continued_splits(
    fragments_df: DataFrame,
) -> dict[tuple[str, int], tuple[str, int]]:
    """Map each split starting mid-statement to its open delimiter and the statement's first split."""
    schema = (
        "file string, split long, open_at_end array<string>, has_end array<boolean>"
    )
    split_transitions = sorted(fragments_df.mapInArrow(_trace_splits, schema).collect())
    continued = {}
    for file, splits in itertools.groupby(split_transitions, itemgetter("file")):
        delimiter, start_split = "", None
        for _, split, open_at_end, has_terminator in splits:
            if delimiter:
                continued[file, split] = delimiter, start_split
            state_index = _OPENERS.index(delimiter)
            start_split = (
                split if has_terminator[state_index] or not delimiter else start_split
            )
            delimiter = open_at_end[state_index]
        if delimiter not in _OPENERS_VALID_AT_EOF:
            raise DumpRefused(f"{file}: a {delimiter} is never closed")
    return continued


def _find_unclosed_delimiter(delimiter: str, fragment: str) -> str:
    text = delimiter + fragment
    end = _BALANCED_SQL_PATTERN.match(text).end()
    return next(candidate for candidate in _OPENERS if text.startswith(candidate, end))


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[str]]]:
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    for (file, split), split_rows in itertools.groupby(rows, itemgetter(0, 1)):
        yield file, split, map(itemgetter(2), split_rows)


def _trace_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, split, fragments in _iter_splits(batches):
        delimiters, has_terminator = list(_OPENERS), [False] * len(_OPENERS)
        for fragment in fragments:
            transitions = {
                delimiter: _find_unclosed_delimiter(delimiter, fragment)
                for delimiter in set(delimiters)
            }
            delimiters = [transitions[delimiter] for delimiter in delimiters]
            has_terminator = [
                terminated or not delimiter
                for terminated, delimiter in zip(has_terminator, delimiters)
            ]
        row = {
            "file": file,
            "split": split,
            "open_at_end": delimiters,
            "has_end": has_terminator,
        }
        yield pa.RecordBatch.from_pylist([row])


def _join_fragments(
    continued: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["file", "began_in", "split", "sql", "is_whole"]
    parts = (
        part
        for split in _iter_splits(batches)
        for part in _iter_statement_parts(continued, *split)
    )
    for chunk in itertools.batched(parts, _STATEMENT_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), column_names)


def _iter_statement_parts(
    continued: dict, file: str, split: int, fragments: Iterator[str]
) -> Iterator[tuple]:
    (delimiter, start_split), buffer = continued.get((file, split), ("", split)), []
    for fragment in fragments:
        buffer.append(fragment)
        if not (delimiter := _find_unclosed_delimiter(delimiter, fragment)):
            yield file, start_split, split, ";".join(buffer), start_split == split
            start_split, buffer = split, []
    if buffer:
        yield file, start_split, split, ";".join(buffer), False
