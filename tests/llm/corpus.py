"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "12345 !!! ???",
    "x",
    "ÉCOLE École école no-break   İstanbul ẞ",
    "nul\x00inside and \x1f\x7f controls",
    "日本語のテキスト 🙂🙂 नमस्ते",
    "w" * 100_000,
    "again " * 30_000,
]

# Internal and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row node label hub size digest lines target copies weight position stratum keeper".split(),
    *"score n_words n_lines n_tokens contaminated lang_pred component_id members".split(),
    "with.dot",
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return table(spark, rows, f"doc_id long, text string{extra_columns_ddl}")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, but: Iterable[str] = ()
) -> None:
    arrow_table = result_df.toArrow()
    assert (
        len(set(arrow_table.column_names)) == arrow_table.num_columns
        and arrow_table.num_rows
    )
    for name in set(CONFLICTING_COLUMN_NAMES) - set(but):
        assert arrow_table[name].unique().to_pylist() == ["own"], name
