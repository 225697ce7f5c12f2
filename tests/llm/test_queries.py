"""Test the LLM jobs on sample tables against reference SQL or held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, queries_sql
from tests.support import assert_matches_sql, get_data_dir

EXACT_QUERIES = [
    "benchmark_contamination",
    "shared_lines",
    "nearest_embeddings",
    "near_duplicates",
]


@pytest.fixture
def source() -> str:
    return get_data_dir("sf0.01")


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_job_matches_reference_sql(spark, source, name):
    result_df = getattr(queries, name)(spark, source)
    assert assert_matches_sql(result_df, getattr(queries_sql, name.upper()), source)


def test_held_out_toxic_documents_rank_above_clean_ones(spark, source):
    scores_df = queries.toxicity_scores(spark, source).where("held_out")
    rows = scores_df.join(
        queries.read_table(spark, source, "labels"), "doc_id"
    ).collect()
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.9
    assert np.mean(toxic_scores >= 0.7) > 0.6 and np.mean(clean_scores >= 0.7) < 0.02


def test_detects_language_of_held_out_documents(spark, source):
    predictions_df = queries.document_languages(spark, source).where("held_out")
    rows = predictions_df.join(
        queries.read_documents(spark, source), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, source
):
    scores_df = queries.language_model_scores(spark, source).where("held_out")
    score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_source_mix_matches_budget_within_tolerance(spark, source):
    rows = queries.source_mix(spark, source).collect()
    budget = 1.5 * sum(row["size"] for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        budget
    )
    assert sum(row.taken for row in rows) == pytest.approx(budget, rel=0.03)
    assert all(row.taken <= 2 * row["size"] for row in rows)
