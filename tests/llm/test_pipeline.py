"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm import corpus

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def save(spark, data_dir, texts, benchmark_text):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or None) for doc_id, text in texts
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_with_ids(spark, rows, EXTRA_COLUMNS_DDL)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = corpus.table(
        spark, [(1, benchmark_text), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text, *clean_texts = (
        " ".join(corpus.generate_words(rng, 80)) for _ in range(21)
    )
    footer = "\nA footer that three documents share"
    expected = dict(enumerate(clean_texts)) | {
        2: clean_texts[2] + footer,
        50: corpus.EDGE_CASE_TEXTS[-1],
    }
    texts = expected | {0: clean_texts[0] + footer, 1: clean_texts[1] + footer}
    texts |= {
        30: None,
        31: "",
        32: "1234 5678",
        33: clean_texts[3] + " more",
        34: f"quoting {benchmark_text}",
    }
    docs_df = save(
        spark, tmp_path, [*texts.items(), (4, clean_texts[4])], benchmark_text
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = mixed_df.collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    corpus.assert_conflicting_columns_preserved(mixed_df)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    save(spark, tmp_path, [], "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
