"""Runnable jobs that apply each operator, with production settings, to the tables in a directory.

Each job takes a Spark session and the directory containing `documents.parquet` and the other
tables, and returns a few summary columns for all rows. Call the operators directly to get the
texts, spans and models.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from forecourt.llm import (
    chat,
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    vector_search,
)
from forecourt.llm.language_id import LanguageIdentifier
from forecourt.llm.language_model import KneserNeyModel
from forecourt.llm.tasks import utf8
from forecourt.llm.token_counts import UnigramVocabulary, count_tokens
from forecourt.llm.toxicity import ToxicityClassifier
from forecourt.workspace import repartition_small_input

TOXIC_FROM_SCORE = 0.7
LINE_RULE = line_dedup.LineDedupRule(min_chars=20, min_documents=3, keep="last")
RECIPE = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
VOCABULARY_FILE = "piece_bpe_32k.model"

# Integer quantization scale, id interval between query vectors, and neighbours per query.
EMBEDDING_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the corpus, repartitioning a single small file whose scan would use only one core."""
    docs = read_table(spark, source, "documents")
    return repartition_small_input(docs) if len(docs.inputFiles()) == 1 else docs


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark and its longest verbatim match."""
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, source), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        zeroifnull("longest_match.n_words").alias("longest_match"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, source)
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, source, "labels")
    classifier = ToxicityClassifier.train(docs, labels.where(~held_out))
    predicted = (col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix_plan = mixing.plan_copies(read_documents(spark, source), RECIPE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus."""
    docs = read_documents(spark, source)
    held_out = _in_fold(0, of=10)
    model = KneserNeyModel.train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed_turns = template.parse(col("text"))
    serialized_turns = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    return (
        chat.format_conversations(turns, template)
        .withColumns(
            {
                "turns": parsed_turns,
                "loss": template.unescape(array_join(loss_texts, "")),
            }
        )
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            _sha256(array_join(serialized_turns, "")).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            _sha256("loss").alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
            "in_order",
            "is_complete",
        )
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, source)
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and report each document's dropped line count and cleaned text hash."""
    cleaned = line_dedup.dedup_lines(read_documents(spark, source), LINE_RULE)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find each query's exact top-k neighbours by inner product among all embeddings."""
    vector = vector_search.quantize("embedding", EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return vector_search.top_k_inner_product(queries, vectors, NEIGHBOURS)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the one to keep."""
    return near_dedup.group_near_duplicates(read_documents(spark, source))


def document_token_counts(
    spark: SparkSession, source: str, vocabulary: str | Path | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece model, by default from $TOKENIZER_DIR."""
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    token_counts = count_tokens(
        read_documents(spark, source), UnigramVocabulary.load(path)
    )
    return token_counts.select("doc_id", "n_tokens")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by a checksum of the id, so folds stay stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _sha256(text: Column | str) -> Column:
    return sha2(utf8(text), 256)
