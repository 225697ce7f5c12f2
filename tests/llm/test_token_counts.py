"""Test token counts against the SentencePiece and Hugging Face unigram tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models

from forecourt.llm.queries import VOCABULARY_FILE, read_documents
from forecourt.llm.token_counts import UnigramCounter, UnigramVocabulary, count_tokens
from tests.llm import corpus
from tests.support import get_data_dir

Piece = ModelProto.SentencePiece

# Use only a few distinct scores so that ties are common.
vocabularies = st.dictionaries(
    st.text("abé▁", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


def build_serialized_model(scores, byte_fallback):
    model = ModelProto(pieces=[Piece(piece="<unk>", type=Piece.UNKNOWN)])
    model.trainer_spec.byte_fallback = byte_fallback
    model.pieces.extend(
        Piece(piece=piece, score=score) for piece, score in scores.items()
    )
    if byte_fallback:
        model.pieces.extend(
            Piece(piece=f"<0x{n:02X}>", type=Piece.BYTE) for n in range(256)
        )
    return model.SerializeToString()


@settings(deadline=None, max_examples=200)
@given(
    vocabularies,
    st.booleans(),
    st.lists(st.text("aabbé ▁x語\n", max_size=30), min_size=1),
)
def test_counts_match_sentencepiece_with_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    model = build_serialized_model(scores, byte_fallback)
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)
    ]
    assert (
        UnigramVocabulary(model).count_all([t.encode() for t in texts]).tolist()
        == expected
    )


def test_breaks_ties_by_longest_last_piece():
    scores = {"abc": -3.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == len(
        ["a", "b", "cd"]
    )


def test_document_counts_match_hugging_face_with_pretrained_vocabulary(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    path = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = [
        (entry.piece, entry.score)
        for entry in ModelProto.FromString(path.read_bytes()).pieces
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    normalize = SentencePieceProcessor(model_file=str(path)).normalize

    source_df = read_documents(spark, get_data_dir("sf0.001")).select("doc_id", "text")
    docs_df = corpus.with_conflicting_columns(
        source_df.union(corpus.create_documents(spark, corpus.EDGE_CASE_TEXTS))
    )
    counts_df = count_tokens(docs_df, UnigramVocabulary.load(path))
    for row in counts_df.collect():
        assert row.n_tokens == len(tokenizer.encode(normalize(row.text or "")))
    corpus.assert_conflicting_columns_preserved(counts_df, but=["n_tokens"])
    assert count_tokens(docs_df.limit(0), UnigramVocabulary.load(path)).isEmpty()
