"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text. A Viterbi pass stores only the best
score and the token count at each position, so no backtracking is needed.

The rules match SentencePiece's unigram encoder. Ties at a position go to the path with the longest
last piece. An out-of-vocabulary character scores ten less than the lowest-scoring piece. With byte
fallback it counts as one token per byte; otherwise consecutive unknown characters count as one
token. Scores are summed in double precision, as in the `tokenizers` library, so a word's count does
not depend on rounding errors from the preceding text.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from forecourt.llm.tasks import Columns, annotate
from forecourt.llm.words import offsets

_UNKNOWN_PENALTY = 10.0
# SentencePiece's whitespace marker. It is mapped back to a plain space, which is a single byte.
_SPACE_MARK = "▁"
_MAX_CACHED_FRAGMENTS = 2**20
_MAX_CACHED_FRAGMENT_BYTES = 64
_BLOCK_BYTES = 2**20


class UnigramCounter:
    """Counts the tokens in the best segmentation of normalized texts, given each piece's score."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._is_seam = self._seams(scores)
        self._remembered: dict[bytes, int] = {}

    def count(self, text: str) -> int:
        """Count the tokens in `text` with a Viterbi forward pass."""
        matches_by_end: list[list] = [[] for _ in text]
        for end_index, piece in self._automaton.iter(text):
            matches_by_end[end_index].append(piece)
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        for character, pieces in zip(text, matches_by_end):
            best_score, count = -math.inf, 0
            # The automaton reports the longest piece first, so the longest piece wins ties.
            for length, score in pieces:
                score += scores[-length]
                if score > best_score:
                    best_score, count = score, counts[-length] + 1
            if (
                character not in self._characters
                and scores[-1] + self._unknown_score > best_score
            ):
                char_bytes = character.replace(" ", _SPACE_MARK).encode()
                added_tokens = (
                    len(char_bytes) if self._byte_fallback else not prev_is_unknown
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + added_tokens
                prev_is_unknown = True
            else:
                prev_is_unknown = False
            scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def count_all(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text.

        Texts are split at boundaries no piece can span, with one Viterbi pass per distinct fragment.
        """
        bounds = offsets([len(text) for text in texts])
        data = b"".join(texts)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._is_seam[byte_pairs]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        get_cached = self._remembered.get
        fragments = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [get_cached(f) or self._count_new(f) for f in fragments], np.int64
        )
        return np.diff(
            offsets(counts[encoded.indices.to_numpy()])[splits.searchsorted(bounds)]
        )

    def _count_new(self, fragment: bytes) -> int:
        count = self.count(fragment.decode())
        if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES:
            if len(self._remembered) >= _MAX_CACHED_FRAGMENTS:
                self._remembered.clear()
            self._remembered[fragment] = count
        return count

    def _seams(self, pieces: Mapping[str, float]) -> np.ndarray:
        """Build a lookup table marking the byte pairs that always straddle a token boundary."""
        # One side must be a complete character that cannot be merged into a run of unknowns.
        is_standalone = np.zeros(256, bool)
        is_standalone[:128] = [
            self._byte_fallback or chr(n) in self._characters for n in range(128)
        ]
        is_boundary = is_standalone[:, None] | is_standalone
        for piece in pieces:
            for pair in itertools.pairwise(piece.encode()):
                is_boundary[pair] = False
        return is_boundary.ravel()


class UnigramVocabulary:
    """The pieces, scores and normalizer of a serialized SentencePiece model.

    Models trained with another algorithm, such as BPE, are also read as unigram vocabularies. Their
    counts then reflect the highest-scoring segmentation rather than the model's own merges.
    """

    def __init__(self, model: bytes):
        self._model = model

    @classmethod
    def load(cls, path: str | Path) -> UnigramVocabulary:
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self._model,)

    def count_all(self, texts: list[bytes]) -> np.ndarray:
        normalize = self._normalizer.normalize
        marker = _SPACE_MARK.encode()
        return self._counter.count_all(
            [normalize(text).replace(marker, b" ") for text in texts]
        )

    @functools.cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @functools.cached_property
    def _counter(self) -> UnigramCounter:
        model = sentencepiece_model_pb2.ModelProto.FromString(self._model)
        scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == entry.NORMAL
        }
        # Score user-defined pieces high enough that they are chosen wherever they match.
        max_score = max(0.0, *scores.values())
        for entry in model.pieces:
            if entry.type == entry.USER_DEFINED:
                scores[entry.piece] = len(entry.piece.encode()) * max_score - 0.1
        decoded_scores = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in scores.items()
        }
        return UnigramCounter(decoded_scores, model.trainer_spec.byte_fallback)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an `n_tokens` column, excluding BOS and EOS tokens. Null or empty texts count as 0.

    Special tokens such as <s> are treated as plain text. Only the vocabulary is broadcast, and no
    shuffle is needed.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return annotate(
        docs,
        functools.partial(_count_block_tokens, broadcast_vocab),
        "n_tokens long",
        _BLOCK_BYTES,
    )


def _count_block_tokens(vocabulary: Broadcast, texts: list[bytes]) -> Columns:
    return {"n_tokens": vocabulary.value.count_all(texts)}
