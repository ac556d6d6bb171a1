"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces ending at each character of a word. The
Viterbi pass over these matches stores only two values per position: the best score and the number
of pieces on that path. No lattice, backtracking or shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cached_property
from itertools import groupby
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import Columns, annotate
from tallyhouse.llm.words import WordCache, to_string_list

# SentencePiece encodes a space as "▁". Pieces never cross these word boundaries.
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in each text's highest-scoring segmentation.

    ``model_path`` points to a SentencePiece model whose pieces and scores are used as a unigram
    vocabulary. For other model types, the count therefore reflects unigram decoding rather than
    the model's own algorithm. The file is read on the driver and broadcast.

    Score ties go to the path with the longer last piece, as in the unigram encoders of
    SentencePiece and the tokenizers library. Scores are summed in double precision, as in the
    latter. Out-of-vocabulary characters count as one token per byte if the model uses byte
    fallback, and one token per run otherwise. Null and empty texts have 0 tokens. Long texts are
    not truncated, duplicate rows each get a result, and empty input produces empty output. Other
    columns pass through, including nulls, unless a result column overwrites them.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        UnigramCounter(Path(model_path).read_bytes())
    )

    def count_batch(texts: pa.StringArray) -> Columns:
        return {
            "n_tokens": [counter.value.count(text) for text in to_string_list(texts)]
        }

    return annotate(docs, "n_tokens long", count_batch)


class UnigramCounter:
    """Count-only Viterbi decoder for the vocabulary of a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_piece_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._falls_back_on_bytes = any(map(processor.is_byte, piece_ids))
        self._scores = {
            processor.id_to_piece(piece): processor.get_score(piece)
            for piece in piece_ids
            if not any(check(piece) for check in special_piece_checks)
        }
        self._alphabet = frozenset(piece for piece in self._scores if len(piece) == 1)
        for piece in self._scores:
            if not (
                _WORD_PATTERN.fullmatch(piece) and self._alphabet.issuperset(piece)
            ):
                raise ValueError(
                    f"the piece {piece!r} spans words or has an unknown character"
                )

    def count(self, text: str) -> int:
        """Count the tokens in ``text`` after applying the model's normalization."""
        return sum(
            map(
                self._cached_count,
                _WORD_PATTERN.findall(self._processor.normalize(text)),
            )
        )

    @cached_property
    def _cached_count(self) -> Callable[[str], int]:
        return WordCache(self._count_word).__getitem__

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _count_word(self, word: str) -> int:
        if self._alphabet.issuperset(word):
            return self._best_path_length(word)
        n_tokens = 0
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                n_tokens += self._best_path_length(run)
            else:
                n_tokens += len(run.encode()) if self._falls_back_on_bytes else 1
        return n_tokens

    def _best_path_length(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * len(best_scores)
        # Matches are ordered by end position, then longest first, so ties keep the longer piece.
        for last_index, (length, score) in self._automaton.iter(word):
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                piece_counts[end] = piece_counts[end - length] + 1
        return piece_counts[-1]
