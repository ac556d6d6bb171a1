"""Batch tokenisation and word n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any
from weakref import proxy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged, prefix_sums, ranges

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The rolling hash base can be any odd number with well-distributed bits.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: one row of ``codes`` per text, indexing into ``vocabulary``.

    Per-word values are computed only once for each distinct word in the batch.
    """

    vocabulary: pa.StringArray
    codes: Ragged

    @classmethod
    def split(cls, texts: pa.StringArray) -> EncodedWords:
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).dictionary_encode()
        bounds = prefix_sums(is_word)[tokens.offsets.to_numpy()]
        return cls(words.dictionary, Ragged(words.indices.to_numpy(), bounds))

    def windows(self, width: int) -> Ragged:
        """Return the 64-bit hash of every n-gram of ``width`` words in each text."""
        counts = np.maximum(self.codes.lengths - width + 1, 0)
        starts = ranges(self.codes.bounds[:-1], counts)
        return Ragged(self._hash_spans(starts, starts + width), prefix_sums(counts))

    def shingles(self, width: int) -> Ragged:
        """Like :meth:`windows`, but a non-empty text shorter than ``width`` yields one shingle."""
        lengths = self.codes.lengths
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = ranges(self.codes.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(lengths, width), counts)
        return Ragged(self._hash_spans(starts, ends), prefix_sums(counts))

    def _hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes, inverse_powers = self._rolling_hash
        return splitmix64_mix(
            (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes.values
        ]
        powers, inverse_powers = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_BASE, _INVERSE_BASE)
        )
        return np.insert(np.cumsum(hashes * powers), 0, 0), inverse_powers


class WordCache(dict):
    """A size-bounded cache of a method's results, keyed by word.

    The method's owner is weakly referenced to avoid a reference cycle. An object that caches its
    own method is freed as soon as a worker drops its broadcast, without waiting for garbage
    collection.
    """

    MAX_ENTRIES = 1 << 18
    MAX_LETTERS = 32

    def __init__(self, method: Callable[[str], Any]) -> None:
        super().__init__()
        self._compute = partial(method.__func__, proxy(method.__self__))

    def __missing__(self, word: str) -> Any:
        result = self._compute(word)
        if len(word) <= self.MAX_LETTERS:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[word] = result
        return result


def to_string_list(array: pa.StringArray) -> list[str]:
    """Convert a string array to a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()
