"""Assess text quality by compression ratio.

Prose compresses to a fairly narrow range of ratios, which shifts lower as texts get longer.
Repetitive text falls below the range; encoded or random data lies above it. Fixed-size chunks are
also checked, since a repetitive and a random section can average out to a normal ratio. Special
characters are checked separately, since varied words can mask their repetition in menus or symbol
spam.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Columns, annotate
from tallyhouse.llm.ragged import Ragged, prefix_sums, ranges
from tallyhouse.llm.words import EncodedWords, splitmix64_mix

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
# ASCII punctuation, excluding the separators, quotes, parentheses and connectors common in prose.
SPECIAL_CHARS = r"!#$%&*+/<=>?@[\]^`{|}~"

_NON_SPECIAL_BYTES = bytes(set(range(0x100)) - set(SPECIAL_CHARS.encode()))
# Long runs of special characters are heading underlines or borders and carry no quality signal.
_HORIZONTAL_RULE_PATTERN = re.compile(f"[-_{re.escape(SPECIAL_CHARS)}]{{8,}}".encode())
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks long, "
    "n_repetitive_chunks long, n_incompressible_chunks long, n_redundant_signs long"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    Each entry in ``bands`` is (length in bytes, minimum ratio, maximum ratio), where the ratio is
    compressed to uncompressed size at the zstandard ``level``. Bounds are interpolated over log
    length and clamped beyond the first and last entries. Compressing only the ``SPECIAL_CHARS`` may
    save at most ``max_redundant_sign_percent`` of a text's bytes.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.50, 1.30),
        (256, 0.38, 1.05),
        (1_024, 0.28, 0.76),
        (4_096, 0.22, 0.70),
        (16_384, 0.17, 0.66),
        (65_536, 0.14, 0.64),
    )
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30
    max_redundant_sign_percent: int = 5

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text sizes."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_lengths = np.log(lengths)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, log_lengths, min_ratios), np.interp(
            log_sizes, log_lengths, max_ratios
        )


def judge_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add word statistics, compression metrics and the pass/fail flag ``kept`` to each document.

    ``word_chars`` counts the code points in words, ``n_symbols`` the matches of ``SYMBOL_PATTERN``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words in any repeated 8-gram. ``base_failed`` flags too few words or too many repeated ones.
    ``n_redundant_signs`` is the number of bytes saved by compressing only the ``SPECIAL_CHARS``,
    excluding horizontal rules. ``reason`` names the first failed check, and is null if the document
    passes; thresholds are inclusive.

    Null and empty texts have zero counts and a null ratio, and fail as too short. Long texts are
    not truncated, duplicate rows are preserved, and empty input gives empty output. Other columns
    pass through, nulls included, unless a result column replaces them. No shuffle is required.
    """
    return annotate(docs, _OUTPUT_SCHEMA, partial(_judge, limits))


def _judge(limits: QualityThresholds, texts: pa.StringArray) -> Columns:
    contents = texts.cast(pa.binary()).to_pylist()
    word_stats = _compute_word_statistics(EncodedWords.split(texts))
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    doc_ratios, chunk_ratios = _compute_compression_ratios(contents, limits)
    min_ratios, max_ratios = limits.band(sizes)
    min_chunk_ratio, max_chunk_ratio = limits.band(limits.chunk_bytes)
    n_repetitive_chunks = chunk_ratios.sum_by_row(chunk_ratios.values < min_chunk_ratio)
    n_incompressible_chunks = chunk_ratios.sum_by_row(
        chunk_ratios.values > max_chunk_ratio
    )
    n_words = word_stats["n_words"]
    n_outlier_chunks = n_repetitive_chunks + n_incompressible_chunks
    n_redundant_chars = _count_redundant_special_chars(contents, limits.level)
    failed_checks = {
        "too_short": n_words < limits.min_words,
        "repeated_phrases": 100 * word_stats["n_repeat_words"]
        > limits.max_repeat_percent * n_words,
        "repetitive": doc_ratios < min_ratios,
        "incompressible": doc_ratios > max_ratios,
        "odd_chunks": 100 * n_outlier_chunks
        > limits.max_odd_chunk_percent * chunk_ratios.lengths,
        "repetitive_signs": 100 * n_redundant_chars
        > limits.max_redundant_sign_percent * sizes,
    }
    reasons = np.select(list(failed_checks.values()), list(failed_checks), "")
    return {
        **word_stats,
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "base_failed": failed_checks["too_short"] | failed_checks["repeated_phrases"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "compression_ratio": pa.array(doc_ratios, mask=sizes == 0),
        "n_chunks": chunk_ratios.lengths,
        "n_repetitive_chunks": n_repetitive_chunks,
        "n_incompressible_chunks": n_incompressible_chunks,
        "n_redundant_signs": n_redundant_chars,
    }


def _compute_compression_ratios(
    contents: list[bytes], limits: QualityThresholds
) -> tuple[np.ndarray, Ragged]:
    """Return per-document and per-chunk compression ratios.

    The last chunk may overlap the previous one so that every chunk is full size.
    """
    compress = zstandard.ZstdCompressor(level=limits.level).compress
    chunk_size = limits.chunk_bytes
    doc_ratios = []
    chunk_ratios = []
    chunk_counts = []
    for content in contents:
        last_start = len(content) - chunk_size
        starts = (
            [*range(0, last_start, chunk_size), last_start] if last_start >= 0 else []
        )
        doc_ratios.append(len(compress(content)) / len(content) if content else np.nan)
        chunk_ratios.extend(
            len(compress(content[start : start + chunk_size])) / chunk_size
            for start in starts
        )
        chunk_counts.append(len(starts))
    return np.array(doc_ratios), Ragged(
        np.array(chunk_ratios), prefix_sums(np.array(chunk_counts))
    )


def _count_redundant_special_chars(contents: list[bytes], level: int) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=level).compress
    special_chars = (
        _HORIZONTAL_RULE_PATTERN.sub(b"", content).translate(None, _NON_SPECIAL_BYTES)
        for content in contents
    )
    return np.array(
        [max(len(chars) - len(compress(chars)), 0) for chars in special_chars], np.int64
    )


def _compute_word_statistics(words: EncodedWords) -> Columns:
    codes = words.codes
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    return {
        "n_words": codes.lengths,
        "word_chars": codes.sum_by_row(char_counts[codes.values]),
        "n_symbols": codes.sum_by_row(symbol_counts[codes.values]),
        "n_repeat_words": codes.sum_by_row(_repeated_window_mask(words)),
    }


def _repeated_window_mask(words: EncodedWords) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW_WORDS)
    keys = windows.values ^ splitmix64_mix(np.arange(len(windows)))[windows.rows()]
    sort_order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    repeated_windows = sort_order[
        np.concatenate([duplicate_positions, duplicate_positions + 1])
    ]
    starts = ranges(words.codes.bounds[:-1], windows.lengths)[repeated_windows]
    is_covered = np.zeros(len(words.codes.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
