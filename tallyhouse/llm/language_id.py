"""Span-level language identification.

Each word's script is detected from code point ranges and restricts the candidate languages. The
word is then scored against each candidate using character n-grams. Viterbi decoding over these
scores, with a penalty for each language switch, segments the text into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, annotate, document_text, map_slices
from tallyhouse.llm.ragged import Ragged, prefix_sums
from tallyhouse.llm.words import EncodedWords, to_string_list

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 4
NGRAM_BITS = 16
# Minimum fraction of a language's words in a script for it to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.02
# Cap on the log-likelihood penalty a single word can give a language, in nats.
MAX_WORD_EVIDENCE = 6.0

# Maps the first code point of each range of Unicode blocks to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}

_SCRIPTS = list(dict.fromkeys(SCRIPT_RANGES.values()))
_RANGE_STARTS = np.array(list(SCRIPT_RANGES), np.uint32)
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()])
# Feature index layout: the n-gram buckets, a "no n-gram" sentinel, then the scripts.
_NO_NGRAM = 1 << NGRAM_BITS
_N_FEATURES = _NO_NGRAM + 1 + len(_SCRIPTS)
_EXCLUDED_LOG_PROB = -1e4
_OUTPUT_SCHEMA = (
    "lang_pred string, score double, "
    "spans array<struct<lang: string, first_word: long, n_words: long>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram bucket log probabilities and commonly used scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_written_in: np.ndarray


def train_language_profiles(examples: DataFrame) -> LanguageProfiles:
    """Train profiles from the n-gram and script counts of each ``text`` with a non-null ``lang``.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. The
    data collected to the driver is bounded per language; more than ``MAX_LANGUAGES`` languages
    raises ``ValueError``. Duplicate rows are counted, and languages with no letters are skipped.
    """
    labelled_df = examples.select(
        F.col("lang").cast("string").alias("lang"), document_text().alias("text")
    ).where("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        map_slices(
            labelled_df, "lang string, feature int, n long", _count_features, 4 << 20
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), _N_FEATURES))
    rows = pc.index_in(totals["lang"], languages).to_numpy()
    counts[rows, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    ngram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in (counts[:, :_NO_NGRAM], counts[:, _NO_NGRAM + 1 :])
    )
    # Smooth towards the mean across languages to treat high- and low-resource languages equally.
    background = (ngram_freqs.sum(axis=0) + 1 / _NO_NGRAM) / (len(languages) + 1)
    log_probs = np.pad(np.log(0.99 * ngram_freqs + 0.01 * background), ((0, 0), (0, 1)))
    uses_script = script_freqs >= MIN_SCRIPT_SHARE
    return LanguageProfiles(
        languages.to_pylist(),
        log_probs.astype(np.float32),
        uses_script | ~uses_script.any(axis=0),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Add each text's language ``spans``, primary language ``lang_pred`` and ``score`` in [0, 1].

    Spans cover all words and use zero-based word offsets. The primary language is the one whose
    spans contain the most letters, with ties broken by name. The score is its fraction of the
    letters times its probability given the words in those spans. A script not associated with any
    language leaves all languages as candidates.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if
    ``profiles`` is empty. Long texts are not truncated, duplicate rows are preserved, and empty
    input gives empty output. Other columns pass through, including nulls, unless overwritten by an
    output column. No shuffle is required.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    return annotate(
        docs,
        _OUTPUT_SCHEMA,
        lambda texts: _identify_batch(texts, profiles_bc.value, switch_penalty),
        slice_bytes=(16 << 20) // max(len(profiles.languages), 4),
    )


class _PackedWords:
    """The letters of distinct words packed into a flat array, with a space before each word."""

    def __init__(self, vocabulary: pa.StringArray) -> None:
        joined = (
            " ".join(["", *to_string_list(vocabulary)]).lower() + " " * LONGEST_NGRAM
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        code_points = code_points[
            np.char.isalpha(code_points.view("<U1")) | (code_points == ord(" "))
        ]
        size = len(code_points) - LONGEST_NGRAM
        is_letter = code_points != ord(" ")
        self.starts = np.flatnonzero(~is_letter[:size])
        self.n_letters = np.diff(self.starts, append=size) - 1
        next_range_indices = _RANGE_STARTS.searchsorted(
            code_points[self.starts + 1], "right"
        )
        self.scripts = _RANGE_SCRIPTS[next_range_indices - 1]
        # Hash buckets by n-gram length and position. Spaces are only allowed at an n-gram's ends.
        self.buckets = []
        hashes = np.zeros(size, np.uint32)
        is_ngram = is_letter[:size]
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes + code_points[offset : offset + size]) * np.uint32(
                0x9E3779B1
            )
            if offset == 1:
                is_ngram = is_ngram | is_letter[1 : size + 1]
            elif offset > 1:
                is_ngram = is_ngram & is_letter[offset - 1 : offset - 1 + size]
            self.buckets.append(
                np.where(is_ngram, hashes >> (32 - NGRAM_BITS), _NO_NGRAM)
            )


def _count_features(examples: pa.RecordBatch) -> Columns:
    languages = pc.unique(examples["lang"])
    features, counts = [], []
    for language in languages:
        words = EncodedWords.split(
            examples["text"].filter(pc.equal(examples["lang"], language))
        )
        packed = _PackedWords(words.vocabulary)
        word_counts = np.bincount(words.codes.values) * (packed.n_letters > 0)
        position_weights = np.repeat(word_counts, packed.n_letters + 1)
        ngram_counts = sum(
            np.bincount(row, position_weights, _NO_NGRAM + 1) for row in packed.buckets
        )
        totals = np.concatenate(
            [ngram_counts, np.bincount(packed.scripts, word_counts, len(_SCRIPTS))]
        )
        features.append(np.flatnonzero(totals))
        counts.append(totals[features[-1]].astype(np.int64))
    return {
        "lang": languages.take(
            np.repeat(np.arange(len(languages)), list(map(len, features)))
        ),
        "feature": np.concatenate(features),
        "n": np.concatenate(counts),
    }


def _score_words(packed: _PackedWords, profiles: LanguageProfiles) -> np.ndarray:
    """Return a word-by-language matrix of log likelihoods relative to the best candidate."""
    log_likelihoods = [
        np.add.reduceat(
            sum(log_probs.take(row) for row in packed.buckets), packed.starts
        )
        for log_probs in profiles.log_probabilities
    ]
    is_candidate = profiles.is_written_in[:, packed.scripts] | (packed.n_letters == 0)
    scores = np.where(is_candidate, np.stack(log_likelihoods) / LONGEST_NGRAM, -np.inf)
    relative_scores = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
    return np.ascontiguousarray(
        np.where(is_candidate, relative_scores, _EXCLUDED_LOG_PROB).T
    )


def decode_language_spans(
    scores: Ragged, penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Return each text's Viterbi path as (language, start, end) spans, given per-word scores.

    Start and end offsets index into ``scores.values``. Each forward step is vectorized over texts.
    """
    path_scores = scores.values.copy()
    longest_first = np.argsort(-scores.lengths)
    text_starts = scores.bounds[longest_first]
    lengths = scores.lengths[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    for step, n_texts in zip(
        steps.tolist(), np.searchsorted(-lengths, -steps).tolist()
    ):
        positions = text_starts[:n_texts] + step
        prev_scores = path_scores.take(positions - 1, axis=0)
        prev_scores -= prev_scores.max(axis=1, keepdims=True)
        path_scores[positions] += np.maximum(prev_scores, -penalty, out=prev_scores)
    # Per language, the sorted word positions after which its best incoming transition is a switch.
    max_scores = np.maximum.reduce(list(path_scores.T))
    switches = [
        np.append(-1, np.flatnonzero(column - max_scores < -penalty))
        for column in path_scores.T
    ]
    paths = []
    for text_start, end in zip(scores.bounds[:-1].tolist(), scores.bounds[1:].tolist()):
        path = []
        while end > text_start:
            language = int(path_scores[end - 1].argmax())
            switch_points = switches[language]
            start = max(
                text_start,
                int(switch_points[switch_points.searchsorted(end - 1) - 1]) + 1,
            )
            path.append((language, start, end))
            end = start
        paths.append(path[::-1])
    return paths


def _identify_batch(
    texts: pa.StringArray, profiles: LanguageProfiles, penalty: float
) -> Columns:
    languages = profiles.languages
    result = {
        "lang_pred": [UNDETERMINED] * len(texts),
        "score": [0.0] * len(texts),
        "spans": [[]] * len(texts),
    }
    if not languages:
        return result
    words = EncodedWords.split(texts)
    packed = _PackedWords(words.vocabulary)
    codes = words.codes
    scores = _score_words(packed, profiles).take(codes.values, axis=0)
    letter_offsets = prefix_sums(packed.n_letters[codes.values])
    for row, path in enumerate(
        decode_language_spans(Ragged(scores, codes.bounds), penalty)
    ):
        letter_counts = np.zeros(len(languages))
        for language, start, end in path:
            letter_counts[language] += letter_offsets[end] - letter_offsets[start]
        if letter_counts.any():
            primary = letter_counts.argmax()
            log_likelihoods = sum(
                scores[a:b].sum(axis=0)
                for language, a, b in path
                if language == primary
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max())
            result["lang_pred"][row] = languages[primary]
            result["score"][row] = (
                letter_counts[primary]
                / letter_counts.sum()
                * float(odds[primary] / odds.sum())
            )
            result["spans"][row] = [
                (languages[k], a - path[0][1], b - a) for k, a, b in path
            ]
    return result
