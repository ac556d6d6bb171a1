"""Toxicity scoring with a fuzzy-matched lexicon and context weighting.

Every word is looked up in a ``FuzzyLexicon``. A match is upweighted near second-person words, and
heavily downweighted inside quotation marks or after a reported-speech word. A logistic regression
model converts the presence and density of exact and fuzzy matches into a score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import abuse_terms
from tallyhouse.llm.batches import Columns, annotate, select_id_and_text, map_slices
from tallyhouse.llm.fuzzy_lexicon import STEM_MARKER, FuzzyLexicon
from tallyhouse.llm.top_rows import collect_top_rows
from tallyhouse.llm.words import EncodedWords, splitmix64_mix, to_string_list
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize, temporary_intermediates

CONTEXT_WORDS = 4
QUOTATION_WORDS = 12
SECOND_PERSON_FACTOR = 2.0
REPORTED_SPEECH_FACTOR = 0.25
QUOTED_FACTOR = 0.1

# Allowed lengths of learned whole words and stems, respectively.
TERM_LETTERS = range(3, 31)
STEM_LETTERS = range(4, 9)
# Assumed P(toxic | document contains an abusive term), and the expected number of such terms.
TERM_PRECISION = 0.95
EXPECTED_TERMS = 50
# Prior log odds that a built-in insult is abusive.
INSULT_LOG_ODDS = 4.0

# In order: intercept, exact and fuzzy match presence, exact and fuzzy match density.
PRIOR_COEFFICIENTS = (-5.0, 2.5, 1.5, 3.5, 3.0)
PRIOR_STRENGTH = 0.5

_COPY_KEYS = 3
_SEPARATOR_PATTERN = rf"[^\pL\pM\pN @$*{abuse_terms.QUOTATION_MARKS}]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights from 0 to 1, an allowlist of false fuzzy matches, and logistic coefficients.

    The default model uses the built-in insult list and needs no training.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(abuse_terms.INSULTS, 1.0)
    )
    look_alikes: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def weigh(self, words: pa.StringArray) -> np.ndarray:
        """Return the exact-match and fuzzy-match weights of each word."""
        # Prefilter on distinct prefixes: many words share one, and most words are ruled out here.
        prefixes = pc.utf8_slice_codeunits(words, 0, 4).dictionary_encode()
        is_viable_prefix = pa.array(
            map(self._lexicon.may_begin, to_string_list(prefixes.dictionary)),
            pa.bool_(),
        )
        is_candidate = pc.or_(
            is_viable_prefix.take(prefixes.indices), pc.invert(pc.utf8_is_alpha(words))
        )
        weights = np.zeros((len(words), 2))
        codes = pc.indices_nonzero(is_candidate)
        for code, word in zip(codes.to_numpy(), to_string_list(words.take(codes))):
            match = self._lexicon.match(word)
            if not match and not word.isalpha() and not word.isdigit():
                match = self._lexicon.match(word.translate(abuse_terms.LEETSPEAK_MAP))
            if match and word not in self.look_alikes:
                weights[code, min(match.edits, 1)] = match.weight / max(match.edits, 1)
        return weights

    def features(self, texts: pa.StringArray) -> np.ndarray:
        """Build the feature matrix, with one row per text and one column per coefficient."""
        words, stripped_vocab = _tokenize(texts)
        weights = self.weigh(stripped_vocab)
        codes, raw_vocab, stripped_vocab = (
            words.codes,
            to_string_list(words.vocabulary),
            to_string_list(stripped_vocab),
        )
        positions = np.flatnonzero(weights.any(axis=1)[codes.values])
        weighted_matches = np.zeros((len(texts), 2))
        for pos, row in zip(
            positions, codes.bounds.searchsorted(positions, "right") - 1
        ):
            start = max(codes.bounds[row], pos - QUOTATION_WORDS)
            window = codes.values[
                start : min(codes.bounds[row + 1], pos + QUOTATION_WORDS + 1)
            ]
            factor = compute_context_factor(
                [raw_vocab[code] for code in window],
                [stripped_vocab[code] for code in window],
                pos - start,
            )
            weighted_matches[row] += weights[codes.values[pos]] * factor
        # Matches per 100 words, smoothed by adding a constant to the text length.
        densities = 100 * weighted_matches / (codes.lengths[:, None] + 25)
        # The presence feature saturates so that isolated matches do not flag a long text as toxic.
        return np.column_stack(
            [np.ones(len(texts)), 1 - np.exp(-weighted_matches), np.log1p(densities)]
        )


def compute_context_factor(
    raw_words: list[str], stripped_words: list[str], match_pos: int
) -> float:
    """Return the weight multiplier for the word at ``match_pos``, based on surrounding words."""
    preceding = stripped_words[max(match_pos - CONTEXT_WORDS, 0) : match_pos]
    speech_factor = (
        1.0
        if abuse_terms.REPORTED_SPEECH_WORDS.isdisjoint(preceding)
        else REPORTED_SPEECH_FACTOR
    )
    if _is_inside_quotes(raw_words, match_pos):
        return QUOTED_FACTOR * speech_factor
    context = preceding + stripped_words[match_pos + 1 : match_pos + 1 + CONTEXT_WORDS]
    return (
        speech_factor
        if abuse_terms.SECOND_PERSON_WORDS.isdisjoint(context)
        else SECOND_PERSON_FACTOR
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least 0.5, else 0.

    The score depends only on the text. Null and empty texts score like any text with no matches.
    Long texts are not truncated, duplicate rows are each scored, and empty input gives empty output.
    Other columns pass through, nulls included, unless a result column replaces them. No shuffle is
    required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def score_batch(texts: pa.StringArray) -> Columns:
        scores = _sigmoid(
            broadcast_model.value.features(texts) @ broadcast_model.value.coefficients
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return annotate(docs, "score double, predicted int", score_batch)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that are not predicted to be toxic, unchanged."""
    packed_df = docs.select(
        "text", F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    )
    scored_df = score_toxicity(packed_df.toDF("text", "row"), model)
    return scored_df.where("predicted = 0").select("row.*")


@temporary_intermediates()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 500_000
) -> ToxicityModel:
    """Learn terms and coefficients from the documents labelled in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled, by a hash of their ids. There is no cap on the
    number of terms or allowlisted words learned. Exact and near-duplicate documents are
    deduplicated, except for repeated input rows; otherwise every rare word in a heavily duplicated
    toxic text would become a term.

    Labels containing a null and texts without words are ignored. A document with several labels is
    toxic if any label is. Returns the default model unless both classes have examples.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    schema = "term string, n_toxic long, n_clean long"
    term_counts_df = materialize(
        map_slices(examples, schema, _count_terms, 4 << 20)
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
    )
    n_toxic, n_clean, n_candidates = term_counts_df.agg(
        F.sum("n_toxic"),
        F.sum("n_clean"),
        F.count_if(F.col("n_toxic") + F.col("n_clean") > 2),
    ).first()
    if not (n_toxic and n_clean):
        return ToxicityModel()
    log_odds = _abuse_log_odds(n_toxic / (n_toxic + n_clean), n_candidates)
    model = ToxicityModel(
        _likely_terms(term_counts_df.withColumn("log_odds", log_odds))
    )
    model = replace(
        model, look_alikes=_find_fuzzy_false_positives(term_counts_df, model)
    )
    return replace(model, coefficients=_fit_coefficients(examples, model))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _tokenize(texts: pa.StringArray) -> tuple[EncodedWords, pa.StringArray]:
    """Return lowercase words with quotes intact, and the vocabulary stripped of outer symbols."""
    words = EncodedWords.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATOR_PATTERN, " ")
    )
    return words, pc.utf8_trim(words.vocabulary, f"@$*{abuse_terms.QUOTATION_MARKS}")


def _is_inside_quotes(raw_words: list[str], match_pos: int) -> bool:
    quote_chars = tuple(abuse_terms.QUOTATION_MARKS)
    quote_starts = [
        pos
        for pos, word in enumerate(raw_words[: match_pos + 1])
        if word.startswith(quote_chars)
    ]
    if not quote_starts:
        return False
    remaining_words = [
        raw_words[quote_starts[-1]][1:],
        *raw_words[quote_starts[-1] + 1 :],
    ]
    quote_ends = (
        pos
        for pos, word in enumerate(remaining_words, quote_starts[-1])
        if word.endswith(quote_chars)
    )
    return next(quote_ends, -1) >= match_pos


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``toxic`` flag for a deduplicated sample of labelled documents."""
    doc_labels_df = materialize(
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    n_labels = doc_labels_df.count()
    sample_hash = F.xxhash64("doc_id")
    if n_labels > max_examples:
        top_hashes = collect_top_rows(
            doc_labels_df.select(sample_hash.alias("lot")),
            max_examples,
            F.col("lot"),
            "lot",
        )
        doc_labels_df = doc_labels_df.where(
            sample_hash >= pc.min(top_hashes["lot"]).as_py()
        )
        n_labels = max_examples
    texts_df = select_id_and_text(docs)
    labelled_df = texts_df.join(broadcast_if_small(doc_labels_df, n_labels), "doc_id")
    deduplicated_df = materialize(
        map_slices(labelled_df, "doc_id long, toxic boolean, key long", _minhash_keys)
        .groupBy("key", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "toxic")
        .count()
        .where(F.col("count") >= _COPY_KEYS)
        .drop("count")
    )
    return texts_df.join(broadcast_if_small(deduplicated_df, n_labels), "doc_id")


def _minhash_keys(examples: pa.RecordBatch) -> Columns:
    """Compute MinHash keys for each text with words. Near-duplicates likely share at least one."""
    shingles = EncodedWords.split(examples["text"]).shingles(5)
    nonempty_rows = np.flatnonzero(shingles.lengths)
    hashes_by_seed = (
        splitmix64_mix(shingles.values + np.uint64(seed)) for seed in range(_COPY_KEYS)
    )
    keys = np.concatenate(
        [
            np.minimum.reduceat(hashes, shingles.bounds[nonempty_rows])
            for hashes in hashes_by_seed
        ]
    )
    return {
        "doc_id": examples["doc_id"].take(np.tile(nonempty_rows, _COPY_KEYS)),
        "toxic": examples["toxic"].take(np.tile(nonempty_rows, _COPY_KEYS)),
        "key": keys.view(np.int64),
    }


def _count_terms(examples: pa.RecordBatch) -> Columns:
    """Compute each word's document frequency per class. A stem sums the counts of its words."""
    words, stripped_vocab = _tokenize(examples["text"])
    distinct_codes = words.codes.as_sets()
    word_lengths = pc.utf8_length(stripped_vocab).to_numpy()
    forms = [pc.if_else(np.isin(word_lengths, TERM_LETTERS), stripped_vocab, "")]
    for length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(stripped_vocab, 0, length), STEM_MARKER, ""
        )
        forms.append(pc.if_else(word_lengths >= length, stems, ""))
    terms = pa.concat_arrays(forms).dictionary_encode()
    is_term = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[distinct_codes.rows()]

    def count_by_term(codes: np.ndarray) -> np.ndarray:
        form_counts = np.tile(
            np.bincount(codes, minlength=len(stripped_vocab)), len(forms)
        )
        return np.bincount(terms.indices.to_numpy(), form_counts).astype(np.int64)[
            is_term
        ]

    return {
        "term": terms.dictionary.filter(is_term),
        "n_toxic": count_by_term(distinct_codes.values[is_toxic]),
        "n_clean": count_by_term(distinct_codes.values[~is_toxic]),
    }


def _abuse_log_odds(toxic_share: float, n_candidates: int) -> Column:
    """Return the posterior log odds that a term is abusive rather than in toxic texts by chance."""
    precision = max(TERM_PRECISION, (1 + toxic_share) / 2)
    default_prior = math.log(EXPECTED_TERMS / max(n_candidates, 100 * EXPECTED_TERMS))
    return (
        F.when(F.col("term").isin(abuse_terms.INSULTS), INSULT_LOG_ODDS).otherwise(
            default_prior
        )
        + F.col("n_toxic") * math.log(precision / toxic_share)
        + F.col("n_clean") * math.log((1 - precision) / (1 - toxic_share))
    )


def _likely_terms(scored_df: DataFrame) -> dict[str, float]:
    """Return the probability of each term that is more likely abusive than not."""
    insults_df = scored_df.where(F.col("term").isin(abuse_terms.INSULTS))
    log_odds = dict.fromkeys(abuse_terms.INSULTS, INSULT_LOG_ODDS)
    log_odds.update(insults_df["term", "log_odds"].collect())
    # Require minimum support: with few toxic examples, one occurrence would qualify any word.
    supported_df = scored_df.where("log_odds > 0 AND n_toxic > 1")
    log_odds.update(
        zip(*supported_df["term", "log_odds"].toArrow().to_pydict().values())
    )
    positive_log_odds = {term: score for term, score in log_odds.items() if score > 0}
    return {
        term: float(_sigmoid(positive_log_odds[term]))
        for term in _drop_redundant_stems(positive_log_odds)
    }


def _drop_redundant_stems(log_odds: Mapping[str, float]) -> set[str]:
    """Drop stems that overlap a higher-scoring term, or a more specific term with the same score.

    Whole words are kept even if a stem covers them, since only whole words are fuzzy-matched.
    """
    selected_terms: set[str] = set()
    redundant_stems: set[str] = set()
    for term in sorted(
        log_odds, key=lambda t: (-log_odds[t], t.endswith(STEM_MARKER), -len(t), t)
    ):
        stems = {term[:length] + STEM_MARKER for length in STEM_LETTERS}
        if not term.endswith(STEM_MARKER) or not (
            term in redundant_stems or stems & selected_terms
        ):
            selected_terms.add(term)
            redundant_stems |= stems
    return selected_terms


def _find_fuzzy_false_positives(
    term_counts_df: DataFrame, model: ToxicityModel
) -> frozenset[str]:
    """Return words that occur mostly in clean texts but fuzzy-match an abusive term."""
    broadcast_model = term_counts_df.sparkSession.sparkContext.broadcast(model)

    def flag_fuzzy_matches(words: pa.StringArray) -> Columns:
        return {"misread": broadcast_model.value.weigh(words)[:, 1] > 0}

    clean_words_df = term_counts_df.where("n_clean > n_toxic + 1").where(
        ~F.col("term").endswith(STEM_MARKER)
    )
    matched_df = annotate(
        clean_words_df, "misread boolean", flag_fuzzy_matches, F.col("term")
    ).where("misread")
    return frozenset(matched_df.select("term").toArrow()["term"].to_pylist())


def _fit_coefficients(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularisation towards the prior coefficients."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    features_df = annotate(
        examples,
        "values array<double>",
        lambda texts: {"values": [*broadcast_model.value.features(texts)]},
    )
    feature_counts = features_df.groupBy("values", "toxic").count().toArrow()
    features = np.stack(feature_counts["values"].to_numpy())
    is_toxic = feature_counts["toxic"].to_numpy()
    sample_weights = feature_counts["count"].to_numpy()
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (
            sample_weights * (is_toxic - scores)
        ) + PRIOR_STRENGTH * (prior - coefficients)
        hessian = (features.T * (sample_weights * scores * (1 - scores))) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        # Damp large steps, since Newton's method can overshoot far from the optimum.
        coefficients += step / (1 + np.linalg.norm(step))
    return tuple(coefficients.round(6).tolist())
