"""Tests for the language model: exact counts, normalisation, gradients and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from tallyhouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_docs_df,
    lower_ascii,
    generate_text,
    split_words,
)

TINY_MODEL_SHAPE = LanguageModelConfig(
    word_classes=4, spelling_classes=3, context_words=8, broadcast_words=10
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def random_network():
    network = LogBilinear.untrained(
        6, np.array([0.5, 0.3, 0.1, 0.1]), context=2, width=3
    )
    return network.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(network.weights()))
    )


def test_base_scores_match_brute_force_when_most_words_are_not_broadcast(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 200),
    ]
    model = train_language_model(
        make_docs_df(spark, enumerate(train_texts)), TINY_MODEL_SHAPE
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.class_counts.sum() == pytest.approx(
        total + 0.1 * (TINY_MODEL_SHAPE.spelling_classes - 1)
    )

    rows = [
        *enumerate([*train_texts, generate_text(3, 50_000)]),
        (0, None),
        (3, "One x"),
        (None, "ab"),
    ]
    docs = make_docs_df(spark, rows).selectExpr("*", "1 AS score", "2 AS row")
    actual = score_texts(docs, model).collect()
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        tokens = tokenize(text)
        base_score = pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        )
        expected = (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
        )
        assert expected in [row[:4] for row in actual]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_docs_df(spark, []), TINY_MODEL_SHAPE)
    assert score_texts(make_docs_df(spark, []), model).count() == 0
    actual = score_texts(make_docs_df(spark, [(1, "a b")]), model).first()
    assert actual == (1, 3, 0, pytest.approx(0), pytest.approx(3 * math.log10(1 / 3)))


def test_probabilities_sum_to_one():
    contexts = np.tile([[1, 5]], (4, 1))
    targets = np.arange(4)
    assert np.exp(
        random_network().log_probabilities(contexts, targets)
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences():
    network = random_network()
    contexts = np.array([[1, 5], [1, 1]])
    targets = np.array([2, 0])
    noise = np.array([[0, 3, 3]])

    def objective(weights):
        model = network.with_weights(weights)
        logits = model.predict(contexts)[1].astype(float) @ model.outputs.T - math.log(
            3
        )
        target_logits = logits[[0, 1], targets]
        noise_logits = logits[:, noise[0]]
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    weights = network.weights()
    steps = 0.01 * np.eye(len(weights))
    expected = [
        (objective(weights + step) - objective(weights - step)) / 0.02 for step in steps
    ]
    actual = NoiseContrastiveTrainer(network, 0).gradients(contexts, targets, noise)
    assert np.concatenate(actual, axis=None) == pytest.approx(expected, abs=2e-3)


def test_network_learns_word_order_unlike_unigram_baseline(spark):
    model = train_language_model(
        make_docs_df(spark, ((n, f"{'a b c d ' * 50}{n}") for n in range(600)))
    )
    actual = rows_by_doc_id(
        score_texts(
            make_docs_df(spark, [(1, "a b c d " * 5), (2, "d c b a " * 5)]), model
        )
    )
    assert actual[1].base_score == pytest.approx(actual[2].base_score)
    assert actual[1].score > max(actual[1].base_score, actual[2].score) + 5


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    score, base_score, n_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert (score - base_score) / n_tokens > 0.1
