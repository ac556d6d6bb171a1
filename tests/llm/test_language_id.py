"""Tests for language identification: Viterbi decoding, scripts, spans and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    decode_language_spans,
    identify_languages,
    train_language_profiles,
)
from tallyhouse.llm.ragged import Ragged, prefix_sums
from tests.llm.corpora import rows_by_doc_id, make_docs_df

# Synthetic sample sentences.
ENGLISH = "the weather was nice and they thought that walking through the woods would be the thing"
GERMAN = "das wetter war schön und sie dachten ein spaziergang durch den wald wäre nicht schlecht"
RUSSIAN = "погода была хорошая и они пошли гулять по лесу"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, RUSSIAN, "ru"),
        (4, "12 34", "digits"),
    ]
    return train_language_profiles(
        make_docs_df(spark, [*rows, (5, None, "en"), (6, GERMAN, None)], lang="string")
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_path_score_matches_brute_force_optimum(seed):
    offsets = prefix_sums(np.array([7, 0, 1, 6, 7]))
    scores = Ragged(np.random.default_rng(seed).normal(0, 2, (offsets[-1], 3)), offsets)

    def score_path(row, labels):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(word[label] for word, label in zip(scores[row], labels, strict=True))
            - switches
        )

    for row, path in enumerate(decode_language_spans(scores, penalty=1.0)):
        labels = [language for language, start, end in path for _ in range(start, end)]
        best_score = max(
            score_path(row, other)
            for other in product(range(3), repeat=len(scores[row]))
        )
        assert score_path(row, labels) == pytest.approx(best_score)


def test_splits_mixed_text_into_spans_but_ignores_isolated_same_script_word(
    spark, profiles
):
    texts = [
        f"{ENGLISH} {GERMAN} {GERMAN}",
        f"{ENGLISH} schön {ENGLISH}",
        f"{ENGLISH} щука",
    ]
    actual = rows_by_doc_id(
        identify_languages(make_docs_df(spark, enumerate(texts)), profiles)
    )
    assert actual[0].spans == [("en", 0, 16), ("de", 16, 30)]
    assert (actual[0].lang_pred, actual[0].score) == (
        "de",
        pytest.approx(2 / 3, abs=0.03),
    )
    assert actual[1].spans == [("en", 0, 33)]
    assert actual[2].spans == [("en", 0, 16), ("ru", 16, 1)]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages == ["de", "en", "ru"]
    docs = make_docs_df(spark, enumerate([None, "", "123 ½ 🙂 ...", "x", "日本語"]))
    actual = rows_by_doc_id(identify_languages(docs, profiles))
    assert [actual[n][2:] for n in range(3)] == [("und", 0.0, [])] * 3
    assert actual[3].lang_pred in ("de", "en")
    assert actual[4].lang_pred in profiles.languages and actual[4].score < 0.6


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = train_language_profiles(make_docs_df(spark, [], lang="string"))
    assert (
        identify_languages(make_docs_df(spark, [(1, ENGLISH)]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.98
