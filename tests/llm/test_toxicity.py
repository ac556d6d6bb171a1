"""Tests for fuzzy matching, context handling, training and held-out toxicity accuracy.

All insults and their misspellings are synthetic test data.
"""

import random
from itertools import chain
from string import ascii_lowercase

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.fuzzy_lexicon import FuzzyLexicon, get_max_edit_distance
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import make_docs_df, generate_text


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(
            make_docs_df(spark, enumerate(texts)), model
        ).collect()
    ]


spellings = st.text("abc", min_size=1, max_size=11)


@given(st.lists(spellings, max_size=12, unique=True), st.lists(spellings, max_size=12))
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_finds_nearest_term_by_edit_distance(terms, words):
    weights = {term: 1 / rank for rank, term in enumerate(terms, 1)}
    lexicon = FuzzyLexicon(weights)
    misspellings = [
        (t[:2] + "c" + t[3:-1], t[:3] + "a" + t[3:], "c" + t[1:], "b" + t)
        for t in terms
    ]
    for word in chain(words, *misspellings):
        distances = {
            term: edit_distance(word, term) for term in terms if term[0] == word[0]
        }
        candidates = [
            (weights[term], d)
            for term, d in distances.items()
            if d <= get_max_edit_distance(term)
        ]
        assert lexicon.match(word) == max(
            candidates, key=lambda m: (-m[1], m[0]), default=None
        )
        assert lexicon.may_begin(word[:4]) or not candidates


def test_stem_matches_any_suffix_but_requires_exact_prefix():
    lexicon = FuzzyLexicon({"grum*": 0.5})
    matches = [
        lexicon.match(word) for word in ("grum", "grumpkins", "gru", "grimpkins")
    ]
    assert matches == [(0.5, 0), (0.5, 0), None, None]


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark):
    toxic_texts = [
        "You are an IDIOT!",
        "you stuupid m0r0n",
        "what a w0rthl3ss,pathetik los3r",
    ]
    benign_texts = [
        'The report says a fan shouted "you idiot" at the referee.',
        "The word moron was once a medical term.",
        "A closer look at the crash.",
        "",
        None,
    ]
    abuse_outside_quotes = '"Fine", you idiot, "whatever"'
    scores = score_texts(
        spark, ToxicityModel(), [*toxic_texts, abuse_outside_quotes, *benign_texts]
    )
    assert [score >= 0.5 for score in scores] == [True] * 4 + [False] * 5
    assert 0 < scores[-1] == scores[-2]


def test_training_adds_terms_overrides_defaults_and_suppresses_false_matches(spark):
    def make_text(n):
        return (
            f"{generate_text(n, 20)} {'snarglewump' if n % 8 == 0 else 'trash crown'}"
        )

    docs_df = make_docs_df(
        spark,
        [*((n, make_text(n)) for n in range(200)), (0, make_text(0)), (None, None)],
    )
    labels_df = spark.range(-1, 210).selectExpr(
        "nullif(id, -1) AS doc_id",
        "if(id = 1, NULL, int(id % 8 = 0)) AS toxic",
        "'x' AS text",
    )
    model = train_toxicity_model(docs_df, labels_df.union(labels_df), max_examples=150)
    texts = ["you snarglewump", "you snargelwump", "take your trash out", "your crown"]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
    ]
    assert (
        train_toxicity_model(docs_df, labels_df.where("toxic = 0")) == ToxicityModel()
    )
    assert train_toxicity_model(docs_df.limit(0), labels_df.limit(0)) == ToxicityModel()


def test_flags_misspelled_stem_of_term_learned_in_multiple_forms(spark):
    forms = ["snarglewump", "snarglewumps", "snarglewumpish"]
    texts = [
        f"{generate_text(n, 20)} {forms[n % 3] if n % 8 == 0 else ''}"
        for n in range(240)
    ]
    labels_df = spark.range(240).selectExpr("id AS doc_id", "int(id % 8 = 0) AS toxic")
    model = train_toxicity_model(make_docs_df(spark, enumerate(texts)), labels_df)
    words = [
        "snorglewump",
        "snarlewumps",
        "snargelwumpish",
        "snarglewumpocracy",
        "snorkel",
    ]
    scores = score_texts(spark, model, [f"you {word}" for word in words])
    assert [score >= 0.5 for score in scores] == [True] * 4 + [False]
    assert {term for term in model.terms if term.startswith("snar")} == {
        *forms,
        "snarglew*",
    }


def test_learned_vocabulary_size_is_not_capped(spark):
    rng = random.Random(0)
    common_terms = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(4_000)]
    toxic_texts = [
        " ".join(rng.sample(common_terms, len(common_terms))) + " quillwort" * (n > 0)
        for n in range(7)
    ]
    texts = [*toxic_texts, *(generate_text(n, 200) for n in range(1_000))]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id < 7) AS toxic"
    )
    model = train_toxicity_model(make_docs_df(spark, enumerate(texts)), labels_df)
    assert len({*common_terms, "quillwort"} - model.terms.keys()) == 0
    assert score_texts(spark, model, ["you quillwort"])[0] >= 0.5


def test_near_duplicate_toxic_texts_do_not_add_terms(spark):
    texts = [
        (
            f"{generate_text(0, 80)} quillwort idiot {n}"
            if n < 20
            else generate_text(n, 80)
        )
        for n in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id < 20) AS toxic")
    model = train_toxicity_model(make_docs_df(spark, enumerate(texts)), labels_df)
    assert not any(term.startswith("quil") for term in model.terms)


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    y_true, y_pred = np.array(
        held_out_df.join(labels_df, "doc_id")["toxic", "predicted"].collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_pred[y_true == 0].mean() < 0.01
