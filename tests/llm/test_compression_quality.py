"""Tests for quality statistics (checked against brute force) and compression ratio thresholds."""

import base64
import random
from collections import Counter
from pydoc_data.topics import topics

from tallyhouse.llm import queries
from tallyhouse.llm.compression_quality import judge_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_docs_df,
    generate_text,
    word_ngrams,
    split_words,
)


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def assert_statistics(result_df, texts):
    actual = rows_by_doc_id(result_df)
    for doc_id, text in texts.items():
        row = actual[doc_id]
        assert row.asDict().items() >= brute_force_statistics(text).items()
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)


def test_statistics_match_brute_force_on_edge_cases_and_thresholds(spark):
    phrase = generate_text(1, 9)
    edge_cases = [
        generate_text(2, 19),
        generate_text(2, 20),
        "a\n \n \na\na\r\n\n\na",
        "x " * 9,
        phrase,
        phrase,
    ]
    boundary_cases = [
        f"{phrase} {generate_text(3, n_filler)} {phrase}" for n_filler in (41, 42)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *edge_cases, *boundary_cases]))
    assert_statistics(judge_quality(make_docs_df(spark, texts.items())), texts)


def test_statistics_match_brute_force_on_sample_corpus(spark, sample_dir, sample_texts):
    assert_statistics(queries.quality_verdicts(spark, sample_dir), sample_texts)


def test_compression_thresholds_reject_junk_that_passes_base_rules(spark):
    rng = random.Random(0)
    # Synthetic junk: a log with an incrementing counter, and Base64-encoded random bytes.
    log = " ".join(
        f"request number {n} was handled successfully today" for n in range(300)
    )
    noise = " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(200))
    actual = rows_by_doc_id(
        judge_quality(make_docs_df(spark, enumerate([log, noise, f"{log} {noise}"])))
    )
    assert not any(row.base_failed for row in actual.values())
    assert [actual[n].reason for n in range(3)] == [
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]


def test_rejects_repeated_symbols_between_words_but_allows_horizontal_rules(spark):
    words = split_words(topics["objects"])[:300]
    # Synthetic junk: a navigation bar, and words with trailing punctuation.
    menu, spam = " > ".join(words), "!!! ".join(words)
    with_dividers = "\n".join(
        ["=" * 72, " ".join(words[:150]), "-" * 72, " ".join(words[150:]), "=" * 72]
    )
    actual = rows_by_doc_id(
        judge_quality(make_docs_df(spark, enumerate([menu, spam, with_dividers, None])))
    )
    assert [actual[n].reason for n in range(3)] == [
        "repetitive_signs",
        "repetitive_signs",
        None,
    ]
    assert actual[3].n_redundant_signs == 0


def test_keeps_english_prose_of_varying_length(spark):
    words = split_words(
        " ".join(topics[name] for name in ("objects", "execmodel", "types"))
    )
    docs = make_docs_df(
        spark, ((n, " ".join(words[:n])) for n in (20, 60, 200, 1_000, 4_000))
    )
    assert [row.reason for row in judge_quality(docs).collect()] == [None] * 5
