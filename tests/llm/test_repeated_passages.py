"""Tests for repeated passage removal against a brute-force n-gram lookup."""

import random

import pytest

from tallyhouse.llm import repeated_passages
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    word_ngrams,
    split_words,
)


def assert_equals_brute_force(spark, texts, width):
    first_doc_ids = {}
    for doc_id in sorted(texts):
        for ngram in word_ngrams(split_words(texts[doc_id]), width):
            first_doc_ids.setdefault(ngram, doc_id)
    actual = remove_repeated_passages(
        make_docs_df(spark, texts.items()), width
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words = split_words(texts[row.doc_id])
        starts = [
            n
            for n, w in enumerate(word_ngrams(words, width))
            if first_doc_ids[w] < row.doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]


def test_fifty_word_windows_match_brute_force(spark):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 60,
        f"{generate_text(3, 49)} x",
        f"{generate_text(3, 49)} y",
        f"{generate_text(4, 50)} x",
        f"y {generate_text(4, 50)}".replace(" ", "\n "),
        generate_text(4, 50).upper(),
        f"{generate_text(5, 60)} twice in one {generate_text(5, 60)}",
        long_text,
        f"{long_text[:60_000]} changed {long_text[60_000:]}",
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 40 - n)}"
            for n in range(40)
        ),
    ]
    assert_equals_brute_force(spark, dict(enumerate(texts, -3)), 50)


@pytest.mark.parametrize(("width", "shard_bytes"), [(6, 300), (3, 1 << 20)])
def test_overlapping_repeats_match_brute_force(spark, monkeypatch, width, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rng = random.Random(width)
    vocabulary = ["a", "aa", "é"] if width == 6 else [f"w{n}" for n in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 50))) for _ in range(60)]
    assert_equals_brute_force(
        spark, dict(zip(rng.sample(range(1 << 40), 60), texts)), width
    )


def test_frequent_passage_is_spread_across_size_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 10_000)
    docs = make_docs_df(
        spark,
        ((n, f"{generate_text(n, 5)} {generate_text(-1_000, 80)}") for n in range(500)),
    )
    segments_df = repeated_passages._assign_shards(
        repeated_passages._extract_candidate_segments(docs, 50)
    )
    sizes = (
        segments_df.selectExpr("shard", "length(text) AS n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert len(sizes) > 20
    assert max(size for _, size in sizes) < 11_000


def test_preserves_whitespace_and_handles_null_and_duplicate_ids_and_column_collisions(
    spark,
):
    rows = [
        (1, "a b c d", "x"),
        (1, "a b c d", "x"),
        (2, "Keep\nthis:  a b c and\tthis\n", None),
        (2, "b c d or that", "x"),
        (None, "a b c d", "x"),
        (3, None, "x"),
        (4, " as  it was ", "x"),
    ]
    docs = make_docs_df(spark, rows, spans="string").selectExpr("*", "'old' AS n_words")
    assert sorted(remove_repeated_passages(docs, 3).collect(), key=str) == [
        (1, "a b c d", "x", 4, 0),
        (1, "a b c d", "x", 4, 0),
        (2, "Keep\nthis:  and\tthis\n", None, 7, 3),
        (2, "or that", "x", 5, 3),
        (3, None, "x", 0, 0),
        (4, " as  it was ", "x", 3, 0),
        (None, "a b c d", "x", 4, 0),
    ]
