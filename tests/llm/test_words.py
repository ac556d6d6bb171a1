"""Tests for word splitting, n-gram hashing and batch slicing."""

import weakref

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_slices
from tallyhouse.llm.top_rows import collect_top_rows
from tallyhouse.llm.words import WordCache, EncodedWords
from tests.llm.corpora import word_ngrams, split_words

batches = st.lists(
    st.text(" \t\n\r\x0b\x0c\x1c\xa0abé", max_size=30), min_size=1, max_size=6
)


@given(batches)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = EncodedWords.split(pa.array(["skipped", *texts])[1:])
    decoded = [
        words.vocabulary.take(words.codes[row]).to_pylist() for row in range(len(texts))
    ]
    assert decoded == [split_words(text) for text in texts]


@given(batches, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    hashes = EncodedWords.split(pa.array(texts)).windows(ngram_size).values.tolist()
    ngrams = [
        ngram for text in texts for ngram in word_ngrams(split_words(text), ngram_size)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(hashes, ngrams))) == len(set(hashes)) == len(set(ngrams))


def test_ngram_hash_is_independent_of_batch():
    single_text_hashes = EncodedWords.split(pa.array(["b c d"])).windows(3)
    batch_hashes = EncodedWords.split(pa.array(["x y", "a b c d"])).windows(3)
    assert single_text_hashes[0][0] == batch_hashes[1][1]


def test_cache_skips_long_words_limits_size_and_weakly_references_owner(monkeypatch):
    class CacheOwner:
        def measure(self, word):
            return len(word)

    monkeypatch.setattr(WordCache, "MAX_ENTRIES", 3)
    owner = CacheOwner()
    cache = WordCache(owner.measure)
    assert [cache["x" * n] for n in (1, 2, 3, 4, 1_000)] == [1, 2, 3, 4, 1_000]
    assert list(cache) == ["xxxx"]
    owner = weakref.ref(owner)
    assert owner() is None


def test_slices_cover_all_texts_and_exceed_limit_by_at_most_one_text():
    sizes = np.array([0, 4, 50, 3, 3, 0, 9, 1])
    slices = list(iter_slices(pa.array(["x" * size for size in sizes]), 10))
    assert [
        row for row_slice in slices for row in range(row_slice.start, row_slice.stop)
    ] == list(range(8))
    assert all(sizes[row_slice][:-1].sum() < 10 for row_slice in slices)


def test_top_rows_are_exact_despite_approximate_cutoff(spark):
    df = spark.range(5_000).withColumn("score", F.col("id") % 100)
    expected = sorted(range(5_000), key=lambda n: (-(n % 100), n))[:120]
    assert collect_top_rows(df, 120, F.col("score"), "id")["id"].to_pylist() == expected
