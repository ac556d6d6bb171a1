"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import hyperminhash, near_duplicates, set_linking
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tallyhouse.llm.ragged import Ragged, prefix_sums
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    lower_ascii,
    generate_text,
    word_ngrams,
    split_words,
)


def brute_force_clusters(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        shingles[doc_id] = (
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in texts)


def make_near_duplicate_corpus():
    """Build near-threshold duplicates, a transitive chain and texts that are mostly boilerplate."""
    rng = random.Random(1)
    original = generate_words(1, 120)
    chain_words = generate_words(2, 200)
    boilerplate = generate_text(3, 60)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "one two three"]
    texts += [
        generate_text(4, 7),
        generate_text(4, 8),
        generate_text(5, 83),
        generate_text(5, 103),
        generate_text(6, 82),
        generate_text(6, 103),
    ]
    for _ in range(60):
        edited = list(original)
        for position in rng.sample(range(120), rng.randint(1, 5)):
            edited[position] = rng.choice(["x", "y"])
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 6)]
    texts += [
        f"{boilerplate} {generate_text(100 + n, rng.randint(2, 30))}" for n in range(60)
    ]
    texts += [generate_text(7, 40)] * 30
    return dict(zip(rng.sample(range(-50, 1 << 40), len(texts)), texts))


@pytest.mark.parametrize(
    ("crowded_above", "block_weight"), [(256, 500_000), (5, 5_000)]
)
def test_components_match_brute_force(spark, monkeypatch, crowded_above, block_weight):
    monkeypatch.setattr(set_linking, "BLOCK_WEIGHT", block_weight)
    texts = make_near_duplicate_corpus()
    config = SimilarityConfig(shingle_words=4, crowded_above=crowded_above)
    components_df = find_near_duplicate_components(
        make_docs_df(spark, texts.items()), config
    )
    assert sorted(components_df.collect()) == brute_force_clusters(texts, 4)


def test_shared_boilerplate_alone_creates_no_prefix_filter_buckets(spark):
    shingles_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "100L AS n_shingles",
        "concat(sequence(1L, 85L), sequence(1000 + 15 * id, 1014 + 15 * id)) AS shingles",
    )
    assert near_duplicates._build_prefix_filter_buckets(shingles_df, 80).count() == 0


def test_deduplication_handles_null_and_duplicate_ids_long_texts_and_column_collisions(
    spark,
):
    long_text = generate_text(8, 60_000)
    rows = [
        (None, generate_text(1, 30), "stays"),
        (1, generate_text(1, 30), "stays"),
        (1, generate_text(1, 30), "stays"),
        (2, generate_text(1, 31), "goes"),
        (3, None, "stays"),
        (4, None, "stays"),
        (5, long_text, "stays"),
        (6, f"{long_text} more", "goes"),
    ]
    deduped_df = drop_near_duplicates(make_docs_df(spark, rows, kept="string"))
    assert deduped_df.columns == ["doc_id", "text", "kept"]
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id or 0) == [
        *rows[:2],
        *rows[4:7],
    ]


def build_sketches(*hash_sets):
    offsets = prefix_sums(np.array([len(hashes) for hashes in hash_sets]))
    return hyperminhash.sketch(Ragged(np.concatenate(hash_sets), offsets).as_sets())


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = (7 << 56) | (0b0001_1010101010 << 42)
    (registers,) = build_sketches(np.array([min_hash, min_hash + (1 << 54)], np.uint64))
    assert divmod(int(registers[7]), 1 << 10) == (3 + 1, 0b1010101010)
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [45, 900, 90_000])
def test_jaccard_estimate_is_accurate_and_similar_sets_share_lsh_band(size):
    hashes = np.random.default_rng(size).integers(0, 1 << 64, size * 10 // 9, np.uint64)
    registers = build_sketches(hashes[:size], hashes[-size:])
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.array([size])
    )
    assert estimate[0] == pytest.approx(0.8, abs=0.08)
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_band_width(0.8, 1e-8)
    )
    assert (band_keys[0] == band_keys[1]).any()


def test_collision_estimate_matches_observed_collisions_of_unrelated_sets():
    registers = build_sketches(
        *np.random.default_rng(0).integers(0, 1 << 64, (300, 2_000), np.uint64)
    )
    collisions = [np.sum((a == b) & (a != 0)) for a, b in combinations(registers, 2)]
    expected = hyperminhash.estimate_random_collisions(2_000, np.array([2_000]))
    assert np.mean(collisions) == pytest.approx(expected[0], rel=0.1)
