"""Tests for benchmark containment search against a brute-force check of all item-document pairs."""

import random

import pyarrow.parquet as pq
import pytest
import regex

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tallyhouse.llm.words import EncodedWords
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    physical_plan,
    generate_text,
    word_ngrams,
)


def benchmark(spark, rows):
    return make_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(texts, items):
    def tokenize(text):
        return regex.findall(r"[\pL\pM\pN]+", (text or "").lower())

    item_shingles = {
        n: set(word_ngrams(w, min(5, len(w))))
        for n, t in items.items()
        if (w := tokenize(t))
    }
    matches = []
    for doc_id, text in texts.items():
        doc_shingles = {
            w for width in range(1, 6) for w in word_ngrams(tokenize(text), width)
        }
        for item_id, shingles in item_shingles.items():
            if 2 * len(shingles & doc_shingles) >= len(shingles):
                matches.append(
                    (doc_id, item_id, len(shingles & doc_shingles), len(shingles))
                )
    return sorted(matches)


@pytest.mark.parametrize("block_bytes", [64 << 20, 9_000])
def test_matches_brute_force_across_item_sizes(spark, block_bytes):
    rng = random.Random(0)
    sizes = (1, 3, 5, 6, 12, 21, 37, 68, 69, 400)
    items = {
        n: " ".join(f"q{n}w{k}" for k in range(size)) for n, size in enumerate(sizes)
    }
    texts = list(EDGE_CASE_TEXTS)
    for words in map(str.split, items.values()):
        for prefix_len in (len(words), (len(words) + 5) // 2, (len(words) + 3) // 2):
            passage = rng.choice([" ", ", ", "\n"]).join(words[:prefix_len]).upper()
            texts.append(
                f"{generate_text(prefix_len, rng.randint(0, 3_000))} “{passage}” {generate_text(1, prefix_len)}"
            )
    texts = dict(enumerate(texts))
    items = items | {20: None, 21: "?!", 22: items[4]}
    matches_df = find_benchmark_items(
        make_docs_df(spark, texts.items()),
        benchmark(spark, items.items()),
        ContainmentConfig(block_bytes=block_bytes),
    )
    assert "Exchange" not in physical_plan(matches_df)
    actual = matches_df["doc_id", "item_id", "n_shared", "n_item_shingles"].collect()
    assert sorted(actual) == brute_force_matches(texts, items)


def test_items_are_shingled_only_on_executors(spark, monkeypatch):
    # This patch only affects the driver, since workers import their own copy of the library.
    monkeypatch.setattr(
        EncodedWords, "split", lambda texts: pytest.fail("split outside a worker")
    )
    items = {n: generate_text(n, 20_000 if n == 4 else 30) for n in range(1_000)}
    texts = {n: items[n] for n in (0, 4, 5, 500, 999)}
    matches_df = find_benchmark_items(
        make_docs_df(spark, texts.items()),
        benchmark(spark, items.items()),
        ContainmentConfig(block_bytes=1 << 20),
    )
    actual = matches_df["doc_id", "item_id", "n_shared", "n_item_shingles"].collect()
    assert sorted(actual) == brute_force_matches(texts, items)


def test_drop_contaminated_evaluates_each_row_independently(spark):
    item = generate_text(1, 20)
    clean = [(None, "fine", "a"), (1, "fine", "b"), (1, "fine", "b"), (2, None, None)]
    contaminated = [
        (None, item, "c"),
        (1, item, "d"),
        (3, f"{generate_text(2, 100_000)} {item}", "e"),
    ]
    docs = make_docs_df(spark, clean + contaminated, item_id="string")
    assert (
        drop_contaminated(docs, benchmark(spark, [(None, item)] * 2)).collect() == clean
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 7


def test_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_texts):
    items = dict(
        zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    )
    contaminated = {match[0] for match in brute_force_matches(sample_texts, items)}
    report_df = queries.benchmark_contamination(spark, sample_dir)[
        "doc_id", "contaminated"
    ]
    assert contaminated and dict(report_df.collect()) == {
        n: n in contaminated for n in sample_texts
    }
