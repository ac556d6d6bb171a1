"""Contract tests for all per-document operators on edge-case DataFrames."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.compression_quality import judge_quality
from tallyhouse.llm.language_id import identify_languages, train_language_profiles
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    physical_plan,
    generate_text,
)


def identify(docs):
    train_df = make_docs_df(
        docs.sparkSession, [(1, generate_text(1, 50), "xx")], lang="string"
    )
    return identify_languages(docs, train_language_profiles(train_df))


OPERATORS = {
    "token_counts": lambda docs: count_tokens(
        docs, queries.get_tokenizer_path(queries.PIECES_FILE)
    ),
    "bpe": lambda docs: bpe.encode(docs, queries.get_tokenizer_path(queries.BPE_FILE)),
    "language_id": identify,
    "quality": judge_quality,
    "licenses": scan_licenses,
    "toxicity": lambda docs: score_toxicity(docs, ToxicityModel()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_nulls_duplicates_long_texts_and_column_collisions(
    spark, name
):
    empty_df = OPERATORS[name](make_docs_df(spark, []))
    assert empty_df.count() == 0
    added_cols = empty_df.columns[2:]

    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(1, 200_000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 4)
    extra_cols = {
        column: F.lit("old")
        for column in (added_cols[0].upper(), *added_cols[1:], "_", "a.b")
    }
    result_df = OPERATORS[name](make_docs_df(spark, rows).withColumns(extra_cols))
    assert "Exchange" not in physical_plan(result_df)
    assert sorted(result_df.columns) == sorted([*empty_df.columns, "_", "a.b"])
    actual = result_df.collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in actual] == [
        (*row, "old") for row in rows
    ]
    added_values = [[row[column] for column in added_cols] for row in actual]
    assert added_values[0] == added_values[1] and added_values[2] == added_values[3]
    assert "old" not in added_values[4]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_batch_with_no_words(spark, name):
    assert len(OPERATORS[name](make_docs_df(spark, [(1, None)])).collect()) == 1
