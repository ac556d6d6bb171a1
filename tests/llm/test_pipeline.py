"""Tests for the corpus pipeline on synthetic documents with known defects."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.corpora import generate_text

PASSAGE = generate_text(100, 60)
TEST_ITEM = generate_text(101, 25)
TEXTS = {
    1: f"You pathetic idiot. {generate_text(1, 100)}",
    2: generate_text(1, 100),
    3: f"{generate_text(1, 100)} again",
    4: f"{generate_text(4, 90)} {PASSAGE}",
    5: f"{PASSAGE} {generate_text(5, 90)}",
    6: PASSAGE,
    7: f"{generate_text(7, 90)} {TEST_ITEM}",
    8: None,
    9: "",
    10: generate_text(10, 50_000),
}
# Document 2 is kept only because its toxic near-duplicate is filtered out before deduplication.
EXPECTED_TEXTS = {
    2: TEXTS[2],
    4: TEXTS[4],
    5: generate_text(5, 90),
    8: None,
    9: "",
    10: TEXTS[10],
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text or ""),
            }
            for n, text in TEXTS.items()
        ],
        "labels": [{"doc_id": 2, "toxic": 0}],
        "benchmark": [{"item_id": 1, "text": TEST_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_tokenizes_retained_documents_and_skips_completed_stages(
    spark, corpus_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BPE_FILE))
    expected = {
        n: tokenizer.encode(text or "").ids for n, text in EXPECTED_TEXTS.items()
    }
    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert dict(result_df["doc_id", "token_ids"].collect()) == expected
    files = set(tmp_path.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(
        expected
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_filters_preserve_schema_with_nulls_duplicates_and_column_collisions(
    spark, corpus_dir
):
    colliding_cols = (
        "score",
        "predicted",
        "kept",
        "count",
        "row",
        "n_words",
        "n_removed",
        "item_id",
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    null_df = spark.createDataFrame([[None] * len(docs.columns)], docs.schema)
    docs = (
        docs.union(docs)
        .union(null_df)
        .select(*(F.lit(c).alias(c) for c in colliding_cols), "*")
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, corpus_dir).toArrow())
        assert docs.dtypes == expected_dtypes
    expected = [
        (n, text, "en", "web", len(text or "")) for n, text in EXPECTED_TEXTS.items()
    ]
    assert docs.sort("doc_id").collect() == [
        (*colliding_cols, *row) for row in [[None] * 5, *expected]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    docs = queries.read_table(spark, corpus_dir, "documents").limit(0)
    assert stage(spark, docs, corpus_dir).collect() == []
