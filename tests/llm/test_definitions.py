"""Tests that the corpus reports match their reference SQL definitions."""

import duckdb
import pytest

from tallyhouse.llm import definitions, queries


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLASSES),
        (queries.passage_removals, definitions.PASSAGE_REMOVALS),
    ],
    ids=["near_duplicate_classes", "passage_removals"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        actual_df = report(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert sorted(actual_df.collect()) == sorted(expected.fetchall())
