"""Tests for the corpus report CLI."""

from tallyhouse.llm.__main__ import main


def test_writes_report_with_one_row_per_document(
    spark, sample_dir, sample_texts, tmp_path
):
    main(["license_findings", sample_dir, str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(sample_texts)
