"""Pipeline that converts raw documents into token ids for language model training.

The stages remove toxic documents, near duplicates, passages repeated from an earlier document and
documents contaminated with benchmark items, in that order, and then tokenize the rest. Each stage
reads the previous stage's output. ``sf_dir`` is the corpus directory, which supplies labels and
benchmark items.

Every stage accepts an empty DataFrame, texts of any length and nulls in any column. All but the
last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import (
    BPE_FILE,
    train_corpus_toxicity_model,
    read_table,
    get_tokenizer_path,
)
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import create_session
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import TableStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5. Null or empty texts and duplicate rows are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping a single row with the smallest id in each group.

    Documents are grouped at 80% Jaccard similarity of five-word shingles. Rows with no words or a
    null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id.

    ``n_chars`` is recomputed for modified texts, and documents with all their words removed are
    dropped. All other rows are unchanged, including duplicates and those with null or empty text.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return deduplicated.where("n_removed = 0 OR n_removed < n_words").select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Other rows are unchanged."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text.

    A null or empty text has no tokens. Other columns are dropped.
    """
    encoded = bpe.encode_and_decode(docs, get_tokenizer_path(BPE_FILE))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet for the next to read.

    Stage tables are stored under ``root``, or under a new scratch directory. Rerunning with the
    same ``sf_dir`` and ``root`` resumes after the last completed stage.
    """
    store = TableStore(spark, root)
    docs = read_table(spark, sf_dir, "documents")
    labels, is_finished = {"corpus": sf_dir}, True
    for name, stage in STAGES:
        is_finished = is_finished and store.labels(name) == labels
        if not is_finished:
            with temporary_intermediates():
                store.replace(name, stage(spark, docs, sf_dir), labels=labels)
        docs = store.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark items"
    )
    parser.add_argument("root", help="the folder for one table per stage")
    args = parser.parse_args()
    run(create_session(), args.corpus, args.root)


if __name__ == "__main__":
    main()
