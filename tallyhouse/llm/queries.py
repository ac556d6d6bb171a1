"""Queries that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, ...), ``labels.parquet`` (doc_id,
toxic) and ``benchmark.parquet`` (item_id, text). Every report has one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.compression_quality import judge_quality
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.language_id import identify_languages, train_language_profiles
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_components,
)
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyhouse.llm.words import WHITESPACE_CHARS

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def is_held_out(n_folds: int) -> Column:
    """Return a predicate selecting the one fold in ``n_folds`` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def train_corpus_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on an 80% split of the corpus labels."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out(5))
    return train_toxicity_model(read_table(spark, sf_dir, "documents"), train_labels)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_components(docs, SimilarityConfig(shingle_words=4))


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram decoding with a 32,000-piece vocabulary."""
    docs = read_table(spark, sf_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(PIECES_FILE, tokenizer_dir))
    return counts.select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans (as JSON), training on an 80% split."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out(5))
    predictions = identify_languages(
        docs, train_language_profiles(docs.where("NOT held_out"))
    )
    spans_json = F.to_json("spans").alias("spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", spans_json)


def bpe_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BPE_FILE, tokenizer_dir)
    tokenized = bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), tokenizer_path
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and quality filter result."""
    docs = read_table(spark, sf_dir, "documents")
    return judge_quality(docs.select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and highest-containment item."""
    docs = read_table(spark, sf_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "best_item"
        ),
    )
    report = docs.select("doc_id").join(match_stats, "doc_id", "left")
    return report.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("containment").alias("containment"),
        "best_item",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on a 90% split."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes from each document, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITESPACE_CHARS}]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of the most explicit matches."""
    docs = read_table(spark, sf_dir, "documents")
    return scan_licenses(docs.select("doc_id", "text")).drop("text", "detections")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train_corpus_toxicity_model(spark, sf_dir))
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )
