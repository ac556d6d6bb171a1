"""Near-duplicate detection with HyperMinHash.

1. Compute a sketch for every document. Documents with identical shingle sets are linked to the one
   with the smallest id, and only that representative is processed further.
2. Group sketches that match on a band of registers into LSH buckets. An oversized bucket is usually
   caused by boilerplate shared by unrelated documents, so its members are rebucketed by their
   rarest shingles. This prefix filter is exact: it introduces no false negatives.
3. Within each bucket, ``set_linking`` estimates similarities from the sketches and verifies them
   against the full shingle sets.
4. Compute the connected components of the resulting graph to get the near-duplicate clusters.

No step enumerates all pairs in a bucket, and only the texts of bucketed documents are reread.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.batches import (
    Columns,
    annotate,
    select_id_and_text,
    get_unused_column_name,
)
from tallyhouse.llm.set_linking import link_buckets, unpack_registers
from tallyhouse.llm.words import EncodedWords
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, join_group_summary
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_percent``. ``miss_chance`` bounds the probability that a pair exactly at the threshold
    shares no band. Buckets with more than ``crowded_above`` members are rebucketed, which does not
    affect which documents are linked.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-8
    crowded_above: int = 256


def find_near_duplicate_components(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are compared after ASCII lowercasing, and shingles by their 64-bit hashes. A text shorter
    than the shingle size yields a single shingle, and long texts are not truncated.
    ``component_id`` is the smallest id in the connected component; that document is kept.

    Null, empty and blank texts have no shingles or edges. Rows with a null id have no edges or
    component and are kept. Rows that share an id are treated as one document with the edges of all
    their texts. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    texts_with_sketches = annotate(
        texts,
        "n_shingles long, digest binary, registers binary",
        partial(_compute_sketches, rule),
    )
    sketches = materialize(texts_with_sketches.drop("text"))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest", "registers").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_match_edges = join_group_summary(
        valid_sketches["doc_id", "digest"],
        unique_sketches.selectExpr("digest", "doc_id AS root"),
        ["digest"],
    )
    edges = exact_match_edges["doc_id", "root"].union(
        _find_similar_pairs(texts, unique_sketches, rule)
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near duplicates from ``docs``, leaving the remaining rows unchanged.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null
    id are kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_components(docs, rule)
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    temp_col = get_unused_column_name(docs)
    duplicate_ids = broadcast_if_small(
        duplicate_ids.drop("count"), duplicate_ids.count()
    )
    duplicate_ids = duplicate_ids.toDF(f"{temp_col}id", f"{temp_col}kept")
    join_condition = F.col("doc_id") == F.col(f"{temp_col}id")
    deduplicated_by_id = (
        docs.join(duplicate_ids.where(f"{temp_col}kept"), join_condition, "left_semi")
        .withColumn(
            temp_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated_by_id
    )


def _compute_sketches(rule: SimilarityConfig, texts: pa.StringArray) -> Columns:
    shingle_sets = (
        EncodedWords.split(pc.ascii_lower(texts)).shingles(rule.shingle_words).as_sets()
    )
    return {
        "n_shingles": shingle_sets.lengths,
        "shingles": shingle_sets.to_arrow(),
        "digest": [
            xxh3_128_digest(shingle_sets[row]) for row in range(len(shingle_sets))
        ],
        "registers": [
            registers.tobytes() for registers in hyperminhash.sketch(shingle_sets)
        ],
    }


def _find_similar_pairs(
    texts: DataFrame, unique_sketches: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between distinct shingle sets to connect all similar pairs."""
    lsh_buckets = materialize(_build_lsh_buckets(unique_sketches, rule))
    candidates = materialize(
        lsh_buckets.groupBy("doc_id").agg(
            F.bool_or("crowded").alias("in_crowd"), F.sum("mates").alias("centrality")
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates, candidates.count()), "doc_id"
    )
    shingle_sets = materialize(
        annotate(
            candidate_texts.distinct(),
            "n_shingles long, shingles array<long>, registers binary",
            partial(_compute_sketches, rule),
        ).drop("text")
    )
    buckets = materialize(
        lsh_buckets.where("NOT crowded")["bucket", "leader", "doc_id"]
        .union(
            _build_prefix_filter_buckets(
                shingle_sets.where("in_crowd"), rule.min_percent
            )
        )
        .distinct()
    )
    return link_buckets(buckets, shingle_sets, rule.min_percent)


def _bucket_key() -> Column:
    """Build a key that merges buckets with the same minimum id and similar size.

    Such buckets mostly overlap, so they are treated as one.
    """
    return F.xxhash64("leader", F.floor(F.log2("members") / 2)).alias("bucket")


def _build_lsh_buckets(unique_sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each document's non-singleton LSH buckets, with their minimum id as ``leader``."""
    band_width = hyperminhash.choose_band_width(
        rule.min_percent / 100, rule.miss_chance
    )

    def compute_bands(registers: pa.BinaryArray) -> Columns:
        return {
            "bands": list(
                hyperminhash.compute_band_keys(unpack_registers(registers), band_width)
            )
        }

    sketches_with_bands = annotate(
        unique_sketches, "bands array<long>", compute_bands, source=F.col("registers")
    )
    bands = sketches_with_bands.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = (
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return (
        join_group_summary(bands, shared_bands, ["band"], "inner")
        .withColumn("crowded", F.col("members") > rule.crowded_above)
        .groupBy(_bucket_key(), "leader", "doc_id", "crowded")
        .agg(F.sum("members").alias("mates"))
    )


def _build_prefix_filter_buckets(
    shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Bucket ``shingle_sets`` so that every similar pair is guaranteed to share a bucket.

    Uses the prefix and positional filters of Xiao et al. (2008). With shingles sorted by ascending
    frequency, the overlap of two sets cannot exceed either set's suffix length (``remains``) from
    their first shared shingle. This gives an upper bound (``reach``) on the size of a matching set,
    so shared boilerplate yields no candidates for a document with enough unique content.
    """
    shingles = shingle_sets.select(
        "doc_id",
        F.xxhash64("shingles").alias("version"),
        "n_shingles",
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "shingle"
    )
    prefixes = materialize(
        join_group_summary(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("remains", F.row_number().over(frequency_window))
        .where(f"100L * remains >= {min_percent} * n_shingles")
        .selectExpr(
            "doc_id",
            "shingle",
            "n_shingles",
            f"{100 + min_percent}L * remains div {min_percent} - n_shingles AS reach",
        )
    )
    bucket_stats = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"),
        F.count("*").alias("members"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
    )
    return (
        join_group_summary(
            prefixes, bucket_stats.where("members > 1"), ["shingle"], "inner"
        )
        .where("smallest <= reach AND n_shingles <= widest")
        .select(_bucket_key(), "leader", "doc_id")
    )
