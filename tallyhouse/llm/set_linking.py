"""Link similar shingle sets within candidate buckets of any size.

Overlapping buckets are merged into a group, which is partitioned into size-bounded blocks. The
group's most central member (the hub) is replicated to every block. Each task links the similar
members of its block, skipping those already in the same component. Members connected to the hub
need no cross-block comparison, so a group of near duplicates takes linear work. Only the unmatched
members, those not connected to the hub, are then compared with all members of their own buckets,
which makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.batches import prepare_worker_schema
from tallyhouse.llm.ragged import Ragged
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.sources.scratch import materialize

# Target block size in shingles, and the fixed overhead added to each member's shingle count.
BLOCK_WEIGHT = 500_000
MEMBER_WEIGHT = 500
# Skip pairs whose Jaccard estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 7

_LINK_SCHEMA = "head long, block long, doc_id long, root long, reaches_hub boolean"


def link_buckets(
    buckets: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return verified edges (``doc_id``, ``root``) connecting all similar members of each bucket.

    ``buckets`` has the ``doc_id`` of each member of a ``bucket``, and the bucket's smallest id as
    ``leader``. ``shingle_sets`` has each member's ``shingles``, ``n_shingles``, sketch
    ``registers`` and ``centrality``.
    """
    # Group each bucket by the smallest leader among the buckets containing its own leader. Near
    # duplicates then share one group instead of dozens of buckets, so their sets are shuffled and
    # compared only once.
    leader_groups = (
        buckets.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "head")
    )
    grouped = join_group_summary(buckets, leader_groups, ["leader"]).withColumn(
        "head", F.nvl("head", "leader")
    )
    weights = shingle_sets.selectExpr(
        "doc_id", "centrality", f"n_shingles + {MEMBER_WEIGHT} AS weight"
    )
    weighted_members = grouped["head", "doc_id"].distinct().join(weights, "doc_id")
    partition_plan = weighted_members.groupBy("head").agg(
        _num_partitions().alias("blocks"),
        F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("hub"),
    )
    members = materialize(
        join_group_summary(weighted_members, partition_plan, ["head"])
    )
    is_hub = F.col("doc_id") == F.col("hub")
    block_ids = F.when(is_hub, _all_partition_ids("blocks")).otherwise(
        F.array(_hash_partition_id("blocks"))
    )
    block_members = members.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "lot": F.lit(0),
            "root": F.col("doc_id"),
            "probes": F.lit(True),
            "is_hub": is_hub,
        }
    )
    intra_block_links = materialize(
        _link_tiles(block_members, shingle_sets, min_percent)
    )
    large_group_members = (
        intra_block_links.join(members.where("blocks > 1"), ["head", "doc_id"])
        .groupBy("head", "doc_id", "weight")
        .agg(
            F.min("root").alias("root"),
            F.bool_or(~F.col("reaches_hub")).alias("is_stray"),
        )
    )
    bucket_members = materialize(large_group_members.join(grouped, ["head", "doc_id"]))
    cross_block_links = _link_tiles(
        _build_unmatched_tiles(bucket_members), shingle_sets, min_percent
    )
    return intra_block_links.union(cross_block_links)["doc_id", "root"]


def unpack_registers(sketches: pa.BinaryArray) -> np.ndarray:
    """Unpack binary sketches into a matrix with one row of registers per sketch."""
    packed = b"".join(sketches.to_pylist())
    return np.frombuffer(packed, np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _num_partitions(weight: str = "weight") -> Column:
    return F.ceil(F.sum(F.expr(weight)) / BLOCK_WEIGHT)


def _hash_partition_id(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_partitions_col))


def _all_partition_ids(n_partitions_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_partitions_col) - 1)


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles that compare each bucket's unmatched members with all of its members.

    Unmatched members are hashed to a ``lot`` and all members to a ``block``. Each (``lot``,
    ``block``) pair forms one tile.
    """
    partition_plan = members.groupBy("bucket").agg(
        _num_partitions("if(is_stray, weight, 0)").alias("lots"),
        _num_partitions().alias("blocks"),
    )
    candidates = join_group_summary(
        members, partition_plan.where("lots > 0"), ["bucket"], "inner"
    ).withColumns({"head": F.col("bucket"), "is_hub": F.lit(False)})
    probes = (
        candidates.where("is_stray")
        .withColumn("block", F.explode(_all_partition_ids("blocks")))
        .withColumns({"lot": _hash_partition_id("lots"), "probes": F.lit(True)})
    )
    targets = candidates.withColumn(
        "lot", F.explode(_all_partition_ids("lots"))
    ).withColumns({"block": _hash_partition_id("blocks"), "probes": F.lit(False)})
    return probes.unionByName(targets)


def _link_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    schema = prepare_worker_schema(tiles.sparkSession, _LINK_SCHEMA)

    def link_tile(tile: pa.Table) -> pa.Table:
        roots = _find_component_roots(tile, min_percent)
        reaches_hub = np.isin(roots, roots[tile["is_hub"].to_numpy()])
        columns = [tile["head"], tile["block"], tile["doc_id"], roots, reaches_hub]
        return pa.table(columns, schema=schema)

    return (
        tiles["head", "block", "lot", "doc_id", "root", "probes", "is_hub"]
        .join(shingle_sets["doc_id", "registers", "shingles"], "doc_id")
        .groupBy("head", "block", "lot")
        .applyInArrow(link_tile, _LINK_SCHEMA)
    )


def _find_component_roots(tile: pa.Table, min_percent: int) -> np.ndarray:
    """Return each member's component root after merging every probe with its similar members."""
    roots = tile["root"].to_numpy().copy()
    registers = unpack_registers(tile["registers"])
    hashes = Ragged.from_arrow(tile["shingles"].combine_chunks())
    encoded = pa.array(hashes.values).dictionary_encode()
    shingle_sets = Ragged(encoded.indices.to_numpy(), hashes.bounds)
    sizes = hashes.lengths
    in_probe = np.zeros(len(encoded.dictionary), bool)
    threshold = min_percent / 100
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        probe_size = sizes[probe]
        size_mask = 100 * np.minimum(sizes, probe_size) >= min_percent * np.maximum(
            sizes, probe_size
        )
        candidates = np.flatnonzero(size_mask & (roots != roots[probe]))
        if not len(candidates):
            continue
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            registers[probe], probe_size, registers[candidates], sizes[candidates]
        )
        margin = (
            ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        candidates = candidates[estimates >= threshold - margin]
        candidate_sets = shingle_sets.take(candidates)
        in_probe[shingle_sets[probe]] = True
        n_shared = candidate_sets.sum_by_row(in_probe[candidate_sets.values])
        in_probe[shingle_sets[probe]] = False
        matches = candidates[
            100 * n_shared
            >= min_percent * (probe_size + candidate_sets.lengths - n_shared)
        ]
        if len(matches):
            merge_mask = np.isin(roots, roots[np.append(matches, probe)])
            roots[merge_mask] = roots[merge_mask].min()
    return roots
