"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain
MinHash misses it. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, which turns
a containment threshold into a Jaccard threshold per partition. Each partition scans the documents
in overlapping windows of twice its size, and uses as many min-hashes as its threshold requires. An
item that shares a min-hash with a window is a candidate, and is verified against the full document.

Items are indexed in size-bounded blocks, which the executors build in parallel. Each block is
broadcast and the documents are scanned once per block; they are never shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    document_text,
    select_id_and_text,
    map_slices,
    get_unused_column_name,
    prepare_worker_schema,
)
from tallyhouse.llm.ragged import Ragged, ranges, find_run_starts
from tallyhouse.llm.words import EncodedWords, splitmix64_mix
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranged_window import RangedWindow
from tallyhouse.sources.scratch import materialize, temporary_intermediates

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, n_shared long, n_item_shingles long, "
    "containment double"
)
# Serialized blocks are stored in chunks, since Spark holds several copies of a row in transit.
_CHUNK_SCHEMA = "block long, start long, content binary"
_CHUNK_BYTES = 1 << 20
_NO_SHINGLE = np.iinfo(np.uint32).max
_INDEX_BYTES_PER_ITEM = 2_000
_INDEX_BYTES_PER_CHARACTER = 4
_MAX_FILTER_BITS = 23


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document matches an item if it contains at least ``min_containment`` of the item's distinct
    shingles. ``miss_chance`` bounds the false-negative probability for a passage exactly at the
    threshold; for a full copy, that probability is below ``miss_chance`` squared. ``block_bytes``
    limits the size of each broadcast index.
    """

    shingle_words: int = 5
    min_containment: float = 0.5
    miss_chance: float = 1e-6
    block_bytes: int = 64 << 20


@temporary_intermediates()
def find_benchmark_items(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Each row has ``doc_id``, the document's ``text_hash``, ``item_id``, ``n_shared``,
    ``n_item_shingles`` and their ratio ``containment``. Words are lowercased runs of letters and
    digits, so matching ignores punctuation and formatting. An item with fewer words than a shingle
    is treated as a single shingle.

    Documents and items whose text is null or has no words never match. Long texts are not
    truncated, and null ids pass through. Duplicate rows produce duplicate matches, and empty input
    gives empty output. Other columns are ignored.
    """
    hashed_docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))

    def find_block_matches(block: _ItemIndex) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(block)
        return map_slices(
            hashed_docs,
            _MATCH_SCHEMA,
            lambda batch: index.value.matches(batch),
            1 << 19,
        )

    return reduce(
        lambda acc, df: acc.union(df),
        map(find_block_matches, _iter_index_blocks(items, search)),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, unchanged.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    matched_docs = materialize(
        find_benchmark_items(docs, items, search)["doc_id", "text_hash"].distinct()
    )
    prefix = get_unused_column_name(docs)
    matched_keys = broadcast_if_small(matched_docs, matched_docs.count()).toDF(
        f"{prefix}id", f"{prefix}hash"
    )
    join_condition = F.col("doc_id").eqNullSafe(matched_keys[0]) & (
        F.xxhash64(document_text()) == matched_keys[1]
    )
    return docs.join(matched_keys, join_condition, "left_anti")


def _iter_index_blocks(
    items: DataFrame, search: ContainmentConfig
) -> Iterator[_ItemIndex]:
    """Build all index blocks on the executors, then collect them to the driver one at a time.

    Always yields at least one block.
    """
    schema = prepare_worker_schema(items.sparkSession, _CHUNK_SCHEMA)

    def build_index_chunks(block: pa.Table) -> pa.Table:
        index = _ItemIndex(
            block["item_id"].to_pylist(), block["text"].to_pylist(), search
        )
        block_id = block["block"][0].as_py()
        serialized = pickle.dumps(index)
        chunks = [
            {
                "block": block_id,
                "start": start,
                "content": serialized[start : start + _CHUNK_BYTES],
            }
            for start in range(0, len(serialized), _CHUNK_BYTES)
        ]
        return pa.Table.from_pylist(chunks, schema)

    items_by_block = _assign_blocks(items, search.block_bytes).groupBy("block")
    index_chunks = materialize(
        items_by_block.applyInArrow(build_index_chunks, _CHUNK_SCHEMA)
    )
    block_ids = index_chunks.where("start = 0").select("block").collect()
    if not block_ids:
        yield _ItemIndex([], [], search)
    for (block_id,) in block_ids:
        chunks = (
            index_chunks.where(F.col("block") == block_id).toArrow().sort_by("start")
        )
        yield pickle.loads(b"".join(chunks["content"].to_pylist()))


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign items to blocks estimated at under ``block_bytes``, excluding their last item."""
    item_texts = items.select(F.col("item_id").cast("long"), document_text()).toDF(
        "item_id", "text"
    )
    item_bytes = _INDEX_BYTES_PER_ITEM + _INDEX_BYTES_PER_CHARACTER * F.length(
        "text"
    ).cast("long")
    # Only identical rows tie in this ordering, so the assignment is deterministic on task retries.
    with_offsets = RangedWindow(
        item_texts, ["item_id", F.xxhash64("text")]
    ).running_sums(item_texts, {"end": item_bytes})
    block_id = F.floor((F.col("end") - item_bytes) / block_bytes)
    return with_offsets.select("item_id", "text", block_id.alias("block"))


def _normalize_and_tokenize(texts: pa.StringArray) -> EncodedWords:
    return EncodedWords.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


class _ItemIndex:
    """Index of one block of items, holding their shingle sets and size-partitioned min-hashes."""

    def __init__(
        self, ids: list[int], texts: list[str], search: ContainmentConfig
    ) -> None:
        words = _normalize_and_tokenize(pa.array(texts, pa.string()))
        shingles = words.shingles(search.shingle_words)
        self._ids = pa.array(ids, pa.int64())
        self._sets = shingles.as_sets()
        self._min_containment = search.min_containment
        items_by_partition: dict[tuple[int, int], list[int]] = {}
        widths = np.minimum(words.codes.lengths, search.shingle_words)
        for item, (width, length) in enumerate(
            zip(widths.tolist(), shingles.lengths.tolist())
        ):
            if length:
                items_by_partition.setdefault(
                    (width, 1 << (length - 1).bit_length()), []
                ).append(item)
        self._partitions = [
            _SizePartition(width, span, np.array(items), self._sets, search)
            for (width, span), items in items_by_partition.items()
        ]

    def matches(self, docs: pa.RecordBatch) -> Columns:
        """Return the document-item candidate pairs that meet the containment threshold."""
        words = _normalize_and_tokenize(docs["text"])
        shingles_by_width = {
            width: words.windows(width) for width in {p.width for p in self._partitions}
        }
        match_arrays = [np.empty((3, 0), np.int64)]
        for partition in self._partitions:
            doc_shingles = shingles_by_width[partition.width]
            for row, items in partition.candidates(doc_shingles):
                item_shingles = self._sets.take(items)
                n_shared = item_shingles.sum_by_row(
                    np.isin(item_shingles.values, doc_shingles[row])
                )
                is_match = n_shared / item_shingles.lengths >= self._min_containment
                match_arrays.append(
                    np.stack([np.full_like(items, row), items, n_shared])[:, is_match]
                )
        rows, items, n_shared = np.concatenate(match_arrays, axis=1)
        return {
            "doc_id": docs["doc_id"].take(rows),
            "text_hash": docs["text_hash"].take(rows),
            "item_id": self._ids.take(items),
            "n_shared": n_shared,
            "n_item_shingles": self._sets.lengths[items],
            "containment": n_shared / self._sets.lengths[items],
        }


class _SizePartition:
    """MinHash index for items with up to ``span`` shingles of ``width`` words."""

    def __init__(
        self,
        width: int,
        span: int,
        items: np.ndarray,
        shingle_sets: Ragged,
        search: ContainmentConfig,
    ) -> None:
        self.width, self._span = width, span
        item_shingles = shingle_sets.take(items)
        min_shared = np.ceil(search.min_containment * item_shingles.lengths)
        self._least_shared = min_shared.min()
        min_jaccard = np.min(
            min_shared / (item_shingles.lengths + 2 * span - min_shared)
        )
        n_hashes = math.ceil(math.log(search.miss_chance) / math.log1p(-min_jaccard))
        # Multiplying by an odd number permutes the 32-bit integers.
        self._permutations = splitmix64_mix(np.arange(1, n_hashes + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        hashes = item_shingles.values.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * factor, item_shingles.bounds[:-1])
                for factor in self._permutations
            ]
        )
        self._minima = np.sort(minhashes)
        self._items = items[np.argsort(minhashes)].astype(np.int32)
        filter_bits = min((256 * minhashes.size).bit_length(), _MAX_FILTER_BITS)
        self._mask = np.uint32((1 << filter_bits) - 1)
        self._may_be_minimum = np.zeros(1 << filter_bits, bool)
        self._may_be_minimum[minhashes & self._mask] = True

    def candidates(self, shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for documents that share a min-hash with items."""
        shingle_matrix, rows = self._half_windows(shingles)
        hits = []
        for hash_index, (factor, item_minhashes) in enumerate(
            zip(self._permutations, self._minima)
        ):
            minhashes = (shingle_matrix * factor).min(axis=0)
            next_minhashes = np.where(rows[1:] == rows[:-1], minhashes[1:], _NO_SHINGLE)
            np.minimum(minhashes[:-1], next_minhashes, out=minhashes[:-1])
            filter_hits = np.flatnonzero(
                self._may_be_minimum.take(minhashes & self._mask)
            )
            start, end = (
                item_minhashes.searchsorted(minhashes[filter_hits], side)
                for side in ("left", "right")
            )
            hit_ranges = np.stack(
                [
                    rows[filter_hits],
                    hash_index * len(item_minhashes) + start,
                    end - start,
                ],
                axis=1,
            )
            hits.append(hit_ranges[end > start])
        unique_hits = np.unique(np.concatenate(hits), axis=0)
        for doc_hits in np.split(unique_hits, find_run_starts(unique_hits[:, 0]))[1:]:
            yield doc_hits[0, 0], np.unique(
                self._items.take(ranges(doc_hits[:, 1], doc_hits[:, 2]))
            )

    def _half_windows(self, shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one column per ``span`` shingles, and each column's document index.

        Two adjacent columns form a window. A document's last column is padded with its last
        shingle, which does not affect any min-hash.
        """
        column_counts = -(-shingles.lengths // self._span) * (
            shingles.lengths >= self._least_shared
        )
        rows = np.repeat(np.arange(len(shingles)), column_counts)
        starts = shingles.bounds[rows] + self._span * ranges(
            np.zeros_like(column_counts), column_counts
        )
        indices = np.minimum(
            starts + np.arange(self._span)[:, None], shingles.bounds[rows + 1] - 1
        )
        return shingles.values.astype(np.uint32)[indices], rows
