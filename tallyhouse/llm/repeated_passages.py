"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Assign each sliding window an anchor, which identical windows share. For an anchor found in
   multiple documents, ``home`` is the smallest document id. Only windows with a ``home`` can be
   duplicates.
2. Scan the documents again and extract segments of these candidate windows. Sort the segments by
   ``home`` and pack them into size-bounded shards. This handles skew: a passage found in a third of
   all documents is spread over many shards.
3. Aggregate window counts across shards to confirm the duplicates and find the first document
   containing each one (``owner``). Merge windows that always occur together into passages.
4. In each shard, compile the relevant passages into automata and scan the segments with them. This
   finds every occurrence, matching on the text itself rather than on a hash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import phrase_automata as automata
from tallyhouse.llm.batches import (
    Columns,
    annotate,
    document_text,
    select_id_and_text,
    map_slices,
    iter_slices,
    get_unused_column_name,
    prepare_worker_schema,
)
from tallyhouse.llm.words import WHITESPACE_CHARS
from tallyhouse.operators.joins import broadcast_if_small, join_group_summary
from tallyhouse.sources.scratch import materialize

SHARD_BYTES = 1 << 20

_SEGMENT_SCHEMA = "home long, doc_id long, version long, start long, text string"
_WINDOW_COUNT_SCHEMA = "home long, window long, shard long, n long, owner long, last_doc long, follower int"
_PASSAGE_SCHEMA = "home long, window long, owner long, n_words long, text string"
_SPAN_SCHEMA = "doc_id long, version long, first_word long, n_words long"
_WORD_WITH_SPACE_PATTERN = re.compile(
    f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*".encode()
)


def find_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Find the word spans covered by windows that also occur in a document with a smaller id.

    Each row has ``doc_id``, ``version`` (a hash of the text), ``first_word`` (zero-based) and
    ``n_words``. Spans within a document may overlap. Words are compared without normalization, and
    whitespace acts only as a delimiter.
    """
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    segments = materialize(
        _assign_shards(_extract_candidate_segments(texts, window_words))
    )
    window_counts = map_slices(
        segments, _WINDOW_COUNT_SCHEMA, partial(automata.tally_windows, window_words)
    )
    passages = _apply_per_shard(
        segments,
        _find_shared_windows(window_counts),
        _PASSAGE_SCHEMA,
        partial(automata.join_passages, window_words),
    )
    shard_passages = window_counts["home", "window", "shard"].join(
        passages, ["home", "window"]
    )
    return _apply_per_shard(
        segments, shard_passages, _SPAN_SCHEMA, automata.locate_repeats
    )


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove repeated spans from ``text``; add ``n_words`` (before removal) and ``n_removed``.

    Windows are matched against the original input, so the document with the smallest id keeps a
    passage. A passage repeated only within one document is retained. Each word is removed together
    with its trailing whitespace.

    Texts without repeats, including null and empty ones, are unchanged. Texts of any length are
    searched in full. Rows with a null id are excluded from matching. Rows that share an id are not
    deduplicated against each other, and each gets the result for its own text. Empty input produces
    empty output. Other columns pass through unless a result column overwrites them.
    """
    doc_spans = materialize(
        find_repeated_spans(docs, window_words)
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    )
    id_col, version_col, spans_col = (
        get_unused_column_name(docs) + name for name in doc_spans.columns
    )
    doc_spans = doc_spans.toDF(id_col, version_col, spans_col)
    affected_ids = broadcast_if_small(doc_spans.select(id_col), doc_spans.count())
    same_id = F.col("doc_id").eqNullSafe(F.col(id_col))
    same_text = F.xxhash64(document_text()) == F.col(version_col)
    affected_docs = docs.join(affected_ids, same_id, "left_semi").join(
        doc_spans, same_id & same_text, "left"
    )
    all_docs = affected_docs.unionByName(
        docs.join(affected_ids, same_id, "left_anti"), allowMissingColumns=True
    )
    input_struct = F.struct(
        document_text().alias("text"), F.isnull("text").alias("missing"), spans_col
    )
    deduplicated = annotate(
        all_docs,
        "text string, n_words long, n_removed long",
        _remove_spans,
        input_struct,
    )
    return deduplicated.drop(id_col, version_col, spans_col)


def _extract_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    anchors = materialize(
        map_slices(
            texts, "doc_id long, anchor long", partial(automata.list_anchors, width)
        )
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last_doc"))
        .where("home < last_doc")
    )
    doc_anchors = materialize(
        join_group_summary(anchors, shared_anchors, ["anchor"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("anchor", "home")).alias("routes"))
    )
    candidate_ids = broadcast_if_small(
        doc_anchors.select("doc_id"), doc_anchors.count()
    )
    candidate_docs = texts.join(candidate_ids, "doc_id", "left_semi").join(
        doc_anchors, "doc_id"
    )
    return map_slices(
        candidate_docs.withColumn("version", F.xxhash64("text")),
        _SEGMENT_SCHEMA,
        partial(automata.cut_stretches, width),
    )


def _assign_shards(segments: DataFrame) -> DataFrame:
    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SHARD_BYTES):
                shard = batch[row_slice]
                yield shard.append_column(
                    "shard", pa.repeat(next(shard_ids), len(shard))
                )

    sort_keys = ("home", "doc_id", "start")
    partitioned = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return partitioned.mapInArrow(add_shard_ids, f"{_SEGMENT_SCHEMA}, shard long")


def _find_shared_windows(window_counts: DataFrame) -> DataFrame:
    """Find windows shared across documents and assign each to a shard with its owner's copy."""
    has_unique_successor = F.min("follower") == F.max("follower")
    successor = F.when(has_unique_successor, F.min("follower")).otherwise(
        automata.NO_UNIQUE_SUCCESSOR
    )
    totals = window_counts.groupBy("home", "window").agg(
        F.min_by("shard", "owner").alias("shard"),
        F.sum("n").alias("n"),
        F.min("owner").alias("owner"),
        F.max("last_doc").alias("last_doc"),
        successor.alias("follower"),
    )
    return totals.where("owner < last_doc").drop("home", "last_doc")


def _apply_per_shard(
    segments: DataFrame,
    other: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.Table, pa.Table], Columns],
) -> DataFrame:
    """Cogroup ``segments`` and ``other`` by shard and apply ``func`` to each pair of groups."""
    schema = prepare_worker_schema(segments.sparkSession, schema_ddl)
    other_grouped = other.withColumnRenamed("shard", "target").groupBy("target")
    return (
        segments.groupBy("shard")
        .cogroup(other_grouped)
        .applyInArrow(
            lambda left, right: pa.table(func(left, right), schema=schema), schema_ddl
        )
    )


def _remove_spans(rows: pa.StructArray) -> Columns:
    texts, is_null, spans = rows.flatten()
    contents = texts.cast(pa.binary()).to_pylist()
    n_words = [len(content.split()) for content in contents]
    n_removed = [0] * len(contents)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            keep_mask = np.ones(n_words[row], bool)
            for span in row_spans:
                keep_mask[span["first_word"] : span["first_word"] + span["n_words"]] = (
                    False
                )
            contents[row] = b"".join(
                compress(_WORD_WITH_SPACE_PATTERN.findall(contents[row]), keep_mask)
            )
            n_removed[row] = n_words[row] - np.count_nonzero(keep_mask)
    return {
        "text": pa.array(
            contents, pa.string(), mask=is_null.to_numpy(zero_copy_only=False)
        ),
        "n_words": n_words,
        "n_removed": n_removed,
    }
