"""Executor-side functions for repeated passage detection, run per document batch or per shard."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import Columns, iter_slices
from tallyhouse.llm.ragged import Ragged, prefix_sums, ranges, find_run_starts
from tallyhouse.llm.words import EncodedWords, splitmix64_mix

# An automaton uses about 60 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20
# Split stretches at multiples of this many windows to distribute long documents across shards.
SEGMENT_WINDOWS = 8_192
# Sentinel for a window whose occurrences do not all have the same successor.
NO_UNIQUE_SUCCESSOR = 0


def compute_window_minimizers(words: EncodedWords, width: int) -> Ragged:
    """Compute the minimizer (anchor) of each window of ``width`` words.

    The minimizer is the smallest n-gram hash in the window, where n is a third of ``width``.
    Identical windows have the same minimizer, and adjacent windows usually do too (Schleimer et
    al., "Winnowing", 2003).
    """
    ngram_size = max(width // 3, 1)
    ngrams = words.windows(ngram_size)
    ngrams_per_window = width - ngram_size + 1
    min_hashes = ngrams.values.view(np.int64)
    n_covered = 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    window_counts = np.maximum(ngrams.lengths - ngrams_per_window + 1, 0)
    return Ragged(
        min_hashes[ranges(ngrams.bounds[:-1], window_counts)],
        prefix_sums(window_counts),
    )


def list_anchors(width: int, docs: pa.RecordBatch) -> Columns:
    """Return the distinct anchors of each document."""
    anchors = compute_window_minimizers(EncodedWords.split(docs["text"]), width)
    run_starts = find_run_starts(anchors.values, anchors.rows())
    anchor_sets = Ragged(
        anchors.values[run_starts], run_starts.searchsorted(anchors.bounds)
    ).as_sets()
    return {
        "doc_id": docs["doc_id"].take(anchor_sets.rows()),
        "anchor": anchor_sets.values,
    }


def cut_stretches(width: int, docs: pa.RecordBatch) -> Columns:
    """Extract runs of consecutive windows whose anchors map to the same ``home`` in ``routes``."""
    words = EncodedWords.split(docs["text"])
    anchors = compute_window_minimizers(words, width)
    routes = docs["routes"].flatten()
    route_indices = pc.index_in(anchors.values, routes.field("anchor"))
    matched_indices = np.flatnonzero(
        route_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    routing_keys = routes.field("home").take(route_indices.drop_null()).to_numpy()
    rows = anchors.rows()[matched_indices]
    positions = anchors.places()[matched_indices]
    run_starts = find_run_starts(
        rows,
        routing_keys,
        positions - np.arange(len(positions)),
        positions // SEGMENT_WINDOWS,
    )
    rows = rows[run_starts]
    starts = positions[run_starts]
    return {
        "home": routing_keys[run_starts],
        "doc_id": docs["doc_id"].take(rows),
        "version": docs["version"].take(rows),
        "start": starts,
        "text": _extract_phrases(
            words, rows, starts, np.diff(run_starts, append=len(positions)) + width - 1
        ),
    }


def tally_windows(width: int, stretches: pa.RecordBatch) -> Columns:
    """Compute the count, min and max document id, and successor of each distinct window per shard."""
    windows = EncodedWords.split(stretches["text"]).windows(width)
    rows = windows.rows()
    has_successor = np.append(rows[1:] == rows[:-1], False)
    next_windows = np.roll(windows.values, -1).astype(np.int32) | 1
    keys = windows.values ^ splitmix64_mix(stretches["shard"].to_numpy())[rows]
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    doc_ids = stretches["doc_id"].to_numpy()[rows[order]]
    successors = np.where(has_successor, next_windows, NO_UNIQUE_SUCCESSOR)[order]
    same_successor = np.minimum.reduceat(successors, run_starts) == np.maximum.reduceat(
        successors, run_starts
    )
    return {
        "home": stretches["home"].take(rows[order[run_starts]]),
        "window": windows.values[order[run_starts]].view(np.int64),
        "shard": stretches["shard"].take(rows[order[run_starts]]),
        "n": np.diff(run_starts, append=len(order)),
        "owner": np.minimum.reduceat(doc_ids, run_starts),
        "last_doc": np.maximum.reduceat(doc_ids, run_starts),
        "follower": np.where(
            same_successor, successors[run_starts], NO_UNIQUE_SUCCESSOR
        ),
    }


def join_passages(width: int, stretches: pa.Table, recurring: pa.Table) -> Columns:
    """Extract ``recurring`` windows from their owner documents and merge them into maximal passages.

    Adjacent windows are merged if they always occur together, so an occurrence of any window in a
    passage implies an occurrence of the whole passage.
    """
    words = EncodedWords.split(stretches["text"].combine_chunks())
    windows = words.windows(width)
    rows = windows.rows()
    hashes = windows.values.view(np.int64)
    window_stats = recurring.take(
        pc.index_in(hashes, recurring["window"].combine_chunks())
    )
    is_owned = pc.equal(
        window_stats["owner"], stretches["doc_id"].take(rows)
    ).fill_null(False)
    owned_indices = np.flatnonzero(is_owned.to_numpy())
    unique_indices = np.sort(
        owned_indices[np.unique(hashes[owned_indices], return_index=True)[1]]
    )
    counts, successors = (
        window_stats[name].take(unique_indices).to_numpy() for name in ("n", "follower")
    )
    branch_counts = prefix_sums(successors == NO_UNIQUE_SUCCESSOR)[:-1]
    run_starts = find_run_starts(
        unique_indices - np.arange(len(unique_indices)), counts, branch_counts
    )
    n_words = np.diff(run_starts, append=len(unique_indices)) + width - 1
    passage_starts = unique_indices[run_starts]
    return {
        "home": stretches["home"].take(rows[passage_starts]),
        "window": hashes[passage_starts],
        "owner": stretches["doc_id"].take(rows[passage_starts]),
        "n_words": n_words,
        "text": _extract_phrases(
            words, rows[passage_starts], windows.places()[passage_starts], n_words
        ),
    }


def locate_repeats(stretches: pa.Table, passages: pa.Table) -> Columns:
    """Return the merged word spans where a stretch repeats a passage from an earlier document."""
    texts = _pad_texts(stretches["text"])
    doc_ids = stretches["doc_id"].to_numpy()
    stretch_starts = stretches["start"].to_numpy()
    owner_ids = passages["owner"].to_numpy()
    lengths = passages["n_words"].to_numpy()
    spans = [np.empty((3, 0), np.int64)]
    for automaton in _build_automata(passages["text"].combine_chunks()):
        for row, text in enumerate(texts):
            end_offsets, passage_indices = (
                np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2).T
            )
            is_repeat = owner_ids[passage_indices] < doc_ids[row]
            if is_repeat.any():
                space_offsets = np.flatnonzero(
                    np.frombuffer(text.encode("latin-1"), np.uint8) == 0x20
                )
                ends = stretch_starts[row] + space_offsets.searchsorted(
                    end_offsets[is_repeat]
                )
                starts, ends = _merge_spans(
                    ends - lengths[passage_indices[is_repeat]], ends
                )
                spans.append(np.stack([np.full_like(ends, row), starts, ends]))
    rows, starts, ends = np.concatenate(spans, axis=1)
    return {
        "doc_id": doc_ids[rows],
        "version": stretches["version"].take(rows),
        "first_word": starts,
        "n_words": ends - starts,
    }


def _build_automata(passages: pa.StringArray) -> Iterator[ahocorasick.Automaton]:
    for batch in iter_slices(passages, AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, passage in enumerate(_pad_texts(passages[batch]), batch.start):
            automaton.add_word(passage, index)
        automaton.make_automaton()
        yield automaton


def _pad_texts(texts: pa.StringArray) -> list[str]:
    """Decode texts as one character per byte and pad with spaces so only whole words match."""
    return [
        f" {text.decode('latin-1')} " for text in texts.cast(pa.binary()).to_pylist()
    ]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input is sorted, as no passage contains another."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]


def _extract_phrases(
    words: EncodedWords, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the given word range from each of ``rows`` as a space-separated string."""
    codes = words.codes.values[ranges(words.codes.bounds[rows] + starts, lengths)]
    offsets = prefix_sums(lengths).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.vocabulary.take(codes)), " "
    )
