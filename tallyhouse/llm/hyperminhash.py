"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a shingle's hash select a bucket. Each bucket's register stores its minimum hash in
a floating-point encoding: the leading zero count and the ten bits after the first set bit. This
takes 16 bits instead of 64, at the cost of occasional collisions between different minima.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.ragged import Ragged, find_run_starts
from tallyhouse.llm.words import splitmix64_mix

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
EMPTY_REGISTER = 0

_FLOAT_BITS = 53
# A fixed random probe order per bucket. An empty bucket copies the first non-empty one it probes.
_DENSIFICATION_ORDER = (
    splitmix64_mix(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS).argsort(axis=0)
)


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. Each set must be sorted ascending."""
    rows = hash_sets.rows()
    buckets = hash_sets.values >> np.uint64(64 - BUCKET_BITS)
    min_indices = find_run_starts(rows, buckets)
    suffixes = (
        hash_sets.values[min_indices]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FLOAT_BITS)
    )
    fraction, bit_length = np.frexp(np.maximum(suffixes, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(hash_sets), BUCKETS), EMPTY_REGISTER, np.uint16)
    leading_zeros = _FLOAT_BITS - bit_length
    registers[rows[min_indices], buckets[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - similarity**w) ** (BUCKETS // w) <= max_false_negative_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a 64-bit key per LSH band of ``band_width`` registers. Sketches must be non-empty.

    Empty buckets are first filled from non-empty ones (Shrivastava, "Optimal Densification", 2017).
    Otherwise all short texts would collide on their empty bands.
    """
    tagged_registers = registers | np.arange(BUCKETS, dtype=np.uint64) << np.uint64(16)
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for probes in _DENSIFICATION_ORDER:
        is_hit = registers[rows, probes[buckets]] != EMPTY_REGISTER
        tagged_registers[rows[is_hit], buckets[is_hit]] = tagged_registers[
            rows[is_hit], probes[buckets[is_hit]]
        ]
        rows, buckets = rows[~is_hit], buckets[~is_hit]
    n_bands = BUCKETS // band_width
    keys = splitmix64_mix(np.arange(1, n_bands + 1))
    for offset in range(band_width):
        keys = splitmix64_mix(
            keys ^ tagged_registers[:, offset : n_bands * band_width : band_width]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each candidate and the number of buckets used."""
    is_filled = query != EMPTY_REGISTER
    n_matches = np.count_nonzero((candidates == query) & is_filled, axis=1)
    n_used = np.count_nonzero((candidates != EMPTY_REGISTER) | is_filled, axis=1)
    return (
        np.maximum(
            n_matches - estimate_random_collisions(query_size, candidate_sizes), 0
        )
        / n_used,
        n_used,
    )


def estimate_random_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between unrelated sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Between 2^-k and 2^(1-k),
    each register value covers a hash range of width 2^-k / 2^MANTISSA_BITS.
    """
    scales = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-np.outer((size + other_sizes) / BUCKETS, scales))
    return (
        size
        * other_sizes
        / (size + other_sizes)
        * ((tail_probs - tail_probs**2) @ scales)
        / (1 << MANTISSA_BITS)
    )
