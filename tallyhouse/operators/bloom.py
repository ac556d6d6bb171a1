"""Bloom filter for pre-filtering a table by a key set of any size without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import MAX_BROADCAST_ROWS

_KEYS_PER_WORD = 4
# Offsets into a key's hash from which its four bit positions are extracted.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter stored as a broadcast table of 64-bit words. Null is a regular key.

    The table size is capped, so the false positive rate rises once the keys exceed its capacity.
    """

    def __init__(self, keys: DataFrame, key: str) -> None:
        """``keys`` is evaluated several times; materialize it first if it is expensive."""
        num_words = min(MAX_BROADCAST_ROWS, keys.count() // _KEYS_PER_WORD + 1)
        hash_expr = f"xxhash64(`{key}`)"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        self._word = F.pmod(F.expr(hash_expr), num_words)
        self._bits = F.expr(" | ".join(bit_exprs))
        keys_by_word = keys.groupBy(self._word.alias("_word"))
        self._words = F.broadcast(keys_by_word.agg(F.bit_or(self._bits).alias("_bits")))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` with a matching key, plus all rows of false positive keys."""
        all_bits_set = self._bits.bitwiseAND(F.col("_bits")) == self._bits
        return df.join(
            self._words, (self._word == F.col("_word")) & all_bits_set, "left_semi"
        )
