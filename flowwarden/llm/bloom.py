"""A blocked Bloom filter built from Spark expressions, used to prefilter rows before an exact join."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.sources.workspace import stage

BITS_PER_KEY = 16
# Cap the broadcast bit array at 64 MiB, regardless of the number of keys.
MAX_BLOCKS = 1 << 20

_WORDS = [f"_bloom_word_{word_index}" for word_index in range(8)]


class BloomFilter:
    """Blocked Bloom filter over a DataFrame key column.

    Each key hashes to one block of eight 64-bit words and sets one bit in each, so a probe reads one cache line.
    The false positive rate is about 0.1% and rises once the filter is capped at ``max_blocks``. There are no false
    negatives. Probe keys must have the same data type as the keys used to build the filter.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        key: str,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ):
        self.size = min(
            max(math.ceil(keys_df.count() * bits_per_key / (64 * len(_WORDS))), 1),
            max_blocks,
        )
        word_aggs = [F.bit_or(mask).alias(word) for word, mask in self._bits().items()]
        self.blocks = stage(
            self._hashed(keys_df.select(key), key)
            .groupBy("_bloom_block")
            .agg(*word_aggs)
        )

    def _hashed(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumns(
            {
                "_bloom_block": F.pmod(F.xxhash64(key), self.size),
                "_bloom_bits": F.xxhash64(F.lit(1), key),
            }
        )

    @staticmethod
    def _bits() -> dict[str, Column]:
        return {
            word: F.expr(
                f"shiftleft(1L, int(shiftright(_bloom_bits, {6 * word_index}) & 63))"
            )
            for word_index, word in enumerate(_WORDS)
        }

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false for null or definitely absent keys. Does not shuffle."""
        all_bits_set = reduce(
            and_,
            [F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()],
        )
        return (
            self._hashed(df, key)
            .join(F.broadcast(self.blocks), "_bloom_block", "left")
            .withColumn(
                output_col,
                F.col(key).isNotNull() & F.coalesce(all_bits_set, F.lit(False)),
            )
            .drop("_bloom_block", "_bloom_bits", *_WORDS)
        )

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return (
            self.mark(df, key, "_bloom_possible")
            .filter("_bloom_possible")
            .drop("_bloom_possible")
        )
