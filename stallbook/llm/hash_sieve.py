"""A size-bounded, single-hash Bloom filter that drops most non-matching hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 64
# 16 MB. Past this cap the false positive rate rises, leaving more work for the join.
MAX_BITS = 1 << 27


@dataclass(frozen=True)
class HashSieve:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HashSieve":
        """Build a filter from a column of well-mixed 64-bit hashes, aggregating the bits in Spark."""
        n_bits = min(BITS_PER_HASH << df.count().bit_length(), MAX_BITS)
        slot = F.col(column).bitwiseAND(n_bits - 1)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")
        )
        nonzero_words = df.groupBy(F.shiftright(slot, 6)).agg(F.bit_or(bit)).toArrow()
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        slots = hashes & (64 * len(self.words) - 1)
        return (self.words[slots >> 6] >> (slots & 63)) & 1 == 1
