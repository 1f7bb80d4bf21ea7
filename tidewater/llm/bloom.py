"""A Bloom filter that is built in Spark and asked in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_FILTER_WORDS = 1 << 23


def _bits(key: Column) -> Column:
    """Four of the 64 bits of the word that a key's hash selects."""
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, n).bitwiseAND(F.lit(63)).cast("int"))
    return bit(6).bitwiseOR(bit(12)).bitwiseOR(bit(18)).bitwiseOR(bit(24))


class BlockedBloomFilter:
    """Set of 64-bit keys in blocks of one machine word; answers may be wrong for absent keys only."""

    def __init__(self, keys: DataFrame):
        """Built in Spark from the column ``key``; at most 64 MB reach the driver, whatever the number of keys."""
        self.words = min(MAX_FILTER_WORDS, max(64, keys.count() * BITS_PER_KEY // 64))
        blocks = keys.groupBy(F.pmod(F.shiftright("key", 30), F.lit(self.words)).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits")).toPandas()
        self.bits = np.zeros(self.words, np.int64)
        self.bits[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        need = np.zeros(len(keys), np.int64)
        for n in (6, 12, 18, 24):
            need |= np.int64(1) << ((keys >> n) & 63)
        return (self.bits[(keys >> 30) % self.words] & need) == need
