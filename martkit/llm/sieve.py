"""Sets of keys as bit tables of a fixed size, to leave out rows before they are shuffled.

A sieve keeps every row whose key is in the set, and few others while the set is small beside the
table.  Its size never depends on the data, so it can go to every executor.  An exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table has 2 ** BITS bits (8 MB), in at most 2 ** (BITS - 6) rows of 64.
BITS = 26


def _place(key: Column) -> tuple[Column, Column]:
    """The table's row and the bit in it."""
    return F.shiftrightunsigned(key, 70 - BITS), F.shiftrightunsigned(key, 64 - BITS).bitwiseAND(63).cast("int")


def table(keys: DataFrame, key: str) -> DataFrame:
    """``(place, bits)`` for the 64-bit hashes in the column ``key``; NULL is no key."""
    place, bit = _place(F.col(key))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return keys.filter(F.col(key).isNotNull()).groupBy(place.alias("place")).agg(F.bit_or(one).alias("bits"))


def sifted(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` without those whose 64-bit hash ``key`` cannot be in the :func:`table` ``keys``."""
    place, bit = _place(key)
    met = rows.join(F.broadcast(keys.withColumnRenamed("place", "_place")), place == F.col("_place"))
    return met.filter(F.call_function("getbit", F.col("bits"), bit) == 1).drop("_place", "bits")


class Sieve:
    """The same table for arrays of hashes in Python workers."""

    def __init__(self, keys: DataFrame):
        found = keys.toArrow()
        self.bits = np.zeros(1 << BITS - 6, np.uint64)
        self.bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(64 - BITS)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
